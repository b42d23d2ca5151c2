"""Tests for chat formatting. All conversations and attachments are synthetic."""

import re
from itertools import product

from pyspark.sql.functions import col

from tests.compare import assert_tables_equal, rows_of, run_sql
from tickerloom.llm import chat_format, jobs, jobs_sql
from tickerloom.llm.chat_format import PART_SCHEMA, audit_chats, format_chats
from tickerloom.sources.scratch import materialize

TEXT_TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TYPED_TURNS_SCHEMA = f"conv_id long, turn long, role string, parts array<{PART_SCHEMA}>"


def test_attachments_become_ordered_placeholders_with_token_counts(table):
    user_parts = [
        {"type": "image", "uri": "a.png", "width": 1025, "height": 512},
        {"type": "text", "text": "Is <|image|> é?"},
        {"type": "audio", "uri": "b.wav", "seconds": 2.5},
        {"type": "document", "uri": "c.pdf", "pages": 2},
        None,
        {"type": "hologram", "text": "other"},
    ]
    assistant_parts = [
        {"type": "text", "text": "Ja ✓"},
        {"type": "audio", "seconds": float("nan")},
    ]
    turns = table(
        [(1, 2, "assistant", assistant_parts), (1, 1, "user", user_parts)],
        TYPED_TURNS_SCHEMA,
    )
    (chat,) = format_chats(turns).collect()
    assert chat.formatted == (
        "<|turn|>user<|content|><|image|>\nIs <\\|image|> é?\n<|audio|>\n<|document|>\n\nother"
        "<|end|><|turn|>assistant<|content|>Ja ✓\n<|audio|><|end|>"
    )
    assert list(map(tuple, chat.attachments)) == [
        ("image", "a.png", 768),
        ("audio", "b.wav", 75),
        ("document", "c.pdf", 2048),
        ("audio", None, 25),
    ]
    start = chat.formatted.index("Ja")
    assert list(map(tuple, chat.loss_spans)) == [(start, 14, start + 1, 16)]
    assert chat.attachment_tokens == 2916


def test_escaping_prevents_marker_injection_and_round_trips(table):
    fragments = [
        "",
        "<",
        "\\",
        "|end|>",
        "</s>",
        "/s>",
        "[",
        "/INST]",
        "<|content|>",
        "$1\n",
    ]
    texts = sorted(set(map("".join, product(fragments, repeat=3))))
    rows = [
        (conv_id, turn, role, text)
        for conv_id, text in enumerate(texts)
        for turn, role in enumerate([text, "assistant"])
    ]
    formatted = col("formatted")
    chats = jobs.format_text_turns(table(rows, TEXT_TURNS_SCHEMA)).withColumns(
        {
            "turns": chat_format.parse_turns(formatted),
            "loss": chat_format.extract_loss_texts(formatted, col("loss_spans")),
        }
    )
    for text, chat in zip(texts, chats.orderBy("conv_id").collect(), strict=True):
        assert list(map(tuple, chat.turns)) == [(text, text), ("assistant", text)]
        assert chat.loss == [text]
        assert len(re.findall(r"<\||</?s>|\[/?INST]", chat.formatted)) == 6


def test_edge_case_turns_are_ordered_deterministically(table):
    long_text = "é" * 2_000_000
    rows = [(1, None, "user", "last"), (1, 5, "user", "b"), *[(1, 5, "user", "a")] * 2]
    rows += [(1, 0, None, None), (None, 0, "assistant", long_text)]
    chats = jobs.format_text_turns(table(rows, TEXT_TURNS_SCHEMA))
    turns = chat_format.parse_turns(col("formatted"))
    assert rows_of(
        chats, "conv_id", turns["role"][0], turns["text"], "loss_spans.length"
    ) == [
        (None, "assistant", [long_text], [2_000_000]),
        (1, "", ["", "a", "a", "b", "last"], []),
    ]
    assert rows_of(audit_chats(format_chats(table([], TYPED_TURNS_SCHEMA)))) == []
    null_parts_chat = format_chats(table([(1, 1, "user", None)], TYPED_TURNS_SCHEMA))
    assert rows_of(null_parts_chat, "formatted") == [
        ("<|turn|>user<|content|><|end|>",)
    ]


def test_large_conversation_can_be_split_into_segments(table):
    turns = table(
        [(1, turn, "assistant", str(turn)) for turn in range(20_000)], TEXT_TURNS_SCHEMA
    )
    typed_turns = turns.withColumn("parts", chat_format.text_to_parts(col("text")))
    segments = rows_of(
        format_chats(typed_turns, turns_per_row=1_000), "segment", "formatted"
    )
    unsegmented = format_chats(typed_turns)
    assert (
        len(segments) == 20
        and "".join(dict(segments).values()) == unsegmented.first().formatted
    )
    assert rows_of(audit_chats(unsegmented), "n_turns", "loss_chars") == [
        (20_000, 88_890)
    ]


def test_job_matches_sql_with_one_shuffle_and_no_python_udfs(
    spark, data_dir, plans_run
):
    audit = materialize(
        audit_chats(jobs.format_conversations(spark, data_dir)), "test-result"
    )
    assert_tables_equal(audit, run_sql(data_dir, jobs_sql.CHAT_DIGESTS))
    assert re.findall("Python|InArrow|InPandas|Exchange", "".join(plans_run)) == [
        "Exchange"
    ]
