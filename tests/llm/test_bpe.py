"""Test the BPE encoder against the ``tokenizers`` library and a naive pairwise merge."""

import os
import random
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import rows_of
from tickerloom.llm import arrays, bpe, jobs
from tickerloom.llm.bpe_merges import MergeTable
from tickerloom.llm.tokenizer import load_tokenizer

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]

# Synthetic texts that cover tokenizer edge cases.
EDGE_CASE_TEXTS = [
    "",
    " \t\r\n\x0b\x0c",
    "It's we'LL o'clock ''s 'tis!'t",
    "a1b22 3.5% ½ ² x_y --- $$$!!",
    "İstanbul ΟΔΟΣ ẞ Ǆ ŉ Ÿ ſ Привет ЁЖ × ÷ ª µ",
    "e\u0301 \u0301e <\u0338 \u1100\u1161\u11a8",
    "a\u00a0b\u2003c\u0085d\x1ce\x00f\u200bg\ufeff",
    "日本語のテキスト 👩‍👩‍👧 \U0001d400",
    "a<|endoftext|>b<|startoftext|>\u0338 <|ENDOFTEXT|> <|endoftext|",
    "end</w> </w>",
    "a" * 5_001 + " " + "ab" * 200 + " " + "!" * 300,
    "".join(random.Random(1).choices("etaoinshré", k=20_000)),
]


def assert_matches_reference_tokenizer(
    filename: str, texts: list[str], reference: tokenizers.Tokenizer
) -> None:
    tokenizer = load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], filename))
    expected_ids = [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]
    encoded = tokenizer.encode(pa.array(texts, pa.string()))
    assert [
        np.frombuffer(ids, "<u4").tolist() for ids in encoded.to_pylist()
    ] == expected_ids
    expected_texts = [
        reference.decode(ids, skip_special_tokens=False) for ids in expected_ids
    ]
    assert tokenizer.decode(encoded).to_pylist() == expected_texts


@pytest.fixture(scope="module", params=TOKENIZER_FILES)
def both(request) -> tuple[str, tokenizers.Tokenizer]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    return request.param, tokenizers.Tokenizer.from_file(path)


def test_edge_case_texts_match_reference_tokenizer(both):
    code_point_texts = [f"A{chr(code)}b {chr(code)}." for code in range(0x500)]
    assert_matches_reference_tokenizer(
        both[0], EDGE_CASE_TEXTS + code_point_texts, both[1]
    )


@given(
    st.lists(st.text(max_size=30) | st.text("aab 'st.1É\n", max_size=30), max_size=6)
)
@settings(max_examples=100, deadline=None, database=None)
def test_arbitrary_texts_match_reference_tokenizer(both, texts):
    assert_matches_reference_tokenizer(both[0], texts, both[1])


@pytest.mark.parametrize("seed", range(20))
def test_random_merge_table_matches_naive_pairwise_merge(seed):
    rng, merge_rules = random.Random(seed), {}
    while len(merge_rules) < 25:
        merge_rules.setdefault(
            tuple(rng.choices(range(2 + len(merge_rules)), k=2)), 2 + len(merge_rules)
        )
    words = [rng.choices([0, 1], k=size) for size in [*range(40), 300]]

    def merge_pairwise(word: list[int]) -> list[int]:
        while candidates := [
            (merge_rules[pair], i)
            for i, pair in enumerate(pairwise(word))
            if pair in merge_rules
        ]:
            token, i = min(candidates)
            word = [*word[:i], token, *word[i + 2 :]]
        return word

    merge_table = MergeTable(
        [0, 1], [(*pair, token) for pair, token in merge_rules.items()], 27
    )
    tokens, offsets = merge_table.encode(
        np.array(sum(words, [])), arrays.lengths_to_offsets([*map(len, words)])
    )
    assert [tokens[start:end].tolist() for start, end in pairwise(offsets)] == list(
        map(merge_pairwise, words)
    )


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="after those of its parts"):
        MergeTable([0], [(1, 0, 2), (0, 0, 1)], 3)


def test_preserves_all_rows_and_columns(table, library_tokenizer):
    rows = [
        (None, "Hi"),
        (1, None),
        (2, ""),
        (3, "a b"),
        (3, "a b"),
        (4, "word " * 1_000_000),
    ]
    docs, tokenizer = table(rows), load_tokenizer()
    encoded = bpe.encode(docs.withColumn("n_tokens", docs.text), tokenizer)
    result = bpe.decode(encoded, tokenizer).withColumnRenamed("a.b", "dotted")
    assert rows_of(result, "doc_id", "n_tokens", "decoded", "computed", "dotted") == [
        (None, 1, "hi</w>", "extra", "extra"),
        (1, 0, "", "extra", "extra"),
        (2, 0, "", "extra", "extra"),
        *[(3, 2, "a</w> b</w>", "extra", "extra")] * 2,
        (4, 1_000_000, " ".join(["word</w>"] * 1_000_000), "extra", "extra"),
    ]
    assert rows_of(bpe.round_trip(table([]), tokenizer), "decoded") == []


def test_decode_skips_null_and_unknown_ids(table):
    ids = np.array([320, 2**32 - 1, 321], "<u4").tobytes()
    decoded = bpe.decode(table([(None,), (ids,)], "token_ids binary"), load_tokenizer())
    assert rows_of(decoded, "decoded") == [("",), ("a</w> b</w>",)]


def test_job_digests_match_reference_tokenizer(
    spark, data_dir, texts, library_tokenizer
):
    expected = []
    for doc_id, text in texts:
        ids = library_tokenizer.encode(text, add_special_tokens=False).ids
        decoded = library_tokenizer.decode(ids, skip_special_tokens=False).encode()
        digests = [sha256(data).hexdigest() for data in (np.array(ids, "<u4"), decoded)]
        expected.append((doc_id, len(ids), *digests))
    assert rows_of(jobs.tokenize_documents(spark, data_dir)) == expected
