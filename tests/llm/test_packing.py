import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_tables_equal, rows_of
from tickerloom.llm import jobs, packing
from tickerloom.llm.tokenizer import load_tokenizer


@given(st.integers(1, 33), st.lists(st.integers(0, 99), max_size=60))
@settings(max_examples=200, deadline=None, database=None)
def test_best_fit_picks_fullest_sequence_with_capacity(window, draws):
    lengths = [draw % window + 1 for draw in draws]
    used_tokens = {}
    for length, sequence_id, offset in zip(
        lengths, *packing.pack_best_fit(lengths, window)
    ):
        expected_offset = max(
            (used for used in used_tokens.values() if used + length <= window),
            default=0,
        )
        assert offset == used_tokens.get(sequence_id, 0) == expected_offset
        used_tokens[sequence_id] = offset + length


@pytest.mark.parametrize("length", [0, 9, None])
def test_rejects_invalid_piece_length(length):
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        packing.pack_best_fit([length], 8)


def test_edge_case_documents_are_split_packed_and_padded(table):
    docs = table(
        [(1, "a " * 10), (2, None), (None, ""), (3, "b b b b"), (3, "b b b b")]
    )
    pieces = packing.split_into_pieces(docs, load_tokenizer(), end_id=1, window=8)
    packed = packing.pack_pieces(pieces.withColumn("shard", pieces.start), window=8)
    assert rows_of(packed, "doc_id", "start", "length", "doc_tokens", "shard") == [
        (None, 0, 1, 1, 0),
        (1, 0, 8, 11, 0),
        (1, 8, 3, 11, 8),
        (2, 0, 1, 1, 0),
        *[(3, 0, 5, 5, 0)] * 2,
    ]
    sequences = rows_of(packing.assemble_sequences(packed, pad_id=7, window=8))
    assert [(np.frombuffer(row[2], "<u4").tolist(), *row[3:]) for row in sequences] == [
        ([320] * 8, [1], [0]),
        ([321, 321, 321, 321, 1, 1, 1, 7], [3, 2, None], [0, 5, 6]),
        ([321, 321, 321, 321, 1, 320, 320, 1], [3, 1], [0, 5]),
    ]


@pytest.mark.parametrize(
    ("rows", "sizes"), [([], []), ([(1, "a b c")], [4]), ([(1, "a b")], [8])]
)
def test_power_of_two_length_is_not_padded(table, rows, sizes):
    packed = packing.pack_pieces(
        packing.split_into_pieces(table(rows), load_tokenizer(), 1, 8), 8
    )
    sequences = packing.assemble_sequences(packed, window=8).collect()
    assert [len(row.token_ids) // 4 for row in sequences] == sizes


def test_long_document_spans_shards_and_result_is_independent_of_partitioning(table):
    docs = table([(0, "word " * 300_000), *[(i, "a " * i * 30) for i in range(1, 60)]])
    pieces = packing.split_into_pieces(docs, load_tokenizer(), 1).drop("token_ids")
    packed = packing.pack_pieces(pieces, pieces_per_shard=50)
    assert_tables_equal(
        packed, packing.pack_pieces(pieces.repartition(5), pieces_per_shard=50)
    )
    assert (
        len({row.sequence_id % 5 for row in packed.where("doc_id = 0").collect()}) == 5
    )


def test_job_packs_every_token_exactly_once(spark, data_dir, texts, library_tokenizer):
    plan = jobs.pack_documents(spark, data_dir).toPandas()
    expected = []
    for doc_id, text in texts:
        ids = np.array(
            [*library_tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), 2048):
            piece = ids[start : start + 2048]
            expected.append([doc_id, start, len(piece), zlib.crc32(piece), len(ids)])
    assert sorted(plan.iloc[:, :5].values.tolist()) == expected

    plan = plan.sort_values(["sequence_id", "offset"])
    lengths = plan.groupby("sequence_id").length
    assert (lengths.cumsum() - plan.length == plan.offset).all()
    assert lengths.sum().max() == 2048 and lengths.sum().mean() > 0.99 * 2048


def test_packs_across_arrow_batches_and_preserves_extra_columns(spark, table):
    lengths = [7] * 9 + [5] * 4 + [3] * 9
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    pieces = table(rows[::-1], "doc_id long, start long, length long")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", 512)
    try:
        packed = packing.pack_pieces(pieces, window=10).toPandas().sort_values("doc_id")
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
        spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    assert list(packed.columns) == [*pieces.columns, "sequence_id", "offset"]
    assert packed.groupby("sequence_id").length.sum().tolist() == [10] * 11
    assert packed.offset.tolist() == [0] * 9 + [0, 5, 0, 5] + [7] * 9
