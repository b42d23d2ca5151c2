import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tests.compare import rows_of
from tests.llm import brute_force
from tickerloom.llm import columns, hyperminhash, jobs
from tickerloom.llm.group_links import find_edges_within_groups, join_payloads
from tickerloom.llm.near_dedup import drop_near_duplicates, near_duplicates
from tickerloom.sources.scratch import materialize


def make_text(start: int, stop: int) -> str:
    return " ".join(f"w{i}" for i in range(start, stop))


@pytest.mark.parametrize("size", [9, 90, 900])
def test_pairs_at_threshold_share_lsh_band_and_pass_jaccard_filter(size):
    starts = [10_000 * pair + shift for pair in range(150) for shift in (0, size // 9)]
    registers, sizes = hyperminhash.compute_sketches(
        pa.array([make_text(start, start + size) for start in starts]), 1
    )
    keys = hyperminhash.band_keys(registers, hyperminhash.choose_band_size(0.8, 1e-5))
    assert (keys[::2] == keys[1::2]).any(axis=1).all()
    assert (keys[::2] == keys[1::2]).mean() == pytest.approx(0.8**6, abs=0.03)
    estimates, _ = hyperminhash.estimate_jaccard(registers, sizes)
    assert estimates[::2, 1::2].diagonal().mean() == pytest.approx(0.8, abs=0.01)
    expected_pairs = np.kron(np.eye(150, dtype=bool), np.ones((2, 2), bool))
    assert (
        hyperminhash.may_reach_threshold(registers, sizes, 0.8) == expected_pairs
    ).all()


def test_expected_collisions_match_observed_for_disjoint_sets():
    texts = pa.array(
        [make_text(start, start + 2_000) for start in range(0, 400_000, 2_000)]
    )
    registers, sizes = hyperminhash.compute_sketches(texts, 1)
    collisions = ((registers[:, None] == registers) & (registers != 0)).sum(axis=2)
    expected = hyperminhash.expected_collisions(sizes[:1], sizes[:1])[0]
    assert collisions[np.triu_indices(200, 1)].mean() == pytest.approx(
        expected, rel=0.15
    )


def test_handles_edge_case_rows_and_threshold_boundary(table):
    rows = [
        (1, make_text(0, 10)),
        (2, make_text(1, 11).upper()),
        (3, make_text(2, 12)),
        (4, make_text(4, 14)),
    ]
    rows += [
        (5, None),
        (6, ""),
        (7, " \n"),
        (8, "One"),
        (9, "\tone "),
        (10, "É"),
        (11, "é"),
    ]
    rows += [(12, "a b"), (12, "a b"), (None, "a b"), (13, "a\u00a0b")]
    rows += [(14, make_text(100, 500_100)), (-1, make_text(200, 500_200))]
    assert rows_of(near_duplicates(table(rows), shingle_size=2)) == [
        (None, 1, None, True),
        (-1, 499_999, -1, True),
        (1, 9, 1, True),
        (2, 9, 1, False),
        (3, 9, 1, False),
        (4, 9, 4, True),
        *[(doc_id, 0, doc_id, True) for doc_id in (5, 6, 7)],
        (8, 1, 8, True),
        (9, 1, 8, False),
        *[(doc_id, 1, doc_id, True) for doc_id in (10, 11, 12, 12, 13)],
        (14, 499_999, -1, False),
    ]


def test_deduplicates_identical_rows_with_non_null_ids(table):
    rows = (
        [(1, make_text(0, 20))] * 3
        + [(2, make_text(0, 21))] * 2
        + [(3, "a b"), (3, "c d")]
    )
    rows += [(4, None), (4, None), (None, "e f"), (None, "e f"), (5, "g h")]
    deduplicated = drop_near_duplicates(
        table(rows, "id long, body string"), doc_id="id", text="body"
    )
    assert rows_of(deduplicated, "id", "body") == [
        *[(None, "e f")] * 2,
        (1, make_text(0, 20)),
        (3, "a b"),
        (3, "c d"),
        (4, None),
        (5, "g h"),
    ]


def test_empty_input_returns_no_groups(table):
    assert rows_of(near_duplicates(table([]))) == []


def test_groups_exceeding_block_size_match_brute_force_without_broadcast(
    table, monkeypatch
):
    monkeypatch.setattr(columns, "BROADCAST_ROWS", 0)
    rng = random.Random(4)
    texts = [make_text(0, 120).split()]
    while len(texts) < 150:
        variant = list(rng.choice([texts[0], rng.choice(texts)]))
        for i in rng.sample(range(120), rng.choice([0, 1, 2, 3, 4])):
            variant[i] = f"v{rng.randrange(2)}"
        texts.append(variant)
    rows = list(zip(rng.sample(range(1_000), 150), map(" ".join, texts)))
    expected = [
        (row[0], "extra") for row in brute_force.near_duplicates(rows, 5) if row[3]
    ]
    deduplicated = drop_near_duplicates(table(rows), block_size=12)
    assert (
        10 < len(expected) < 100
        and rows_of(deduplicated, "doc_id", "dropped_id") == expected
    )


@pytest.mark.parametrize("are_linked", [True, False])
def test_large_group_has_bounded_block_size_and_output_rows(spark, are_linked):
    def constant_adjacency(block: pa.Table) -> np.ndarray:
        assert block.num_rows < (150 if are_linked else 300)
        return np.full((block.num_rows,) * 2, are_linked)

    nodes = spark.range(4_000).toDF("node")
    members = nodes.withColumns({"group": lit(0).cast("long"), "weight": lit(0.01)})
    assert (
        4_000
        <= find_edges_within_groups(members, nodes, constant_adjacency).count()
        < 4_150
    )


def test_pivot_replication_is_spread_across_partitions(spark, many_partitions):
    zero = lit(0).cast("long")
    blocks = spark.range(4_000).toDF("block").withColumns({"group": zero, "node": zero})
    assignments = materialize(blocks.withColumn("pivot_bits", lit(1)), "blocks")
    joined = join_payloads(
        assignments, spark.range(9).toDF("node").withColumn("text", lit("a b"))
    )
    partition_sizes = [
        n for (n,) in rows_of(joined.groupBy(spark_partition_id()).count(), "count")
    ]
    assert sum(partition_sizes) == 4_000 and max(partition_sizes) < 1_000


def test_job_matches_brute_force(spark, data_dir, texts):
    expected = brute_force.near_duplicates(texts, 2)
    assert rows_of(jobs.find_near_duplicates(spark, data_dir)) == expected
