import math

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_tables_equal, rows_of, run_sql
from tests.llm import brute_force
from tickerloom.llm import jobs, jobs_sql
from tickerloom.llm.vector_search import (
    TreeSearch,
    VectorIndex,
    build_index,
    nearest_neighbours,
)

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


@pytest.fixture(scope="module")
def scattered() -> list[tuple]:
    """Return random vectors with widely varying norms, in few enough dimensions for tree pruning."""
    rng = np.random.default_rng(2)
    return list(
        enumerate((rng.normal(size=(6_000, 4)) * rng.random((6_000, 1))).tolist())
    )


def test_factor_one_is_exact_across_shards_and_blocks_with_skew(
    table, scattered, output_dir
):
    rows = [
        (i, [1.5, 1.5, 0.1, 0.1] if i % 3 == 0 else vector) for i, vector in scattered
    ]
    vectors = table(rows, VECTORS_SCHEMA)
    build_index(vectors, output_dir, shard_size=1_500)
    index = VectorIndex.open(vectors.sparkSession, output_dir)
    queries = vectors.filter("vec_id % 100 = 0")
    actual = nearest_neighbours(
        index, queries, 5, 1.0, block_size=25, shards_per_task=3
    )
    assert rows_of(actual) == brute_force.nearest(rows, list(range(0, 6_000, 100)), 5)
    assert max(len(index.tree(shard, 4)) for shard in range(4)) < 1_700


def test_larger_factor_prunes_more(table, scattered):
    tree = build_index(table(scattered, VECTORS_SCHEMA)).tree(0, 4)
    searches = [TreeSearch(tree.slice(0, 300), 5, factor) for factor in (1, 2, 8)]
    for search in searches:
        search.search(tree)
    exact, moderate, aggressive = (
        search.compared / (300 * 6_000) for search in searches
    )
    assert aggressive < moderate < exact < 0.9


def test_large_norm_outlier_does_not_degrade_recall(table):
    vectors = np.random.default_rng(3).normal(size=(3_000, 32))
    vectors[1] *= 1_000
    rows = list(enumerate(vectors.tolist()))
    actual = nearest_neighbours(
        build_index(table(rows, VECTORS_SCHEMA)), table(rows[::100], VECTORS_SCHEMA), 10
    )
    exact = {
        (row[0], row[2])
        for row in brute_force.nearest(rows, list(range(0, 3_000, 100)), 10)
    }
    assert len(exact.intersection(rows_of(actual, "query_id", "vec_id"))) >= 0.95 * len(
        exact
    )


def test_invalid_vectors_are_excluded(table):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 1.0]), (3, [2.0, -9.0]), *[(4, [-1.0, 0.0])] * 2]
    rows += [(None, [9.0, 9.0]), (5, None), (6, []), (7, [0.0, -0.0]), (8, [9.0, None])]
    rows += [(9, [math.nan, 1.0]), (10, [-math.inf, 1.0]), (11, [1.0] * 10_000)]
    vectors = table(rows, VECTORS_SCHEMA)
    actual = nearest_neighbours(
        build_index(vectors), vectors.filter("vec_id NOT IN (2, 3)"), 20
    )
    assert rows_of(actual) == [
        *[(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0), (1, 4, 4, -1.0)],
        *[(4, 1, 1, -1.0), (4, 2, 2, -2.0), (4, 3, 3, -2.0)],
    ]
    assert (
        rows_of(nearest_neighbours(build_index(table([], VECTORS_SCHEMA)), vectors, 3))
        == []
    )


def test_job_has_high_recall_and_is_exact_at_factor_one(spark, data_dir):
    def to_id_pairs(neighbours: pa.Table) -> set[tuple]:
        return set(
            zip(neighbours["query_id"].to_pylist(), neighbours["vec_id"].to_pylist())
        )

    exact = run_sql(data_dir, jobs_sql.EXACT_NEIGHBOURS)
    assert_tables_equal(jobs.search_embeddings(spark, data_dir, factor=1.0), exact)
    approx_pairs = to_id_pairs(jobs.search_embeddings(spark, data_dir).toArrow())
    assert len(approx_pairs & to_id_pairs(exact)) >= 0.95 * len(exact)


def test_duplicate_self_matches_do_not_displace_neighbours(table):
    rows = [(0, [5.0, 0.0])] * 10 + [(i, [1 / i, 1.0]) for i in range(1, 9)]
    vectors = table(rows, VECTORS_SCHEMA)
    actual = nearest_neighbours(build_index(vectors), vectors.filter("vec_id = 0"), 2)
    assert rows_of(actual) == [(0, 1, 1, 5.0), (0, 2, 2, 2.5)]
