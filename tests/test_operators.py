"""Check generic operators against brute-force results on multi-partition data with skewed keys."""

import random
from collections import Counter
from statistics import median

import pytest
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    floor,
    greatest,
    lit,
    sort_array,
    spark_partition_id,
)

from tests.compare import rows_of
from tickerloom.operators import components, numbering
from tickerloom.operators.components import with_component
from tickerloom.operators.dedup import (
    DuplicateKeyError,
    first_per_key,
    last_per_key,
    require_unique,
)
from tickerloom.operators.frames import asof_join, union_batches
from tickerloom.operators.skew import salted_join, with_group_aggregates

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def values() -> list[tuple[int, int, float]]:
    """Return skewed (id, group, value) rows: most share a group and about a third share a value."""
    rng = random.Random(1)
    rows = [
        (i, rng.choice([0, 0, 0, 1]), rng.choice([0.0, rng.randrange(50) - 9.0, i / 7]))
        for i in range(601)
    ]
    return [*rows, (601, 2, 4.0), (602, 3, 1.0), (603, 3, 2.0)]


def test_row_numbers_follow_sort_order_across_partitions(spark, values):
    df = spark.createDataFrame(values, "id int, grp int, value double")
    numbered_df = numbering.with_row_number(df, ["value", "id"], "number")
    collected = numbered_df.select("id", "number", spark_partition_id()).collect()
    sorted_rows = sorted(values, key=lambda row: (row[2], row[0]))
    assert [row[:2] for row in collected] == [
        (row[0], i + 1) for i, row in enumerate(sorted_rows)
    ]
    assert len({row[2] for row in collected}) > 4


def test_tied_values_get_same_rank(spark, values):
    df = spark.createDataFrame(values, "id int, grp int, value double")
    ranked_df = numbering.with_descending_rank(
        df, "value", "id", "rank", ["grp"], "size"
    )
    expected = []
    for row_id, group, value in values:
        group_values = [
            other for _, other_group, other in values if other_group == group
        ]
        expected.append(
            (
                row_id,
                1 + sum(other > value for other in group_values),
                len(group_values),
            )
        )
    assert rows_of(ranked_df, "id", "rank", "size") == expected


def test_running_totals_include_ties_and_span_ranges(spark):
    df = spark.range(5000).select(floor(col("id") / 2).alias("step"), lit(3).alias("n"))
    totals_df = numbering.with_running_total(df, "step", "n", "total")
    assert rows_of(totals_df, "total") == [(6 * (i // 2 + 1),) for i in range(5000)]


def test_medians_are_exact(spark, values):
    df = spark.createDataFrame(
        [*values, (604, 3, None)], "id int, grp int, value double"
    )
    assert rows_of(numbering.exact_median(df, ["grp"], "value", "id", "median")) == [
        (group, median(row[2] for row in values if row[1] == group))
        for group in range(4)
    ]


def test_deduplication_keeps_one_intact_row_per_key(spark):
    df = spark.createDataFrame(
        [
            ("a", 1, 2, None),
            ("a", 2, 1, "x"),
            (None, 3, 1, "y"),
            (None, 4, 1, None),
            ("", 5, 0, "z"),
        ],
        "key string, seq int, part int, value string",
    )
    first_df = first_per_key(df, ["key"], "seq", n=count("*"))
    assert rows_of(first_df, "key", "value", "n") == [
        (None, "y", 2),
        ("", "z", 1),
        ("a", None, 2),
    ]
    last_df = last_per_key(df, ["key"], "part", "seq")
    assert rows_of(last_df, "key", "seq", "value") == [
        (None, 4, None),
        ("", 5, "z"),
        ("a", 1, None),
    ]
    require_unique(first_df, ["key"])
    with pytest.raises(DuplicateKeyError):
        require_unique(df, ["key"])


def test_asof_join_matches_latest_row_even_if_value_is_null(spark):
    left_df = spark.createDataFrame(
        [("a", 0), ("a", 1), ("a", 2), ("a", 9), ("b", 9)], "k string, t int"
    )
    right_df = spark.createDataFrame(
        [("a", 1, "x"), ("a", 3, None)], "k string, t int, v string"
    )
    joined_rows = rows_of(asof_join(left_df, right_df, ["k"], "t"))
    assert [row[2] for row in joined_rows] == [None, "x", "x", None, None]


def test_union_batches_aligns_columns_by_name(spark):
    old_df = spark.createDataFrame(
        [("a", "1"), ("a", "1")], "stock string, jun_22 string"
    )
    new_df = spark.createDataFrame([("", "b")], "sep_22 string, stock string")
    unioned_rows = rows_of(union_batches([old_df, new_df]))
    assert unioned_rows == [("a", "1", None), ("a", "1", None), ("b", None, "")]


@pytest.mark.parametrize("edges_per_task", [0, 40, 1000])
def test_connected_components_of_chain_star_and_isolated_nodes(
    spark, monkeypatch, edges_per_task
):
    monkeypatch.setattr(components, "EDGES_PER_TASK", edges_per_task)
    rng = random.Random(2)
    names = [f"n{i}" for i in rng.sample(range(500), 500)]
    chain = names[:300]
    star = names[300:490]
    isolated = names[490:]
    edges = [*zip(chain, chain[1:]), *[(leaf, star[0]) for leaf in star] * 2]
    rng.shuffle(edges)
    labelled_df = with_component(
        spark.createDataFrame([(name,) for name in names], "name string"),
        "name",
        spark.createDataFrame(edges, "a string, b string"),
    )
    actual = (
        labelled_df.groupBy("component").agg(sort_array(collect_list("name"))).collect()
    )
    expected = [sorted(chain), sorted(star), *[[node] for node in isolated]]
    assert sorted(row[1] for row in actual) == sorted(expected)
    assert all(component in members for component, members in actual)


@pytest.fixture
def lopsided(spark):
    """Yield a skewed DataFrame in which half the rows share one key.

    Automatic broadcast joins are disabled to simulate large tables.
    """
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark.range(8000).withColumn("key", greatest(col("id") - 3999, lit(0)))
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def max_partition_share(rows: list) -> float:
    return max(Counter(row.partition for row in rows).values()) / len(rows)


def test_group_aggregates_spread_hot_key_across_partitions(lopsided):
    aggregated_df = with_group_aggregates(lopsided, ["key"], ["id"], size=count("*"))
    rows = aggregated_df.withColumn("partition", spark_partition_id()).collect()
    assert Counter(row.size for row in rows) == {4000: 4000, 1: 4000}
    assert max_partition_share(rows) < 0.2


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join_and_spreads_hot_key(lopsided, how):
    lookup_df = lopsided.filter("key < 2000").groupBy("key").count()
    joined_df = salted_join(lopsided, lookup_df, ["key"], ["id"], how)
    rows = joined_df.withColumn("partition", spark_partition_id()).collect()
    assert sorted(row[:-1] for row in rows) == rows_of(
        lopsided.join(lookup_df, "key", how)
    )
    assert max_partition_share(rows) < 0.2
