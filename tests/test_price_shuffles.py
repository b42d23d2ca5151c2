"""Tests that prices are shuffled once when seeding, then only in the months a load affects."""

from datetime import date

import pytest
from pyspark.sql import DataFrame

from tests.compare import assert_tables_equal, rows_of
from tests.odd_market import make_weekly_prices, write_tables
from tickerloom.operators.merge import TableMerge
from tickerloom.operators.sieve import NUM_WORDS, sieve
from tickerloom.sources import warehouse
from tickerloom.sources.table import Table
from tickerloom.sources.warehouse import open_seeded, open_table, read_current_prices

N_STOCKS, N_WEEKS = 10, 200
N_ROWS = N_STOCKS * N_WEEKS


@pytest.fixture(scope="module")
def history_dir(tmp_path_factory) -> str:
    prices = [
        row
        for i in range(N_STOCKS)
        for row in make_weekly_prices(f"S{i}", [10] * N_WEEKS)
    ]
    return write_tables(tmp_path_factory.mktemp("history"), daily_prices=prices)


@pytest.fixture
def rows_shuffled(spark):
    """Yield a function that counts a query's shuffled rows, with AQE and auto-broadcast off."""

    def sum_shuffle_records(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    def count_shuffled_rows(df: DataFrame) -> int:
        df.collect()
        return sum_shuffle_records(df._jdf.queryExecution().executedPlan())

    overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    original_conf = {key: spark.conf.get(key) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield count_shuffled_rows
    for key, value in original_conf.items():
        spark.conf.set(key, value)


def test_seeding_shuffles_once(
    spark, history_dir, output_dir, rows_shuffled, monkeypatch
):
    original_write, shuffle_counts = Table._write, []

    def spy_write(table, df, mode, label):
        shuffle_counts.append(rows_shuffled(df))
        return original_write(table, df, mode, label)

    monkeypatch.setattr(Table, "_write", spy_write)
    table = open_seeded(spark, history_dir, output_dir, "daily_prices")
    assert shuffle_counts == [N_ROWS]
    assert_tables_equal(table.read(), read_current_prices(spark, history_dir))


def test_range_partitioning_bounds_partition_size_and_preserves_rows(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(warehouse, "ROWS_PER_RANGE", 200)
    prices_df = read_current_prices(spark, odd_dir, in_ranges=True)
    assert_tables_equal(prices_df, read_current_prices(spark, odd_dir))
    partition_sizes = (
        prices_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(rows_of(partition_sizes, "count")) < (400,)


def test_reads_do_not_shuffle_unaffected_months(
    spark, history_dir, output_dir, rows_shuffled
):
    table = open_seeded(spark, history_dir, output_dir, "daily_prices")
    subset_df = table.read().filter("stock = 'S0' AND day(trade_date) <= 7")
    assert rows_shuffled(table.read_matching(subset_df)) < N_ROWS / 4
    appended_df = table.append(subset_df.drop("volume"))
    assert table.read().count() == N_ROWS
    assert_tables_equal(table.read_matching(appended_df), appended_df)
    assert rows_shuffled(table.read()) < N_ROWS / 4


def test_upsert_replaces_rows_with_null_keys(spark, output_dir):
    keys = [
        (stock, trade_date)
        for stock in (None, "A")
        for trade_date in (None, date(2024, 1, 5))
    ]
    schema = "stock string, trade_date date, volume long"
    table = open_table(spark, output_dir, "daily_prices")
    table.replace(spark.createDataFrame([(*key, 1) for key in keys], schema))
    table.append(spark.createDataFrame([(*key, 2) for key in keys[:3]], schema))
    actual = rows_of(table.read(), "stock", "trade_date", "volume")
    assert actual == [(*key, volume) for key, volume in zip(keys, [2, 2, 2, 1])]


@pytest.mark.parametrize("n_words", [1, NUM_WORDS], ids=["crowded", "roomy"])
def test_sieve_preserves_rows_and_has_no_false_negatives(spark, n_words):
    df = spark.range(1000)
    other_df = spark.range(0, 1000, 25)
    candidates, non_matches = map(rows_of, sieve(df, other_df, ["id"], n_words))
    assert sorted(candidates + non_matches) == rows_of(df)
    assert set(rows_of(other_df)) <= set(candidates) and len(non_matches) > 100


def test_merge_audit_does_not_shuffle_unaffected_months(
    spark, history_dir, output_dir, rows_shuffled
):
    table = open_seeded(spark, history_dir, output_dir, "daily_prices")
    merge = TableMerge(table, "load")
    merge.apply(table.read().filter("trade_date = '2024-01-12'"))
    action_counts = merge.account().groupBy("merge_action").count()
    assert rows_of(action_counts) == [
        ("kept", N_ROWS - N_STOCKS),
        ("unchanged", N_STOCKS),
    ]
    assert rows_shuffled(merge.account()) < N_ROWS / 10
