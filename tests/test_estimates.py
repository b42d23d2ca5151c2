"""Validate tiled searches, approximate searches and sketches against brute-force results."""

import math
import re
from datetime import date, timedelta

import numpy as np
import pytest

from tests.compare import assert_tables_equal, rows_of, run_sql
from tests.odd_market import day, write_tables
from tickerloom.operators import correlation, tiles
from tickerloom.operators.prices import compute_daily_returns, exclude_benchmark
from tickerloom.operators.similarity import find_similar_pairs
from tickerloom.plans import daily, daily_sql, peers, peers_sql
from tickerloom.sources.warehouse import read_deduplicated, read_current_prices


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Write one industry group of identical (a third), chain-correlated and uncorrelated stocks."""
    noise = np.random.default_rng(3).normal(0, 0.01, (40, 150))
    log_returns = {f"TWIN{i}": noise[0] + noise[1] + noise[2] for i in range(14)}
    log_returns |= {f"CHAIN{i}": noise[i : i + 6].sum(axis=0) for i in range(16)}
    log_returns |= {f"ALONE{i}": noise[i] for i in range(28, 40)}
    prices = [
        day(stock, date(2023, 1, 1) + timedelta(offset), close)
        for stock, series in log_returns.items()
        for offset, close in enumerate(1000 * np.exp(series.cumsum()))
    ]
    summary = [
        {"stock_name": stock, "group_rank_out_of_197": 1} for stock in log_returns
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"), daily_prices=prices, stock_summary=summary
    )


@pytest.mark.parametrize(
    ("search", "sql"),
    [
        pytest.param(
            correlation.correlated_peers, peers_sql.CORRELATED_PEERS, id="peers"
        ),
        pytest.param(
            correlation.comovement_groups, peers_sql.COMOVEMENT_GROUPS, id="groups"
        ),
    ],
)
def test_group_split_into_many_tiles_gives_exact_results(
    spark, crowded_dir, search, sql
):
    summary = read_deduplicated(spark, crowded_dir, "stock_summary")
    assert_tables_equal(
        search(read_current_prices(spark, crowded_dir), summary, block_size=4),
        run_sql(crowded_dir, sql),
    )


@pytest.mark.parametrize("n_wild_days", [2, 400])
def test_outliers_outside_overlapping_dates_do_not_affect_correlation(
    spark, tmp_path, n_wild_days
):
    log_returns = np.random.default_rng(5).normal(0, 0.0001, (2, 150))
    closes = (
        50_000
        * np.exp(
            np.cumsum([log_returns[0], log_returns[0] + log_returns[1] / 2], axis=1)
        )
    ).round(2)
    # When most days are outliers, even the median falls outside the range of the overlapping returns.
    outliers = ([0.01, 20, 50_000] * n_wild_days)[:n_wild_days]
    series = {
        "A": [*outliers, *closes[0]],
        "B": closes[1],
        "FLAT": outliers * 6 + [7] * 550,
    }
    prices = [
        day(stock, date(2024, 1, 1) - timedelta(days_ago), close)
        for stock, history in series.items()
        for days_ago, close in enumerate(history[::-1])
    ]
    summary = [{"stock_name": stock, "group_rank_out_of_197": 1} for stock in series]
    input_dir = write_tables(tmp_path, daily_prices=prices, stock_summary=summary)
    expected = pytest.approx(
        np.corrcoef(closes[:, 1:] / closes[:, :-1] - 1)[0, 1], abs=1e-12
    )
    actual = rows_of(peers.correlated_peers(spark, input_dir))
    assert actual == [("A", "B", 1, 149, expected), ("B", "A", 1, 149, expected)]
    assert rows_of(peers.comovement_groups(spark, input_dir)) == [
        ("A", "A", 2, 1),
        ("B", "A", 2, 1),
    ]


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir", "crowded_dir"])
@pytest.mark.parametrize(
    "sizes", [{}, {"bucket_size": 2, "block_size": 5}], ids=["default", "split"]
)
def test_similar_pairs_have_no_false_positives_and_high_recall(
    request, spark, tables, sizes
):
    input_dir = request.getfixturevalue(tables)
    pairs = run_sql(input_dir, peers_sql.ALL_SIMILAR_PAIRS).to_pylist()
    expected = {
        (pair["stock_a"], pair["stock_b"]): pair["similarity"] for pair in pairs
    }
    returns = compute_daily_returns(
        exclude_benchmark(read_current_prices(spark, input_dir))
    )
    actual = find_similar_pairs(returns, **sizes).collect()
    assert all(
        similarity == pytest.approx(expected[a, b], abs=1e-12)
        for a, b, similarity in actual
    )
    assert len({pair[:2] for pair in actual}) == len(actual) >= 0.9 * len(expected) > 0


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_approx_return_quantiles_are_within_rank_error(request, spark, tables):
    input_dir = request.getfixturevalue(tables)
    months = run_sql(
        input_dir,
        f"""SELECT date_trunc('month', trade_date)::DATE AS month,
                   list(day_return ORDER BY day_return) AS returns
            FROM ({daily_sql.RETURNS}) WHERE stock <> 'NIFTY_50' GROUP BY 1 ORDER BY 1""",
    ).to_pylist()
    estimated = rows_of(daily.approx_return_quantiles(spark, input_dir))
    for exact, (month, n, *estimates) in zip(months, estimated, strict=True):
        returns = exact["returns"]
        assert (month, n, estimates) == (
            exact["month"],
            len(returns),
            sorted(estimates),
        )
        for quantile, estimate in zip((0.01, 0.25, 0.5, 0.75, 0.99), estimates):
            low = math.floor((quantile - 0.002) * n)
            high = math.ceil((quantile + 0.002) * n) + 1
            assert returns[max(low, 1) - 1] <= estimate <= returns[min(high, n) - 1]


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_approx_traded_stocks_are_close_to_exact_distinct_counts(
    request, spark, tables
):
    input_dir = request.getfixturevalue(tables)
    periods = run_sql(
        input_dir,
        """SELECT grain, date_trunc(grain, trade_date)::DATE, count(*), count(DISTINCT stock)
           FROM (SELECT *, unnest(['month', 'year']) AS grain FROM daily_prices)
           WHERE trade_date IS NOT NULL AND volume > 0 AND stock <> 'NIFTY_50'
           GROUP BY ALL ORDER BY ALL""",
    ).to_pylist()
    estimated = rows_of(daily.approx_traded_stocks(spark, input_dir))
    for exact, (*period, estimate) in zip(periods, estimated, strict=True):
        *exact_period, n_stocks = exact.values()
        assert period == exact_period and abs(estimate - n_stocks) <= max(
            2, 0.05 * n_stocks
        )


def test_incremental_load_updates_stored_sketches(spark, tmp_path, output_dir):
    prices = [day("A", date(2024, 1, 2), 5)]
    daily.approx_traded_stocks(
        spark, write_tables(tmp_path, daily_prices=prices), output_dir
    )
    prices += [day("B", date(2024, 1, 3), 5), day("A", date(2024, 2, 1), 5)]
    input_dir = write_tables(tmp_path, daily_prices=prices)
    for _ in range(2):
        assert rows_of(daily.approx_traded_stocks(spark, input_dir, output_dir)) == [
            ("month", date(2024, 1, 1), 2, 2),
            ("month", date(2024, 2, 1), 1, 1),
            ("year", date(2024, 1, 1), 3, 2),
        ]


def test_assign_blocks_does_not_shuffle_stocks(spark, capsys):
    stocks = spark.range(30).selectExpr(
        "string(id) AS stock", "nullif(least(id, 5), 0) AS bucket"
    )
    blocks_df = tiles.assign_blocks(stocks, ["bucket"], block_size=10)
    blocks_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    sizes = rows_of(blocks_df.groupBy("bucket", "n_blocks").count())
    assert sizes == [(1, 1, 1), (2, 1, 1), (3, 1, 1), (4, 1, 1), (5, 3, 25)]


def test_task_count_scales_with_signature_count(
    spark, crowded_dir, monkeypatch, capsys
):
    baseline_df = peers.approx_similar_stocks(spark, crowded_dir)
    monkeypatch.setattr("tickerloom.operators.similarity.SIGNATURES_PER_TASK", 2)
    repartitioned_df = peers.approx_similar_stocks(spark, crowded_dir)
    repartitioned_df.explain()
    (n_tasks,) = re.findall(r"(\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out)
    assert int(n_tasks) >= 100
    assert_tables_equal(repartitioned_df, baseline_df)
