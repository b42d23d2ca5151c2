"""Correlate stock returns with the benchmark index and within industry groups.

Two stocks in a group are peers if they share enough return dates and neither has constant returns
on those dates. The Pearson correlation over the common dates is computed exactly for every pair, in
tiles. Stocks with identical return series (``twin_key``) are deduplicated first, so only one
representative (``leader``), the first by name, takes part in the pairwise computation.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    concat_ws,
    count,
    covar_pop,
    lag,
    lit,
    row_number,
    sqrt,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from tickerloom.market import BENCHMARK
from tickerloom.operators import tiles
from tickerloom.operators.components import min_component_labels, with_component
from tickerloom.operators.financials import (
    GROUP_RANK_COLUMN,
    get_industry_group_members,
)
from tickerloom.operators.prices import (
    compute_daily_returns,
    daily_window,
    exclude_benchmark,
)
from tickerloom.operators.skew import salted_join, with_group_aggregates
from tickerloom.sources.scratch import materialize

MIN_COMMON_DATES = 120

# Correlations equal to this many places are ties; any difference comes from summation order.
_TIE_DECIMAL_PLACES = 12
# Below this ratio of variance to mean square, cancellation loses precision, so recompute the pair.
_MIN_STABLE_SPREAD = 0.01


def alpha_beta(
    days: DataFrame, benchmark: str = BENCHMARK, min_returns: int = 60
) -> DataFrame:
    """Regress each stock's returns on the benchmark's, using dates on which both have a price."""
    valid_prices = days.filter(col("adj_close") > 0)
    benchmark_closes = valid_prices.filter(col("stock") == benchmark).select(
        "trade_date", col("adj_close").alias("index_close")
    )
    returns = {
        name: col(close_col) / lag(close_col).over(daily_window()) - 1
        for name, close_col in (("own", "adj_close"), ("market", "index_close"))
    }
    stock_varies, market_varies = (F.min(name) < F.max(name) for name in returns)
    covariance = covar_pop("own", "market")
    beta = when(market_varies, try_divide(covariance, var_pop("market")))
    correlation = try_divide(covariance, sqrt(var_pop("own") * var_pop("market")))
    # Safe to broadcast: the benchmark has one row per date regardless of the number of stocks.
    return (
        exclude_benchmark(valid_prices, benchmark)
        .join(broadcast(benchmark_closes), "trade_date")
        .withColumns(returns)
        .dropna(subset="own")
        .groupBy("stock")
        .agg(
            count("*").alias("n_returns"),
            (avg("own") - beta * avg("market")).alias("fitted_alpha"),
            beta.alias("fitted_beta"),
            when(stock_varies & market_varies, correlation).alias("correlation"),
        )
        .filter(col("n_returns") >= min_returns)
    )


def _group_blocks(
    days: DataFrame, summary: DataFrame, min_common: int, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the stock-to-``leader`` mapping and the leaders' return series assigned to blocks."""
    series_hashes = [xxhash64(lit(seed), "dates", "returns") for seed in (1, 2)]
    series = materialize(
        tiles.return_series(compute_daily_returns(days), min_common)
        .join(get_industry_group_members(summary), "stock")
        .withColumn("twin_key", concat_ws(":", GROUP_RANK_COLUMN, *series_hashes)),
        "return-series",
    )
    duplicate_groups = with_group_aggregates(
        series.select("stock", GROUP_RANK_COLUMN, "twin_key"),
        ["twin_key"],
        ["stock"],
        leader=F.min("stock"),
        n_twins=count("*"),
    )
    members = materialize(duplicate_groups.drop("twin_key"), "twins")
    leaders = members.filter(col("stock") == col("leader")).drop("leader")
    block_assignments = tiles.assign_blocks(leaders, [GROUP_RANK_COLUMN], block_size)
    returns = series.select("stock", "dates", "returns")
    return members.select("stock", "leader"), returns.join(block_assignments, "stock")


def _stable_correlations(series: np.ndarray, other_series: np.ndarray) -> np.ndarray:
    """Correlate one series with several others, centring each pair on its common dates.

    The result is NaN for a pair in which either series is constant.
    """
    common_mask = ~np.isnan(series) & ~np.isnan(other_series)
    centred = []
    for returns in (series, other_series):
        values = np.where(common_mask, returns, np.nan)
        # Subtract the minimum first so that a constant series, and only that, becomes exactly zero.
        values -= np.nanmin(values, axis=1, keepdims=True)
        centred.append(
            np.nan_to_num(values - np.nanmean(values, axis=1, keepdims=True))
        )
    x, y = centred
    denominator = np.sqrt((x**2).sum(axis=1) * (y**2).sum(axis=1))
    return (x * y).sum(axis=1) / np.where(denominator > 0, denominator, np.nan)


def _tile_correlations(tile: pa.Table, min_common: int) -> tuple[np.ndarray, ...]:
    """Return a tile's row and column indices, common date counts, and correlations (or NaN)."""
    rows, columns, pair_mask = tiles.get_tile_indices(tile)
    returns, _ = tiles.build_return_matrix(tile, np.nan)
    present = (~np.isnan(returns)).astype(float)
    centred = np.nan_to_num(returns - np.nanmedian(returns, axis=1, keepdims=True))
    x = centred[rows]
    y = centred[columns].T
    has_x = present[rows]
    has_y = present[columns].T
    n = has_x @ has_y
    sum_x = x @ has_y
    sum_y = has_x @ y
    squares_x = n * (x**2 @ has_y)
    squares_y = n * (has_x @ y**2)
    spread_x = squares_x - sum_x**2
    spread_y = squares_y - sum_y**2
    # A leader's self-correlation represents the correlation between its duplicates.
    is_distinct_pair = (rows[:, None] != columns) | (
        tile["n_twins"].to_numpy()[columns] > 1
    )
    eligible = (
        pair_mask
        & is_distinct_pair
        & (n >= min_common)
        & (squares_x > 0)
        & (squares_y > 0)
    )
    stable = (spread_x > _MIN_STABLE_SPREAD * squares_x) & (
        spread_y > _MIN_STABLE_SPREAD * squares_y
    )
    denominator = np.sqrt(np.where(eligible & stable, spread_x * spread_y, np.nan))
    correlation = (n * (x @ y) - sum_x * sum_y) / denominator
    unstable = eligible & ~stable
    for row in np.flatnonzero(unstable.any(axis=1)):
        mask = unstable[row]
        correlation[row, mask] = _stable_correlations(
            returns[rows[row]], returns[columns[mask]]
        )
    return rows, columns, n, np.clip(correlation, -1, 1)


def _top_k_per_row(correlation: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top ``k`` correlations, breaking ties by lowest column."""
    valid = ~np.isnan(correlation)
    remaining = np.ascontiguousarray(
        np.where(valid, correlation.round(_TIE_DECIMAL_PLACES), -np.inf)
    )
    for _ in range(min(k, remaining.shape[1])):
        remaining[np.arange(len(remaining)), remaining.argmax(axis=1)] = -np.inf
    return np.nonzero(valid & (remaining == -np.inf))


def _top_peers_in_tile(tile: pa.Table, min_common: int, k: int) -> pa.Table:
    """Return each leader's ``k`` most correlated peers within one tile."""
    tile = tile.sort_by("stock")
    rows, columns, n_common, correlation = _tile_correlations(tile, min_common)

    def build_peer_table(
        leader_idx: np.ndarray, peer_idx: np.ndarray, matrix_idx: tuple
    ) -> pa.Table:
        return pa.table(
            {
                "leader": tile["stock"].take(leader_idx),
                "peer_leader": tile["stock"].take(peer_idx),
                "n_common": n_common[matrix_idx].astype(np.int32),
                "correlation": correlation[matrix_idx],
            }
        )

    row, column = _top_k_per_row(correlation, k)
    row_peers = build_peer_table(rows[row], columns[column], (row, column))
    column, row = _top_k_per_row(correlation.T, k)
    column_peers = build_peer_table(columns[column], rows[row], (row, column))
    return pa.concat_tables(
        [row_peers, column_peers.filter(rows[row] != columns[column])]
    )


def _find_tile_links(
    tile: pa.Table, min_common: int, min_correlation: float
) -> pa.Table:
    """Return each linked leader's link count and component root within one tile."""
    rows, columns, _, correlation = _tile_correlations(tile, min_common)
    row, column = np.nonzero(correlation >= min_correlation)
    src, dst = rows[row], columns[column]
    n_copies = tile["n_twins"].to_numpy()
    n_links = np.zeros(len(tile), np.int64)
    np.add.at(n_links, src, np.where(src == dst, n_copies[src] - 1, n_copies[dst]))
    np.add.at(n_links, dst, np.where(src == dst, 0, n_copies[src]))
    roots = tile["stock"].take(min_component_labels(len(tile), src, dst))
    links = pa.table({"leader": tile["stock"], "root": roots, "n_links": n_links})
    return links.filter(n_links > 0)


def _top_k_per_key(df: DataFrame, key: str, tiebreaker: str, k: int) -> DataFrame:
    window = Window.partitionBy(key).orderBy(
        F.round("correlation", _TIE_DECIMAL_PLACES).desc(), tiebreaker
    )
    ranked_df = df.withColumn("peer_rank", row_number().over(window))
    return ranked_df.filter(col("peer_rank") <= k)


def correlated_peers(
    days: DataFrame,
    summary: DataFrame,
    n_peers: int = 5,
    min_common: int = MIN_COMMON_DATES,
    block_size: int = tiles.BLOCK_SIZE,
) -> DataFrame:
    """Return each stock's most correlated peers, breaking ties by name."""
    members, blocked_returns = _group_blocks(days, summary, min_common, block_size)
    # Keep one extra candidate at each step, since a stock appears among its own duplicates.
    n_candidates = n_peers + 1
    candidates = tiles.map_stored_tiles(
        blocked_returns,
        GROUP_RANK_COLUMN,
        lambda tile: _top_peers_in_tile(tile, min_common, n_candidates),
        "leader string, peer_leader string, n_common int, correlation double",
    )
    first_members = (
        members.withColumn(
            "no", row_number().over(Window.partitionBy("leader").orderBy("stock"))
        )
        .filter(col("no") <= n_candidates)
        .select(col("leader").alias("peer_leader"), col("stock").alias("peer"))
    )
    top_candidates = _top_k_per_key(
        candidates, "leader", "peer_leader", n_candidates
    ).join(first_members, "peer_leader")
    peers = salted_join(members, top_candidates, ["leader"], ["stock"])
    return _top_k_per_key(
        peers.filter(col("stock") != col("peer")), "stock", "peer", n_peers
    ).select("stock", "peer", "peer_rank", "n_common", "correlation")


def comovement_groups(
    days: DataFrame,
    summary: DataFrame,
    min_correlation: float = 0.7,
    min_common: int = MIN_COMMON_DATES,
    block_size: int = tiles.BLOCK_SIZE,
) -> DataFrame:
    """Cluster stocks into connected components of highly correlated peers.

    Each tile emits one row per linked stock rather than one per link, so a dense cluster costs no
    more than a sparse one.
    """
    members, blocked_returns = _group_blocks(days, summary, min_common, block_size)
    tile_links = tiles.map_stored_tiles(
        blocked_returns,
        GROUP_RANK_COLUMN,
        lambda tile: _find_tile_links(tile, min_common, min_correlation),
        "leader string, root string, n_links bigint",
    )
    links = materialize(tile_links, "links")
    leaders = links.groupBy("leader").agg(F.sum("n_links").alias("n_links"))
    leader_components = with_component(
        leaders, "leader", links.select("leader", "root")
    )
    stock_components = salted_join(members, leader_components, ["leader"], ["stock"])
    return with_group_aggregates(
        stock_components,
        ["component"],
        ["stock"],
        cluster_stock=F.min("stock"),
        cluster_size=count("*"),
    ).select("stock", "cluster_stock", "cluster_size", "n_links")
