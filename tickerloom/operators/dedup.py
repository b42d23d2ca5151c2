"""Deduplicate rows by key.

These functions use aggregates rather than windows to tolerate skew. Each task aggregates its own
rows before the shuffle, so even a hot key sends only one row per task to its reducer.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, min_by, struct


class DuplicateKeyError(ValueError):
    """Raised when a table contains a duplicate key."""


def first_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: str, **extra_aggs: Column
) -> DataFrame:
    """Return the first row for each key by ``order_by``, which must be unique within a key.

    Null keys form their own group. ``extra_aggs`` adds aggregates over all rows for the key.
    """
    return _deduplicate_by_key(min_by, df, keys, order_by, extra_aggs)


def last_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: str, **extra_aggs: Column
) -> DataFrame:
    """Like ``first_per_key``, but return the last row for each key."""
    return _deduplicate_by_key(max_by, df, keys, order_by, extra_aggs)


def require_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``DuplicateKeyError`` if any key occurs more than once."""
    duplicate = df.groupBy(*keys).count().filter(col("count") > 1).first()
    if duplicate:
        raise DuplicateKeyError(f"repeated key: {duplicate.asDict()}")


def _deduplicate_by_key(
    agg_func: Callable[..., Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    extra_aggs: dict[str, Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    aliased_aggs = [agg.alias(name) for name, agg in extra_aggs.items()]
    if len(order_by) == 1:
        # Per-column aggregates keep numeric types in a hash aggregate and allow column pruning.
        value_aggs = [agg_func(name, order_by[0]).alias(name) for name in value_cols]
        return df.groupBy(*keys).agg(*value_aggs, *aliased_aggs)
    row_agg = agg_func(struct(*value_cols), struct(*order_by)).alias("_row")
    return (
        df.groupBy(*keys)
        .agg(row_agg, *aliased_aggs)
        .select(*keys, "_row.*", *extra_aggs)
    )
