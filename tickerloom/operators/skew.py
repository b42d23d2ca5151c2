"""Salted joins for skewed keys.

Each row is salted with a hash of its ``salt_cols``, which should vary among rows with the same key,
and the join is on key and salt. The other side is replicated only for the salts that occur for each
key, so non-skewed keys add no overhead. Adaptive query execution is not enough here: it does not
split a skewed join whose other side is an aggregate on the same key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, explode, lit, pmod, xxhash64

NUM_SALTS = 512


def _with_salt(df: DataFrame, salt_cols: Sequence[str]) -> DataFrame:
    return df.withColumn(
        "_salt", pmod(xxhash64(*salt_cols), lit(NUM_SALTS)).cast("smallint")
    )


def _aggregate_and_explode_salts(
    salted: DataFrame, keys: Sequence[str], *aggs: Column
) -> DataFrame:
    return salted.groupBy(*keys).agg(
        *aggs, explode(collect_set("_salt")).alias("_salt")
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], salt_cols: Sequence[str], **aggs: Column
) -> DataFrame:
    """Add group aggregates to each row, like an unordered window. Drops rows with null keys."""
    salted = _with_salt(df, salt_cols)
    replicated = _aggregate_and_explode_salts(
        salted, keys, *[agg.alias(name) for name, agg in aggs.items()]
    )
    return salted.join(replicated, [*keys, "_salt"]).drop("_salt")


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join to a ``lookup`` with few rows per key, using an inner or left (outer/semi/anti) join."""
    salted = _with_salt(df, salt_cols)
    replicated = lookup.join(_aggregate_and_explode_salts(salted, keys), list(keys))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")
