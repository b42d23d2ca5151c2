"""Bloom filter that separates out non-matching rows before a join shuffles them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

NUM_WORDS = 2**19


def sieve(
    rows: DataFrame,
    build_side: DataFrame,
    keys: Sequence[Column | str],
    n_words: int = NUM_WORDS,
    among: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches of ``build_side`` on ``keys``.

    Matching is null-safe, and key types must be the same on both sides. ``build_side`` is
    aggregated into a Bloom filter of at most ``n_words`` longs, and only the filter is broadcast.
    A saturated filter yields more false positives, but never false negatives. If all matching rows
    are known to satisfy a predicate, pass it as ``among`` to treat the rest as non-matches.
    """
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright("_digest", 18), lit(n_words))
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int((_digest >> {shift}) & 63))" for shift in (0, 6, 12)
        )
    )
    bloom_filter = (
        build_side.select(key_hash.alias("_digest"))
        .groupBy(word_index.alias("_word"))
        .agg(bit_or(mask).alias("_bits"))
    )
    probed = rows.withColumn("_digest", key_hash).join(
        broadcast(bloom_filter), word_index == col("_word"), "left"
    )
    may_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    if among is not None:
        may_match &= among.eqNullSafe(True)
    return (
        probed.filter(may_match).select(rows.columns),
        probed.filter(~may_match).select(rows.columns),
    )
