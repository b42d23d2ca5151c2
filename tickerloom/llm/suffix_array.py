"""Suffix array and longest common prefix (LCP) construction using only DataFrame functions.

The input has one row per symbol, keyed by ``SEQUENCE_KEYS`` and ``pos``. A suffix extends from a
position to the ``end`` of its run of consecutive positions. Its ``rank`` is the number of smaller
suffixes, so equal suffixes share a rank, and ``tied`` is the number that share it.

Each window partition holds either one sequence or about the square root of the number of suffixes.
This avoids skew, even when a single symbol makes up a third of the input.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    isnull,
    lag,
    lead,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tickerloom.operators.skew import with_group_aggregates
from tickerloom.sources.scratch import materialize

SEQUENCE_KEYS = ["doc", "variant"]
POSITION_KEYS = [*SEQUENCE_KEYS, "pos"]


def _sqrt_bucket_count(n_rows: int) -> int:
    return math.isqrt(n_rows) + 1


def _refine_ranks(suffixes: DataFrame, bucket: Column, matched: int) -> DataFrame:
    """Break rank ties by ``next``, using ``bucket`` as a coarse partitioning of ``next``.

    A suffix whose rank increases shares at least ``matched`` symbols with its predecessor.
    """
    salt = pmod(xxhash64(*POSITION_KEYS), ceil(sqrt("tied") / 4))
    salted = suffixes.withColumns({"bucket": bucket, "salt": salt})
    size = count("*").alias("size")
    bucket_offset = F.sum("size").over(
        Window.partitionBy("rank").orderBy("bucket")
    ) - col("size")
    buckets = (
        salted.groupBy("rank", "bucket")
        .agg(size)
        .withColumn("before", bucket_offset)
        .drop("size")
    )

    bucket_window = Window.partitionBy("rank", "bucket").orderBy("next")
    n_equal = F.sum("size").over(
        bucket_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    n_smaller = col("before") + F.sum("size").over(bucket_window) - n_equal
    rank_offsets = (
        salted.groupBy("rank", "bucket", "next", "salt")
        .agg(size)
        .join(buckets, ["rank", "bucket"])
        .select(
            "rank", "next", "salt", n_smaller.alias("smaller"), n_equal.alias("equal")
        )
    )
    updated_columns = {
        "rank": col("rank") + col("smaller"),
        "tied": col("equal"),
        "matched": when(col("smaller") > 0, matched).otherwise(col("matched")),
    }
    ranked = salted.join(rank_offsets, ["rank", "next", "salt"]).withColumns(
        updated_columns
    )
    return ranked.select(suffixes.columns)


def _with_next_rank(suffixes: DataFrame, depth: int) -> DataFrame:
    """Materialize suffixes ranked by ``depth`` symbols, adding the rank at ``pos + depth``."""
    run_window = Window.partitionBy(*SEQUENCE_KEYS, "end")
    is_undecided = (col("tied") > 1) & (col("end") - col("pos") >= depth)
    lookahead_columns = {
        "next": lead("rank", depth, -1).over(run_window.orderBy("pos")),
        "undecided": is_undecided,
        "needed": bool_or(is_undecided).over(run_window),
    }
    return materialize(suffixes.withColumns(lookahead_columns), "suffixes")


def build_suffix_array(symbols: DataFrame) -> DataFrame:
    """Rank all suffixes by prefix doubling (Manber and Myers, 1993).

    ``symbols`` must be materialized and contain ``POSITION_KEYS``, a ``symbol`` of any type, and
    that symbol's approximate count in ``tied``. The result has a numeric ``symbol`` and preserves
    any extra columns. Each iteration doubles the prefix length that the ranks reflect. Only
    suffixes that are still tied are sorted, and runs without any are skipped in later iterations.
    """
    n_buckets = _sqrt_bucket_count(symbols.count())
    run_id = col("pos") - row_number().over(
        Window.partitionBy(*SEQUENCE_KEYS).orderBy("pos")
    )
    unranked = (
        symbols.repartition(*SEQUENCE_KEYS)
        .distinct()
        .withColumn("end", run_id)
        .withColumn(
            "end", F.max("pos").over(Window.partitionBy(*SEQUENCE_KEYS, "end")) + 1
        )
        .withColumnRenamed("symbol", "next")
        .withColumns({"rank": lit(0).cast("long"), "matched": lit(0)})
    )
    hash_bucket = pmod(xxhash64("next"), lit(n_buckets))
    initial_ranks = _refine_ranks(
        materialize(unranked, "symbols"), hash_bucket, matched=0
    )

    parts = [_with_next_rank(initial_ranks.withColumn("symbol", col("rank")), 1)]
    depth = 1
    while not parts[-1].filter(col("undecided") & (col("next") >= 0)).isEmpty():
        current = parts.pop()
        refined = _refine_ranks(
            current.filter("undecided"), floor(col("next") / n_buckets), depth
        )
        unchanged = current.filter(col("needed") & ~col("undecided"))
        depth *= 2
        parts += [
            current.filter(~col("needed")),
            _with_next_rank(refined.union(unchanged), depth),
        ]
    return reduce(DataFrame.unionByName, parts).drop("next", "undecided", "needed")


def _find_first_mismatches(pairs: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Find the first position where each suffix differs from ``previous``, within known bounds."""
    symbols = suffixes.select(*POSITION_KEYS, "symbol")
    current_symbols = symbols.toDF(*SEQUENCE_KEYS, "at", "symbol")
    previous_keys = ["other_doc", "other_variant", "other_at"]
    previous_symbols = symbols.toDF(*previous_keys, "other_symbol")
    offset = explode(sequence("matched", col("most") - 1))
    probes = pairs.withColumn("offset", offset).select(
        *POSITION_KEYS,
        (col("pos") + col("most")).alias("latest"),
        (col("pos") + col("offset")).alias("at"),
        col("previous.doc").alias("other_doc"),
        col("previous.variant").alias("other_variant"),
        (col("previous.pos") + col("offset")).alias("other_at"),
    )
    mismatch_pos = when(col("symbol") != col("other_symbol"), col("at"))
    return (
        probes.join(previous_symbols, previous_keys)
        .join(current_symbols, [*SEQUENCE_KEYS, "at"])
        .groupBy(*SEQUENCE_KEYS, col("pos").alias("head"))
        .agg(F.min(mismatch_pos.otherwise(col("latest"))).alias("parting"))
    )


def build_lcp_array(suffixes: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per distinct suffix: rank, tied, its first position and end, and ``lcp``.

    ``lcp`` is the length of the prefix shared with the preceding suffix. The iteration that broke
    their tie bounds it within a factor of two, so symbols are compared only between those bounds.
    A pair that continues the pair one position earlier has the same mismatch position, so only
    the head of each such chain is compared (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    distinct_suffixes = materialize(
        suffixes.groupBy("rank", "tied", "matched", *extra_columns)
        .agg(F.min(struct(*POSITION_KEYS, "end")).alias("first"))
        .select("rank", "tied", "matched", *extra_columns, "first.*"),
        "distinct-suffixes",
    )
    predecessors = distinct_suffixes.select(
        (col("rank") + col("tied")).alias("rank"),
        struct(*POSITION_KEYS, "end").alias("previous"),
    )
    max_lcp = least(2 * col("matched") - 1, col("previous.end") - col("previous.pos"))
    sequence_window = Window.partitionBy(*SEQUENCE_KEYS).orderBy("pos")
    alignment = struct(
        "previous.doc", "previous.variant", col("previous.pos") - col("pos")
    )
    is_adjacent = lag("pos").over(sequence_window) == col("pos") - 1
    continues_chain = coalesce(
        is_adjacent & (lag(alignment).over(sequence_window) == alignment), lit(False)
    )
    unresolved = materialize(
        distinct_suffixes.filter(col("matched") > 1)
        .join(predecessors, "rank")
        .withColumn("most", max_lcp)
        .filter(col("most") > col("matched"))
        .withColumn("head", when(~continues_chain, col("pos")))
        .withColumn("head", F.max("head").over(sequence_window)),
        "unsure-prefixes",
    )
    mismatches = _find_first_mismatches(
        unresolved.filter(col("head") == col("pos")), suffixes
    )
    resolved = unresolved.join(mismatches, [*SEQUENCE_KEYS, "head"]).select(
        "rank", "parting"
    )
    lcp = coalesce(col("parting") - col("pos"), "matched")
    return materialize(
        distinct_suffixes.join(resolved, "rank", "left")
        .withColumn("lcp", lcp)
        .drop("parting", "matched"),
        "common-prefixes",
    )


def find_lcp_intervals(lcps: DataFrame, depths: Column) -> DataFrame:
    """For each depth, find the maximal rank ranges whose suffixes share at least that many symbols.

    ``depths`` is an array that may depend on a suffix's first symbol. Returns a row for each rank
    in an interval of two or more suffixes, with the interval's common prefix ``length``, its
    number of occurrences (``copies``), and the position of the ``first`` occurrence.
    """
    block = floor(col("rank") / _sqrt_bucket_count(lcps.count()))
    interval_start = when(col("lcp") < col("depth"), col("rank"))
    members = (
        lcps.withColumn("depth", explode(array_distinct(depths)))
        .filter(col("end") - col("pos") >= col("depth"))
        .withColumns({"block": block, "opens": interval_start})
    )
    preceding_blocks_window = (
        Window.partitionBy("depth")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_starts = (
        members.groupBy("depth", "block")
        .agg(F.max("opens").alias("opens"))
        .select(
            "depth",
            "block",
            F.max("opens").over(preceding_blocks_window).alias("open_before"),
        )
    )
    start_in_block = F.max("opens").over(
        Window.partitionBy("depth", "block").orderBy("rank")
    )
    prefix_length = when(isnull("opens"), col("lcp")).otherwise(col("end") - col("pos"))
    members_with_start = members.join(preceding_starts, ["depth", "block"]).withColumn(
        "start", coalesce(start_in_block, "open_before")
    )
    intervals = with_group_aggregates(
        materialize(members_with_start, "intervals"),
        ["depth", "start"],
        ["rank"],
        length=F.min(prefix_length),
        copies=F.sum("tied"),
        first=F.min(struct(*POSITION_KEYS)),
    )
    return intervals.filter(col("copies") > 1).select(
        "rank", "length", "copies", "first"
    )
