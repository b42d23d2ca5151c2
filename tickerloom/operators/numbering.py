"""Distributed row numbers, ranks and medians for groups too large for a single task.

A window function sorts each group in one task. These helpers range-partition and sort the rows
across the cluster, then offset each partition's positions by the row counts of earlier partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    when,
)

from tickerloom.sources.scratch import checkpoint

_TIES_PER_TASK = 100_000
_STEPS_PER_TASK = 1_000


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    group_cols: Sequence[str] = (),
    size_col: str | None = None,
) -> DataFrame:
    """Add a 1-based row number in the given order and, optionally, the size of each row's group.

    The result is sorted in that order across and within partitions. ``group_cols`` must be non-null
    and of bounded cardinality (e.g. weeks, but not stocks). The broadcast offsets table has at most
    one row per group plus one per shuffle partition.
    """
    # Checkpoint to fix the sampled range boundaries, which both branches below depend on.
    partitioned_df = checkpoint(
        df.repartitionByRange(*group_cols, *order_by)
        .sortWithinPartitions(*group_cols, *order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    group_window = Window.partitionBy(*group_cols)
    preceding_rows = F.sum("_rows").over(group_window.orderBy("_range")) - col("_rows")
    offsets = (
        partitioned_df.groupBy(*group_cols, "_range")
        .agg(count("*").alias("_rows"), F.min("_id").alias("_first_id"))
        .select(
            *group_cols,
            "_range",
            (preceding_rows - col("_first_id") + 1).alias("_shift"),
            F.sum("_rows").over(group_window).alias("_size"),
        )
    )
    extra_cols = [col("_size").alias(size_col)] if size_col else []
    return partitioned_df.join(broadcast(offsets), [*group_cols, "_range"]).select(
        *df.columns, (col("_id") + col("_shift")).alias(output_col), *extra_cols
    )


def with_descending_rank(
    df: DataFrame,
    value_col: str,
    tiebreak_col: str,
    output_col: str,
    group_cols: Sequence[str],
    size_col: str,
) -> DataFrame:
    """Rank non-null values in descending order. Ties share the minimum rank, as in SQL ``RANK``.

    ``tiebreak_col`` is any column that distinguishes tied rows. It avoids skew by splitting large
    groups of ties across partitions.
    """
    numbered_df = with_row_number(
        df, [desc(value_col), tiebreak_col], "_number", group_cols, size_col
    )
    # Ties have consecutive row numbers, so bucketing by row number splits the join without salting.
    bucket = floor(col("_number") / _TIES_PER_TASK)
    ties = (
        numbered_df.groupBy(*group_cols, value_col)
        .agg(
            F.min("_number").alias("_shared"),
            sequence(F.min(bucket), F.max(bucket)).alias("_runs"),
            count("*").alias("_tied"),
        )
        .filter(col("_tied") > 1)
        .select(*group_cols, value_col, "_shared", explode("_runs").alias("_run"))
    )
    return (
        numbered_df.withColumn("_run", bucket)
        .join(ties, [*group_cols, value_col, "_run"], "left")
        .select(*df.columns, coalesce("_shared", "_number").alias(output_col), size_col)
    )


def with_running_total(
    df: DataFrame, step_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the cumulative sum of ``value_col`` ordered by ``step_col``, a dense sequence number."""
    bucketed_df = checkpoint(df).withColumn(
        "_range", floor(col(step_col) / _STEPS_PER_TASK)
    )
    offset = F.sum("_sum").over(Window.orderBy("_range")) - col("_sum")
    bucket_totals = bucketed_df.groupBy("_range").agg(F.sum(value_col).alias("_sum"))
    local_total = F.sum(value_col).over(Window.partitionBy("_range").orderBy(step_col))
    return bucketed_df.join(
        bucket_totals.select("_range", offset.alias("_before")), "_range"
    ).select(*df.columns, (col("_before") + local_total).alias(output_col))


def exact_median(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    tiebreak_col: str,
    output_col: str,
    *extra_aggs: Column,
) -> DataFrame:
    """Compute each group's exact median and ``extra_aggs`` over the rows with a non-null value.

    Avoids Spark's built-in ``median``, which holds a group's distinct values in one task's memory.
    """
    non_null_df = df.filter(col(value_col).isNotNull())
    numbered_df = with_row_number(
        non_null_df, [value_col, tiebreak_col], "_number", group_cols, "_size"
    )
    is_middle_row = F.abs(2 * col("_number") - col("_size") - 1) <= 1
    return numbered_df.groupBy(*group_cols).agg(
        *extra_aggs, avg(when(is_middle_row, col(value_col))).alias(output_col)
    )
