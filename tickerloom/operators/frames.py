"""General-purpose DataFrame utilities."""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, last, lit, struct
from pyspark.sql.types import StructType


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Union batches by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), batches
    )


def iter_batch_slices(
    batches: Iterable[pa.RecordBatch], n_rows: int = 128
) -> Iterator[pa.RecordBatch]:
    """Yield zero-copy slices of at most ``n_rows`` rows from each batch, in order.

    This limits memory use: a batch of long strings grows to many times its size when converted to
    Python objects.
    """
    for batch in batches:
        for start in range(0, len(batch), n_rows):
            yield batch.slice(start, n_rows)


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name, dropping extra columns and adding missing ones as null."""
    existing_cols = df.columns
    if existing_cols == schema.names:
        return df
    null_cols = {
        f.name: lit(None).cast(f.dataType)
        for f in schema
        if f.name not in existing_cols
    }
    return df.withColumns(null_cols).select(schema.names)


def asof_join(
    left: DataFrame, right: DataFrame, by: Sequence[str], on: str
) -> DataFrame:
    """Join each left row to the latest right row at or before it, with nulls if there is none.

    Right rows must be unique on ``by`` and ``on``. Both sides share a single shuffle and sort, and
    left rows are never duplicated.
    """
    value_cols = [name for name in right.columns if name not in (*by, on)]
    unioned_df = union_batches(
        [left, right.select(*by, on, struct(*value_cols).alias("_right"))]
    )
    is_left = col("_right").isNull()
    window = (
        Window.partitionBy(*by)
        .orderBy(on, is_left)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        unioned_df.withColumn("_latest", last("_right", ignorenulls=True).over(window))
        .filter(is_left)
        .select(*left.columns, "_latest.*")
    )
