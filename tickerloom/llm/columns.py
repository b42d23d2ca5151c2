"""Column expressions and DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    transform,
    translate,
)

from tickerloom.operators.task_memory import use_small_batches, releasing_memory

BROADCAST_ROWS = 500_000

ArrowFunction = Callable[[Iterator[pa.Array]], Iterator[pa.Array]]


def sanitize_text(column: str) -> Column:
    """Convert nulls to empty strings and replace malformed UTF-8."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, even where ``body`` uses it in a loop over an array."""
    return transform(array(value), body)[0]


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def with_arrow_columns(
    rows: DataFrame, input_col: Column, arrow_fn: ArrowFunction, fields: str
) -> DataFrame:
    """Add the struct fields yielded by ``arrow_fn`` as columns, replacing any of the same name.

    Only ``input_col`` is sent to Python; the other columns stay in the JVM.
    """
    temp_name = unique_column_name(rows, "computed")
    # Mark the UDF nondeterministic so the optimizer does not duplicate the expensive call in a filter.
    udf = arrow_udf(
        releasing_memory(arrow_fn), f"struct<{fields}>"
    ).asNondeterministic()
    computed = use_small_batches(rows).withColumn(temp_name, udf(input_col))
    new_columns = {
        field: col(temp_name)[field]
        for field in computed.schema[temp_name].dataType.names
    }
    return computed.withColumns(new_columns).drop(temp_name)


def broadcast_if_small(
    materialized_df: DataFrame, n_items: int | None = None
) -> DataFrame:
    """Add a join hint to a materialized DataFrame of a few numeric columns, for a join on an id.

    Uses a broadcast join for up to ``BROADCAST_ROWS`` rows and a sort-merge join otherwise. If the
    rows contain arrays, pass the total number of elements as ``n_items``.
    """
    n_items = materialized_df.count() if n_items is None else n_items
    return (
        broadcast(materialized_df)
        if n_items <= BROADCAST_ROWS
        else materialized_df.hint("merge")
    )
