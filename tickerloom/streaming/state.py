"""Retain a few rows per key in Spark's state store so micro-batches never rescan history."""

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType

from tickerloom.schemas import schema


def stateful_reduce_by_key(
    stream_df: DataFrame, reduce_fn: Callable[[pd.DataFrame], pd.DataFrame]
) -> DataFrame:
    """For each key in a micro-batch, reduce its new rows into state and emit all retained rows.

    The first column is the key, and no column may contain nulls. ``reduce_fn`` must handle rows
    from multiple keys and give the same result however its input is batched. It first runs as a
    map-side combine, so a hot key shuffles only a few rows per task.
    """
    key_field, *value_fields = stream_df.schema
    value_cols = [field.name for field in value_fields]

    def combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return map(reduce_fn, batches)

    def update_state(
        group_key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        state_pdf = None
        if state.exists:
            state_pdf = pd.DataFrame(
                {key_field.name: group_key[0], **dict(zip(value_cols, state.get))}
            )
        for batch_pdf in batches:
            state_pdf = reduce_fn(pd.concat([state_pdf, batch_pdf], ignore_index=True))
        state.update(tuple(state_pdf[name].tolist() for name in value_cols))
        yield state_pdf

    state_schema = schema(
        **{field.name: ArrayType(field.dataType) for field in value_fields}
    )
    return (
        stream_df.mapInPandas(combine, stream_df.schema.toNullable())
        .groupBy(key_field.name)
        .applyInPandasWithState(
            update_state,
            stream_df.schema,
            state_schema,
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )
