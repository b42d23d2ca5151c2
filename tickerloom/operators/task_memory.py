"""Helpers that limit executor and Python worker memory usage in tasks that process long text."""

from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import DataFrame

_SMALL_BATCH_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.sql.execution.arrow.maxBytesPerBatch": "1m",
}

PartitionFunc = Callable[[Iterator], Iterator]


def use_small_batches(df: DataFrame) -> DataFrame:
    """Limit Parquet read batches to 512 rows and Arrow batches to 1 MB for the rest of the session.

    Each batch has several copies: on-heap, off-heap and in the Python worker. Batch sizes already
    set on the session are not overridden. These settings do not affect results.
    """
    conf = df.sparkSession.conf
    for key, value in _SMALL_BATCH_CONF.items():
        if conf.get(key, None) is None:
            conf.set(key, value)
    return df


def releasing_memory(task: PartitionFunc) -> PartitionFunc:
    """Decorate a partition function to release unused memory to the OS when it finishes.

    Python workers are reused across tasks, and their allocators retain freed memory. Without this,
    each worker would hold its peak allocation through every later stage, even while idle.
    """

    @wraps(task)
    def wrapper(batches: Iterator) -> Iterator:
        yield from task(batches)
        pa.default_memory_pool().release_unused()
        # NumPy arrays use the system allocator.
        pa.system_memory_pool().release_unused()

    return wrapper
