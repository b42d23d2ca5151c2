"""Landing directory stream reader and base class for jobs that incrementally update a table."""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickerloom.schemas import INPUT_SCHEMAS
from tickerloom.sources.scratch import materialize
from tickerloom.sources.table import KeyedTable

# Without a watermark, state grows with the market data, so store it on disk rather than on heap.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_session_conf_lock = Lock()


def read_landing_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a landing directory using the input table's declared schema."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[table_name]).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


@contextmanager
def _temporary_session_conf(
    spark: SparkSession, defaults: dict[str, str], chosen: dict[str, str]
) -> Iterator[None]:
    """Temporarily set the session config keys in ``defaults``, restoring them on exit.

    Overrides in ``chosen`` take precedence, then existing session values, then ``defaults``.
    """
    with _session_conf_lock:
        original_conf = {key: spark.conf.get(key, None) for key in defaults}
        for key, default in defaults.items():
            spark.conf.set(key, chosen.get(key) or original_conf[key] or default)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


class StreamingJob:
    """A streaming query that maintains ``table`` and checkpoints inside the table's directory.

    Subclasses override ``transform``, ``save``, or both.
    """

    def __init__(self, table: KeyedTable):
        self.spark = table.spark
        self.table = table

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Transform the input stream. Each output micro-batch contains new and updated rows."""
        return stream_df

    def save(self, batch_df: DataFrame, label: str) -> None:
        """Write one micro-batch. On restart, the last batch may be replayed with the same label."""
        self.table.append(batch_df, label)

    def start(
        self,
        stream_df: DataFrame,
        every: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query, or resume it from its checkpoint.

        ``every`` is the trigger interval, such as "1 minute". If omitted, the query processes all
        available data and stops.

        ``state_partitions`` cannot change after the first run, so size it for future data volume.
        It defaults to the session's shuffle partitions if set, otherwise ``defaultParallelism``.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Evaluate the batch exactly once. This commits its state even if it was already saved.
            self.save(materialize(batch_df, "batch"), f"batch-{batch_id}")
            self.table.compact()

        writer = (
            self.transform(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .option("checkpointLocation", f"{self.table.folder.path}/_checkpoint")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        )
        # A query copies the session config at startup, so it is safe to restore afterwards.
        default_partitions = str(self.spark.sparkContext.defaultParallelism)
        overrides = (
            {_SHUFFLE_PARTITIONS_KEY: str(state_partitions)} if state_partitions else {}
        )
        with _temporary_session_conf(
            self.spark,
            {**ROCKSDB_STATE_STORE_CONF, _SHUFFLE_PARTITIONS_KEY: default_partitions},
            overrides,
        ):
            return writer.start()
