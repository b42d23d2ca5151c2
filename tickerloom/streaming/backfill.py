"""Backfill a streaming job's state by replaying a stored table through it."""

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tickerloom.sources.inputs import (
    WATERMARK_LABEL_PREFIX,
    filter_unloaded_rows,
    read_input,
)
from tickerloom.sources.table import Table
from tickerloom.streaming.runner import StreamingJob, read_landing_stream

# Each sequence range is written by only a few tasks. Small row groups increase read parallelism.
_SMALL_ROW_GROUPS = {"parquet.block.size": str(8 * 2**20)}


@dataclass(frozen=True)
class Pace:
    """Backfill settings. ``rows_per_file`` and ``files_per_batch`` limit the micro-batch size."""

    deliveries: int = 3
    rows_per_file: int = 1_000_000
    files_per_batch: int = 256
    state_partitions: int | None = None


def backfill(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    landing_path: str,
    job: StreamingJob,
    config: Pace = Pace(),
) -> None:
    """Copy an input table to the landing directory in chunks, in ingestion order.

    After each chunk, the query resumes from its checkpoint, processes the available data and stops.
    Each chunk is labelled with the upper bound of its sequence range, and the next starts after
    that high-water mark, so rerunning a backfill copies only new rows.
    """
    df = read_input(spark, data_dir, table_name)
    seq_col = df[0]
    options = {**_SMALL_ROW_GROUPS, "maxRecordsPerFile": str(config.rows_per_file)}
    landing_table = Table(spark, landing_path, df.schema, options=options)
    landing_table.folder.create()

    def process_available_files() -> None:
        stream_df = read_landing_stream(
            spark, landing_path, table_name, config.files_per_batch
        )
        for dir_name in landing_table.unfinished():
            stream_df = stream_df.filter(
                ~col("_metadata.file_path").contains(f"/{dir_name}/")
            )
        job.start(
            stream_df, state_partitions=config.state_partitions
        ).awaitTermination()

    df = filter_unloaded_rows(df, landing_table)
    min_seq, max_seq = df.agg(F.min(seq_col), F.max(seq_col)).first()
    if min_seq is None:
        process_available_files()
        return
    step = (max_seq - min_seq) // config.deliveries + 1
    for low in range(min_seq, max_seq + 1, step):
        high = min(low + step - 1, max_seq)
        landing_table.append(
            df.filter(seq_col.between(low, high)), f"{WATERMARK_LABEL_PREFIX}{high}"
        )
        process_available_files()
