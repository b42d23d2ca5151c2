"""Read and write a landing directory with one ``ID_TICKER.csv`` file per downloaded payload."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    format_string,
    lit,
    regexp_extract,
    replace,
    url_decode,
    url_encode,
)

from tickerloom.functions.urls import listing_of, symbol_of, extract_ticker
from tickerloom.operators.universe import filter_successful_responses
from tickerloom.sources.folder import Folder, get_task_filesystem

_FILE_NAME_PATTERN = r"/(-?[0-9]+)_([^/]*)\.csv\z"
_IDS_PER_FOLDER = 10_000


def write_payloads(responses: DataFrame, path: str) -> int:
    """Write each successful, non-empty response body to its own file and return the file count.

    Executors write the files into subdirectories to keep directory listings small. File names
    depend only on the response, so task retries are idempotent.
    """
    folder = Folder(responses.sparkSession, path)
    folder.create()
    uri = folder.uri()

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = get_task_filesystem(uri)
        for batch in batches:
            for subfolder in batch["subfolder"].unique().to_pylist():
                file_system.create_dir(f"{root}/{subfolder}")
            for row in batch.to_pylist():
                file_path = f"{root}/{row['subfolder']}/{row['name']}"
                with file_system.open_output_stream(
                    file_path, compression=None
                ) as file:
                    file.write(row["content"])
            yield pa.record_batch({"n_files": [len(batch)]})

    # The ID comes first because Spark skips files whose name starts with "." or "_".
    ticker = replace(url_encode(extract_ticker(col("url"))), lit("*"), lit("%2A"))
    files_df = (
        filter_successful_responses(responses)
        .filter(col("body") != "")
        .select(
            floor(col("response_id") / _IDS_PER_FOLDER).alias("subfolder"),
            format_string("%d_%s.csv", "response_id", ticker).alias("name"),
            col("body").cast("binary").alias("content"),
        )
    )
    return (
        files_df.mapInArrow(write_batches, "n_files bigint")
        .agg(F.sum("n_files"))
        .first()[0]
        or 0
    )


def read_payloads(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Recursively read each matching file as a row of ``path``, ``n_bytes`` and UTF-8 ``body``."""
    files_df = spark.read.load(
        path, "binaryFile", recursiveFileLookup=True, pathGlobFilter=pattern
    )
    return files_df.select(
        "path",
        col("length").alias("n_bytes"),
        col("content").cast("string").alias("body"),
    )


def read_price_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Read ``write_payloads`` output, parsing response ID, stock and listing from file names."""
    ticker = url_decode(regexp_extract("path", _FILE_NAME_PATTERN, 2))
    return read_payloads(spark, path, "*.csv").select(
        regexp_extract("path", _FILE_NAME_PATTERN, 1)
        .try_cast("bigint")
        .alias("response_id"),
        symbol_of(ticker).alias("stock"),
        listing_of(ticker).alias("listing"),
        "n_bytes",
        "body",
    )
