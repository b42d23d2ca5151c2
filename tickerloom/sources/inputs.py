"""Input tables, each stored as a ``NAME.parquet`` file or directory under a data directory.

The stock list and data collected from providers can also be a ``Table`` called ``NAME``, which is
how the jobs that append to them store them. Such a table takes precedence over ``NAME.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, lit, xxhash64

from tickerloom.schemas import INPUT_SCHEMAS
from tickerloom.sources.folder import Folder
from tickerloom.sources.table import Table

COLLECTED_TABLES = (
    "symbols",
    "url_registry",
    "invalid_symbols",
    "listing_probes",
    "price_responses",
    "stock_pages",
)

# Write label prefix, followed by the highest input sequence number that the write covers.
WATERMARK_LABEL_PREFIX = "through_"


class SchemaError(ValueError):
    """Raised when an input is missing a declared column or stores it with a different type."""


def _resolve_input_paths(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    collected_paths = (
        name in COLLECTED_TABLES and Table(spark, f"{data_dir}/{name}").paths()
    )
    return collected_paths or [f"{data_dir}/{name}.parquet"]


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(
        *_resolve_input_paths(spark, data_dir, name)
    )


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables, in the order given."""
    return [read_input(spark, data_dir, name) for name in names]


def has_input(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the input exists, either as a ``Table`` or as ``NAME.parquet``."""
    is_collected = (
        name in COLLECTED_TABLES and Table(spark, f"{data_dir}/{name}").exists()
    )
    return is_collected or Folder(spark, data_dir).has(f"{name}.parquet")


def open_collected_table(
    spark: SparkSession, data_dir: str, output_dir: str, name: str
) -> Table:
    """Open a collected table for appending. A new table is seeded from the input, if present."""
    table = Table(spark, f"{output_dir}/{name}", INPUT_SCHEMAS[name])
    if not table.exists() and has_input(spark, data_dir, name):
        table.replace(read_input(spark, data_dir, name))
    return table


def validate_input_schemas(spark: SparkSession, data_dir: str, *names: str) -> None:
    """Raise ``SchemaError`` if a declared column is missing or stored with the wrong type.

    Reading with a declared schema would otherwise turn a missing column into nulls.
    """
    errors = []
    for name in names:
        stored_types = dict(
            spark.read.parquet(*_resolve_input_paths(spark, data_dir, name)).dtypes
        )
        for field in INPUT_SCHEMAS[name]:
            expected = field.dataType.simpleString()
            actual = stored_types.get(field.name, "missing")
            if actual != expected:
                errors.append(
                    f"{name}.{field.name} should be {expected} but is {actual}"
                )
    if errors:
        raise SchemaError("; ".join(errors))


def compute_load_id(
    spark: SparkSession, data_dir: str, *names: str, arguments: tuple = ()
) -> str:
    """Derive a load ID from the input files and arguments, to distinguish reruns from new data.

    Only file paths, sizes and modification times are hashed, not file contents.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(
            [
                path
                for name in names
                for path in _resolve_input_paths(spark, data_dir, name)
            ]
        )
    )
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return files.agg(F.hex(xxhash64(digest, lit(repr(arguments))))).first()[0].lower()


def get_watermark_label(df: DataFrame) -> str | None:
    """Return the watermark label for a write covering ``df``, or ``None`` if it is empty."""
    watermark = df.agg(F.max(df[0])).first()[0]
    return None if watermark is None else f"{WATERMARK_LABEL_PREFIX}{watermark}"


def last_arrival(loaded: Table) -> int | None:
    """Return the sequence number in the table's latest watermark label, if any."""
    labels = [
        label
        for label in loaded.labels()
        if label and label.startswith(WATERMARK_LABEL_PREFIX)
    ]
    return int(labels[-1].removeprefix(WATERMARK_LABEL_PREFIX)) if labels else None


def filter_unloaded_rows(df: DataFrame, *tables: Table) -> DataFrame:
    """Return rows that at least one table has not loaded. The filter is pushed down to the scan."""
    watermarks = [last_arrival(table) for table in tables]
    return df if None in watermarks else df.filter(df[0] > min(watermarks))
