"""Write CSV exports and read the manually maintained stock list."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from tickerloom.operators.frames import align_to_schema
from tickerloom.operators.numbering import with_row_number
from tickerloom.schemas import INPUT_SCHEMAS, TEXT, schema
from tickerloom.sources.inputs import SchemaError
from tickerloom.sources.table import Table

# Maps stock list column names to their CSV headers.
SYMBOL_HEADERS = {
    "list_position": "Position",
    "symbol": "SYMBOL",
    "security_code": "Security_Code",
    "company_name": "Company_Name",
}

# Spreadsheet-compatible CSV that preserves whitespace, quotes and line breaks inside values.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Spark reads empty strings as null unless nullValue is overridden, so use a Unicode noncharacter.
_EMPTY_STRING_SENTINEL = "\uffff"


def export_csv(df: DataFrame, path: str, headers: Mapping[str, str]) -> str:
    """Overwrite a CSV export using the column-to-header mapping; return the new files' directory."""
    table = Table(df.sparkSession, path, file_format="csv", options=CSV_OPTIONS)
    table.replace(df.select(*headers).toDF(*headers.values()))
    return table.paths()[-1]


def read_symbols(spark: SparkSession, path: str) -> DataFrame:
    """Read the stock list from a CSV file or a directory of files with the same header.

    Columns are matched by name, and all but the position are strings. Missing values become null,
    while quoted empty values stay empty strings. Only ``SYMBOL`` is required; without ``Position``,
    rows are numbered from 0 in file name and line order.
    """
    header = spark.read.options(**CSV_OPTIONS).csv(path).columns
    if SYMBOL_HEADERS["symbol"] not in header:
        raise SchemaError(
            f"{path} has no {SYMBOL_HEADERS['symbol']} column, only {header}"
        )
    # With enforceSchema=False, Spark validates every file's header against the schema.
    symbols = spark.read.options(**CSV_OPTIONS).csv(
        path,
        schema(**dict.fromkeys(header, TEXT)),
        enforceSchema=False,
        nullValue=_EMPTY_STRING_SENTINEL,
    )
    position_col = SYMBOL_HEADERS["list_position"]
    if position_col not in header:
        order_cols = {
            "_file": col("_metadata.file_path"),
            "_line": monotonically_increasing_id(),
        }
        numbered = with_row_number(
            symbols.withColumns(order_cols), list(order_cols), position_col
        )
        symbols = numbered.withColumn(position_col, col(position_col) - 1)
    renamed = symbols.withColumn(
        position_col, col(position_col).cast("bigint")
    ).withColumnsRenamed({csv_name: name for name, csv_name in SYMBOL_HEADERS.items()})
    return align_to_schema(renamed, INPUT_SCHEMAS["symbols"])
