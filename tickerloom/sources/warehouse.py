"""Warehouse tables maintained by the load jobs, and the single entry point for reading market data.

Prices and fundamentals are read from append-only inputs until a load writes a maintained table of
the same name to the directory. After that, every reader in this module uses the maintained table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last_day, lit

from tickerloom import schemas
from tickerloom.functions.calendar import month_code, month_start
from tickerloom.operators.dedup import first_per_key
from tickerloom.operators.prices import deduplicate_prices
from tickerloom.sources.inputs import read_input
from tickerloom.sources.table import KeyedTable

_MAINTAINED = {
    "daily_prices": (schemas.PRICE_SCHEMA, schemas.DAY_KEY, "trade_date"),
    "weekly_bars": (schemas.SMA_BAR_SCHEMA, schemas.BAR_KEY),
    "weekly_indicators": (schemas.INDICATOR_SCHEMA, schemas.BAR_KEY),
    "stock_summary": (schemas.SUMMARY, schemas.STOCK_KEY),
    "quarterly_earnings": (schemas.EARNINGS, schemas.QUARTER_KEY),
    "quarterly_ownership": (schemas.OWNERSHIP, schemas.QUARTER_KEY),
}
FUNDAMENTALS = ("stock_summary", "quarterly_earnings", "quarterly_ownership")

# Optional columns, null in rows from loads that do not populate them.
FETCH_TIME = schemas.schema(fetched_at=schemas.TIMESTAMP)
ORIGIN = schemas.schema(taken_from=schemas.TEXT, n_sources=schemas.INT)

# Offset added to the commit number so a maintained row's seq sorts after all append-only inputs.
_AFTER_INPUTS = 1 << 62

# Deduplicating and sorting this many price rows takes a few hundred MB.
ROWS_PER_RANGE = 500_000


def get_key_columns(name: str) -> list[str]:
    """Return the key columns of a maintained table."""
    return _MAINTAINED[name][1]


def open_table(spark: SparkSession, folder: str, name: str) -> KeyedTable:
    """Open a maintained table in ``folder``. The table does not need to exist yet."""
    return KeyedTable(spark, f"{folder}/{name}", *_MAINTAINED[name])


def _find_maintained_table(
    spark: SparkSession, data_dir: str, name: str
) -> KeyedTable | None:
    if name in _MAINTAINED and (table := open_table(spark, data_dir, name)).exists():
        return table.with_fields(*FETCH_TIME)
    return None


def reset_tables(
    spark: SparkSession, folder: str, *names: str, label: str | None = None
) -> None:
    """Truncate the named maintained tables in the order given."""
    for name in names:
        open_table(spark, folder, name).drop(label)


def read_stored(
    spark: SparkSession, data_dir: str, name: str, months: Sequence[int] | None = None
) -> DataFrame:
    """Read all stored rows, including duplicates, with the input schema.

    In a maintained table, rows from the same load share a ``seq``. Pass ``months`` (YYYYMM, e.g.
    202406) to skip reading prices from other months.
    """
    if table := _find_maintained_table(spark, data_dir, name):
        numbered_df = table.read_numbered(months=months)
        sequenced_df = numbered_df.withColumn("seq", col("_write_no") + _AFTER_INPUTS)
        return sequenced_df.select(schemas.INPUT_SCHEMAS[name].names)
    df = read_input(spark, data_dir, name)
    return df if months is None else df.filter(_in_months(col("trade_date"), months))


def _in_months(date_col: Column, months: Sequence[int]) -> Column:
    if not months:
        return lit(False)
    # Only the range predicate can be pushed down to skip data using file statistics.
    in_range = date_col.between(
        month_start(min(months)), last_day(lit(month_start(max(months))))
    )
    return in_range & month_code(date_col).isin(*months)


def read_deduplicated(
    spark: SparkSession, data_dir: str, name: str, timed: bool = False
) -> DataFrame:
    """Read one row per key: the latest for daily prices, the earliest for fundamentals.

    Set ``timed`` to keep the ``fetched_at`` column.
    """
    if table := _find_maintained_table(spark, data_dir, name):
        df = table.read()
    elif name == "daily_prices":
        df = deduplicate_prices(read_input(spark, data_dir, name))
    else:
        df = first_per_key(
            read_input(spark, data_dir, name), get_key_columns(name), "seq"
        ).drop("seq")
    return df if timed else df.drop("fetched_at")


def read_current_prices(
    spark: SparkSession, data_dir: str, in_ranges: bool = False
) -> DataFrame:
    """Read the current prices, one row per stock and day.

    With ``in_ranges``, append-only input is counted eagerly and deduplicated in fixed-size ranges.
    """
    if in_ranges and not _find_maintained_table(spark, data_dir, "daily_prices"):
        prices = read_input(spark, data_dir, "daily_prices")
        return deduplicate_prices(prices, ROWS_PER_RANGE)
    return read_deduplicated(spark, data_dir, "daily_prices")


def read_price_keys_since(
    spark: SparkSession, data_dir: str, seen_seq: int | None
) -> tuple[DataFrame | None, int | None]:
    """Return the (stock, date) keys of prices ingested after ``seen_seq``, and the latest ``seq``.

    The keys are None if nothing has been processed yet or the prices have since been replaced. In
    that case, derived tables need a full rebuild.
    """
    if table := _find_maintained_table(spark, data_dir, "daily_prices"):
        min_seq, max_seq = (number + _AFTER_INPUTS for number in table.write_range())
        if seen_seq is None or not min_seq <= seen_seq <= max_seq:
            return None, max_seq
        return table.changed_keys(after=seen_seq - _AFTER_INPUTS), max_seq
    prices = read_input(spark, data_dir, "daily_prices")
    max_seq = prices.agg(F.max("seq")).first()[0]
    if seen_seq is None or max_seq is None or max_seq < seen_seq:
        return None, max_seq
    return prices.filter(col("seq") > seen_seq).select(schemas.DAY_KEY), max_seq


def open_seeded(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    name: str,
    keep_null_keys: bool = False,
) -> KeyedTable:
    """Open a maintained table as a merge target, seeding it from the stored rows on first use."""
    table = open_table(spark, output_dir, name)
    if not table.exists():
        by_month = name == "daily_prices" and not _find_maintained_table(
            spark, data_dir, name
        )
        if by_month:
            source_df = read_current_prices(spark, data_dir, in_ranges=True)
        else:
            source_df = read_deduplicated(spark, data_dir, name, timed=True)
        target_table = table.with_fields(*FETCH_TIME) if name in FUNDAMENTALS else table
        seed_df = source_df if keep_null_keys else source_df.dropna(subset=table.keys)
        target_table.replace(seed_df, by_month=by_month)
    compact_table(table)
    return table


def compact_table(table: KeyedTable) -> None:
    """Compact a maintained table once it has enough commits, preserving the optional columns."""
    table.with_fields(*FETCH_TIME, *ORIGIN).compact()
