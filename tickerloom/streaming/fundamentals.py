"""Streaming jobs that update the fundamentals tables from company pages or crawled rows."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
)

from tickerloom import schemas
from tickerloom.operators import fundamentals, pages
from tickerloom.operators.dedup import first_per_key
from tickerloom.operators.page_scan import Selectors
from tickerloom.operators.universe import listed_symbols
from tickerloom.schemas import QUARTER_KEY, STOCK_KEY
from tickerloom.session import run_in_parallel
from tickerloom.sources.table import KeyedTable, Table
from tickerloom.streaming.runner import StreamingJob

# AQE skew handling does not apply to streams, so always salt the join key across this many buckets.
_NUM_SALT_BUCKETS = 16


class FundamentalsIngest(StreamingJob):
    """Populates the summary, ownership and earnings tables from a stream of company pages.

    Pages fetched by symbol and by security code can arrive in different micro-batches, so the
    earliest of each is kept in state per symbol. Each micro-batch reruns page selection for the
    affected symbols and replaces all their rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        symbols: DataFrame,
        selectors: Selectors = Selectors(),
    ):
        self._listed = listed_symbols(symbols)
        self._selectors = selectors
        self.errors = Table(spark, f"{output_dir}/live_page_errors")
        self.tables = {
            section: KeyedTable(
                spark, f"{output_dir}/live_{section.table}", schema, STOCK_KEY
            )
            for section, schema in (
                (fundamentals.SUMMARY, schemas.SOURCED_SUMMARY_SCHEMA),
                (fundamentals.EARNINGS, schemas.EARNINGS),
                (fundamentals.OWNERSHIP, schemas.OWNERSHIP),
            )
        }
        super().__init__(self.tables[fundamentals.SUMMARY])

    def transform(self, df: DataFrame) -> DataFrame:
        """Emit one row per affected symbol and one per invalid page, so pages are parsed once."""
        salts = explode(sequence(lit(0), lit(_NUM_SALT_BUCKETS - 1)))
        # Force a sort-merge join: Spark estimates the size of the salted keys from the symbol
        # list's files alone and would otherwise broadcast them.
        salted_keys_df = (
            pages.with_lookup_keys(self._listed).withColumn("salt", salts).hint("merge")
        )
        symbol = when(isnotnull("title"), col("symbol"))
        error = when(isnotnull("problem"), struct(*pages.validation_columns()))
        group_keys = array(
            struct(symbol.alias("of_symbol"), lit(None).alias("error")),
            struct(lit(None).alias("of_symbol"), error.alias("error")),
        )

        def get_earliest_page(key_col: str) -> Column:
            matches_key = isnotnull("of_symbol") & (col("lookup_key") == col(key_col))
            page = pages.to_page_struct(*fundamentals.PAGE_PARTS)
            return min_by(when(matches_key, page), when(matches_key, col("seq")))

        return (
            pages.extract_pages(df, self._selectors)
            .withColumn("salt", pmod(F.hash("seq"), lit(_NUM_SALT_BUCKETS)))
            .join(salted_keys_df, ["lookup_key", "salt"], "left")
            .select("*", inline(group_keys))
            .filter(isnotnull("of_symbol") | isnotnull("error"))
            .groupBy("of_symbol", "error")
            .agg(
                get_earliest_page("symbol").alias("own"),
                get_earliest_page("security_code").alias("coded"),
            )
            .withColumnRenamed("of_symbol", "symbol")
        )

    def save(self, batch_df: DataFrame, label: str) -> None:
        """Write one micro-batch. After a restart, writes that already committed are skipped."""
        selected_pages_df = pages.choose_pages(batch_df.filter(isnotnull("symbol")))
        run_in_parallel(
            self.spark,
            lambda: self.errors.append(
                batch_df.filter(isnull("symbol")).select("error.*"), label
            ),
            *[
                partial(self._store, section, selected_pages_df, label)
                for section in self.tables
            ],
        )

    def _store(
        self, section: fundamentals.Section, selected_pages_df: DataFrame, label: str
    ) -> None:
        table = self.tables[section]
        stocks = selected_pages_df.select(col("symbol").alias("stock_name"))
        table.append(section.rows_of(selected_pages_df), label, removed=stocks)
        table.compact()


class EarningsDedup(StreamingJob):
    """Keeps the earliest row per stock and quarter, regardless of how late duplicates arrive.

    Uses an aggregation because ``dropDuplicates`` keeps an arbitrary row within a micro-batch.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        schema = schemas.INPUT_SCHEMAS["quarterly_earnings"]
        super().__init__(
            KeyedTable(spark, f"{output_dir}/unique_earnings", schema, QUARTER_KEY)
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return first_per_key(df, QUARTER_KEY, "seq")


def deduplicate_within_watermark(
    stream_df: DataFrame, keys: Sequence[str], delay: str
) -> DataFrame:
    """Drop duplicates fetched within ``delay`` (e.g. "1 hour") of each other.

    The watermark bounds state size, but duplicates further apart can pass through, and rows more
    than ``delay`` late are dropped. ``EarningsDedup`` has neither limitation.
    """
    return stream_df.withWatermark("fetched_at", delay).dropDuplicatesWithinWatermark(
        list(keys)
    )
