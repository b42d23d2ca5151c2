"""Jobs that incrementally upsert into stored tables instead of doing a full reload.

The first run in an output directory seeds the table from the stored input. Each load then appends
only its own rows in one atomic write. Loads are idempotent: a rerun is detected and skipped.
"""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, lit, nullifzero, when, zeroifnull

from tickerloom.operators import bar_refresh, fundamentals, ownership, price_csv
from tickerloom.operators.bars import weekly_bars
from tickerloom.operators.dedup import first_per_key
from tickerloom.operators.indicators import with_indicators
from tickerloom.operators.merge import TableMerge
from tickerloom.operators.page_scan import Selectors
from tickerloom.operators.pages import extract_pages
from tickerloom.operators.prices import deduplicate_prices
from tickerloom.operators.universe import listed_symbols
from tickerloom.schemas import TIMESTAMP, LONG, QUARTER_KEY, schema
from tickerloom.sources.inputs import (
    has_input,
    compute_load_id,
    read_input,
    read_inputs,
)
from tickerloom.sources.scratch import materialize, new_scratch_path
from tickerloom.sources.table import Table
from tickerloom.sources.warehouse import (
    FETCH_TIME,
    ORIGIN,
    open_seeded,
    open_table,
    read_price_keys_since,
    read_deduplicated,
    read_stored,
    compact_table,
)

DOWNLOADS = ("url_registry", "price_responses")
CRAWL = ("symbols", "stock_pages")

# Watermark for the bar table, which reflects price rows up to ``last_seq``. The initial build
# includes only those fetched before ``fetched_before``.
_LAST_LOAD = schema(last_seq=LONG, fetched_before=TIMESTAMP)


def _read_crawled_section(
    spark: SparkSession,
    data_dir: str,
    section: fundamentals.Section,
    selectors: Selectors,
) -> tuple[DataFrame, str]:
    """Return a section's rows parsed from the crawled pages, and their load ID."""
    symbols_df, raw_pages_df = read_inputs(spark, data_dir, *CRAWL)
    section_df = section.crawl(
        listed_symbols(symbols_df), extract_pages(raw_pages_df, selectors)
    )
    return section_df, compute_load_id(spark, data_dir, *CRAWL, arguments=(selectors,))


def _merge_crawl(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    section: fundamentals.Section,
    selectors: Selectors,
) -> DataFrame:
    crawled_df, load_id = _read_crawled_section(spark, data_dir, section, selectors)
    merge = TableMerge(open_seeded(spark, data_dir, output_dir, section.table), load_id)
    merge.apply(crawled_df)
    return merge.account()


def upsert_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new downloads into ``daily_prices``, and log updated rows to ``price_revisions``."""
    output_dir = output_dir or new_scratch_path(spark, "upsert_prices")
    registry_df, responses_df = read_inputs(spark, data_dir, *DOWNLOADS)
    load_id = compute_load_id(spark, data_dir, *DOWNLOADS)
    merge = TableMerge(
        open_seeded(spark, data_dir, output_dir, "daily_prices"), load_id
    )
    prices_df = price_csv.get_registered_prices(
        price_csv.price_lines(responses_df), registry_df
    )
    merged_df = merge.apply(prices_df, for_account=True)
    revisions_df = merged_df.filter(col("merge_action") == "updated").drop(
        "merge_action"
    )
    Table(spark, f"{output_dir}/price_revisions").append(revisions_df, load_id)
    return merge.account().withColumn("old_close", col("old.close_price")).drop("old")


def upsert_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    selectors: Selectors = Selectors(),
) -> DataFrame:
    """Upsert newly crawled ratings into ``stock_summary``, and report master score changes."""
    output_dir = output_dir or new_scratch_path(spark, "upsert_summary")
    new_score, old_score = (
        nullifzero(column) for column in ("master_score", "old.master_score")
    )
    merged_df = _merge_crawl(
        spark, data_dir, output_dir, fundamentals.SUMMARY, selectors
    )
    score_change = when(col("merge_action") != "kept", new_score - old_score)
    return merged_df.withColumn("score_change", score_change).drop("old")


def upsert_earnings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    selectors: Selectors = Selectors(),
) -> DataFrame:
    """Merge crawled quarters into ``quarterly_earnings``, keeping those no longer shown.

    Stored rows without a quarter go to ``unlabelled_earnings``.
    """
    output_dir = output_dir or new_scratch_path(spark, "upsert_earnings")
    unlabelled_df = read_stored(spark, data_dir, "quarterly_earnings").filter(
        isnull("quarter_label")
    )
    quarantine = Table(spark, f"{output_dir}/unlabelled_earnings")
    if not quarantine.exists():
        quarantine.replace(unlabelled_df)
    merged_df = _merge_crawl(
        spark, data_dir, output_dir, fundamentals.EARNINGS, selectors
    )
    return (
        merged_df.dropna(subset="quarter_label")
        .withColumn("old_eps", col("old.eps"))
        .drop("old")
    )


def upsert_ownership(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    selectors: Selectors = Selectors(),
) -> DataFrame:
    """Build ``quarterly_ownership`` from the legacy wide table, the stored table and new pages.

    For each stock and quarter, the entire row comes from the newest source that has it. The two
    legacy sources are merged once, and each new crawl is then upserted on top.
    """
    output_dir = output_dir or new_scratch_path(spark, "upsert_ownership")
    table_name = fundamentals.OWNERSHIP.table
    base_table = open_table(spark, output_dir, table_name)
    table = base_table.with_fields(*ORIGIN)
    if not table.has("old_sources"):
        stored_df = read_deduplicated(
            spark, output_dir if table.exists() else data_dir, table_name, timed=True
        )
        legacy_df = stored_df.withColumn("taken_from", lit("stored"))
        if has_input(spark, data_dir, "ownership_wide"):
            unpivoted_df = ownership.unpivot_quarters(
                read_input(spark, data_dir, "ownership_wide")
            )
            wide_df = ownership.pivot_owners(unpivoted_df).withColumn(
                "taken_from", lit("wide")
            )
            legacy_df = legacy_df.unionByName(wide_df, allowMissingColumns=True)
        prioritized_df = legacy_df.withColumn("is_older", col("taken_from") == "wide")
        deduped_df = first_per_key(
            prioritized_df, QUARTER_KEY, "is_older", n_sources=count("*").cast("int")
        )
        table.with_fields(*FETCH_TIME).replace(deduped_df, "old_sources")
    compact_table(base_table)

    crawled_df, load_id = _read_crawled_section(
        spark, data_dir, fundamentals.OWNERSHIP, selectors
    )
    lineage_df = table.read().select(*QUARTER_KEY, *ORIGIN.names)
    is_new_source = (~col("taken_from").eqNullSafe("pages")).cast("int")
    updates_df = crawled_df.join(lineage_df, QUARTER_KEY, "left").withColumns(
        {
            "n_sources": zeroifnull("n_sources") + is_new_source,
            "taken_from": lit("pages"),
        }
    )
    table.append(updates_df, load_id)
    return table.read()


def refresh_weekly_bars(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_build_before: datetime = datetime(2024, 6, 1, tzinfo=timezone.utc),
) -> DataFrame:
    """Incrementally refresh ``weekly_bars`` from unprocessed price rows.

    The initial build uses the rows fetched before ``first_build_before``. After that, only new and
    changed bars are written. ``weekly_bars_last_load`` stores the watermark. If the price table was
    overwritten since the last load, all bars are compared and those with no price rows are deleted.
    """
    output_dir = output_dir or new_scratch_path(spark, "refresh_weekly_bars")
    table = open_table(spark, output_dir, "weekly_bars")
    watermark_table = Table(spark, f"{output_dir}/weekly_bars_last_load", _LAST_LOAD)
    watermark = watermark_table.read().first() if watermark_table.exists() else None
    pending_df, last_seq = read_price_keys_since(
        spark, data_dir, watermark and watermark.last_seq
    )
    new_watermark_df = spark.range(1, numPartitions=1).select(
        lit(last_seq).cast(LONG).alias("last_seq")
    )
    load_id = f"through_{last_seq}"
    prices_df = read_stored(spark, data_dir, "daily_prices")

    if watermark is None:
        initial_prices_df = prices_df.filter(col("fetched_at") < first_build_before)
        table.replace(
            with_indicators(weekly_bars(deduplicate_prices(initial_prices_df)))
        )
        watermark_table.replace(
            new_watermark_df.withColumn("fetched_before", lit(first_build_before))
        )
        pending_df = prices_df.limit(0)
    if pending_df is None:
        pending_df = prices_df
        if not table.has(load_id):
            weeks_df = bar_refresh.touched_weeks(prices_df)
            table.replace(table.read().join(weeks_df, table.keys, "left_semi"))
    elif watermark is None or watermark.fetched_before:
        is_before_cutoff = (
            col("fetched_at") < watermark_table.read().select("fetched_before").scalar()
        )
        deferred_df = prices_df.filter(~is_before_cutoff.eqNullSafe(True))
        pending_df = pending_df.unionByName(deferred_df, allowMissingColumns=True)

    compact_table(table)
    affected_weeks_df = materialize(
        bar_refresh.touched_weeks(pending_df), "touched-weeks"
    )
    affected_prices_df = read_stored(
        spark,
        data_dir,
        "daily_prices",
        bar_refresh.get_affected_months(affected_weeks_df),
    )
    merge = TableMerge(table, load_id)
    merge.record(
        bar_refresh.compute_changed_bars(
            table.read(), affected_prices_df, affected_weeks_df
        )
    )
    watermark_table.replace(new_watermark_df)
    refreshed_df = merge.account(untouched="unchanged").drop("old")
    return refreshed_df.withColumnRenamed("merge_action", "refresh_action")
