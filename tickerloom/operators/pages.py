"""Extract and validate company pages, and select one page per symbol.

HTML is parsed once, in the scan stage. Only the much smaller extracted fields are shuffled.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    get,
    isnull,
    lit,
    min_by,
    posexplode,
    size,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BooleanType

from tickerloom.functions.urls import request_url
from tickerloom.market import INDEX_SYMBOL
from tickerloom.operators.dedup import first_per_key
from tickerloom.operators.frames import iter_batch_slices
from tickerloom.operators.page_scan import Selectors, parse_page
from tickerloom.operators.skew import salted_join, with_group_aggregates
from tickerloom.operators.task_memory import use_small_batches, releasing_memory
from tickerloom.schemas import LONG, TEXT, schema

# Session config for inputs with too few row groups to use the cluster's full parallelism. If set,
# pages are repartitioned into this many partitions before parsing.
PARSE_TASKS_CONF = "spark.tickerloom.pages.parseTasks"

_STRING_ARRAY = ArrayType(TEXT)
EXTRACTED_PAGE_SCHEMA = schema(
    seq=LONG,
    lookup_key=TEXT,
    has_html=BooleanType(),
    title=TEXT,
    labels=_STRING_ARRAY,
    label_values=_STRING_ARRAY,
    ownership_headers=_STRING_ARRAY,
    ownership_cells=ArrayType(_STRING_ARRAY),
    earnings_headers=_STRING_ARRAY,
    earnings_cells=ArrayType(_STRING_ARRAY),
)


def extract_pages(
    raw_pages: DataFrame, selectors: Selectors = Selectors()
) -> DataFrame:
    """Parse each page's title, summary and tables, recording any error reason in ``problem``."""
    arrow_schema = to_arrow_schema(EXTRACTED_PAGE_SCHEMA)

    @releasing_memory
    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_batch_slices(batches):
            records = [
                {
                    **row,
                    "has_html": bool(row["html"]),
                    **parse_page(row["html"], selectors),
                }
                for row in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(records, arrow_schema)

    html_df = use_small_batches(raw_pages).select("seq", "lookup_key", "html")
    if n_tasks := raw_pages.sparkSession.conf.get(PARSE_TASKS_CONF, None):
        html_df = html_df.repartition(int(n_tasks), "seq")
    pages = html_df.mapInArrow(parse_batches, EXTRACTED_PAGE_SCHEMA)
    return pages.withColumn(
        "problem", _page_error_reason(selectors.placeholder_title)
    ).drop("has_html")


def _page_error_reason(placeholder_title: str) -> Column:
    """Return the page's first validation error. Sections checked before it are still valid."""
    n_labels = size("labels")
    second_header = get("ownership_headers", 1)
    return (
        when(~col("has_html"), "no_html")
        .when(col("title").isNull(), "no_title")
        .when(col("title") == placeholder_title, "placeholder")
        .when((n_labels == 0) | (n_labels != size("label_values")), "bad_summary")
        .when(second_header.isNull(), "no_ownership")
        .when(second_header == "No Data", "no_data")
        .when(col("earnings_cells").isNull(), "no_earnings")
    )


def validation_columns() -> list[Column | str]:
    """Return the columns for a page's keys, error reason (or null), and label and value counts."""
    count_cols = [
        size("labels").alias("n_labels"),
        size("label_values").alias("n_values"),
    ]
    return ["seq", "lookup_key", "problem", *count_cols]


def page_verdicts(pages: DataFrame) -> DataFrame:
    """Select the ``validation_columns`` of each page."""
    return pages.select(validation_columns())


def get_page_errors(pages: DataFrame) -> DataFrame:
    """Return the validation results of pages that could not be fully parsed."""
    return page_verdicts(pages).where(col("problem").isNotNull())


def page_errors(validation_results: DataFrame) -> DataFrame:
    """Return failed pages, flagged as ``recovered`` if a later fetch of the same key was valid."""
    has_error = col("problem").isNotNull()
    last_valid_seq = F.max(when(~has_error, col("seq")))
    recovered = coalesce(col("last_good") > col("seq"), lit(False))
    return (
        with_group_aggregates(
            validation_results, ["lookup_key"], ["seq"], last_good=last_valid_seq
        )
        .where(has_error)
        .select(*validation_results.columns, recovered.alias("recovered"))
    )


def with_previous_placeholders(
    pages: DataFrame, previous_errors: DataFrame
) -> DataFrame:
    """Carry forward earlier placeholders so the security code fallback works across loads."""
    placeholders = (
        previous_errors.where(col("problem") == "placeholder")
        .groupBy("lookup_key", "problem")
        .agg(F.min("seq").alias("seq"), lit("").alias("title"))
    )
    fetched_keys = pages.dropna(subset="title").select("lookup_key").distinct()
    unresolved_df = placeholders.join(fetched_keys, "lookup_key", "left_anti")
    return pages.unionByName(unresolved_df, allowMissingColumns=True)


def to_page_struct(*fields: str) -> Column:
    """Build a struct of a page's ``page_seq``, ``outcome`` and the given fields."""
    outcome = coalesce("problem", lit("complete")).alias("outcome")
    return struct(col("seq").alias("page_seq"), outcome, *fields)


def _join_candidate_pages(
    listings: DataFrame, pages: DataFrame, *fields: str
) -> DataFrame:
    """Join the earliest titled page for each symbol (``own``) and its security code (``coded``)."""
    earliest_pages = (
        pages.where(col("title").isNotNull())
        .groupBy("lookup_key")
        .agg(min_by(to_page_struct(*fields), "seq").alias("page"))
    )

    def get_page_by_key(key_col: str) -> Column:
        return first(
            when(col("lookup_key") == col(key_col), col("page")), ignorenulls=True
        )

    return (
        salted_join(
            with_lookup_keys(listings),
            earliest_pages,
            ["lookup_key"],
            ["symbol"],
            "left",
        )
        .groupBy("symbol", "security_code")
        .agg(
            get_page_by_key("symbol").alias("own"),
            get_page_by_key("security_code").alias("coded"),
        )
    )


def with_lookup_keys(listings: DataFrame) -> DataFrame:
    """Explode each listing into one row per ``lookup_key``: its symbol and its security code."""
    keys = array_compact(array("symbol", "security_code"))
    return listings.withColumn("lookup_key", explode(keys))


def resolve_pages(listings: DataFrame, pages: DataFrame, *fields: str) -> DataFrame:
    """Select one page for each listed symbol, including the given fields.

    Each key uses its earliest page with a title. The security code is a fallback, used only if the
    symbol returns a placeholder. ``outcome`` is the page's error reason, "complete" or "no_page".
    """
    return choose_pages(_join_candidate_pages(listings, pages, *fields))


def choose_pages(candidates: DataFrame) -> DataFrame:
    """Select each symbol's ``own`` page, falling back to ``coded`` if it is a placeholder."""
    is_placeholder = col("own.outcome") == "placeholder"
    found_by_code = is_placeholder & (col("coded.outcome") != "placeholder")
    return (
        candidates.select(
            "symbol",
            when(~is_placeholder, "symbol")
            .when(found_by_code, "code")
            .alias("found_by"),
            when(~is_placeholder, col("own"))
            .when(found_by_code, col("coded"))
            .alias("page"),
        )
        .select("symbol", "found_by", "page.*")
        .fillna("no_page", "outcome")
    )


def build_page_requests(
    listings: DataFrame, pages: DataFrame, url_template: str
) -> DataFrame:
    """Build the next page request for each unresolved symbol.

    Request by symbol until a page with a title is fetched, then by security code if that page is a
    placeholder. The index is excluded because it has no company page.
    """
    needs_fallback = (col("own.outcome") == "placeholder") & isnull("coded")
    key = when(isnull("own"), col("symbol")).when(needs_fallback, col("security_code"))
    return (
        _join_candidate_pages(listings.where(col("symbol") != INDEX_SYMBOL), pages)
        .where(key.isNotNull())
        .select(
            "symbol",
            key.alias("lookup_key"),
            request_url(url_template, key=key).alias("url"),
        )
    )


def join_loadable_pages(
    listings: DataFrame, pages: DataFrame, *fields: str
) -> DataFrame:
    """Left join each listing, by symbol, to its earliest page with a summary and both tables."""
    loadable_pages = pages.where(
        _has_summary()
        & col("ownership_cells").isNotNull()
        & col("earnings_cells").isNotNull()
    ).select(col("lookup_key").alias("symbol"), col("seq").alias("page_seq"), *fields)
    return listings.join(
        first_per_key(loadable_pages, ["symbol"], "page_seq"), "symbol", "left"
    )


def _has_summary() -> Column:
    error_reason = col("problem")
    return error_reason.isNull() | error_reason.isin(
        "no_ownership", "no_data", "no_earnings"
    )


def summary_pairs(pages: DataFrame) -> DataFrame:
    """Explode valid summaries into one row per label-value pair, numbered from 1 in page order."""
    position = col("index") + 1
    return (
        pages.where(_has_summary())
        .select("*", posexplode("labels").alias("index", "label"))
        .select(
            "seq",
            "lookup_key",
            position.alias("position"),
            "label",
            get("label_values", "index").alias("label_value"),
            (array_position("labels", col("label")) < position).alias("is_repeat"),
        )
    )


def compute_label_drift(pages: DataFrame) -> DataFrame:
    """Compute the frequency, position range and blank value count of each summary label."""
    return (
        summary_pairs(pages)
        .groupBy("label")
        .agg(
            count_if(~col("is_repeat")).alias("n_pages"),
            count("*").alias("n_pairs"),
            count_if(col("label_value").isin("", "N/A")).alias("n_blank"),
            F.min("position").alias("min_position"),
            F.max("position").alias("max_position"),
            F.min("seq").alias("first_seq"),
        )
    )
