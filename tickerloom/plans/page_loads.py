"""Jobs that load company pages into the summary, earnings and ownership tables."""

from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tickerloom.operators import fundamentals, pages
from tickerloom.operators.fundamentals import (
    PAGE_PARTS,
    SECTIONS,
    Section,
    with_row_counts,
)
from tickerloom.operators.page_scan import Selectors
from tickerloom.operators.universe import with_batch_number, listed_symbols
from tickerloom.session import run_in_parallel
from tickerloom.sources.inputs import get_watermark_label, compute_load_id, read_input
from tickerloom.sources.run_log import RunLog
from tickerloom.sources.scratch import materialize, new_scratch_path
from tickerloom.sources.table import Table
from tickerloom.sources.warehouse import FUNDAMENTALS, open_table, reset_tables

SYMBOLS_PER_BATCH = 5_000


def _listed(spark: SparkSession, data_dir: str) -> DataFrame:
    return listed_symbols(read_input(spark, data_dir, "symbols"))


def _read_pages(spark: SparkSession, data_dir: str, selectors: Selectors) -> DataFrame:
    return pages.extract_pages(read_input(spark, data_dir, "stock_pages"), selectors)


def extract_pages(
    spark: SparkSession, data_dir: str, selectors: Selectors = Selectors()
) -> DataFrame:
    """Extract the title, summary, and earnings and ownership tables from each raw company page."""
    return _read_pages(spark, data_dir, selectors).drop("problem")


def page_errors(
    spark: SparkSession, data_dir: str, selectors: Selectors = Selectors()
) -> DataFrame:
    """Report pages that could not be fully parsed, and whether a later fetch succeeded."""
    page_statuses = pages.page_verdicts(_read_pages(spark, data_dir, selectors))
    return pages.page_errors(materialize(page_statuses, "page-verdicts"))


def summary_pairs(
    spark: SparkSession, data_dir: str, selectors: Selectors = Selectors()
) -> DataFrame:
    """Return the label-value pairs of every valid summary, including unknown labels."""
    return pages.summary_pairs(_read_pages(spark, data_dir, selectors))


def summary_label_drift(
    spark: SparkSession, data_dir: str, selectors: Selectors = Selectors()
) -> DataFrame:
    """Profile the summary labels to detect changes in the site's layout."""
    return pages.compute_label_drift(_read_pages(spark, data_dir, selectors))


def _ingest_section(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    part: Section,
    selectors: Selectors,
) -> DataFrame:
    table = open_table(
        spark, output_dir or new_scratch_path(spark, part.table), part.table
    )
    return table.replace(
        part.crawl(_listed(spark, data_dir), _read_pages(spark, data_dir, selectors))
    )


def ingest_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    selectors: Selectors = Selectors(),
) -> DataFrame:
    """Overwrite ``stock_summary`` with one row of ratings and ratios from each stock's page."""
    return _ingest_section(spark, data_dir, output_dir, fundamentals.SUMMARY, selectors)


def ingest_earnings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    selectors: Selectors = Selectors(),
) -> DataFrame:
    """Replace ``quarterly_earnings`` by the earnings tables of the company pages."""
    return _ingest_section(
        spark, data_dir, output_dir, fundamentals.EARNINGS, selectors
    )


def ingest_ownership(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    selectors: Selectors = Selectors(),
) -> DataFrame:
    """Overwrite ``quarterly_ownership`` with the ownership tables from the company pages."""
    return _ingest_section(
        spark, data_dir, output_dir, fundamentals.OWNERSHIP, selectors
    )


def ingest_fundamentals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    selectors: Selectors = Selectors(),
) -> DataFrame:
    """Overwrite all three fundamentals tables in one page scan and return a per-symbol report.

    Pages that fail to parse are written to ``page_errors``. Each table's rows are also saved under
    ``snapshots``, where later merges do not affect them.
    """
    output_dir = output_dir or new_scratch_path(spark, "ingest_fundamentals")
    raw_pages = read_input(spark, data_dir, "stock_pages")
    # The watermark tells the nightly run which pages are already loaded.
    extracted, watermark_label = run_in_parallel(
        spark,
        lambda: materialize(pages.extract_pages(raw_pages, selectors), "pages"),
        lambda: get_watermark_label(raw_pages),
    )
    resolved = pages.resolve_pages(_listed(spark, data_dir), extracted, *PAGE_PARTS)
    errors_table = Table(spark, f"{output_dir}/page_errors")
    selected_pages, _ = run_in_parallel(
        spark,
        lambda: materialize(resolved, "chosen-pages"),
        lambda: errors_table.replace(pages.get_page_errors(extracted), watermark_label),
    )

    def load_section(section: Section) -> DataFrame:
        snapshot = Table(spark, f"{output_dir}/snapshots/{section.table}")
        rows = snapshot.replace(section.rows_of(selected_pages))
        return open_table(spark, output_dir, section.table).replace(
            rows, watermark_label
        )

    section_dfs = run_in_parallel(
        spark, *[partial(load_section, section) for section in SECTIONS]
    )
    outcomes = selected_pages.select("symbol", "found_by", "page_seq", "outcome")
    return with_row_counts(outcomes, "symbol", dict(zip(SECTIONS, section_dfs)))


def _start_or_resume_reload(spark: SparkSession, output_dir: str, load: str) -> RunLog:
    """Resume the run that last reset the tables if it is unfinished and has the same load ID.

    Otherwise, reset the tables and start a new run.
    """
    reset_run_ids = {
        next(iter(open_table(spark, output_dir, name).labels()), None)
        for name in FUNDAMENTALS
    }
    run_id = reset_run_ids.pop()
    if run_id and run_id.startswith(f"{load}_") and not reset_run_ids:
        run = RunLog(spark, output_dir, run_id)
        if not run.finished("reload"):
            return run
    run = RunLog(spark, output_dir, f"{load}_{uuid4().hex[:8]}")
    reset_tables(spark, output_dir, *FUNDAMENTALS, label=run.run_id)
    return run


def reload_fundamentals_in_batches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_size: int = SYMBOLS_PER_BATCH,
    selectors: Selectors = Selectors(),
) -> DataFrame:
    """Truncate and reload the three fundamentals tables in batches of symbols.

    Unlike ``ingest_fundamentals``, this uses each symbol's earliest page with all three sections
    and never falls back to security codes. An interrupted run resumes with the unfinished batches,
    so at most ``batch_size`` symbols are reprocessed. Each batch triggers a few Spark jobs, so
    increase ``batch_size`` when loading millions of symbols.
    """
    output_dir = output_dir or new_scratch_path(spark, "reload_fundamentals")
    batched_symbols = with_batch_number(
        _listed(spark, data_dir), "list_position", batch_size
    )
    load_id = compute_load_id(
        spark, data_dir, "symbols", "stock_pages", arguments=(selectors,)
    )
    run = _start_or_resume_reload(spark, output_dir, load_id)
    # Parse the pages once and stage them by batch, so each batch scans only its own partition.
    staged_pages = Table(
        spark, f"{output_dir}/reload_batches", partition_by=["batch_no"]
    ).append(
        pages.join_loadable_pages(
            batched_symbols, _read_pages(spark, data_dir, selectors), *PAGE_PARTS
        ),
        run.run_id,
    )
    tables = {
        section: open_table(spark, output_dir, section.table) for section in SECTIONS
    }

    def append_section(section: Section, batch_no: int) -> int:
        batch_pages = staged_pages.filter(
            (col("batch_no") == batch_no) & col("page_seq").isNotNull()
        )
        return (
            tables[section]
            .append(section.to_rows(batch_pages), f"{run.run_id}-{batch_no}")
            .count()
        )

    def load_batch(batch_no: int) -> dict[str, int]:
        counts = run_in_parallel(
            spark, *[partial(append_section, section, batch_no) for section in SECTIONS]
        )
        return {section.count_name: count for section, count in zip(SECTIONS, counts)}

    n_batches = staged_pages.agg(F.max("batch_no")).first()[0] or 0
    for batch_no in range(1, n_batches + 1):
        run.stage(f"batch-{batch_no}", partial(load_batch, batch_no))
    run.succeeded("reload", {"batches": n_batches})

    section_dfs = {section: table.read() for section, table in tables.items()}
    return with_row_counts(staged_pages, "symbol", section_dfs).select(
        "symbol", "page_seq", "summary_rows", "earnings_rows", "ownership_rows"
    )
