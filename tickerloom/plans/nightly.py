"""Nightly pipeline: ingest new downloads and pages, update tables and publish the weekly screen."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tickerloom.functions.calendar import is_in_week, date_to_month_code
from tickerloom.market import HISTORY_END
from tickerloom.operators import bar_refresh, fundamentals, price_csv
from tickerloom.operators.bars import weekly_bars
from tickerloom.operators.indicators import with_indicators
from tickerloom.operators.merge import TableMerge
from tickerloom.operators.page_scan import Selectors
from tickerloom.operators.pages import (
    extract_pages,
    get_page_errors,
    with_previous_placeholders,
)
from tickerloom.operators.prices import filter_as_of
from tickerloom.operators.screens import HIT_COLUMNS, is_near_sma
from tickerloom.operators.universe import listed_symbols
from tickerloom.plans.merges import CRAWL, DOWNLOADS
from tickerloom.session import run_in_parallel
from tickerloom.sources.inputs import (
    WATERMARK_LABEL_PREFIX,
    get_watermark_label,
    validate_input_schemas,
    last_arrival,
    compute_load_id,
    filter_unloaded_rows,
    read_input,
)
from tickerloom.sources.run_log import RunLog
from tickerloom.sources.scratch import materialize, new_scratch_path
from tickerloom.sources.table import KeyedTable, Table
from tickerloom.sources.warehouse import (
    open_seeded,
    open_table,
    read_price_keys_since,
    read_stored,
    compact_table,
)

MERGED = ("daily_prices", "stock_summary")

_WriteFunc = Callable[[DataFrame], DataFrame]


def _write_and_count(rows: DataFrame, write_func: _WriteFunc) -> int:
    """Write rows and return their count, using an ``Observation`` to avoid reading them back."""
    observation = Observation()
    write_func(rows.observe(observation, count("*").alias("n_rows")))
    return observation.get["n_rows"]


def _write_once_and_count(
    rows: DataFrame, write_func: _WriteFunc, table: Table, label: str
) -> int:
    """Like ``_write_and_count``, for a write that is skipped if the table already has its label."""
    return (
        write_func(rows).count()
        if table.has(label)
        else _write_and_count(rows, write_func)
    )


def _merge_and_count(table: KeyedTable, rows: DataFrame, load_id: str) -> int:
    """Upsert a batch into the table and return its row count."""
    return _write_once_and_count(rows, TableMerge(table, load_id).apply, table, load_id)


def _quarantine_rejects(quarantine: Table, rejects: DataFrame, load_id: str) -> int:
    """Append new rejects to the quarantine table and return their count.

    The first run reads the full input, so it overwrites the table instead.
    """
    write_func = (
        quarantine.replace if last_arrival(quarantine) is None else quarantine.append
    )
    new_rejects_df = filter_unloaded_rows(rejects, quarantine)
    return _write_once_and_count(
        new_rejects_df, partial(write_func, label=load_id), quarantine, load_id
    )


class NightlyRun:
    """The stages of one nightly run. Each stage is idempotent and returns its row counts.

    Writes are labelled with a watermark, the last input sequence number they include. Each table
    resumes from its own watermark, so after an interrupted run, lagging tables catch up and the
    others reprocess nothing.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str,
        as_of: date,
        selectors: Selectors,
    ):
        self._spark = spark
        self._data_dir = data_dir
        self._output_dir = output_dir
        self._as_of = as_of
        self._selectors = selectors
        load_id = compute_load_id(
            spark, data_dir, *DOWNLOADS, *CRAWL, arguments=(selectors,)
        )
        self.run_id = f"{as_of}-{load_id}"
        self._bars = open_table(spark, output_dir, "weekly_indicators")
        self.screen = self._table("weekly_screen")

    def merge_prices(self) -> dict[str, int]:
        """Upsert new downloads into ``daily_prices``, and quarantine invalid records."""
        quarantine = self._table("price_rejects")
        table = self._seeded("daily_prices")
        responses_df, load_id = self._new_arrivals("price_responses", table, quarantine)
        if load_id is None:
            return {"merged_rows": 0, "rejects": 0}
        registry_df = read_input(self._spark, self._data_dir, "url_registry")
        lines_df = materialize(price_csv.price_lines(responses_df), "price-lines")
        prices_df = price_csv.get_registered_prices(
            filter_unloaded_rows(lines_df, table), registry_df
        )
        n_merged = _merge_and_count(table, prices_df, load_id)
        # Prefilter and materialize: finding rejects takes three passes, and none needs valid prices.
        reject_candidates_df = materialize(
            price_csv.possible_rejects(lines_df), "possible-rejects"
        )
        n_rejects = _quarantine_rejects(
            quarantine, price_csv.rejects(reject_candidates_df, registry_df), load_id
        )
        return {"merged_rows": n_merged, "rejects": n_rejects}

    def merge_summary(self) -> dict[str, int]:
        """Upsert ratings from new pages into ``stock_summary``, and quarantine invalid pages."""
        quarantine = self._table("page_errors")
        table = self._seeded("stock_summary")
        raw_pages_df, load_id = self._new_arrivals("stock_pages", table, quarantine)
        if load_id is None:
            return {"merged_rows": 0, "rejects": 0}
        symbols_df = listed_symbols(read_input(self._spark, self._data_dir, "symbols"))
        pages_df = materialize(extract_pages(raw_pages_df, self._selectors), "pages")
        pending_pages_df = filter_unloaded_rows(pages_df, table)
        if quarantine.exists():
            pending_pages_df = with_previous_placeholders(
                pending_pages_df, quarantine.read()
            )
        n_merged = _merge_and_count(
            table, fundamentals.SUMMARY.crawl(symbols_df, pending_pages_df), load_id
        )
        n_rejects = _quarantine_rejects(quarantine, get_page_errors(pages_df), load_id)
        return {"merged_rows": n_merged, "rejects": n_rejects}

    def build_bars(self) -> dict[str, int]:
        """Write new and changed bars to ``weekly_indicators``.

        A full rebuild happens only on the first run, after the price table was overwritten, or
        when ``as_of`` is earlier than in the previous build.
        """
        previous_as_of, previous_seq = self._as_of, None
        if labels := self._bars.labels():
            date_str, _, seq_str = labels[-1].partition(f"-{WATERMARK_LABEL_PREFIX}")
            previous_as_of = date.fromisoformat(date_str)
            previous_seq = int(seq_str)
        new_keys_df, last_seq = read_price_keys_since(
            self._spark, self._output_dir, previous_seq
        )
        label = f"{self._as_of}-{WATERMARK_LABEL_PREFIX}{last_seq}"
        if new_keys_df is None or self._as_of < previous_as_of:
            bars_df = with_indicators(weekly_bars(self._prices()))
            return {
                "bars": _write_and_count(
                    bars_df, partial(self._bars.replace, label=label)
                )
            }

        months_since_build = range(
            date_to_month_code(previous_as_of), date_to_month_code(self._as_of) + 1
        )
        newly_in_range_df = self._prices(months_since_build).filter(
            col("trade_date") > previous_as_of
        )
        affected_days_df = filter_as_of(new_keys_df, self._as_of).unionByName(
            newly_in_range_df.select(new_keys_df.columns)
        )
        affected_weeks_df = materialize(
            bar_refresh.touched_weeks(affected_days_df), "touched-weeks"
        )
        compact_table(self._bars)
        affected_prices_df = self._prices(
            bar_refresh.get_affected_months(affected_weeks_df)
        )
        changed_bars_df = bar_refresh.compute_changed_bars(
            self._bars.read(), affected_prices_df, affected_weeks_df
        )
        append_func = partial(self._bars.append, label=label)
        return {
            "bars": _write_once_and_count(
                changed_bars_df, append_func, self._bars, label
            )
        }

    def publish_screen(self) -> dict[str, int]:
        """Overwrite ``weekly_screen`` with the week's screen hits joined to their ratings."""
        hits_df = self._bars.read().filter(is_in_week(self._as_of) & is_near_sma())
        summary_df = open_table(self._spark, self._output_dir, "stock_summary").read()
        ratings_df = summary_df.select(
            col("stock_name").alias("stock"),
            "master_score",
            "eps_rating",
            "price_strength",
        )
        screen_df = hits_df.select(HIT_COLUMNS).join(ratings_df, "stock", "left")
        return {
            "hits": _write_and_count(
                screen_df, partial(self.screen.replace, label=self.run_id)
            )
        }

    def _table(self, name: str) -> Table:
        return Table(self._spark, f"{self._output_dir}/{name}")

    def _seeded(self, name: str) -> KeyedTable:
        return open_seeded(self._spark, self._data_dir, self._output_dir, name)

    def _prices(self, months: Sequence[int] | None = None) -> DataFrame:
        prices_df = read_stored(self._spark, self._output_dir, "daily_prices", months)
        return filter_as_of(prices_df, self._as_of)

    def _new_arrivals(self, name: str, *targets: Table) -> tuple[DataFrame, str | None]:
        """Return the input rows that at least one target has not loaded, and their watermark label."""
        input_df = read_input(self._spark, self._data_dir, name)
        pending_df = filter_unloaded_rows(input_df, *targets)
        label = get_watermark_label(pending_df)
        if (
            label is None
            and (max_seq := input_df.agg(F.max(input_df[0])).first()[0]) is not None
        ):
            if max_seq < (watermark := min(map(last_arrival, targets))):
                raise ValueError(
                    f"{name} is numbered below {watermark}, which is already loaded"
                )
        return pending_df, label


def nightly_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = HISTORY_END,
    selectors: Selectors = Selectors(),
) -> DataFrame:
    """Upsert new downloads and pages, update the weekly bars and publish the screen.

    Only responses and pages that arrived since the last load are read, so their sequence numbers
    must increase monotonically across runs. They are joined to the current URL registry and symbol
    list, and ratings from a newer page overwrite those from earlier runs.

    All input schemas are validated before anything is written. Every stage is logged to ``runs``,
    and a restart with the same inputs and date skips the stages that succeeded. The screen is
    published last, so the previous one stays in place if any stage fails.
    """
    output_dir = output_dir or new_scratch_path(spark, "nightly_refresh")
    unseeded_tables = [
        name for name in MERGED if not open_table(spark, output_dir, name).exists()
    ]
    validate_input_schemas(spark, data_dir, *DOWNLOADS, *CRAWL, *unseeded_tables)
    run = NightlyRun(spark, data_dir, output_dir, as_of, selectors)
    run_log = RunLog(spark, output_dir, run.run_id)
    run_in_parallel(
        spark,
        lambda: run_log.stage("merge_prices", run.merge_prices),
        lambda: run_log.stage("merge_summary", run.merge_summary),
    )
    run_log.stage("build_bars", run.build_bars)
    run_log.stage("publish_screen", run.publish_screen)
    return run.screen.read_write(run.run_id)
