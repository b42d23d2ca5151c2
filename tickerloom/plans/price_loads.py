"""Jobs that load downloaded responses into the daily price table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.market import PRICE_URL
from tickerloom.operators import price_csv
from tickerloom.session import run_in_parallel
from tickerloom.sources.csv_files import read_symbols
from tickerloom.sources.inputs import get_watermark_label, read_input, read_inputs
from tickerloom.sources.run_log import RunLog
from tickerloom.sources.scratch import materialize, new_scratch_path
from tickerloom.sources.table import Table
from tickerloom.sources.warehouse import open_table


def _read_price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_csv.price_lines(read_input(spark, data_dir, "price_responses"))


def parse_price_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV response bodies into typed rows with rounded prices."""
    return price_csv.parse_lines(_read_price_lines(spark, data_dir)).drop("url")


def price_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write failed downloads and malformed lines to ``price_rejects`` with a rejection reason."""
    output_dir = output_dir or new_scratch_path(spark, "price_rejects")
    rejects = price_csv.rejects(_read_price_lines(spark, data_dir))
    return Table(spark, f"{output_dir}/price_rejects").replace(rejects)


def ingest_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite ``daily_prices`` with the downloaded prices of all registered stocks.

    Raw lines are first saved to ``raw_price_lines``, and records that cannot be loaded are
    quarantined in ``price_rejects``. URL, row and reject counts are logged and saved in the
    run log.
    """
    output_dir = output_dir or new_scratch_path(spark, "ingest_prices")
    registry, responses = read_inputs(
        spark, data_dir, "url_registry", "price_responses"
    )
    snapshot = Table(spark, f"{output_dir}/raw_price_lines")
    quarantine = Table(spark, f"{output_dir}/price_rejects")
    table = open_table(spark, output_dir, "daily_prices")

    def load_prices() -> dict[str, int]:
        # The watermark tells the nightly run which responses are already loaded.
        lines, watermark_label = run_in_parallel(
            spark,
            lambda: snapshot.replace(price_csv.price_lines(responses)),
            lambda: get_watermark_label(responses),
        )
        n_urls, n_rows, n_rejects = run_in_parallel(
            spark,
            lambda: responses.select("url").distinct().count(),
            lambda: table.replace(
                price_csv.get_registered_prices(lines, registry), watermark_label
            ).count(),
            lambda: quarantine.replace(
                price_csv.rejects(lines, registry), watermark_label
            ).count(),
        )
        return {"urls": n_urls, "loaded_rows": n_rows, "rejects": n_rejects}

    RunLog(spark, output_dir).stage("ingest_prices", load_prices)
    return table.read()


def ingest_traded_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    symbols_csv: str | None = None,
    url_template: str = PRICE_URL,
) -> DataFrame:
    """Overwrite ``daily_prices`` with the listed symbols' prices on the primary exchange.

    Zero-volume days are excluded. The URL registry is not required, and symbols are read from
    ``symbols_csv`` if provided.
    """
    output_dir = output_dir or new_scratch_path(spark, "ingest_traded_prices")
    if symbols_csv:
        symbols = read_symbols(spark, symbols_csv)
    else:
        symbols = read_input(spark, data_dir, "symbols")
    responses = read_input(spark, data_dir, "price_responses")
    listed_responses = price_csv.filter_listed_responses(
        responses, symbols, url_template
    )
    lines = materialize(price_csv.price_lines(listed_responses, "stock"), "price-lines")
    table = open_table(spark, output_dir, "daily_prices")
    quarantine = Table(spark, f"{output_dir}/price_rejects")
    traded_prices, _ = run_in_parallel(
        spark,
        lambda: table.replace(price_csv.get_traded_prices(lines)),
        lambda: quarantine.replace(price_csv.rejects(lines).drop("stock")),
    )
    return traded_prices
