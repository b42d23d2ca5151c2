"""Incrementally refresh stored weekly bars without re-aggregating the full price history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    date_add,
    date_sub,
    dayofweek,
    explode,
    floor,
)

from tickerloom.functions.calendar import calendar_parts, month_code
from tickerloom.operators.bars import weekly_bars
from tickerloom.operators.indicators import with_indicators
from tickerloom.operators.merge import classify_changes
from tickerloom.operators.prices import deduplicate_prices, drop_null_dates
from tickerloom.schemas import BAR_KEY


def touched_weeks(new_prices: DataFrame) -> DataFrame:
    """Return the distinct bar keys affected by new price rows, with each week's ``sunday``."""
    trade_date = col("trade_date")
    sunday = date_sub(trade_date, dayofweek(trade_date) - 1).alias("sunday")
    return (
        drop_null_dates(new_prices)
        .select("stock", *calendar_parts(trade_date), sunday)
        .distinct()
    )


def get_affected_months(affected_weeks: DataFrame) -> list[int]:
    """Collect the months that the affected bars span. The calendar bounds the result size."""
    boundary_months = array(
        month_code(col("sunday")), month_code(date_add("sunday", 6))
    )
    bar_months = F.filter(
        boundary_months, lambda month: floor(month / 100) == col("bar_year")
    )
    return affected_weeks.select(explode(bar_months)).agg(collect_set("col")).first()[0]


def compute_changed_bars(
    stored_bars: DataFrame, prices: DataFrame, affected_weeks: DataFrame
) -> DataFrame:
    """Return the inserted and updated bars, in the output format of ``classify_changes``.

    Only the affected weeks are re-aggregated, from all their price rows. Indicators for the
    affected stocks are then recomputed from the rebuilt and stored bars, because a late-arriving
    price also changes the moving averages of later bars.
    """
    keyed_prices = prices.select("*", *calendar_parts(col("trade_date")))
    rebuilt_df = weekly_bars(
        deduplicate_prices(keyed_prices.join(affected_weeks, BAR_KEY, "left_semi"))
    )
    history_df = stored_bars.join(affected_weeks, "stock", "left_semi")
    retained_df = history_df.join(affected_weeks, BAR_KEY, "left_anti").select(
        rebuilt_df.columns
    )
    changes = classify_changes(
        history_df, with_indicators(retained_df.unionByName(rebuilt_df)), BAR_KEY
    )
    return changes.filter(col("merge_action") != "unchanged")
