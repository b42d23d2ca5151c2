"""Date helpers for weeks, months, quarters and request periods."""

from datetime import date, datetime, time
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_position,
    col,
    date_sub,
    dayofweek,
    dayofyear,
    inline,
    lit,
    month,
    struct,
    substring,
    trunc,
    when,
)

# Quarters are labelled by their last month, e.g. "Dec-23".
QUARTER_MONTHS = ("Mar", "Jun", "Sep", "Dec")


def week_of_year(day: Column) -> Column:
    """Return the week number, where week 1 starts on 1 January and later weeks start on Sunday.

    These are not ISO weeks: a week that spans a year boundary is split, and week 54 can occur.
    """
    return ((dayofyear(day) - dayofweek(day) + 13) / 7).cast("int")


def calendar_parts(day: Column) -> list[Column]:
    """Return the ``bar_year`` and ``bar_week`` columns for a date."""
    return [F.year(day).alias("bar_year"), week_of_year(day).alias("bar_week")]


def week_code() -> Column:
    """Return a bar's year and week as a sortable integer key, e.g. 202423."""
    return col("bar_year") * 100 + col("bar_week")


def is_in_week(day: date) -> Column:
    """Return a predicate that matches bars in the week containing ``day``."""
    return (col("bar_year") == day.year) & (col("bar_week") == week_of_year(lit(day)))


def month_code(day: Column) -> Column:
    """Return a date's year and month as a sortable integer key, e.g. 202406."""
    return F.year(day) * 100 + month(day)


def date_to_month_code(day: date) -> int:
    """Return the ``month_code`` of a Python date."""
    return day.year * 100 + day.month


def month_start(year_month: int) -> date:
    """Return the first day of the month with the given ``month_code``."""
    return date(*divmod(year_month, 100), 1)


def explode_periods(day: Column, *grains: str) -> Column:
    """Explode a date into one row per grain (e.g. "month"), truncating it to ``period_start``."""
    periods = [
        struct(lit(grain).alias("grain"), trunc(day, grain).alias("period_start"))
        for grain in grains
    ]
    return inline(array(*periods))


def quarter_number(label: Column) -> Column:
    """Convert a quarter label to a sequential index ("Mar-00" is 1), or null if it is malformed."""
    quarter_of_year = array_position(lit(list(QUARTER_MONTHS)), substring(label, 1, 3))
    year = substring(label, 5, 2).try_cast("int")
    is_valid = label.rlike(rf"^({'|'.join(QUARTER_MONTHS)})-[0-9]{{2}}\z")
    return when(is_valid, year * 4 + quarter_of_year).cast("int")


def quarter_end(quarter_index: Column) -> Column:
    """Return the last day of the quarter with the given ``quarter_number``."""
    return date_sub(add_months(lit(date(2000, 1, 1)), quarter_index * 3), 1)


def epoch_seconds(day: date, time_zone: str) -> int:
    """Return Unix seconds at the start of ``day`` in ``time_zone``, ignoring the system zone."""
    return int(datetime.combine(day, time.min, ZoneInfo(time_zone)).timestamp())


def format_screen_date(day: date) -> str:
    """Format a date as dd/mm/yyyy, the format the momentum screen expects."""
    return day.strftime("%d/%m/%Y")


def parse_screen_date(text: str) -> date:
    """Parse a date in the exact format of ``format_screen_date``, or raise ``ValueError``."""
    day = datetime.strptime(text, "%d/%m/%Y").date()
    if format_screen_date(day) != text:
        raise ValueError(f"expected a date written dd/mm/yyyy, got {text!r}")
    return day
