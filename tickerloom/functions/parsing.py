"""Parse downloaded or display-formatted strings into dates and numbers. Invalid input yields null.

Strings are validated with a regex first, because casts also accept padding, exponents and "NaN".
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    when,
)

from tickerloom.functions.numbers import round_price

_UNSIGNED_PATTERN = r"[0-9]+(?:\.[0-9]+)?"

# Leaves enough headroom in Spark's 38-digit precision for sums and percentages to stay exact.
# Values that do not fit are never rounded: they parse as null, and callers fall back to double.
EXACT_DECIMAL = "decimal(30, 12)"
_EXCESS_SCALE_PATTERN = r"\.[0-9]{12}0*[1-9]"


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return when(text.rlike(rf"^{pattern}\z"), text)


def _extract_number(text: Column, pattern: str, kind: str, group: int = 1) -> Column:
    number = regexp_extract(text, rf"^{pattern}\z", group).try_cast(kind)
    return (
        when(~text.rlike(_EXCESS_SCALE_PATTERN), number)
        if kind == EXACT_DECIMAL
        else number
    )


def strip_units(text: Column, token: str) -> Column:
    """Remove every occurrence of a literal token, such as a currency symbol."""
    return replace(text, lit(token), lit(""))


def parse_trade_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return _null_unless_matches(text, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}").try_cast(
        "date"
    )


def parse_price(text: Column) -> Column:
    """Parse a downloaded price and round it to two decimals. Return null on double overflow."""
    price = round_price(
        _null_unless_matches(text, f"-?{_UNSIGNED_PATTERN}").try_cast("double")
    )
    return nullif(nullif(price, lit(math.inf)), lit(-math.inf))


def parse_volume(text: Column) -> Column:
    """Parse a downloaded volume, truncating any fraction. Return null on bigint overflow."""
    return substring_index(
        _null_unless_matches(text, f"-?{_UNSIGNED_PATTERN}"), ".", 1
    ).try_cast("bigint")


def rating_to_int(text: Column) -> Column:
    """Parse an integer rating, mapping the source site's "N/A" to 0."""
    return when(text == "N/A", 0).otherwise(
        _null_unless_matches(text, "[+-]?[0-9]+").try_cast("int")
    )


def parse_display_number(
    text: Column, suffix: str = "", kind: str = "double"
) -> Column:
    """Parse a display-formatted number, e.g. "-1,23,456.7", followed by the regex ``suffix``."""
    return _extract_number(
        strip_units(text, ","), f"([+-]?{_UNSIGNED_PATTERN}){suffix}", kind
    )


def crores(text: Column) -> Column:
    """Parse an amount in crores ("12.5 Cr") or lakhs ("40 L") and return it in crores."""
    return when(text.endswith(" Cr"), parse_display_number(text, " Cr")).when(
        text.endswith(" L"), parse_display_number(text, " L") / 100
    )


def percentage(text: Column) -> Column:
    """Parse a signed number with an optional percent sign, e.g. "18%" to 18."""
    return parse_display_number(regexp_replace(text, r"%\z", ""))


def parse_holding_pct(text: Column, kind: str = EXACT_DECIMAL) -> Column:
    """Parse a holding percentage, as an exact decimal by default. Signs and commas are invalid."""
    return _extract_number(text, f"({_UNSIGNED_PATTERN})%?", kind)


def parse_range_bounds(text: Column) -> tuple[Column, Column]:
    """Parse both bounds of a range such as "12-45"."""
    cleaned = strip_units(text, ",")
    pattern = f"({_UNSIGNED_PATTERN})-({_UNSIGNED_PATTERN})"
    return _extract_number(cleaned, pattern, "double", 1), _extract_number(
        cleaned, pattern, "double", 2
    )
