"""Market and data provider constants, used as default arguments by jobs."""

from datetime import date, datetime, timezone

# Identifiers of the benchmark index in the symbol list, download URLs and price tables.
INDEX_SYMBOL = "^NSEI"
INDEX_TICKER = "%5ENSEI"
BENCHMARK = "NIFTY_50"

# Exchange ticker suffixes, primary exchange first.
EXCHANGES = ("NS", "BO")
TIME_ZONE = "Asia/Kolkata"

PRICE_URL = (
    "https://quotes.example/download/{ticker}?period1={start}&period2={end}&interval=1d"
)
PAGE_URL = "https://markets.example/company/{key}"

# Title of the placeholder page that the ratings site returns for an unknown key.
PLACEHOLDER_TITLE = "Stock Share Price - Example Markets"

# Date range requested by a full price download.
HISTORY_START = date(2022, 1, 1)
HISTORY_END = date(2024, 6, 15)

# Ratings fetched before this timestamp are stale and need a refresh.
RATINGS_CUTOFF = datetime(2024, 3, 3, tzinfo=timezone.utc)
