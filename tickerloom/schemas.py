"""Explicit schemas and keys of the market tables. Schemas are never inferred from files."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


DAY_KEY = ["stock", "trade_date"]
WEEK_KEY = ["bar_year", "bar_week"]
BAR_KEY = ["stock", *WEEK_KEY]
STOCK_KEY = ["stock_name"]
QUARTER_KEY = ["stock_name", "quarter_label"]

OHLC = ["open_price", "high_price", "low_price", "close_price"]
PRICE_COLUMNS = [*OHLC, "adj_close"]
DAY_VALUE_COLUMNS = [*PRICE_COLUMNS, "volume"]
BAR_PRICE_COLUMNS = ["week_open", "week_high", "week_low", "week_close"]
EARNINGS_VALUE_COLUMNS = ["eps", "eps_pct_chg", "sales_in_cr", "sales_pct_chg"]

# Maps the summary labels on a company page to column names, in page order.
SUMMARY_LABELS = {
    "Market Capitalization": "market_capitalization",
    "Sales": "annual_sales",
    "Shares in Float": "shares_in_float",
    "No of Funds": "no_of_funds",
    "Shares held by Funds": "shares_held_by_funds",
    "Yield": "dividend_yield",
    "Book Value": "book_value",
    "U/D Vol Ratio": "ud_vol_ratio",
    "LTDebt/Equity": "ltdebt_equity",
    "Alpha": "alpha",
    "Beta": "beta",
    "Master Score": "master_score",
    "EPS Rating": "eps_rating",
    "Price Strength": "price_strength",
    "Acc/Dis Rating": "buyers_demand",
    "Group Rank": "group_rank_out_of_197",
    "EPS Growth Rate": "eps_growth_rate",
    "Earnings Stability": "earnings_stability",
    "P/E Ratio": "pe_ratio",
    "5-Year P/E Range": "pe_range_5y",
    "Return on Equity": "return_on_equity",
    "Cash Flow (INR)": "cash_flow",
}

# Summary metrics stored as integers; all others are kept as display strings.
RATING_COLUMNS = [
    "master_score",
    "eps_rating",
    "price_strength",
    "group_rank_out_of_197",
    "earnings_stability",
    "pe_ratio",
]

# Maps the owner classes on a company page, with spaces removed, to column names.
OWNER_CLASSES = {
    "FinancialInstitutions/Banks": "financial_institutions_banks",
    "ForeignPortfolioInvestors": "foreign_portfolio_investors",
    "IndividualInvestors": "individual_investors",
    "InsuranceCompanies": "insurance_companies",
    "MutualFunds": "mutual_funds",
    "Others": "other_owners",
    "Promoters": "promoters",
}
OWNER_COLUMNS = list(OWNER_CLASSES.values())

_DAY_FIELDS = {
    "stock": TEXT,
    "trade_date": DATE,
    **dict.fromkeys(PRICE_COLUMNS, DOUBLE),
    "volume": LONG,
}
_BAR_FIELDS = {
    "stock": TEXT,
    "bar_year": INT,
    "bar_week": INT,
    **dict.fromkeys(BAR_PRICE_COLUMNS, DOUBLE),
}
_METRIC_FIELDS = {
    name: INT if name in RATING_COLUMNS else TEXT for name in SUMMARY_LABELS.values()
}
_EARNINGS_FIELDS = dict.fromkeys([*QUARTER_KEY, *EARNINGS_VALUE_COLUMNS], TEXT)
_OWNERSHIP_FIELDS = dict.fromkeys([*QUARTER_KEY, *OWNER_COLUMNS], TEXT)

# Output schemas of the load jobs: one row per key.
PRICE_SCHEMA = schema(**_DAY_FIELDS)
SOURCED_PRICE_SCHEMA = schema(**_DAY_FIELDS, response_id=LONG)
BAR_SCHEMA = schema(**_BAR_FIELDS)
SMA_BAR_SCHEMA = schema(**_BAR_FIELDS, sma_30=DOUBLE, weeks_above=INT)
INDICATOR_SCHEMA = schema(
    **_BAR_FIELDS, sma_30=DOUBLE, pct_diff=DOUBLE, range_pct=DOUBLE, weeks_above=INT
)
SUMMARY = schema(stock_name=TEXT, **_METRIC_FIELDS)
SOURCED_SUMMARY_SCHEMA = schema(stock_name=TEXT, **_METRIC_FIELDS, page_seq=LONG)
EARNINGS = schema(**_EARNINGS_FIELDS)
OWNERSHIP = schema(**_OWNERSHIP_FIELDS)

# Input schemas. A leading bigint column is a unique sequence number in ingestion order.
INPUT_SCHEMAS = {
    "symbols": schema(
        list_position=LONG, symbol=TEXT, security_code=TEXT, company_name=TEXT
    ),
    "url_registry": schema(entry_no=LONG, stock_name=TEXT, stock_url=TEXT),
    "invalid_symbols": schema(stock_name=TEXT),
    "listing_probes": schema(
        probe_id=LONG, url=TEXT, http_status=INT, fetch_error=TEXT, fetched_at=TIMESTAMP
    ),
    "price_responses": schema(
        response_id=LONG,
        url=TEXT,
        http_status=INT,
        body=TEXT,
        fetch_error=TEXT,
        fetched_at=TIMESTAMP,
    ),
    "daily_prices": schema(seq=LONG, **_DAY_FIELDS, fetched_at=TIMESTAMP),
    "stock_pages": schema(seq=LONG, lookup_key=TEXT, html=TEXT, fetched_at=TIMESTAMP),
    "stock_summary": schema(
        seq=LONG, stock_name=TEXT, **_METRIC_FIELDS, fetched_at=TIMESTAMP
    ),
    "quarterly_earnings": schema(seq=LONG, **_EARNINGS_FIELDS, fetched_at=TIMESTAMP),
    "quarterly_ownership": schema(seq=LONG, **_OWNERSHIP_FIELDS, fetched_at=TIMESTAMP),
    "ownership_wide": schema(
        seq=LONG,
        stock_name=TEXT,
        owner_name=TEXT,
        **dict.fromkeys(["sep_22", "jun_22", "mar_22", "dec_21", "sep_21"], TEXT),
        fetched_at=TIMESTAMP,
    ),
}
