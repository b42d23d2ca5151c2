"""A small market dataset of edge cases, plus helpers for building other test datasets.

All companies, pages and malformed downloads are synthetic.
"""

import random
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tickerloom.market import PLACEHOLDER_TITLE, PRICE_URL
from tickerloom.operators.price_csv import PRICE_HEADER
from tickerloom.schemas import (
    DAY_VALUE_COLUMNS,
    EARNINGS_VALUE_COLUMNS,
    INPUT_SCHEMAS,
    LONG,
    OWNER_COLUMNS,
    RATING_COLUMNS,
    SUMMARY_LABELS,
)

FETCHED_AT = datetime(2024, 3, 2, 2, tzinfo=timezone.utc)

# Names that differ only in case or whitespace, sort differently by code point than by UTF-16 code
# unit, or have special meaning in URLs, paths and CSV.
EDGE_CASE_NAMES = [
    "abc",
    "ABC",
    " ABC",
    "A&B",
    "A?B",
    "NA",
    "",
    "_X:*",
    "X^NSEI",
    "Ａ",
    "\U0001d400",
]
REGULAR_NAMES = [f"S{number:02d}" for number in range(12)]
EDGE_CASE_CELLS = [
    None,
    "",
    "N/A",
    "–",
    " 5",
    "5\n",
    "1e3",
    ".5",
    "5.",
    "+7",
    "-0",
    "1,2,3.50",
    "4%%",
]


def write_tables(output_dir: Path, **tables: Iterable[dict]) -> str:
    """Write Parquet inputs, defaulting sequence numbers and fetch times. Other missing fields are null."""
    output_dir.mkdir(exist_ok=True)
    for name, rows in tables.items():
        sequence_columns = [
            field.name for field in INPUT_SCHEMAS[name][:1] if field.dataType == LONG
        ]
        records = [
            {**dict.fromkeys(sequence_columns, 2 * i), "fetched_at": FETCHED_AT, **row}
            for i, row in enumerate(rows)
        ]
        table = pa.Table.from_pylist(records, to_arrow_schema(INPUT_SCHEMAS[name]))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def day(stock: str, trade_date: date | None, close: float, **overrides: object) -> dict:
    """Build a daily price row with open = close, high = close + 1 and low = close - 1."""
    prices = [round(close + offset, 2) for offset in (0, 1, -1, 0, 0)]
    values = dict(zip(DAY_VALUE_COLUMNS, [*prices, 100]))
    return {"stock": stock, "trade_date": trade_date, **values, **overrides}


def make_weekly_prices(
    stock: str, closes: list[float], start_date: date = date(2024, 1, 5)
) -> list[dict]:
    return [
        day(stock, start_date + timedelta(weeks=i), close)
        for i, close in enumerate(closes)
    ]


def price_url(ticker: str, start: int = 1640975400, end: int = 1718389800) -> str:
    return PRICE_URL.format(ticker=ticker, start=start, end=end)


def make_response(ticker: str, *lines: str, **overrides: object) -> dict:
    body = "\n".join([PRICE_HEADER, *lines])
    return {"url": price_url(ticker), "http_status": 200, "body": body, **overrides}


def page(
    key: str,
    title: str = "Company",
    summary: Sequence[tuple[str, str]] = (("Master Score", "80"),),
    ownership: Sequence[Sequence[str]] | None = (
        ("Owner Name", "Mar-24"),
        ("Promoters", "51%"),
    ),
    earnings: Sequence[Sequence[str]] | None = (
        ("Mar-24", "5.1", "+10%", "900", "-2%", ""),
    ),
    extra: str = "",
) -> dict:
    def render_table(
        table_id: str, headers: Sequence[str], rows: Sequence[Sequence[str]]
    ) -> str:
        lines = ["".join(f"<th>{header}</th>" for header in headers)]
        lines += ["".join(f"<td>{cell}</td>" for cell in row) for row in rows]
        return f'<table id="{table_id}">{"".join(f"<tr>{line}</tr>" for line in lines)}</table>'

    html = f"<title>{title}</title>{extra}"
    for label, value in summary:
        html += f'<div class="details">{label}</div><div class="value">{value}</div>'
    if ownership is not None:
        html += render_table("chartTable", ownership[0], ownership[1:])
    if earnings is not None:
        html += render_table(
            "formattedSalesAndEarningTable", ["Date", "EPS", "%Chg"], earnings
        )
    return {"lookup_key": key, "html": html}


def _prices(rng: random.Random) -> list[dict]:
    dates = [date(2022, 10, 1) + timedelta(days) for days in range(616)]
    dates = [dt for dt in dates if dt.weekday() < 5 or rng.random() < 0.03]
    market_returns = [rng.gauss(0.001, 0.008) for _ in dates]
    rows = []
    for i, stock in enumerate(["NIFTY_50", *REGULAR_NAMES, *EDGE_CASE_NAMES]):
        close = 100.0
        coverage = (0.97, 1.0, 0.9, 0.3)[i % 4]
        for dt, market_return in zip(dates, market_returns):
            close *= 1 + market_return + rng.gauss(0, 0.002 * (i % 5))
            outside_index_range = not date(2023, 1, 20) < dt < date(2024, 5, 20)
            if rng.random() > coverage or (stock == "NIFTY_50" and outside_index_range):
                continue
            row = day(
                stock, dt, close, volume=rng.choice([0, None, -5, 70, 900, 2**33])
            )
            if i % 2 == 0 and rng.random() < 0.1:
                row[rng.choice(DAY_VALUE_COLUMNS[:5])] = rng.choice(
                    [None, None, 0.0, -0.0, -3.0]
                )
            rows.append(row)
    rows += [
        {**row, "stock": clone}
        for clone in ("T1", "T2")
        for row in rows
        if row["stock"] == "S00"
    ]
    rows += [day("FLAT", dt, 50) for dt in dates]
    rows += [day("BELOW", dt, -10 - i % 7 / 100) for i, dt in enumerate(dates[::3])]
    rows += [day("ZERO", dt, 0, low_price=0.0) for dt in dates[::5]]
    rows += [
        day("OLD", dt, 7)
        for dt in (date(1969, 12, 31), date(2000, 12, 31), date(2001, 1, 1))
    ]
    rows += [
        day("UNDATED", None, 1),
        day("S01", None, 9999),
        day("S02", dates[200], 5000),
    ]
    late_fetched_at = datetime(2024, 6, 1, tzinfo=timezone.utc)
    rows_to_correct = [
        row for row in rows if row["stock"] in ("NIFTY_50", "S03", "ABC")
    ]
    rows += [
        {**row, "high_price": None, "fetched_at": late_fetched_at}
        for row in rng.sample(rows_to_correct, 60)
    ]
    rows += rng.sample(rows_to_correct, 200)
    rows += [
        day("LATE", dt, 20 + i, fetched_at=late_fetched_at)
        for i, dt in enumerate(dates[-9:])
    ]
    return rows


def _make_responses() -> list[dict]:
    valid_line = "2024-06-10,1.015,2.675,0.125,0.545,1.005,1200.9"
    rows = [
        make_response(
            "S00.NS", valid_line, "2024-06-11,1,1,1,1,1,5", "2024-06-11,2,2,2,2,2,0", ""
        ),
        make_response(
            "S00.BO",
            "2024-06-10,3,3,3,3,3,null",
            "2024-06-07,-3,,NaN,1e3, 4,-0.5,extra",
        ),
        make_response(
            "S01.NS",
            "",
            "2024-02-30,1,1,1,1,1,1",
            "2024-6-1,1,1,1,1,1,1",
            "2024-06-12,1,1",
        ),
        make_response(
            "S01.NS", "0000-01-01,1,1,1,1,1,1", " 2024-06-12,1,1,1,1,1,1", ",,,,,,", " "
        ),
        make_response(
            "S02.NS", f"2024-06-12,{'9' * 400},{'9' * 308},+1,1.,.5,{'9' * 19}"
        ),
        make_response(
            "S03.NS",
            body=f"{PRICE_HEADER},More\r\n{valid_line}\r\n\r\n2024-06-11,1,1,1,1,1,7\r",
        ),
        make_response(
            "FLAT.NS", "2024-06-07,50,51,49,50,50,100", "2024-06-06,50,51,49,50,50,101"
        ),
        make_response("%5ENSEI", valid_line),
        make_response("STRAY.NS", valid_line),
        make_response("S04.NS"),
        make_response("S05.NS", body=None),
        make_response("S05.NS", body=""),
        make_response("S05.NS", body="﻿Date,Open ₹\x00"),
        make_response("", valid_line, url="no-query"),
        *[make_response(f"{name}.NS", valid_line) for name in EDGE_CASE_NAMES],
    ]
    attempts = [
        (0, None),
        (900, 429),
        (1200, 503),
        (0, 204),
        (1500.000001, 404),
        (300, 200),
    ]
    for seconds, status in attempts:
        fetched_at = FETCHED_AT + timedelta(seconds=seconds)
        error = None if status else "timed out"
        rows.append(
            make_response(
                "S06.NS", http_status=status, fetched_at=fetched_at, fetch_error=error
            )
        )
    rows.append(
        make_response(
            "S06.NS", valid_line, fetched_at=FETCHED_AT + timedelta(seconds=600)
        )
    )
    return rows + [
        make_response("S07.NS", http_status=status) for status in (503, None)
    ]


def _make_pages() -> list[dict]:
    full_summary = [
        (label, f"INR {i} of 197") for i, label in enumerate(SUMMARY_LABELS)
    ]
    edge_case_ratings = ["N/A", "12.5", "1,234", "", "-4", "9" * 12]
    rating_labels = [
        label for label, name in SUMMARY_LABELS.items() if name in RATING_COLUMNS
    ]
    return [
        {"lookup_key": "S00", "html": None},
        {"lookup_key": "S00", "html": ""},
        {"lookup_key": "S00", "html": "<h1>Back soon</h1>"},
        page(
            "S00", summary=[("Group Rank", "45 of 197"), *full_summary, ("Other", "1")]
        ),
        page("S00", summary=[("Master Score", "1")]),
        page("S01", summary=list(zip(rating_labels, edge_case_ratings))),
        page("S02", PLACEHOLDER_TITLE),
        page("S02"),
        page("S03", f"&nbsp;{PLACEHOLDER_TITLE}\n"),
        page("003", PLACEHOLDER_TITLE),
        page("004"),
        page("S05", summary=[]),
        page("S06", extra='<div class="details">Lonely</div>'),
        page("S07", ownership=None),
        page("S08", ownership=[["Owner Name"]]),
        page("S09", ownership=[["Owner Name", "No Data"], ["Promoters", "-"]]),
        page("S10", earnings=None),
        page(
            "S11",
            title="",
            ownership=[
                ["Owner Name", "Dec-23", "Dec-23", "", "Jun-22"],
                ["Mutual Funds"],
                [],
                ["Mutual  Funds", "", "2%", "3%"],
                ["MutualFunds", "4%", "5%", "6%", "7%", "surplus"],
                ["promoters", "1%"],
            ],
            earnings=[
                [],
                ["x"],
                ["Dec-23", ""],
                ["Dec-23", "2", ""],
                ["", "1", ""],
                list("abcdefgh"),
            ],
        ),
        page(
            "002",
            extra="<!-- <div class=value>1</div> --><DIV title='>' CLASS='values'>2</DIV>",
        ),
        *[page(name) for name in EDGE_CASE_NAMES[::2]],
    ]


def _make_fundamentals(rng: random.Random) -> dict[str, list[dict]]:
    def maybe_corrupt(value: str) -> str | None:
        return rng.choice(EDGE_CASE_CELLS) if rng.random() < 0.12 else value

    quarters = [
        f"{month}-{year}" for year in (22, 23) for month in ("Mar", "Jun", "Sep", "Dec")
    ]
    labels = [*quarters, "", "DEC-23", "Dec-23*", "Dec-24\n", "Jan-24", "Mar-00"]
    metric_values = ["1,23,456.7 Cr", "40 L", "-3 Cr", "5Cr", "5 C,r"]
    metric_values += ["18%", "18%,", "12-45", "1,2.5-3", "-1-2"]
    owners = ["Promoters", "Mutual Funds", "Mutual  Funds", "promoters", None]
    tables = {"stock_summary": [], "quarterly_earnings": [], "quarterly_ownership": []}
    tables["ownership_wide"] = []
    for name in [
        *REGULAR_NAMES,
        *EDGE_CASE_NAMES,
        "T1",
        "T2",
        "FLAT",
        "^NSEI",
    ] + REGULAR_NAMES[:4]:
        stock = {
            "stock_name": name,
            "fetched_at": FETCHED_AT + timedelta(hours=rng.randrange(44)),
        }
        summary = {
            metric: maybe_corrupt(rng.choice(metric_values))
            for metric in SUMMARY_LABELS.values()
        }
        summary |= {
            rating: rng.choice([None, 0, 80, 80, 95, 95]) for rating in RATING_COLUMNS
        }
        has_fixed_group = name in ("S00", "T1", "T2", "FLAT")
        group = 7 if has_fixed_group else rng.choice([7, 7, 7, 7, -1, 0, None])
        tables["stock_summary"].append(
            {**stock, **summary, "group_rank_out_of_197": group}
        )
        for i, label in enumerate([*labels, None]):
            quarter = {**stock, "quarter_label": label}
            if rng.random() < 0.93:
                values = {
                    column: maybe_corrupt(f"{(i - 1) * 0.1:.2f}")
                    for column in EARNINGS_VALUE_COLUMNS
                }
                tables["quarterly_earnings"].append({**quarter, **values})
            if label is not None and rng.random() < 0.9:
                shares = [10.1, 10.2, 10.3, 10.4, i / 10, 8.1, 50.0]
                values = {
                    owner: maybe_corrupt(f"{share}%")
                    for owner, share in zip(OWNER_COLUMNS, shares)
                }
                tables["quarterly_ownership"].append({**quarter, **values})
        for owner in owners:
            cells = {
                column: rng.choice([None, "", "1%", "2%"])
                for column in ("sep_22", "sep_21")
            }
            tables["ownership_wide"].append({**stock, "owner_name": owner, **cells})
    return tables


def build_edge_case_tables() -> dict[str, list[dict]]:
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(5)
    symbol_codes = [
        ("^NSEI", None),
        *[(name, f"0{name[1:]}") for name in REGULAR_NAMES],
    ]
    symbol_codes += [
        (name, f"9{i + offset}")
        for i, name in enumerate(EDGE_CASE_NAMES)
        for offset in (0, 1)
    ]
    symbol_codes += [
        (None, "000"),
        (None, "001"),
        ("S02", "004"),
        ("E1", ""),
        ("E2", ""),
        ("^NSEI", "1"),
    ]
    company_names = [
        'Comma, "Quote" Ltd',
        " Two\r\nlines\n",
        "कंपनी",
        "NA",
        "",
        "a\\",
        None,
    ]
    registry = [
        (name, price_url(f"{name}.NS", 1, 1640975400))
        for name in [*REGULAR_NAMES, *EDGE_CASE_NAMES]
    ]
    registry += [
        ("S00", price_url("S00.BO")),
        ("S00", price_url("S00.BO")),
        ("ALIAS", price_url("S00.NS")),
        (
            "FLAT",
            "https://quotes.example/download/FLAT.NS?xperiod1=5&period2=&period1=7#top",
        ),
        ("^NSEI", price_url("%5ENSEI")),
        ("AMP", "https://quotes.example/download/A&period1=3.NS?interval=1d"),
        ("BARE", "no-query"),
        (None, price_url("STRAY.NS")),
        ("NO_URL", None),
    ]
    probes = [
        ("S00.NS", 200),
        ("S00.BO", 200),
        ("S01.NS", 404),
        ("S01.BO", 200),
        ("S02.NS", 204),
    ]
    probes += [("A&B.NS", None), ("A&B.NS", 200), ("%5ENSEI", 404), ("^NSEI.NS", 200)]
    return {
        "symbols": [
            {
                "symbol": symbol,
                "security_code": code,
                "company_name": company_names[i % len(company_names)],
            }
            for i, (symbol, code) in enumerate(symbol_codes)
        ],
        "url_registry": [
            {"stock_name": name, "stock_url": url} for name, url in registry
        ],
        "invalid_symbols": [
            {"stock_name": name} for name in ("S02", "S02", None, "abc", "GONE")
        ],
        "listing_probes": [
            {"url": price_url(ticker), "http_status": status}
            for ticker, status in probes
        ],
        "price_responses": _make_responses(),
        "daily_prices": _prices(rng),
        "stock_pages": _make_pages(),
        **_make_fundamentals(rng),
    }
