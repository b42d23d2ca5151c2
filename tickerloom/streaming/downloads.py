"""Monitor a running download: failure counts per time window and retry sessions per URL."""

from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    octet_length,
    timestamp_micros,
    unix_micros,
    window,
)
from pyspark.sql.types import BooleanType

from tickerloom.schemas import TIMESTAMP, LONG, TEXT, schema
from tickerloom.sources.table import KeyedTable
from tickerloom.streaming.runner import StreamingJob
from tickerloom.streaming.state import stateful_reduce_by_key

# HTTP status codes that have a dedicated count column.
COUNTED_STATUSES = {"n_ok": 200, "n_not_found": 404, "n_throttled": 429}

_FETCH_HEALTH_SCHEMA = schema(
    window_start=TIMESTAMP,
    **dict.fromkeys(
        ["n_requests", *COUNTED_STATUSES, "n_no_response", "n_other", "body_bytes"],
        LONG,
    ),
)
_RETRY_SESSIONS_SCHEMA = schema(
    url=TEXT,
    first_at=TIMESTAMP,
    last_at=TIMESTAMP,
    n_attempts=LONG,
    n_failed=LONG,
    succeeded=BooleanType(),
)


def fetch_health(
    responses: DataFrame, window_duration: str = "10 minutes"
) -> DataFrame:
    """Count batch or streaming responses by outcome in tumbling windows on ``fetched_at``."""
    status = col("http_status")
    return (
        responses.groupBy(window("fetched_at", window_duration))
        .agg(
            count("*").alias("n_requests"),
            *[
                count_if(status == code).alias(name)
                for name, code in COUNTED_STATUSES.items()
            ],
            count_if(status.isNull()).alias("n_no_response"),
            count_if(~status.isin(*COUNTED_STATUSES.values())).alias("n_other"),
            F.sum(coalesce(octet_length("body"), lit(0))).alias("body_bytes"),
        )
        .select(
            col("window.start").alias("window_start"), *_FETCH_HEALTH_SCHEMA.names[1:]
        )
    )


class FetchHealth(StreamingJob):
    """Maintains the ``fetch_health`` table. Windows never expire, as each needs one state row."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(
            KeyedTable(
                spark,
                f"{output_dir}/fetch_health",
                _FETCH_HEALTH_SCHEMA,
                ["window_start"],
            )
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return fetch_health(df)


def _merge_sessions(gap_micros: int, spans: pd.DataFrame) -> pd.DataFrame:
    """Merge sessions for the same URL that overlap or are at most ``gap_micros`` apart."""
    sessions = []
    for url, start, end, n_attempts, n_failed in sorted(spans.to_numpy().tolist()):
        if (
            sessions
            and sessions[-1][0] == url
            and start - sessions[-1][2] <= gap_micros
        ):
            _, start, prev_end, prev_attempts, prev_failed = sessions.pop()
            end = max(end, prev_end)
            n_attempts = n_attempts + prev_attempts
            n_failed = n_failed + prev_failed
        sessions.append((url, start, end, n_attempts, n_failed))
    return pd.DataFrame(sessions, columns=spans.columns)


class RetrySessions(StreamingJob):
    """Sessionizes fetch attempts per URL, including sessions that are still open.

    Spark's session windows emit a session only after the watermark closes it, and drop late rows.
    This job keeps each URL's sessions in state, so a late response can still merge two sessions.
    """

    def __init__(self, spark: SparkSession, output_dir: str, gap_seconds: int = 300):
        self._gap_seconds = gap_seconds
        super().__init__(
            KeyedTable(
                spark, f"{output_dir}/retry_sessions", _RETRY_SESSIONS_SCHEMA, ["url"]
            )
        )

    def transform(self, df: DataFrame) -> DataFrame:
        spans = df.select(
            "url",
            unix_micros("fetched_at").alias("first_at"),
            unix_micros("fetched_at").alias("last_at"),
            lit(1).cast(LONG).alias("n_attempts"),
            (~col("http_status").eqNullSafe(200)).cast(LONG).alias("n_failed"),
        )
        sessions = stateful_reduce_by_key(
            spans, partial(_merge_sessions, self._gap_seconds * 1_000_000)
        )
        return sessions.withColumns(
            {
                "first_at": timestamp_micros("first_at"),
                "last_at": timestamp_micros("last_at"),
                "succeeded": col("n_failed") < col("n_attempts"),
            }
        )
