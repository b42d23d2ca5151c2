"""Download a DataFrame of URLs on the executors through a caller-supplied transport.

Requests are sent in batches, and each batch is written atomically to a single file as soon as it
is downloaded. One Spark job can therefore handle any number of batches, and neither a restart nor
a task retry fetches a saved batch again.
"""

import time
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import count, groupby, islice
from typing import Any
from urllib.error import HTTPError
from urllib.request import Request, urlopen
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerloom.operators.frames import iter_batch_slices
from tickerloom.operators.universe import with_batch_number
from tickerloom.schemas import TIMESTAMP, INT, LONG, TEXT, schema
from tickerloom.sources.folder import Folder, get_task_filesystem

OUTCOME = schema(
    attempts=INT,
    http_status=INT,
    body=TEXT,
    fetch_error=TEXT,
    reply_id=LONG,
    fetched_at=TIMESTAMP,
)


class AbortRetries(Exception):
    """Raised by a transport to stop retrying a URL. The previous attempt's outcome is kept."""


@dataclass(frozen=True)
class FetchResponse:
    """The outcome of one attempt: a status and body, or an error if no response was received.

    Recorded responses also carry an ID and a timestamp. Live responses are timestamped on receipt.
    """

    http_status: int | None = None
    body: str | None = None
    fetch_error: str | None = None
    reply_id: int | None = None
    fetched_at: datetime | None = None


# Takes a request row, which has at least "url", and the 1-based attempt number. Any exception
# other than AbortRetries counts as a failed attempt.
Transport = Callable[[Mapping[str, Any], int], FetchResponse]
FetchCall = tuple[dict, Transport]


@dataclass(frozen=True)
class FetchPolicy:
    """Retry, batching and rate limit settings for a provider.

    ``batches_at_once`` is the number of download tasks, and so the number of batches that an
    interruption can lose. ``concurrency`` limits in-flight requests across all tasks.
    ``max_attempts`` applies per request; with ``None``, only a final status or ``AbortRetries``
    ends the retries.
    """

    max_attempts: int | None = 5
    batch_size: int = 70
    batches_at_once: int = 1
    concurrency: int = 70
    batch_pause_seconds: float = 10.0
    retry_pause_seconds: float = 30.0
    final_statuses: tuple[int, ...] = (200, 404)

    def __post_init__(self) -> None:
        limits = (
            self.max_attempts,
            self.batch_size,
            self.batches_at_once,
            self.concurrency,
        )
        if any(limit is not None and limit < 1 for limit in limits):
            raise ValueError(
                "attempts, batch size, batches and concurrency must be positive"
            )


@dataclass(frozen=True)
class Provider:
    """A source of responses.

    ``attach`` may add rows and columns to a DataFrame of ``request`` structs. On the executors,
    ``calls`` then converts those rows, in sorted order, into (request, transport) pairs.
    """

    attach: Callable[[DataFrame, FetchPolicy], DataFrame]
    calls: Callable[[Iterator[dict]], Iterator[FetchCall]]
    in_threads: bool = True


def http_transport(
    headers: Mapping[str, str] | None = None, timeout: float = 40.0
) -> Transport:
    """Create a transport that sends plain GET requests and rejects non-HTTP(S) URLs."""

    def send_request(request: Mapping[str, Any], attempt: int) -> FetchResponse:
        http_request = Request(request["url"], headers=dict(headers or {}))
        if http_request.type not in ("http", "https"):
            raise AbortRetries
        try:
            response = urlopen(http_request, timeout=timeout)
        except HTTPError as error_response:
            response = error_response
        with response:
            return FetchResponse(
                response.status, response.read().decode(errors="replace")
            )

    return send_request


def _fetch_with_retries(
    request: Mapping[str, Any], transport: Transport, policy: FetchPolicy
) -> dict:
    attempts = 0
    response = FetchResponse(fetch_error="not requested")
    for attempt in islice(count(1), policy.max_attempts):
        if attempt > 1 and policy.retry_pause_seconds:
            time.sleep(policy.retry_pause_seconds)
        try:
            response = transport(request, attempt)
        except AbortRetries:
            break
        except Exception as error:
            response = FetchResponse(fetch_error=str(error) or type(error).__name__)
        attempts = attempt
        if response.http_status in policy.final_statuses:
            break
    fetched_at = response.fetched_at or datetime.now(timezone.utc)
    return {**request, "attempts": attempts, **vars(response), "fetched_at": fetched_at}


def _as_provider(transport: Transport | Provider | None) -> Provider:
    if isinstance(transport, Provider):
        return transport
    send = transport or http_transport()
    return Provider(
        lambda df, _: df, lambda rows: ((row["request"], send) for row in rows)
    )


class _LandingZone:
    """A directory of saved batches. Each row has the request columns and the ``OUTCOME`` columns."""

    def __init__(self, path: str, requests: DataFrame):
        self._spark = requests.sparkSession
        self._keys = requests.drop("batch_no").columns
        self._schema = StructType(
            [*requests.select(self._keys).schema, *OUTCOME]
        ).toNullable()
        self._folder = Folder(self._spark, path)
        self._folder.create()

    def _read(self) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(self._folder.path)

    def missing(self, requests: DataFrame) -> DataFrame:
        return requests.join(self._read(), self._keys, "left_anti")

    def outcomes(self, requests: DataFrame) -> DataFrame:
        return self._read().join(requests, self._keys, "left_semi")

    def download(
        self, batched_requests: DataFrame, provider: Provider, policy: FetchPolicy
    ) -> None:
        n_tasks = min(policy.batches_at_once, policy.concurrency)
        uri = self._folder.uri()
        run_id = uuid4().hex
        arrow_schema = to_arrow_schema(self._schema)
        build_calls = provider.calls
        use_threads = provider.in_threads

        def save_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, root = get_task_filesystem(uri)
            calls = build_calls(
                row for batch in iter_batch_slices(batches) for row in batch.to_pylist()
            )
            with ThreadPoolExecutor(policy.concurrency // n_tasks) as pool:
                map_fn = pool.map if use_threads else map
                for batch_no, batch in groupby(calls, lambda call: call[0]["batch_no"]):
                    target_path = f"{root}/batch-{batch_no:09d}-{run_id}.parquet"
                    if fs.get_file_info(target_path).is_file:
                        continue
                    time.sleep(policy.batch_pause_seconds)
                    rows = list(
                        map_fn(lambda call: _fetch_with_retries(*call, policy), batch)
                    )
                    temp_path = f"{root}/_draft-{uuid4().hex}"
                    pq.write_table(
                        pa.Table.from_pylist(rows, arrow_schema),
                        temp_path,
                        filesystem=fs,
                    )
                    fs.move(temp_path, target_path)
            yield from ()

        requests = batched_requests.select(
            struct("batch_no", *self._keys).alias("request")
        )
        prepared = provider.attach(requests, policy)
        partition_id = pmod(col("request.batch_no"), lit(n_tasks)).cast("int")
        partitioned = prepared.repartitionById(
            n_tasks, partition_id
        ).sortWithinPartitions(prepared.columns)
        partitioned.mapInArrow(save_batches, "done int").write.format("noop").mode(
            "append"
        ).save()


def fetch_batches(
    requests: DataFrame,
    transport: Transport | Provider | None,
    landing_path: str,
    policy: FetchPolicy = FetchPolicy(),
) -> DataFrame:
    """Fetch requests missing from the landing zone, and return all requests with their outcomes.

    ``requests`` must have url and batch_no, may have other non-null columns, and must not contain
    duplicates. Failures are recorded as rows and never stop other requests.
    """
    landing_zone = _LandingZone(landing_path, requests)
    landing_zone.download(
        landing_zone.missing(requests), _as_provider(transport), policy
    )
    return landing_zone.outcomes(requests)


def fetch_payloads(
    requests: DataFrame,
    transport: Transport | Provider | None,
    landing_path: str,
    policy: FetchPolicy = FetchPolicy(),
) -> DataFrame:
    """Deduplicate and batch the requests, then fetch them as in ``fetch_batches``."""
    landing_zone = _LandingZone(landing_path, requests)
    requests = requests.distinct()
    pending = with_batch_number(
        landing_zone.missing(requests), "url", policy.batch_size
    )
    landing_zone.download(pending, _as_provider(transport), policy)
    return landing_zone.outcomes(requests)
