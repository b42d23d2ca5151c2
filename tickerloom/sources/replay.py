"""Replay recorded responses to dry-run or reproduce a download without network access."""

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, when

from tickerloom.operators.skew import salted_join, with_group_aggregates
from tickerloom.sources.fetch import (
    FetchCall,
    FetchPolicy,
    AbortRetries,
    Provider,
    FetchResponse,
    Transport,
)


def _iter_replay_calls(rows: Iterator[dict]) -> Iterator[FetchCall]:
    """Yield each request with a transport that reads its rows lazily, to limit task memory use."""

    def make_transport(request_rows: Iterator[dict]) -> Transport:
        def replay(request: dict, attempt: int) -> FetchResponse:
            if response := next(request_rows, {}).get("reply"):
                return FetchResponse(**response)
            raise AbortRetries

        return replay

    for request, request_rows in groupby(rows, itemgetter("request")):
        yield request, make_transport(request_rows)


def build_replay_provider(
    responses: DataFrame, join_key_fn: Callable[[Column], Column] = lambda url: url
) -> Provider:
    """Build a provider that replays a URL's responses, one per attempt, until they are exhausted.

    ``responses`` must contain ``url`` and the ``FetchResponse`` fields, and is replayed in
    ``reply_id`` order. ``join_key_fn`` extracts the part of the URL to match on.
    """

    def attach_responses(requests: DataFrame, policy: FetchPolicy) -> DataFrame:
        reply_id = col("reply.reply_id")
        response_struct = struct(
            "reply_id", "http_status", "body", "fetch_error", "fetched_at"
        )
        recorded_df = responses.select(
            join_key_fn(col("url")).alias("subject"), response_struct.alias("reply")
        )
        first_terminal_id = F.min(
            when(col("reply.http_status").isin(*policy.final_statuses), reply_id)
        )
        replayable_df = with_group_aggregates(
            recorded_df, ["subject"], ["reply.reply_id"], final=first_terminal_id
        ).filter(isnull("final") | (reply_id <= col("final")))
        keyed_requests_df = requests.withColumn(
            "subject", join_key_fn(col("request.url"))
        )
        joined_df = salted_join(
            keyed_requests_df,
            replayable_df.drop("final"),
            ["subject"],
            ["request"],
            "left",
        )
        return joined_df.select("request", "reply")

    return Provider(attach_responses, _iter_replay_calls, in_threads=False)
