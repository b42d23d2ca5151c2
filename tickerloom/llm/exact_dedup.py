"""Exact deduplication by exchanging Golomb-coded fingerprints (Sanders, Schlag and Müller, 2013).

1. Each partition sorts short fingerprints of its texts and sends each owner the compressed
   fingerprints in that owner's range. This takes two to four bytes per document.
2. Each owner responds to every message with a bitmap of the fingerprints it received more than once.
3. The partitions rescan their texts along with the responses. Only duplicate candidates are
   shuffled, and they are compared byte by byte, so fingerprint collisions never affect the result.

Responses are written to a shared folder, from which each task, or its retry, reads its own. Texts
with a unique fingerprint are therefore never shuffled, and nothing is broadcast.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tickerloom.llm import arrays, golomb
from tickerloom.operators.skew import salted_join
from tickerloom.sources.folder import Folder, read_partition_in_task
from tickerloom.sources.scratch import materialize, new_scratch_path

_BATCHES_PER_ROUND = 50
_MESSAGE_SCHEMA = "sender long, round long, owner long, code binary"
_RESPONSE_SCHEMA = "sender long, round long, owner long, bitmap binary"


@dataclass(frozen=True)
class _FingerprintExchange:
    """Executor-side steps of the exchange. Owner n handles the range [n * span, (n + 1) * span)."""

    folder_uri: str
    n_owners: int
    span: int
    fold_case: bool

    def normalised(self, batch: pa.RecordBatch) -> pa.Array:
        texts = batch["text"].fill_null("")
        return pc.ascii_lower(texts) if self.fold_case else texts

    def fingerprints(self, texts: pa.Array) -> np.ndarray:
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, arrays.iter_byte_views(texts)), np.uint64
        )
        return (hashes % np.uint64(self.n_owners * self.span)).astype(np.int64)

    def send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sender = TaskContext.get().partitionId()
        batch_fingerprints = (
            self.fingerprints(self.normalised(batch)) for batch in batches if len(batch)
        )
        for round_no, round_fingerprints in enumerate(
            batched(batch_fingerprints, _BATCHES_PER_ROUND)
        ):
            distinct, counts = arrays.count_unique_keys(
                np.concatenate(round_fingerprints)
            )
            # Two occurrences are enough to flag a duplicate, so cap the count to avoid owner skew.
            owner_ids, offsets = np.divmod(
                np.repeat(distinct, np.minimum(counts, 2)), self.span
            )
            owners, starts = np.unique(owner_ids, return_index=True)
            yield pa.record_batch(
                {
                    "sender": np.full(len(owners), sender),
                    "round": np.full(len(owners), round_no),
                    "owner": owners,
                    "code": [
                        golomb.encode(values)
                        for values in np.split(offsets, starts[1:])
                    ],
                }
            )

    def answer(self, messages: pa.Table) -> pa.Table:
        received = [golomb.decode(encoded) for encoded in messages["code"].to_pylist()]
        is_duplicate = pd.Index(np.concatenate(received)).duplicated(keep=False)
        message_masks = np.split(
            is_duplicate, np.cumsum([len(values) for values in received[:-1]])
        )
        bitmaps = pa.array([np.packbits(bits).tobytes() for bits in message_masks])
        return messages.select(["sender", "round", "owner"]).append_column(
            "bitmap", bitmaps
        )

    def _own_mail(self, subdir: str) -> list[dict]:
        messages = read_partition_in_task(
            self.folder_uri, f"{subdir}/sender={TaskContext.get().partitionId()}"
        )
        return sorted(
            messages.to_pylist() if messages else [], key=itemgetter("round", "owner")
        )

    def _cleared(self) -> pd.Index:
        """Return the fingerprints sent by this partition that are unique across the whole table."""
        unique_fingerprints = [np.empty(0, np.int64)]
        for message, response in zip(
            self._own_mail("sent"), self._own_mail("answers"), strict=True
        ):
            offsets = golomb.decode(message["code"])
            is_duplicate = np.unpackbits(
                np.frombuffer(response["bitmap"], np.uint8), count=len(offsets)
            )
            unique_fingerprints.append(
                message["owner"] * self.span + offsets[is_duplicate == 0]
            )
        return pd.Index(np.concatenate(unique_fingerprints))

    def mark(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Flag and keep the text of every row not known to be unique, in case it changed partition."""
        unique_fingerprints = self._cleared()
        for batch in batches:
            texts = self.normalised(batch)
            is_candidate = unique_fingerprints.get_indexer(self.fingerprints(texts)) < 0
            digests = [
                hashlib.sha256(text).digest() for text in arrays.iter_byte_views(texts)
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "sha256": pa.array(digests, pa.binary()),
                    "suspect": is_candidate,
                    "text": pc.if_else(is_candidate, texts.cast(pa.binary()), None),
                }
            )


def mark_duplicate_candidates(
    texts: DataFrame, fold_case: bool, clash_rate: float, fingerprints_per_owner: int
) -> DataFrame:
    """Run the exchange on doc_id and text; return doc_id, sha256, suspect and candidates' text."""
    spark, n_rows = texts.sparkSession, texts.count()
    scratch_path = new_scratch_path(spark, "fingerprints")
    n_owners = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(n_rows / fingerprints_per_owner),
    )
    span = max(1, min(int(n_rows / clash_rate), 1 << 62) // n_owners)
    exchange = _FingerprintExchange(
        Folder(spark, scratch_path).uri(), n_owners, span, fold_case
    )

    sent = texts.select("text").mapInArrow(exchange.send, _MESSAGE_SCHEMA)
    sent.write.partitionBy("sender").parquet(f"{scratch_path}/sent")
    received = spark.read.schema(_MESSAGE_SCHEMA).parquet(f"{scratch_path}/sent")
    responses = received.groupBy("owner").applyInArrow(
        lambda table: exchange.answer(table), _RESPONSE_SCHEMA
    )
    responses.repartition("sender").write.partitionBy("sender").parquet(
        f"{scratch_path}/answers"
    )
    output_schema = "doc_id long, sha256 binary, suspect boolean, text binary"
    return materialize(texts.mapInArrow(exchange.mark, output_schema), "suspects")


def exact_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    fold_case: bool = True,
    clash_rate: float = 0.001,
    fingerprints_per_owner: int = 2_000_000,
) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and the text's binary sha256 for each input row.

    Texts are compared byte by byte, after lowercasing ASCII letters if ``fold_case`` is set; null
    is treated as empty. The largest id in each duplicate group is kept. ``clash_rate`` is the
    fingerprint collision rate, i.e. the fraction of unique texts that are shuffled unnecessarily.
    It does not affect the result.

    Identical rows each count toward group_size and get the same ``kept`` value. A null id is kept
    only if every id in its group is null. Other columns are ignored.
    """
    texts = docs.select(
        col(doc_id).cast("long").alias("doc_id"), col(text).alias("text")
    )
    marked = mark_duplicate_candidates(
        texts, fold_case, clash_rate, fingerprints_per_owner
    )
    candidates = marked.where("suspect")
    # Shuffle the texts only once, to group by content, then join rows to their group on the digest.
    groups = candidates.groupBy("sha256", "text").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    verified = salted_join(candidates, groups.drop("text"), ["sha256"], ["doc_id"])
    singleton_columns = {"keep_id": col("doc_id"), "group_size": lit(1)}
    is_kept = col("doc_id").eqNullSafe(col("keep_id"))
    return verified.unionByName(
        marked.where(~col("suspect")).withColumns(singleton_columns)
    ).select("doc_id", "keep_id", "group_size", is_kept.alias("kept"), "sha256")
