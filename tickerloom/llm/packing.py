"""Pack documents into training sequences using best-fit decreasing (Ding et al., ICML 2024).

``split_into_pieces`` splits only documents longer than the context window, ``pack_pieces`` assigns
each piece a sequence and offset, and ``assemble_sequences`` concatenates and pads the token ids.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc,
    asc_nulls_last,
    bit_count,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tickerloom.llm import arrays
from tickerloom.llm.columns import sanitize_text
from tickerloom.llm.tokenizer import TOKEN_ID_DTYPE, MAX_TEXT_BYTES_PER_BATCH, Tokenizer
from tickerloom.operators.task_memory import use_small_batches, releasing_memory
from tickerloom.sources.scratch import materialize

DEFAULT_WINDOW_SIZE = 2048


class OpenWindows:
    """A segment tree of partially filled windows, indexed by remaining capacity.

    Each node stores the maximum remaining capacity of any window in its subtree.
    """

    def __init__(self, window: int):
        self.n_opened = 0
        self._leaves = 1 << window.bit_length()
        self._greatest = [0] * (2 * self._leaves)
        self._with_room = defaultdict(list)

    def add(self, sequence_id: int, capacity: int) -> None:
        """Register a window and its remaining capacity for later pieces."""
        self.n_opened = max(self.n_opened, sequence_id + 1)
        if capacity:
            self._with_room[capacity].append(sequence_id)
            self._refresh(capacity)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit window for ``length`` as (sequence id, capacity), or return None."""
        if self._greatest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._greatest[2 * node] < length)
        capacity = node - self._leaves
        sequence_id = self._with_room[capacity].pop()
        self._refresh(capacity)
        return sequence_id, capacity

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        max_capacity = capacity if self._with_room[capacity] else 0
        while node and self._greatest[node] != max_capacity:
            self._greatest[node] = max_capacity
            max_capacity = max(max_capacity, self._greatest[node ^ 1])
            node //= 2


def pack_best_fit(
    lengths: list[int], window: int, open_windows: OpenWindows | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each length, in order, to its best-fit window; return the sequence ids and offsets.

    Pass the same ``open_windows`` to resume from an earlier call.
    """
    open_windows = open_windows or OpenWindows(window)
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    for i, length in enumerate(lengths):
        if not length or not 0 < length <= window:
            raise ValueError(f"a piece must have 1 to {window} tokens, not {length}")
        sequence_id, capacity = open_windows.take_tightest(length) or (
            open_windows.n_opened,
            window,
        )
        sequence_ids[i], offsets[i] = sequence_id, window - capacity
        open_windows.add(sequence_id, capacity - length)
    return sequence_ids, offsets


def split_into_pieces(
    docs: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    window: int = DEFAULT_WINDOW_SIZE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the ids into full windows and a remainder.

    Returns doc_id, start, length, doc_tokens and token_ids; other columns are ignored. A null or
    empty text yields one piece containing only ``end_id``. Rows with a null or duplicate id get no
    special handling.
    """
    end_token = np.array([end_id], TOKEN_ID_DTYPE)

    def tokenize_and_split(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, byte_offsets = arrays.to_bytes_and_offsets(
            tokenizer.encode(batch["text"])
        )
        offsets = byte_offsets // TOKEN_ID_DTYPE.itemsize
        token_ids = np.insert(data.view(TOKEN_ID_DTYPE), offsets[1:], end_token)
        doc_tokens = np.diff(offsets) + 1
        n_pieces = -(-doc_tokens // window)
        doc_index = arrays.segment_ids(n_pieces)
        start = arrays.segment_positions(n_pieces) * window
        length = np.minimum(doc_tokens[doc_index] - start, window)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_index),
                "start": start,
                "length": length,
                "doc_tokens": doc_tokens[doc_index],
                "token_ids": arrays.to_binary_array(
                    token_ids, arrays.lengths_to_offsets(length)
                ).cast(pa.binary()),
            }
        )

    @releasing_memory
    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in arrays.iter_bounded_slices(
                batch["text"], MAX_TEXT_BYTES_PER_BATCH
            ):
                yield tokenize_and_split(batch[row_slice])

    texts = docs.select(
        col(doc_id).cast("long").alias("doc_id"), sanitize_text(text).alias("text")
    )
    return use_small_batches(texts).mapInArrow(
        split_batches,
        "doc_id long, start long, length long, doc_tokens long, token_ids binary",
    )


def pack_pieces(
    pieces: DataFrame, window: int = DEFAULT_WINDOW_SIZE, pieces_per_shard: int = 16_384
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with doc_id, start and length.

    Pieces are hash-partitioned into shards of about ``pieces_per_shard``, so the work per task is
    bounded regardless of corpus size or document length, and all shards have the same length
    distribution. Each shard is packed longest piece first, with ties broken by doc_id (nulls last)
    and start. Sequence ids may have gaps and do not depend on the input partitioning. Other columns
    are preserved.

    Spark sorts each shard and can spill to disk. The Python worker processes one small batch at a
    time and tracks only the remaining capacity of each window.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    n_shards = max(1, math.ceil(pieces.count() / pieces_per_shard))

    @releasing_memory
    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_windows = OpenWindows(window)
        for batch in batches:
            piece = batch["piece"]
            local_ids, offsets = pack_best_fit(
                piece.field("length").to_pylist(), window, open_windows
            )
            sequence_ids = local_ids * n_shards + batch["shard"].to_numpy()
            yield pa.record_batch(
                {"piece": piece, "sequence_id": sequence_ids, "offset": offsets}
            )

    shard = pmod(F.hash("doc_id", "start", "length"), lit(n_shards))
    longest_first = [
        desc("piece.length"),
        asc_nulls_last("piece.doc_id"),
        asc("piece.start"),
    ]
    output_schema = StructType().add("piece", pieces.schema).add("sequence_id", "long")
    return (
        use_small_batches(pieces)
        .select(struct("*").alias("piece"), shard.alias("shard"))
        .repartitionById(n_shards, "shard")
        .sortWithinPartitions(longest_first)
        .mapInArrow(pack_shard, output_schema.add("offset", "long"))
        .select("piece.*", "sequence_id", "offset")
    )


def assemble_sequences(
    packed_pieces: DataFrame, pad_id: int = 0, window: int = DEFAULT_WINDOW_SIZE
) -> DataFrame:
    """Return one row per sequence: n_tokens, token_ids, and doc_ids and offsets for attention masks.

    Token ids are padded to the window size, unless the token count is already a power of two.
    """
    pieces = col("pieces")
    n_tokens = col("n_tokens")
    token_ids = aggregate(pieces["token_ids"], lit(b""), lambda acc, x: concat(acc, x))
    padded_length = when(bit_count(n_tokens) == 1, n_tokens).otherwise(window)
    padding = lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            sort_array(collect_list(struct("offset", "doc_id", "token_ids"))).alias(
                "pieces"
            ),
        )
        .select(
            "sequence_id",
            "n_tokens",
            rpad(
                token_ids,
                (padded_length * TOKEN_ID_DTYPE.itemsize).cast("int"),
                padding,
            ).alias("token_ids"),
            pieces["doc_id"].alias("doc_ids"),
            pieces["offset"].alias("offsets"),
        )
    )
