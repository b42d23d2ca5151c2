"""Near-duplicate detection with HyperMinHash, verified against the exact shingle sets.

1. Sketch every text in one pass, and keep one representative of each set of exact duplicates.
2. Assign sketches that match on a band of registers to the same LSH bucket.
3. Within each bucket, use the collision-corrected Jaccard estimate to group sketches that may
   reach the threshold into candidate clusters.
4. Fetch the candidate texts once and verify them by exact Jaccard similarity.

Steps 3 and 4 use ``find_edges_within_groups``, which avoids capping buckets or materializing pairs.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    xxhash64,
)

from tickerloom.llm import arrays, columns, hyperminhash
from tickerloom.llm.columns import broadcast_if_small, sanitize_text, unique_column_name
from tickerloom.llm.group_links import find_edges_within_groups
from tickerloom.llm.hyperminhash import N_BUCKETS, REGISTER_DTYPE
from tickerloom.operators.components import find_component_roots
from tickerloom.operators.skew import salted_join, with_group_aggregates
from tickerloom.operators.task_memory import use_small_batches, releasing_memory
from tickerloom.sources.scratch import materialize

_TEXT_BYTES_AT_ONCE = 1 << 20
_TEXTS_AT_ONCE = 2_000
_SHINGLES_PER_BLOCK = 400_000
_SHINGLES_PER_PRODUCT = 4_096


def _build_sketches(texts: DataFrame, shingle_size: int) -> DataFrame:
    @releasing_memory
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in arrays.iter_bounded_slices(
                batch["text"], _TEXT_BYTES_AT_ONCE, _TEXTS_AT_ONCE
            ):
                rows = batch[row_slice]
                registers, sizes = hyperminhash.compute_sketches(
                    rows["text"], shingle_size
                )
                packed_registers = arrays.to_binary_array(
                    registers, np.arange(len(sizes) + 1) * N_BUCKETS
                )
                digests = map(
                    xxhash.xxh3_128_digest, arrays.iter_byte_views(rows["text"])
                )
                yield pa.record_batch(
                    {
                        "node": rows["node"],
                        "n_shingles": sizes,
                        "digest": pa.array(digests, pa.binary()),
                        "registers": packed_registers.cast(pa.binary()),
                    }
                )

    schema = "node long, n_shingles long, digest binary, registers binary"
    return materialize(
        use_small_batches(texts).mapInArrow(sketch_batches, schema), "sketches"
    )


def _unpack_registers(packed_registers: pa.Array) -> np.ndarray:
    return (
        arrays.to_bytes_and_offsets(packed_registers)[0]
        .view(REGISTER_DTYPE)
        .reshape(-1, N_BUCKETS)
    )


def _find_bucket_members(sketches: DataFrame, band_size: int) -> DataFrame:
    """Return (group, node) rows for the LSH buckets that have more than one member."""

    @releasing_memory
    def compute_band_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in arrays.iter_bounded_slices(
                batch["registers"], _TEXT_BYTES_AT_ONCE
            ):
                keys = hyperminhash.band_keys(
                    _unpack_registers(batch["registers"][row_slice]), band_size
                )
                nodes = np.repeat(batch["node"][row_slice].to_numpy(), keys.shape[1])
                yield pa.record_batch({"group": keys.ravel(), "node": nodes})

    members = sketches.select("node", "registers").mapInArrow(
        compute_band_keys, "group long, node long"
    )
    # Near duplicates collide in many bands, so deduplicate buckets that have the same members.
    shared_buckets = materialize(
        members.groupBy("group")
        .agg(count("*").alias("size"), bit_xor(xxhash64("node")).alias("membership"))
        .filter(col("size") > 1)
        .groupBy("size", "membership")
        .agg(F.min("group").alias("group"))
        .select("group"),
        "buckets",
    )
    if shared_buckets.count() <= columns.BROADCAST_ROWS:
        members = members.join(broadcast(shared_buckets), "group", "left_semi")
    else:
        members = salted_join(members, shared_buckets, ["group"], ["node"], "left_semi")
    return materialize(members, "bucket-members")


def _match_by_estimated_jaccard(similarity_pct: int, block: pa.Table) -> np.ndarray:
    registers = _unpack_registers(block["registers"].combine_chunks())
    sizes = block["n_shingles"].to_numpy()
    passes_size_filter = 100 * sizes[:, None] >= similarity_pct * sizes
    passes_estimate_filter = hyperminhash.may_reach_threshold(
        registers, sizes, similarity_pct / 100
    )
    return passes_size_filter & passes_size_filter.T & passes_estimate_filter


def _match_by_exact_jaccard(
    similarity_pct: int, shingle_size: int, block: pa.Table
) -> np.ndarray:
    """Match a block's texts by exact Jaccard similarity, using incidence matrix products."""
    shingles, sizes = hyperminhash.shingle_sets(
        block["text"].combine_chunks(), shingle_size
    )
    is_shared = np.bincount(shingles) > 1
    flat_indices = (np.cumsum(is_shared) - 1)[shingles] * len(
        sizes
    ) + arrays.segment_ids(sizes)
    flat_indices = np.sort(flat_indices[is_shared[shingles]])
    intersection = np.zeros((len(sizes), len(sizes)), np.int64)
    n_cells = is_shared.sum() * len(sizes)
    step = _SHINGLES_PER_PRODUCT * len(sizes)
    for start in range(0, n_cells, step):
        incidence = np.zeros(min(step, n_cells - start), np.float32)
        incidence[
            flat_indices[slice(*np.searchsorted(flat_indices, [start, start + step]))]
            - start
        ] = 1
        incidence = incidence.reshape(-1, len(sizes))
        intersection += (incidence.T @ incidence).astype(np.int64)
    union = sizes[:, None] + sizes - intersection
    return (intersection > 0) & (100 * intersection >= similarity_pct * union)


def near_duplicates(
    docs: DataFrame,
    shingle_size: int = 5,
    similarity_pct: int = 80,
    doc_id: str = "doc_id",
    text: str = "text",
    miss_rate: float = 1e-5,
    block_size: int = 256,
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns one row per input row: doc_id, n_shingles, component_id (the smallest id in the
    component) and kept.

    Each document is represented by its set of ``shingle_size``-word shingles, after ASCII
    lowercasing and splitting on ASCII whitespace; shorter texts form a single shingle. Two
    documents share an edge if their Jaccard similarity is at least ``similarity_pct`` percent.
    There are no false positives, and LSH banding misses a pair exactly at the threshold with a
    probability of about ``miss_rate``. ``block_size`` only affects task size.

    Texts that are null or have no words have no shingles and no edges, and rows with a null id have
    no edges; both are kept. Rows with the same id share their edges. Other columns are ignored.
    """
    if shingle_size < 1 or not 0 < similarity_pct <= 100:
        raise ValueError(
            "shingle_size must be positive, and similarity_pct from 1 to 100"
        )
    texts = docs.select(
        col(doc_id).cast("long").alias("node"), sanitize_text(text).alias("text")
    )
    sketches = _build_sketches(texts, shingle_size)

    valid_sketches = sketches.filter(col("node").isNotNull() & (col("n_shingles") > 0))
    digests = valid_sketches.select("digest", "node")
    digests_with_root = with_group_aggregates(
        digests, ["digest"], ["node"], root=F.min("node")
    )
    exact_duplicates = materialize(
        digests_with_root.filter(col("node") != col("root")), "copies"
    )
    unique_sketches = valid_sketches.join(
        broadcast_if_small(exact_duplicates), ["node", "digest"], "left_anti"
    )

    buckets = _find_bucket_members(
        unique_sketches, hyperminhash.choose_band_size(similarity_pct / 100, miss_rate)
    )
    candidate_edges = find_edges_within_groups(
        buckets.withColumn("weight", lit(1 / block_size)),
        unique_sketches.drop("digest"),
        partial(_match_by_estimated_jaccard, similarity_pct),
    )

    block_fraction = least(col("n_shingles") / _SHINGLES_PER_BLOCK, lit(1))
    candidates = broadcast_if_small(_find_connected_components(candidate_edges))
    candidate_texts = materialize(
        texts.join(candidates, "node", "left_semi"), "candidate-texts"
    )
    candidate_clusters = unique_sketches.join(candidates, "node").select(
        col("component").alias("group"),
        "node",
        greatest(block_fraction, lit(1 / block_size)).alias("weight"),
    )
    verified_edges = find_edges_within_groups(
        candidate_clusters,
        candidate_texts,
        partial(_match_by_exact_jaccard, similarity_pct, shingle_size),
    )

    components = _find_connected_components(
        verified_edges.union(exact_duplicates.select("node", "root"))
    )
    component = coalesce("component", "node")
    return sketches.join(broadcast_if_small(components), "node", "left").select(
        col("node").alias("doc_id"),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("node")).alias("kept"),
    )


def _find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each node in ``edges`` with the smallest node id in its connected component."""
    roots = find_component_roots(edges)
    members = roots.select(
        "root", explode(array("node", "root")).alias("node")
    ).distinct()
    labelled = with_group_aggregates(
        members, ["root"], ["node"], component=F.min("node")
    )
    return materialize(labelled.select("node", "component"), "components")


def drop_near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **kwargs
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, preserving all columns.

    Among rows with the same id and text, an arbitrary one is kept. All null-id rows are kept.
    """
    id_col_name = unique_column_name(docs, "dropped_id")
    duplicate_ids = materialize(
        near_duplicates(docs, doc_id=doc_id, text=text, **kwargs)
        .filter(isnotnull("doc_id"))
        .groupBy(col("doc_id").alias(id_col_name), "kept")
        .count()
        .filter(~col("kept") | (col("count") > 1)),
        "dropped",
    )
    join_condition = col(doc_id) == col(id_col_name)
    repeated_ids = duplicate_ids.filter("kept").select(id_col_name)
    unique_docs = docs.join(
        broadcast_if_small(duplicate_ids.select(id_col_name)),
        join_condition,
        "left_anti",
    )
    if repeated_ids.isEmpty():
        return unique_docs
    repeated_id_docs = docs.join(
        broadcast_if_small(repeated_ids), join_condition, "left_semi"
    )
    return unique_docs.union(repeated_id_docs.dropDuplicates([doc_id, text]))
