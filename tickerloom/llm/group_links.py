"""Find connected members within each group without materializing all pairs.

Members are compared in blocks of bounded size, and each block emits only one edge per member. A
group too large for one block is split into several, with a few pivots replicated to each. Members
that their block connects to the best-connected pivot form the core and are transitively connected
to each other. Only non-core members still need to be compared with every other block, so a large
cluster of near-duplicates takes one pass and no connection is missed. For the cross-block
comparisons, each block is written once and tasks read the blocks they need, so both the shuffle
and the output grow at most linearly with group size.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    ceil,
    col,
    explode,
    getbit,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tickerloom.llm.columns import broadcast_if_small
from tickerloom.operators.components import min_component_labels
from tickerloom.operators.skew import salted_join, with_group_aggregates
from tickerloom.operators.task_memory import releasing_memory
from tickerloom.sources.folder import Folder, read_partition_in_task
from tickerloom.sources.scratch import materialize, new_scratch_path

# Takes the payloads of a block and returns their adjacency matrix.
Matcher = Callable[[pa.Table], np.ndarray]

_PIVOT_INDEXES = range(3)
_BLOCK_PAIRS_PER_BATCH = 32
_BLOCK_KEYS = ("group", "block")
_COMPARED_SCHEMA = (
    "group long, node long, weight double, was_cut boolean, root long, reached int"
)


def _iter_complete_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, list[int]]]:
    """Rechunk sorted batches on block boundaries, yielding each table with its block offsets."""
    buffered = None
    for batch in batches:
        table = pa.Table.from_batches(
            [*(buffered.to_batches() if buffered else []), batch]
        )
        keys = np.stack([table[name].to_numpy() for name in _BLOCK_KEYS])
        starts = [
            0,
            *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(),
        ]
        buffered = table.slice(starts[-1])
        if starts[-1]:
            yield table.slice(0, starts[-1]), starts
    if buffered:
        yield buffered, [0, buffered.num_rows]


def _repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but CPU-heavy data. An explicit partition count prevents AQE coalescing."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _find_block_roots(block: pa.Table, matcher: Matcher) -> np.ndarray:
    return min_component_labels(block.num_rows, *np.nonzero(matcher(block)))


def join_payloads(assignments: DataFrame, payloads: DataFrame) -> DataFrame:
    """Join materialized block assignments (group, block, node, pivot_bits) to node payloads.

    A pivot is assigned to every block of its group, so its replicas use a salted join to avoid skew.
    """
    is_replica = (col("pivot_bits") > 0) & (col("block") > 0)
    joined = payloads.join(broadcast_if_small(assignments.filter(~is_replica)), "node")
    pivots = assignments.filter(is_replica & (col("block") == 1)).select("node")
    if not (n_pivots := pivots.count()):
        return joined
    pivot_payloads = payloads.join(
        broadcast_if_small(pivots, n_pivots), "node", "left_semi"
    )
    replicas = assignments.filter(is_replica).hint("merge")
    return joined.unionByName(
        salted_join(replicas, pivot_payloads, ["node"], _BLOCK_KEYS)
    )


def _compare(
    assignments: DataFrame, payloads: DataFrame, matcher: Matcher
) -> DataFrame:
    """Label each member with the root and pivot bitmask of its connected component in the block."""

    @releasing_memory
    def compare_within_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table, offsets in _iter_complete_blocks(batches):
            roots = np.arange(table.num_rows)
            for start, stop in pairwise(offsets):
                roots[start:stop] = start + _find_block_roots(
                    table.slice(start, stop - start), matcher
                )
            pivot_masks = np.zeros(table.num_rows, np.int32)
            np.bitwise_or.at(pivot_masks, roots, table["pivot_bits"].to_numpy())
            members = table.select(["group", "node", "weight", "was_cut"])
            members = members.append_column("root", table["node"].take(roots))
            yield from members.append_column(
                "reached", [pivot_masks[roots]]
            ).to_batches()

    joined = join_payloads(materialize(assignments, "blocks"), payloads)
    blocks = _repartition_for_compute(joined, *_BLOCK_KEYS).sortWithinPartitions(
        *_BLOCK_KEYS, "node"
    )
    return materialize(
        blocks.mapInArrow(compare_within_blocks, _COMPARED_SCHEMA), "links"
    )


def _hash_to_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("node", "group"), n_blocks)


def _assign_blocks(members: DataFrame) -> DataFrame:
    pivot_exprs = [min_by("node", xxhash64(lit(i), "node")) for i in _PIVOT_INDEXES]
    groups = with_group_aggregates(
        members,
        ["group"],
        ["node"],
        n_blocks=ceil(F.sum("weight")),
        pivots=array(*pivot_exprs),
    )
    pivot_bits = sum(
        (col("pivots")[i] == col("node")).cast("int") * 2**i for i in _PIVOT_INDEXES
    )
    n_blocks = col("n_blocks")
    pivot_blocks = when(pivot_bits > 0, sequence(lit(0), n_blocks - 1))
    return groups.select(
        *members.columns,
        (n_blocks > 1).alias("was_cut"),
        pivot_bits.alias("pivot_bits"),
        explode(pivot_blocks.otherwise(array(_hash_to_block(n_blocks)))).alias("block"),
    )


def _reassign_blocks_by_core(compared: DataFrame) -> DataFrame:
    """Reassign non-core members to the first ``n_rest`` blocks and give the core a single root."""
    members = compared.groupBy("group", "node").agg(
        F.max("weight").alias("weight"),
        bit_or("reached").alias("reached"),
        F.min("root").alias("root"),
    )

    def is_connected(pivot: Column) -> Column:
        return getbit("reached", pivot) == 1

    def count_blocks(condition: Column) -> Column:
        return ceil(F.sum(when(condition, col("weight")).otherwise(0)))

    splits = [
        struct(
            count_blocks(~is_connected(pivot)).alias("n_rest"),
            count_blocks(is_connected(pivot)).alias("n_core"),
            pivot.alias("pivot"),
            F.min(when(is_connected(pivot), col("node"))).alias("core"),
        )
        for pivot in map(lit, _PIVOT_INDEXES)
    ]
    n_rest, n_core, pivot = (
        col("split")[name] for name in ("n_rest", "n_core", "pivot")
    )
    block = when(is_connected(pivot), n_rest + _hash_to_block(n_core)).otherwise(
        _hash_to_block(n_rest)
    )
    root = when(is_connected(pivot), col("split.core")).otherwise(col("root"))
    return (
        with_group_aggregates(members, ["group"], ["node"], split=least(*splits))
        .filter(n_rest > 0)
        .select(
            "group", "node", root.alias("root"), block.alias("block"), "split.n_rest"
        )
    )


def _compare_with_non_core_blocks(
    assignments: DataFrame, payloads: DataFrame, matcher: Matcher
) -> DataFrame:
    """Compare each block with the preceding non-core blocks and return edges between their roots."""
    assignments, path = materialize(assignments, "blocks"), new_scratch_path(
        assignments.sparkSession, "stored-blocks"
    )
    joined = payloads.join(broadcast_if_small(assignments), "node").drop("n_rest")
    joined.repartition(*_BLOCK_KEYS).write.partitionBy(*_BLOCK_KEYS).parquet(path)
    uri = Folder(assignments.sparkSession, path).uri()

    def iter_cross_block_edges(
        group: int, block: int, first: int, stop: int
    ) -> Iterator[np.ndarray]:
        block_rows = read_partition_in_task(uri, f"group={group}/block={block}")
        for other_block in range(first, min(first + _BLOCK_PAIRS_PER_BATCH, stop)):
            if other_rows := read_partition_in_task(
                uri, f"group={group}/block={other_block}"
            ):
                combined = pa.concat_tables([block_rows, other_rows])
                roots = combined["root"].to_numpy()
                edges = np.stack([roots, roots[_find_block_roots(combined, matcher)]])
                yield edges[:, edges[0] != edges[1]]

    @releasing_memory
    def compare_block_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for work_item in batch.to_pylist():
                if edge_arrays := list(iter_cross_block_edges(**work_item)):
                    yield pa.record_batch(
                        [*np.unique(np.hstack(edge_arrays), axis=1)], ["node", "root"]
                    )

    range_starts = sequence(lit(0), col("stop") - 1, lit(_BLOCK_PAIRS_PER_BATCH))
    work_items = (
        assignments.select(*_BLOCK_KEYS, least("block", "n_rest").alias("stop"))
        .filter(col("stop") > 0)
        .distinct()
        .withColumn("first", explode(range_starts))
    )
    return _repartition_for_compute(work_items, *_BLOCK_KEYS, "first").mapInArrow(
        compare_block_pairs, "node long, root long"
    )


def find_edges_within_groups(
    members: DataFrame, payloads: DataFrame, matcher: Matcher
) -> DataFrame:
    """Return (node, root) edges with the same connected components as all within-group matches.

    ``members`` has group, node and weight, the fraction of a block that the node occupies.
    ``payloads`` has node and any columns the matcher reads.
    """
    compared = _compare(_assign_blocks(members), payloads, matcher)
    split_group_members = compared.filter("was_cut")
    edges = compared.select("node", "root")
    if split_group_members.isEmpty():
        return edges
    cross_block_edges = _compare_with_non_core_blocks(
        _reassign_blocks_by_core(split_group_members), payloads, matcher
    )
    return edges.union(materialize(cross_block_edges, "links"))
