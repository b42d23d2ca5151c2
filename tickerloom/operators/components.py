"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into its neighbour with the smallest hash. This removes a constant
fraction of the nodes regardless of graph topology, so even a long chain needs only a logarithmic
number of iterations, each on a smaller graph. Iteration stops once the contracted graph has at most
``EDGES_PER_TASK`` edges, so no task holds more than that, whatever the component size or node
degree.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    struct,
    when,
    xxhash64,
)

from tickerloom.operators.skew import salted_join, with_group_aggregates
from tickerloom.sources.scratch import materialize

EDGES_PER_TASK = 500_000


def min_component_labels(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label nodes 0 to n - 1 of an in-memory graph with the smallest node ID in their component."""
    roots = np.arange(n_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _edges_to_stars(edges: pa.Table) -> pa.RecordBatch:
    """Rewrite each component as a star of (leaf, centre) edges, centred on its min-hash node."""
    endpoints = pa.concat_arrays(
        [*edges["a"].chunks, *edges["b"].chunks]
    ).dictionary_encode()
    nodes = endpoints.dictionary
    node_ids = endpoints.indices.to_numpy()
    hashes = np.empty(len(nodes), np.int64)
    hashes[node_ids] = np.concatenate([edges["a_hash"], edges["b_hash"]])
    hash_order = np.argsort(hashes)
    roots = min_component_labels(
        len(nodes), *np.split(np.argsort(hash_order)[node_ids], 2)
    )
    leaves = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch(
        {
            "a": nodes.take(hash_order[leaves]),
            "b": nodes.take(hash_order[roots[leaves]]),
        }
    )


def _hash_column(column: str, seed: int) -> Column:
    return xxhash64(lit(seed), column).alias(f"{column}_hash")


def _contract_edges(
    edges: DataFrame, seed: int, whole_partitions: bool = False
) -> DataFrame:
    """Contract edges into stars per Arrow batch, or per partition when its size is bounded."""

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            [list(batches)] if whole_partitions else ([batch] for batch in batches)
        ):
            if chunk:
                yield _edges_to_stars(pa.Table.from_batches(chunk))

    non_loop_edges = edges.filter(col("a") != col("b"))
    hashed_edges = non_loop_edges.select(
        "a", "b", _hash_column("a", seed), _hash_column("b", seed)
    )
    return materialize(hashed_edges.mapInArrow(contract, edges.schema), "edges")


def _merge_neighbours(stars: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Run one contraction step and return each node's parent and the edges between parents."""
    min_node = when(
        _hash_column("a", seed) < _hash_column("b", seed), col("a")
    ).otherwise(col("b"))
    endpoints = stars.select(
        "*", min_node.alias("lesser"), explode(array("a", "b")).alias("node")
    )
    parent = F.min(struct(_hash_column("lesser", seed), "lesser"))["lesser"]
    parent_edges = (
        with_group_aggregates(endpoints, ["node"], ["a", "b"], parent=parent)
        .groupBy("a", "b")
        .agg(F.min("parent"), F.max("parent"))
        .drop("a", "b")
    )
    return endpoints.groupBy("node").agg(parent.alias("parent")), parent_edges.toDF(
        "a", "b"
    )


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each connected ``node`` to ``root``, the representative node of its component.

    The root's own row may be omitted. ``edges`` must have two node columns. Edge direction,
    duplicate edges and self-loops are ignored.
    """
    stars = _contract_edges(edges.toDF("a", "b"), seed=0)
    parent_mappings = []
    while stars.count() > EDGES_PER_TASK:
        parents, edges = _merge_neighbours(stars, seed=len(parent_mappings))
        parent_mappings.append(parents)
        stars = _contract_edges(edges, seed=len(parent_mappings))
    roots = _contract_edges(
        stars.coalesce(1), len(parent_mappings), whole_partitions=True
    ).toDF("node", "root")

    # Compose the mappings in reverse so that each join is no larger than its iteration's graph.
    for parents in reversed(parent_mappings):
        joined_df = salted_join(
            parents, roots.toDF("parent", "root"), ["parent"], ["node"], "left"
        )
        root = coalesce("root", "parent").alias("root")
        roots = materialize(joined_df.select("node", root), "roots")
    return roots


def with_component(nodes: DataFrame, node: str, edges: DataFrame) -> DataFrame:
    """Add ``component``, the representative node of each node's component, to distinct nodes."""
    joined_df = nodes.join(
        find_component_roots(edges).toDF(node, "component"), node, "left"
    )
    return joined_df.withColumn("component", coalesce("component", node))
