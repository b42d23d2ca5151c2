"""Maximum inner product search with one vantage-point tree per shard (Yianilos, 1993).

The inner product is not a metric, so each shard's vectors are scaled into the unit ball and mapped
onto the unit sphere with one extra coordinate. On the sphere, the point nearest to the normalised
query has the largest inner product, and the triangle inequality can be used to prune subtrees.

Each tree is encoded implicitly in the row order: a range starts with its vantage point, followed by
the nearer half of the remaining rows and then the farther half. The index is therefore a plain
table partitioned by shard.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from tickerloom.llm import arrays
from tickerloom.sources.folder import Folder, read_partition_in_task
from tickerloom.sources.scratch import new_scratch_path

_LEAF_SIZE = 128
_PENDING_CANDIDATES_PER_QUERY = 4
_SENTINEL_ID = np.iinfo(np.int64).max
# Floating-point tolerances, so that a candidate tied with the k-th best is never pruned.
_DISTANCE_SLACK, _COSINE_SLACK = 1e-6, 1e-12


def _to_matrix(rows: pa.Table) -> np.ndarray:
    values = rows["vector"].combine_chunks().flatten().to_numpy()
    return values.astype(np.float64).reshape(rows.num_rows, -1)


def _norms(vectors: np.ndarray) -> np.ndarray:
    """Compute L2 norms, rescaling first to avoid overflow and underflow when squaring."""
    max_abs = np.abs(vectors).max(axis=1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)


def _project_to_unit_sphere(vectors: np.ndarray) -> tuple[np.ndarray, float]:
    norms = _norms(vectors)
    scale = norms.max()
    return np.column_stack([vectors / scale, np.sqrt(1 - (norms / scale) ** 2)]), scale


def _cosine_to_distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _split_index(start: int, stop: int) -> int:
    return (start + 1 + stop) // 2


def _build_tree(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("vec_id")
    points, _ = _project_to_unit_sphere(_to_matrix(rows))
    order = np.arange(len(points))
    radius = np.zeros(len(points))
    ranges = [(0, len(points))]
    while ranges:
        start, stop = ranges.pop()
        if stop - start <= _LEAF_SIZE:
            continue
        # Pick the point farthest from the parent's vantage point: boundary points split well.
        vantage = order[stop - 1]
        others = order[start : stop - 1].copy()
        distances = _cosine_to_distance(points[others] @ points[vantage])
        by_distance = np.argsort(distances, kind="stable")
        middle = _split_index(start, stop)
        order[start], order[start + 1 : stop] = vantage, others[by_distance]
        radius[start] = distances[by_distance[middle - start - 1]]
        ranges += [(start + 1, middle), (middle, stop)]
    tree = rows.take(order).append_column("slot", [np.arange(len(order))])
    return tree.append_column("radius", [radius])


class TreeSearch:
    """Searches successive trees for a block of queries, tracking the top k results per query.

    Candidates are buffered until there are a few per query, then scored and ranked as a batch.
    Pruning bounds are slightly loose between flushes, which never causes a neighbour to be missed.
    """

    def __init__(self, queries: pa.Table, k: int, factor: float):
        self.k, self.factor = k, factor
        self.query_ids = queries["vec_id"].to_numpy()
        self.queries = _to_matrix(queries)
        self.norms = _norms(self.queries)
        self.directions = self.queries / self.norms[:, None]
        self.best_scores = np.full((len(self.norms), k), -np.inf)
        self.best_ids = np.full((len(self.norms), k), _SENTINEL_ID)
        self.home_leaf = np.empty(len(self.norms), np.int64)
        self.waiting, self.n_waiting = [], 0
        self.compared = 0

    def search(self, tree: pa.Table) -> None:
        """Scan each query's own leaf for an initial bound, then search all unpruned subtrees."""
        tree = tree.sort_by("slot")
        self.ids, self.radius = tree["vec_id"].to_numpy(), tree["radius"].to_numpy()
        self.vectors = _to_matrix(tree)
        points, scale = _project_to_unit_sphere(self.vectors)
        self.points, self.score_per_cosine = points[:, :-1], self.norms * scale
        query_idx = np.arange(len(self.queries))
        self._go_home(0, len(self.ids), query_idx)
        self._score_waiting()
        self._visit(0, len(self.ids), query_idx)
        self._score_waiting()

    def found(self) -> pa.Table:
        """Return the current top-k results as query_id, vec_id and score."""
        query_idx, rank_idx = np.nonzero(self.best_scores > -np.inf)
        return pa.table(
            {
                "query_id": self.query_ids[query_idx],
                "vec_id": self.best_ids[query_idx, rank_idx],
                "score": self.best_scores[query_idx, rank_idx],
            }
        )

    def _beyond_radius(self, vantage: int, query_idx: np.ndarray) -> np.ndarray:
        return (
            _cosine_to_distance(self.directions[query_idx] @ self.points[vantage])
            - self.radius[vantage]
        )

    def _kth_cosine(self, query_idx: np.ndarray) -> np.ndarray:
        return self.best_scores[query_idx, -1] / self.score_per_cosine[query_idx]

    def _go_home(self, start: int, stop: int, query_idx: np.ndarray) -> None:
        if stop - start <= _LEAF_SIZE:
            self.home_leaf[query_idx] = start
            self._compare(start, stop, query_idx)
            return
        is_inside = self._beyond_radius(start, query_idx) < 0
        middle = _split_index(start, stop)
        self._go_home(start + 1, middle, query_idx[is_inside])
        self._go_home(middle, stop, query_idx[~is_inside])

    def _visit(self, start: int, stop: int, query_idx: np.ndarray) -> None:
        if not len(query_idx):
            return
        if stop - start <= _LEAF_SIZE:
            self._compare(start, stop, query_idx[self.home_leaf[query_idx] != start])
            return
        self._compare(start, start + 1, query_idx)
        margin = self._beyond_radius(start, query_idx)
        middle = _split_index(start, stop)
        for lo, hi, lower_bound in (
            (start + 1, middle, margin),
            (middle, stop, -margin),
        ):
            search_radius = _cosine_to_distance(self._kth_cosine(query_idx))
            search_radius -= (1 - 1 / self.factor) * np.minimum(
                search_radius, self.radius[start]
            )
            self._visit(
                lo, hi, query_idx[lower_bound <= search_radius + _DISTANCE_SLACK]
            )

    def _compare(self, start: int, stop: int, query_idx: np.ndarray) -> None:
        """Prefilter rows with a single matrix product and buffer the top-k candidates."""
        cosines = self.directions[query_idx] @ self.points[start:stop].T
        self.compared += cosines.size
        thresholds = self._kth_cosine(query_idx)
        if stop - start > self.k and len(
            unbounded := np.flatnonzero(thresholds == -np.inf)
        ):
            is_self_match = (
                self.query_ids[query_idx[unbounded], None] == self.ids[start:stop]
            )
            masked_cosines = np.where(is_self_match, -np.inf, cosines[unbounded])
            thresholds[unbounded] = np.partition(masked_cosines, -self.k)[:, -self.k]
        candidates = np.flatnonzero(cosines > thresholds[:, None] - _COSINE_SLACK)
        row, column = np.divmod(candidates, stop - start)
        self.waiting.append(np.stack([query_idx[row], start + column]))
        self.n_waiting += len(candidates)
        if self.n_waiting >= _PENDING_CANDIDATES_PER_QUERY * len(self.queries):
            self._score_waiting()

    def _score_waiting(self) -> None:
        """Score buffered candidates exactly and merge those that beat their query's k-th best."""
        if not self.waiting:
            return
        query_idx, slot = np.hstack(self.waiting)
        self.waiting, self.n_waiting = [], 0
        # Sum in component order so that identical vectors get exactly the same score.
        ids = self.ids[slot]
        scores = np.zeros(len(query_idx))
        for query_values, values in zip(self.queries.T, self.vectors.T):
            scores += query_values[query_idx] * values[slot]
        kth_id = self.best_ids[query_idx, -1]
        kth_score = self.best_scores[query_idx, -1]
        is_better = (scores > kth_score) | (scores == kth_score) & (ids < kth_id)
        is_better &= ids != self.query_ids[query_idx]
        self._keep_best(query_idx[is_better], ids[is_better], scores[is_better])

    def _keep_best(
        self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        updated_idx, n_new = np.unique(query_idx, return_counts=True)
        query_idx = np.concatenate([np.repeat(updated_idx, self.k), query_idx])
        ids = np.concatenate([self.best_ids[updated_idx].ravel(), ids])
        scores = np.concatenate([self.best_scores[updated_idx].ravel(), scores])
        top_k = np.lexsort((ids, -scores, query_idx))[
            arrays.segment_positions(n_new + self.k) < self.k
        ]
        self.best_ids[updated_idx] = ids[top_k].reshape(-1, self.k)
        self.best_scores[updated_idx] = scores[top_k].reshape(-1, self.k)


def _filter_valid_vectors(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    df = vectors.select(
        col(vec_id).cast("long").alias("vec_id"), col(vector).alias("vector")
    )
    is_finite = forall("vector", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists("vector", lambda x: x != 0)
    )
    return df.filter(is_valid).withColumn("dimensions", size("vector"))


def _hash_partition_id(n_partitions: int) -> Column:
    return pmod(xxhash64("vec_id", "vector"), lit(n_partitions)).cast("int")


@dataclass(frozen=True)
class VectorIndex:
    """The location and shard count of a persisted index."""

    uri: str
    n_shards: int

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "VectorIndex":
        """Open an index that ``build_index`` wrote to ``path``."""
        folder = Folder(spark, path)
        shards = [
            int(name.removeprefix("shard="))
            for name in folder.names()
            if "shard=" in name
        ]
        return cls(folder.uri(), max(shards, default=0) + 1)

    def tree(self, shard: int, dimensions: int) -> pa.Table | None:
        """Read the tree for a shard and vector dimension, or return None if there is none."""
        return read_partition_in_task(
            self.uri, f"shard={shard}/dimensions={dimensions}"
        )


def build_index(
    vectors: DataFrame,
    path: str | None = None,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    shard_size: int = 16_384,
) -> VectorIndex:
    """Build an index, hash-partitioned by id and vector into shards of about ``shard_size`` rows.

    The index is written to a new ``path``, by default in the shared folder. Rows are dropped if
    their id is null, or their vector is null, empty, zero, or has a null or non-finite component.
    Rows are not deduplicated. Other columns are ignored.
    """
    path = path or new_scratch_path(vectors.sparkSession, "vector-index")
    valid_df = _filter_valid_vectors(vectors, vec_id, vector)
    sharded_df = valid_df.withColumn(
        "shard", _hash_partition_id(max(1, math.ceil(vectors.count() / shard_size)))
    )
    schema = sharded_df.withColumns(
        {"slot": lit(0).cast("long"), "radius": lit(0.0)}
    ).schema
    trees_df = sharded_df.groupBy("shard", "dimensions").applyInArrow(
        _build_tree, schema.toNullable()
    )
    trees_df.write.partitionBy("shard", "dimensions").parquet(path)
    return VectorIndex.open(vectors.sparkSession, path)


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    factor: float = 2.0,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    block_size: int = 2_048,
    shards_per_task: int = 256,
) -> DataFrame:
    """Return each query's top k matches by inner product: query_id, rank (from 1), vec_id, score.

    A subtree is pruned if ``factor`` times its distance lower bound exceeds the current k-th best
    distance. If the node's radius is smaller than that distance, the search radius shrinks only by
    the same fraction of the node's radius, so small-norm vectors remain distinguishable in a shard
    that also has a very large one. A factor of 1 gives an exact search; larger values trade recall
    for speed. Scores are always exact, and ties are broken by the smaller vec_id.

    Each task searches ``shards_per_task`` trees for a block of about ``block_size`` queries,
    reading one tree at a time. The index is therefore neither shuffled nor broadcast, and results
    from one tree tighten the pruning bound for the next.

    A query never matches its own id or vectors of a different dimension. Invalid queries are
    dropped by the same rules as in ``build_index``. Queries are deduplicated, and query vectors
    with the same id share one ranking.
    """
    if factor < 1 or k < 1:
        raise ValueError("factor and k must be at least 1")
    valid_queries_df = _filter_valid_vectors(queries, vec_id, vector).distinct()
    n_blocks = max(1, math.ceil(queries.count() / block_size))
    n_tasks = n_blocks * math.ceil(index.n_shards / shards_per_task)
    task_ids = sequence(_hash_partition_id(n_blocks), lit(n_tasks - 1), lit(n_blocks))

    def search_block(block: pa.Table) -> pa.Table:
        task_id, dimensions = (
            block[name][0].as_py() for name in ("task", "dimensions")
        )
        searcher = TreeSearch(block, k, factor)
        first_shard = task_id // n_blocks * shards_per_task
        for shard in range(
            first_shard, min(first_shard + shards_per_task, index.n_shards)
        ):
            if tree := index.tree(shard, dimensions):
                searcher.search(tree)
        return searcher.found()

    # Blocks are small but CPU-intensive, so give each its own task and prevent coalescing.
    candidates_df = (
        valid_queries_df.withColumn("task", explode(task_ids))
        .repartitionById(n_tasks, "task")
        .groupBy("task", "dimensions")
        .applyInArrow(search_block, "query_id long, vec_id long, score double")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)
