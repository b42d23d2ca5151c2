"""Locality-sensitive hashing (LSH) search for pairs of stocks with similar daily returns.

Each stock's returns are hashed to a SimHash signature, the signs of random projections (Charikar,
STOC 2002). Within each band, stocks that agree on that band's bits share a bucket. Candidate pairs
are first found within each bucket from signatures alone. Returns are then joined only to the stocks
in a candidate pair, to compute the exact cosine similarity. Each pair is assigned to the first band
in which it collides, so it is verified and returned once.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, array_min, posexplode

from tickerloom.operators import tiles
from tickerloom.session import get_task_count
from tickerloom.sources.scratch import materialize

SIGNATURE_BITS = 1024

# Each task sorts the signatures in its buckets, at about 250 bytes per signature.
SIGNATURES_PER_TASK = 400_000


@dataclass(frozen=True)
class _Bands:
    """The signature bits in each LSH band, and the fraction of bits a candidate pair must share."""

    bits: np.ndarray
    min_agreement: float

    @classmethod
    def plan(
        cls,
        n_stocks: int,
        min_similarity: float,
        recall: float,
        bucket_size: int,
        seed: int,
    ) -> "_Bands":
        """Choose the band width from the stock count, and the band count from the target recall."""
        collision_prob = 1 - math.acos(min_similarity) / math.pi
        band_width = max(2, math.ceil(math.log2(max(n_stocks, 1) / bucket_size)))
        n_bands = math.ceil(
            math.log(1 - recall) / math.log(1 - collision_prob**band_width)
        )
        rng = np.random.default_rng(seed)
        bits = np.array(
            [rng.choice(SIGNATURE_BITS, band_width, False) for _ in range(n_bands)]
        )
        return cls(
            bits,
            collision_prob
            - 4 * math.sqrt(collision_prob * (1 - collision_prob) / SIGNATURE_BITS),
        )

    def buckets(self, signatures: np.ndarray, n_bands: int | None = None) -> np.ndarray:
        """Return each stock's bucket ID in the first ``n_bands`` bands (all bands by default)."""
        return signatures[:, self.bits[:n_bands]] @ (1 << np.arange(self.bits.shape[1]))

    def likely_pairs(self, tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of a tile's candidate pairs that collided in no earlier band."""
        packed = np.frombuffer(b"".join(tile["signature"].to_pylist()), np.uint8)
        signatures = np.unpackbits(packed).reshape(len(tile), SIGNATURE_BITS)
        signs = signatures.astype(np.float32) * 2 - 1
        rows, columns, pair_mask = tiles.get_tile_indices(tile)
        is_similar = (
            signs[rows] @ signs[columns].T
            >= (2 * self.min_agreement - 1) * SIGNATURE_BITS
        )
        row_idx, column_idx = np.nonzero(
            pair_mask & is_similar & (rows[:, None] != columns)
        )
        left, right = rows[row_idx], columns[column_idx]
        for earlier_buckets in self.buckets(signatures, tile["band"][0].as_py()).T:
            no_collision = earlier_buckets[left] != earlier_buckets[right]
            left = left[no_collision]
            right = right[no_collision]
        return left, right


def find_similar_pairs(
    returns: DataFrame,
    min_similarity: float = 0.8,
    min_returns: int = 120,
    recall: float = 0.99,
    bucket_size: int = 128,
    block_size: int = tiles.BLOCK_SIZE,
    seed: int = 7,
) -> DataFrame:
    """Find stock pairs whose returns have a cosine similarity of at least ``min_similarity``.

    Missing returns count as 0. Similarities are exact, so there are no false positives. A pair at
    the threshold is found with probability ``recall``, and more similar pairs more often.
    """
    if not (0 < min_similarity < 1 and 0 < recall < 1):
        raise ValueError("min_similarity and recall must lie strictly between 0 and 1")
    has_nonzero_return = (array_max("returns") != 0) | (array_min("returns") != 0)
    series = materialize(
        tiles.return_series(returns, min_returns).filter(has_nonzero_return),
        "return-series",
    )
    n_stocks = series.count()
    bands = _Bands.plan(n_stocks, min_similarity, recall, bucket_size, seed)
    n_tasks = get_task_count(
        returns.sparkSession, n_stocks * len(bands.bits), SIGNATURES_PER_TASK
    )

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix, dates = tiles.build_return_matrix(pa.table(batch), 0.0)
            # Seed by date so that all tasks get the same hyperplanes without a shared date index.
            hyperplanes = [
                np.random.default_rng([seed, date]).standard_normal(SIGNATURE_BITS)
                for date in dates.astype(np.uint32)
            ]
            signatures = matrix @ np.array(hyperplanes) > 0
            yield pa.record_batch(
                {
                    "stock": batch["stock"],
                    "signature": [
                        bytes(row) for row in np.packbits(signatures, axis=1)
                    ],
                    "buckets": list(bands.buckets(signatures)),
                }
            )

    def filter_candidates(tile: pa.Table) -> pa.Table:
        return tile.take(np.union1d(*bands.likely_pairs(tile)))

    def verify_pairs(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("stock")
        left, right = bands.likely_pairs(tile)
        matrix, _ = tiles.build_return_matrix(tile, 0.0)
        matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
        similarity = np.minimum((matrix @ matrix.T)[left, right], 1.0)
        pairs = pa.table(
            {
                "stock_a": tile["stock"].take(np.minimum(left, right)),
                "stock_b": tile["stock"].take(np.maximum(left, right)),
                "similarity": similarity,
            }
        )
        return pairs.filter(similarity >= min_similarity)

    hashed = series.mapInArrow(
        compute_signatures, "stock string, signature binary, buckets array<bigint>"
    )
    bucketed = materialize(hashed, "signatures").select(
        "stock", "signature", posexplode("buckets").alias("band", "bucket")
    )
    tiled = tiles.replicate_to_tiles(
        tiles.assign_blocks(bucketed, ["band", "bucket"], block_size)
    )
    tile_key = ["band", "bucket", *tiles.TILE_KEY]
    return (
        tiled.repartition(n_tasks, *tile_key)
        .groupBy(*tile_key)
        .applyInArrow(filter_candidates, tiled.schema.toNullable())
        .join(series, "stock")
        .groupBy(*tile_key)
        .applyInArrow(verify_pairs, "stock_a string, stock_b string, similarity double")
    )
