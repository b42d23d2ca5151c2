"""Tiled pairwise comparison within groups, with bounded task size.

Each group is split into blocks, and each pair of blocks forms a tile. A task processes a tile with
matrix multiplication and returns only the results it needs, so the full set of pairs is never
materialized as rows and a large group is distributed across many tasks.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    unix_date,
    xxhash64,
)

from tickerloom.sources.folder import Folder, read_partition_in_task
from tickerloom.sources.scratch import materialize, new_scratch_path

TILE_KEY = ["first_block", "second_block"]

# At 1,500 stocks per block, each matrix in a tile takes 18 MB.
BLOCK_SIZE = 1500


def assign_blocks(
    stocks: DataFrame, group_cols: Sequence[str], block_size: int
) -> DataFrame:
    """Hash each group's stocks into blocks of about ``block_size``; add ``block`` and ``n_blocks``.

    Stocks with a null group key are dropped. The lookup holds only multi-block groups and is
    materialized so that its size is known. While it is small it is broadcast, avoiding a shuffle.
    """
    with_group = stocks.dropna(subset=list(group_cols))
    block_counts = with_group.groupBy(*group_cols).agg(
        ceil(count("*") / block_size).alias("n_blocks")
    )
    large_groups = materialize(block_counts.filter(col("n_blocks") > 1), "large-groups")
    with_counts = with_group.join(large_groups, list(group_cols), "left").fillna(
        1, "n_blocks"
    )
    return with_counts.withColumn("block", pmod(xxhash64("stock"), col("n_blocks")))


def replicate_to_tiles(blocked: DataFrame) -> DataFrame:
    """Replicate each stock to its block's tiles. Each pair in a group is compared in just one."""
    other_block = explode(sequence(lit(0), col("n_blocks") - 1))
    tile_cols = {
        "first_block": least("block", "other"),
        "second_block": greatest("block", "other"),
    }
    return (
        blocked.withColumn("other", other_block)
        .withColumns(tile_cols)
        .drop("other", "n_blocks")
    )


def map_stored_tiles(
    blocked: DataFrame,
    group_col: str,
    compare: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to every tile of each group, identified by the integer ``group_col``.

    Each block is written once to shared storage. Only block IDs are then shuffled, and each task
    reads the two blocks of its tile directly from storage.
    """
    spark = blocked.sparkSession
    path = new_scratch_path(spark, "blocks")
    blocked.repartition(group_col, "block").write.partitionBy(
        group_col, "block"
    ).parquet(path)
    uri = Folder(spark, path).uri()

    def read_block(group_id: int, block_id: int, tile: dict) -> pa.Table:
        table = read_partition_in_task(uri, f"{group_col}={group_id}/block={block_id}")
        for name, value in {"block": block_id, **tile}.items():
            table = table.append_column(name, pa.repeat(value, len(table)))
        return table

    def process_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile in batch.to_pylist():
                group_id = tile.pop(group_col)
                blocks = [
                    read_block(group_id, block_id, tile)
                    for block_id in set(tile.values())
                ]
                yield from compare(pa.concat_tables(blocks)).to_batches()

    stored = spark.read.schema(blocked.schema).parquet(path)
    block_ids = stored.select(group_col, "block", "n_blocks").distinct()
    # A block may be empty, so keep only the tiles whose blocks all exist.
    n_blocks_needed = 1 + (col("first_block") != col("second_block")).cast("int")
    blocks_per_tile = (
        replicate_to_tiles(block_ids).groupBy(group_col, *TILE_KEY).count()
    )
    n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tiles = blocks_per_tile.filter(col("count") == n_blocks_needed).select(
        group_col, *TILE_KEY
    )
    return tiles.repartition(n_tasks, group_col, *TILE_KEY).mapInArrow(
        process_tiles, schema
    )


def get_tile_indices(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two blocks and a mask of the pairs to compare.

    For a diagonal tile (a block paired with itself) the mask is upper triangular, covering each
    pair once and each stock with itself.
    """
    block_ids = tile["block"].to_numpy()
    first, second = (tile[name][0].as_py() for name in TILE_KEY)
    rows = np.flatnonzero(block_ids == first)
    columns = np.flatnonzero(block_ids == second)
    pair_mask = np.ones((len(rows), len(columns)), bool)
    return rows, columns, np.triu(pair_mask) if first == second else pair_mask


def return_series(returns: DataFrame, min_returns: int) -> DataFrame:
    """Collect arrays of ``dates`` (epoch days) and ``returns`` per stock with enough returns."""
    observation = struct(unix_date("trade_date").alias("date"), "day_return")
    return (
        returns.groupBy("stock")
        .agg(sort_array(collect_list(observation)).alias("series"))
        .filter(size("series") >= min_returns)
        .select(
            "stock",
            col("series.date").alias("dates"),
            col("series.day_return").alias("returns"),
        )
    )


def build_return_matrix(
    series: pa.Table, fill_value: float
) -> tuple[np.ndarray, np.ndarray]:
    """Pivot ``return_series`` rows into a stock-by-date matrix; return it with its sorted dates."""
    dates = series["dates"].combine_chunks()
    returns = series["returns"].combine_chunks()
    encoded = dates.flatten().dictionary_encode()
    unique_dates = encoded.dictionary.to_numpy()
    matrix = np.full((len(series), len(unique_dates)), fill_value)
    row_idx = np.repeat(np.arange(len(series)), dates.value_lengths())
    matrix[row_idx, encoded.indices.to_numpy()] = returns.flatten()
    sort_order = np.argsort(unique_dates)
    return matrix[:, sort_order], unique_dates[sort_order]
