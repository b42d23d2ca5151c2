"""Store intermediate results on shared storage so they survive executor loss."""

import re
import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave that unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not scratch_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        scratch_dir = tempfile.mkdtemp(prefix="tickerloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_dir(spark)}/tickerloom/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, so it can be reused without recomputation."""
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Truncate lineage with a reliable checkpoint.

    Unlike ``materialize``, this preserves partitioning and ordering.
    """
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()
