"""SparkSession setup for the test suite."""

from pathlib import Path

from pyspark.sql import SparkSession

from tickerloom.session import build_session

# Tests run many short queries, so limiting the JVM to the C1 JIT compiler is fastest.
_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages -Xms4g"
)


def start_session(checkpoint_dir: Path) -> SparkSession:
    return build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(checkpoint_dir),
            "spark.driver.extraJavaOptions": _JVM_OPTIONS,
            "spark.driver.memory": "4g",
            "spark.log.level": "OFF",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "3000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.ui.explainMode": "simple",
        },
    )
