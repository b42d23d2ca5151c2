import os
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from tests.odd_market import build_edge_case_tables, write_tables
from tests.session import start_session
from tickerloom.schemas import INPUT_SCHEMAS
from tickerloom.sources.table import Table


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = start_session(tmp_path_factory.mktemp("shared"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(INPUT_SCHEMAS, [])
    )


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def many_partitions(spark) -> Iterator[None]:
    """Disable AQE partition coalescing so small shuffles span many partitions, as at scale."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def stopped_while_writing() -> Callable[..., AbstractContextManager]:
    """Inject a write failure for the named table, leaving partial files; expect the job to fail."""

    @contextmanager
    def inject_write_failure(table_name: str, after: int = 0) -> Iterator[None]:
        original_write = Table._write
        writes_seen = []

        def failing_write(table, rows, mode, label):
            if table.folder.path.endswith(f"/{table_name}"):
                writes_seen.append(label)
                if len(writes_seen) > after:
                    uncommitted_dir = table._next(mode, label).name
                    table.folder.write_text(
                        f"{uncommitted_dir}/part-0.parquet", "half a file"
                    )
                    raise OSError("stopped by the test")
            return original_write(table, rows, mode, label)

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(Table, "_write", failing_write)
            with pytest.raises(Exception, match="stopped by the test"):
                yield

    return inject_write_failure


@pytest.fixture
def first_python_step(spark) -> Callable[..., tuple[int, int, bool]]:
    """Intercept a job's first ``mapInArrow`` call, using Spark's default batch sizes.

    The probe returns the input row count, the size of the largest batch in bytes, and whether the
    mapped function releases unused Arrow memory.
    """

    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"n_rows": [len(batch)], "n_bytes": [batch.nbytes]})

    def probe(job: Callable, *args: object) -> tuple[int, int, bool]:
        spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
        spark.conf.unset("spark.sql.parquet.columnarReaderBatchSize")
        calls, pool = [], Mock()

        def intercept(df, func, schema):
            calls.append((df, func))
            raise OSError("stopped by the test")

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(type(spark.range(0)), "mapInArrow", intercept)
            with pytest.raises(OSError, match="stopped by the test"):
                job(*args)
            df, func = calls[0]
            patch.setattr(pa, "default_memory_pool", lambda: pool)
            list(func(iter([])))
        n_rows, n_bytes = zip(
            *df.mapInArrow(measure_batches, "n_rows long, n_bytes long").collect()
        )
        return sum(n_rows), max(n_bytes), pool.release_unused.called

    return probe
