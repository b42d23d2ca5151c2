import os
from collections.abc import Callable, Iterable
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pytest
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerloom.llm.tokenizer import DEFAULT_TOKENIZER_FILE

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = """
    _salt a.b block computed digest doc dropped_id edit group host label line node pos priority rank
    role_ score segment shard sha256 variant weight
""".split()


@pytest.fixture(scope="session")
def table(spark) -> Callable[..., DataFrame]:
    """Build a DataFrame in up to three partitions, with extra columns to expose name collisions."""

    def build(
        rows: Iterable[tuple], schema: str = "doc_id long, text string"
    ) -> DataFrame:
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        data = pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
        extra_columns = {
            name: lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in arrow_schema.names
        }
        return spark.createDataFrame(data).coalesce(3).withColumns(extra_columns)

    return build


@pytest.fixture(scope="session")
def documents(data_dir) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/documents.parquet").sort_values("doc_id")


@pytest.fixture(scope="session")
def texts(documents) -> list[tuple[int, str]]:
    return list(zip(documents.doc_id.tolist(), documents.text))


@pytest.fixture(scope="session")
def library_tokenizer() -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE))
    )


@pytest.fixture
def plans_run(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written to Parquet during a test."""
    plans, writer_cls = [], type(spark.range(0).write)
    original_write = writer_cls.parquet

    def recording_write(self, *args, **kwargs):
        plans.append(self._df._jdf.queryExecution().simpleString())
        return original_write(self, *args, **kwargs)

    monkeypatch.setattr(writer_cls, "parquet", recording_write)
    return plans
