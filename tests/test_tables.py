"""Tests that output table writes are atomic and idempotent under failures and retries."""

from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from tests.compare import rows_of
from tickerloom.schemas import INT, TEXT, schema
from tickerloom.sources.run_log import RunLog, read_runs
from tickerloom.sources.scratch import new_scratch_path
from tickerloom.sources.table import KeyedTable, Table

KEY_VALUE_SCHEMA = schema(key=TEXT, value=INT)


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(rows, KEY_VALUE_SCHEMA).coalesce(1)


def test_failed_replace_preserves_existing_rows(spark, output_dir, pairs):
    table = Table(spark, output_dir, KEY_VALUE_SCHEMA)
    assert not table.exists() and rows_of(table.read()) == []
    snapshot_df = table.replace(pairs(("a", 1)))
    with pytest.raises(PySparkException):
        table.replace(
            pairs(("b", 2)).withColumn("value", raise_error("broken").cast("int"))
        )
    assert rows_of(table.read()) == [("a", 1)]
    table.replace(pairs(("c", 3)))
    assert (rows_of(table.read()), rows_of(snapshot_df)) == ([("c", 3)], [("a", 1)])


def test_append_matches_columns_by_name_and_is_idempotent_per_label(
    spark, output_dir, pairs
):
    table = Table(spark, output_dir, KEY_VALUE_SCHEMA)
    table.append(pairs(("a", 1)).select("value", "key", lit(0).alias("stray")), "first")
    assert rows_of(table.append(pairs(("again", 1)), "first")) == [("a", 1)]
    table.append(pairs(("b", 2)).drop("value"))
    assert rows_of(table.read()) == [("a", 1), ("b", None)]
    table.drop()
    assert rows_of(table.read()) == []
    with pytest.raises(ValueError):
        table.append(pairs(("a", 1)), "../outside")


def test_upsert_replaces_and_deletes_all_rows_for_key(spark, output_dir, pairs):
    table = KeyedTable(spark, output_dir, KEY_VALUE_SCHEMA, ["key"])
    table.replace(pairs(("a", 1), ("a", 2), ("b", 1), ("c", 1), (None, 1)))
    table.append(pairs(("a", 3), (None, None), ("d", 1)), label="first")
    table.append(pairs(("d", 2), ("d", 3)), removed=pairs(("b", 0), ("d", 0)))
    expected = [(None, None), ("a", 3), ("c", 1), ("d", 2), ("d", 3)]
    assert rows_of(table.read()) == expected
    table.compact()
    assert len(table.paths()) == 3
    table.compact(min_writes=2)
    assert len(table.paths()) == 1 and table.has("first")
    assert rows_of(table.read()) == expected


def test_drop_and_replace_clear_write_labels(spark, output_dir, pairs):
    table = Table(spark, output_dir, KEY_VALUE_SCHEMA)
    for clear_table in table.drop, lambda: table.replace(pairs()):
        table.append(pairs(("a", 1)), "load")
        assert table.has("load") and rows_of(table.read()) == [("a", 1)]
        clear_table()
        assert not table.has("load")


def test_compaction_preserves_row_write_versions(spark, output_dir, pairs):
    table = KeyedTable(spark, output_dir, KEY_VALUE_SCHEMA, ["key"])
    table.replace(pairs(("a", 1), ("b", 1)))
    table.append(pairs(("b", 2)), "second")
    table.compact(min_writes=2)
    table.append(pairs(("c", 3)))
    assert rows_of(table.read_numbered()) == [("a", 1, 1), ("b", 2, 2), ("c", 3, 4)]
    assert rows_of(table.read(before="second")) == [("a", 1), ("b", 1)]
    assert rows_of(table.changed_keys(after=1)) == [("b",), ("c",)]


def test_restarted_run_retries_only_failed_stages(spark, output_dir):
    RunLog(spark, output_dir, "night").stage("first", lambda: {"rows": 3})
    with pytest.raises(ZeroDivisionError):
        RunLog(spark, output_dir, "night").stage("second", lambda: {"rows": 1 // 0})
    restarted_run = RunLog(spark, output_dir, "night")
    restarted_run.stage("first", lambda: pytest.fail("a finished stage ran again"))
    restarted_run.stage("second", lambda: {"rows": 4})
    assert rows_of(read_runs(spark, output_dir), "stage", "status", "counts.rows") == [
        ("first", "succeeded", 3),
        ("second", "failed", None),
        ("second", "succeeded", 4),
    ]


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "trial").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_spark, "trial")
