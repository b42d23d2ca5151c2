"""Output tables with atomic commits and idempotent labelled appends.

Spark's overwrite mode deletes the old files before writing the new ones, and its append mode
duplicates rows when a job is rerun. Instead, each write here goes to a new numbered directory and
is committed once Spark adds the ``_SUCCESS`` marker::

    prices/00000001-replace/
    prices/00000002-append-LABEL/

A table consists of its latest committed ``replace`` and all later committed appends. A ``compact``
rewrites the preceding commits without changing their rows. Files are never deleted, so reads are
safe during a load. Concurrent writers are not supported.
"""

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, lit
from pyspark.sql.types import BooleanType, StructField, StructType

from tickerloom.functions.calendar import month_code
from tickerloom.operators.frames import align_to_schema
from tickerloom.operators.sieve import sieve
from tickerloom.schemas import INT, LONG
from tickerloom.sources.folder import Folder
from tickerloom.sources.scratch import materialize

_COMMIT_NAME_PATTERN = re.compile(r"(\d{8})-(replace|append|compact)(?:-([\w.-]+))?")
_CHANGE_FIELDS = [
    StructField("_write_no", LONG),
    StructField("_removed", BooleanType()),
]


class _Commit(NamedTuple):
    name: str
    number: int
    mode: str
    label: str | None


class CandidateRows(NamedTuple):
    """The result of ``read_matching(exact=False)`` and the month partitions it scanned."""

    rows: DataFrame
    months: Sequence[int] | None


def _month_partition_filter(month: Column, months: Sequence[int]) -> Column:
    return month.isin(*months) | month.isNull()


class Table:
    """A file-based table (Parquet by default) with atomic replace and append.

    If ``schema`` is omitted, it is taken from the first DataFrame written.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.folder = Folder(spark, path)
        self._partition_by = list(partition_by)
        self._format = file_format
        self._options = dict(options or {})

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._current())

    def has(self, label: str) -> bool:
        """Return whether this label was committed and has not since been replaced or dropped."""
        return self._labelled(label) is not None

    def labels(self) -> list[str | None]:
        """Return the labels of the latest replace and subsequent appends, oldest first."""
        return [commit.label for commit in self._loads()]

    def paths(self) -> list[str]:
        """Return the current snapshot's directories, oldest first, for use by external tools."""
        return [self._path_of(commit) for commit in self._current()]

    def unfinished(self) -> list[str]:
        """Return the names of uncommitted directories left by failed writes."""
        return [commit.name for commit in self._writes() if not self._finished(commit)]

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._scan(self._current(), self.schema)

    def read_write(self, label: str) -> DataFrame:
        """Read the rows of the commit with the given label."""
        commit = self._labelled(label)
        if commit is None:
            raise LookupError(f"{self.folder.path} has no write labelled {label}")
        return self._rows_of(commit, self.schema)

    def replace(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite the table with ``df`` and return the rows as stored."""
        return self._write(self._conform(df), "replace", label)

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Append ``df`` unless ``label`` is already committed, and return the rows as stored."""
        df = self._conform(df)
        if label and self.has(label):
            return self.read_write(label)
        return self._write(df, "append", label)

    def drop(self, label: str | None = None) -> None:
        """Truncate the table with an empty replace commit, creating the table if needed."""
        self.folder.write_text(f"{self._next('replace', label).name}/_SUCCESS", "")

    def _conform(self, df: DataFrame) -> DataFrame:
        if self.schema is None:
            self.schema = df.schema
        return align_to_schema(df, self.schema)

    def _writes(self) -> list[_Commit]:
        matches = filter(None, map(_COMMIT_NAME_PATTERN.fullmatch, self.folder.names()))
        return [
            _Commit(match[0], int(match[1]), match[2], match[3]) for match in matches
        ]

    def _finished(self, commit: _Commit) -> bool:
        return self.folder.has(f"{commit.name}/_SUCCESS")

    def _back_to(
        self, modes: Sequence[str], commits: Sequence[_Commit]
    ) -> list[_Commit]:
        """Return the completed commits, starting from the latest whose mode is in ``modes``."""
        completed = []
        for commit in filter(self._finished, reversed(commits)):
            completed.append(commit)
            if commit.mode in modes:
                break
        return completed[::-1]

    def _current(self, before: str | None = None) -> list[_Commit]:
        commits = self._writes()
        prior_commits = (
            commits[: commits.index(self._labelled(before))] if before else commits
        )
        return self._back_to(["replace", "compact"], prior_commits)

    def _loads(self) -> list[_Commit]:
        return self._back_to(
            ["replace"], [c for c in self._writes() if c.mode != "compact"]
        )

    def _labelled(self, label: str) -> _Commit | None:
        candidates = [
            c for c in self._writes() if c.label == label or c.mode == "replace"
        ]
        active_commits = self._back_to(["replace"], candidates)
        return (
            active_commits[-1]
            if active_commits and active_commits[-1].label == label
            else None
        )

    def _next(self, mode: str, label: str | None) -> _Commit:
        number = max((commit.number for commit in self._writes()), default=0) + 1
        name = f"{number:08d}-{mode}" + (f"-{label}" if label else "")
        if not _COMMIT_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"a label may hold letters, digits, '_', '.' and '-', got {label!r}"
            )
        return _Commit(name, number, mode, label)

    def _path_of(self, commit: _Commit) -> str:
        return f"{self.folder.path}/{commit.name}"

    def _write(self, df: DataFrame, mode: str, label: str | None) -> DataFrame:
        commit = self._next(mode, label)
        writer = df.write.format(self._format).options(**self._options)
        writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.save(self._path_of(commit), partitionBy=self._partition_by or None)
        return self._rows_of(commit, df.schema)

    def _rows_of(self, commit: _Commit, schema: StructType | None) -> DataFrame:
        return self._scan([commit], schema)

    def _scan(self, commits: Sequence[_Commit], schema: StructType | None) -> DataFrame:
        if not commits and schema is None:
            raise FileNotFoundError(f"nothing has been written to {self.folder.path}")
        reader = self.spark.read.format(self._format).options(**self._options)
        paths = [self._path_of(commit) for commit in commits]
        # Spark's partition discovery supports only one root directory per read.
        scan_paths = paths if self._partition_by and paths else [paths]
        return reduce(
            DataFrame.unionByName,
            [reader.load(path, schema=schema) for path in scan_paths],
        )


class KeyedTable(Table):
    """A merge-on-read table whose upsert cost is proportional to the size of the change.

    An upsert appends only the changed rows, and reads resolve each key to its latest commit. Files
    are sorted by key. If ``date_col`` names a date key column, the table is partitioned by month.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        date_col: str | None = None,
    ):
        super().__init__(
            spark, path, schema, partition_by=["month"] if date_col else []
        )
        self.keys = list(keys)
        self._dated_by = date_col

    def with_fields(self, *fields: StructField) -> "KeyedTable":
        """Return this table with extra columns, which are null in rows written without them."""
        schema = StructType([*self.schema, *fields])
        return KeyedTable(
            self.spark, self.folder.path, schema, self.keys, self._dated_by
        )

    def replace(
        self, df: DataFrame, label: str | None = None, by_month: bool = False
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the rows as stored.

        Set ``by_month`` to skip the shuffle if ``df`` is already partitioned by month.
        """
        return self._write(self._conform(df), "replace", label, by_month)

    def append(
        self, df: DataFrame, label: str | None = None, removed: DataFrame | None = None
    ) -> DataFrame:
        """Upsert ``df``, replacing all existing rows for its keys, and return the rows as stored.

        Idempotent per label. Existing rows for the keys in ``removed`` are deleted even if ``df``
        has no rows for those keys.
        """
        if label and self.has(label):
            return self.read_write(label)
        changes_df = self._conform(df)
        if removed is not None:
            tombstones_df = removed.select(*self.keys, lit(True).alias("_removed"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        commit_number = lit(self._next("append", label).number).cast(LONG)
        return self._write(
            changes_df.withColumn("_write_no", commit_number), "append", label
        )

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current snapshot, or the one preceding the commit labelled ``before``."""
        return self._standing(self._latest(self._current(before)))

    def read_numbered(self, months: Sequence[int] | None = None) -> DataFrame:
        """Read current rows with their commit number (``_write_no``), optionally for ``months``."""
        df = self._latest(self._current(), months).fillna(
            self.write_range()[0], "_write_no"
        )
        return self._standing(df, "_write_no")

    def stage(self, df: DataFrame) -> tuple[DataFrame, list[int] | None]:
        """Materialize ``df`` for reuse, also collecting its months if the table is partitioned."""
        df = df.select(self.schema.names)
        observation = Observation()
        if not self._dated_by:
            return materialize(df, "load"), None
        staged_df = materialize(
            df.observe(observation, self._month_set().alias("months")), "load"
        )
        return staged_df, observation.get["months"]

    def read_matching(
        self,
        keys_df: DataFrame,
        months: Sequence[int] | None = None,
        exact: bool = True,
    ) -> DataFrame:
        """Read the current rows whose keys appear in ``keys_df``, which should be materialized.

        Partitions are pruned to ``months``, computed from ``keys_df`` if omitted. With
        ``exact=False`` the result may include false positives, which saves a shuffle when the
        caller joins on the key anyway.
        """
        if not self._dated_by:
            return self.read().join(keys_df, self.keys, "left_semi")
        if months is None:
            months = keys_df.agg(self._month_set()).first()[0]
        candidates_df = self._sieve(
            self._standing(self._latest(self._current(), months)), keys_df
        )[0]
        return (
            candidates_df.join(keys_df.hint("merge"), self.keys, "left_semi")
            if exact
            else candidates_df
        )

    def without_keys(
        self,
        df: DataFrame,
        keys_df: DataFrame,
        nulls_match: bool = False,
        found: CandidateRows | None = None,
    ) -> DataFrame:
        """Anti-join ``df`` against ``keys_df`` on the table's key columns.

        For month-partitioned tables, a prefilter limits the shuffle to roughly the months that
        ``keys_df`` has for each key. Pass ``found`` to reuse candidates already computed from the
        same rows and keys, which saves a scan.
        """
        excluded_keys_df = keys_df.select(
            [col(key).alias(f"_other_{key}") for key in self.keys]
        )
        key_pairs = [(col(key), col(f"_other_{key}")) for key in self.keys]
        join_condition = [
            left.eqNullSafe(right) if nulls_match else left == right
            for left, right in key_pairs
        ]
        if not self._dated_by:
            # Deduplicate first: a key may have many rows, and a broadcast would collect them all.
            return df.join(excluded_keys_df.distinct(), join_condition, "left_anti")
        if found is None:
            candidates_df, unmatched_df = self._sieve(df, keys_df)
        else:
            # False positives outside found.months are not in found.rows, so keep them as unmatched.
            candidates_df = found.rows
            unmatched_df = self._sieve(df, keys_df, found.months)[1]
        return unmatched_df.unionByName(
            candidates_df.join(
                excluded_keys_df.hint("merge"), join_condition, "left_anti"
            )
        )

    def write_range(self) -> tuple[int, int]:
        """Return the table's first and last active commit numbers, ignoring compactions."""
        commits = self._loads()
        return commits[0].number, commits[-1].number

    def changed_keys(self, after: int) -> DataFrame:
        """Return the keys changed since commit number ``after``, scanning only newer commits."""
        return self._changes([c for c in self._loads() if c.number > after]).select(
            self.keys
        )

    def compact(self, min_writes: int = 32) -> None:
        """Compact the current snapshot into one commit if it spans at least ``min_writes``.

        Read results, labels and commit numbers are preserved.
        """
        if len(self._current()) >= min_writes:
            self._write(self.read_numbered(), "compact", None)

    def _month_set(self) -> Column:
        return collect_set(month_code(col(self._dated_by)))

    def _sieve(
        self, df: DataFrame, keys_df: DataFrame, months: Sequence[int] | None = None
    ) -> tuple[DataFrame, DataFrame]:
        non_date_keys = [key for key in self.keys if key != self._dated_by]
        month = month_code(col(self._dated_by))
        month_filter = (
            None if months is None else _month_partition_filter(month, months)
        )
        return sieve(df, keys_df, [*non_date_keys, month], among=month_filter)

    def _write(
        self, df: DataFrame, mode: str, label: str | None, by_month: bool = False
    ) -> DataFrame:
        if self._dated_by:
            df = df.withColumn("month", month_code(col(self._dated_by)))
            df = df if by_month else df.hint("rebalance", "month")
        sorted_df = df.sortWithinPartitions(*self._partition_by, *self.keys)
        return super()._write(sorted_df, mode, label)

    def _rows_of(self, commit: _Commit, schema: StructType | None) -> DataFrame:
        return self._standing(self._changes([commit]))

    def _changes(
        self, commits: Sequence[_Commit], months: Sequence[int] | None = None
    ) -> DataFrame:
        partition_fields = [StructField(name, INT) for name in self._partition_by]
        df = self._scan(
            commits, StructType([*self.schema, *_CHANGE_FIELDS, *partition_fields])
        )
        if months is None:
            return df
        return df.filter(_month_partition_filter(col("month"), months))

    def _latest(
        self, commits: Sequence[_Commit], months: Sequence[int] | None = None
    ) -> DataFrame:
        base_df = self._changes(commits[:1], months)
        if len(commits) <= 1:
            return base_df
        changes_df = self._changes(commits[1:], months)
        if len(commits) > 2:
            rank = F.rank().over(
                Window.partitionBy(*self.keys).orderBy(desc("_write_no"))
            )
            changes_df = (
                changes_df.withColumn("_rank", rank)
                .filter(col("_rank") == 1)
                .drop("_rank")
            )
        return self.without_keys(base_df, changes_df, nulls_match=True).unionByName(
            changes_df
        )

    def _standing(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        return df.filter(col("_removed").isNull()).select(
            *self.schema.names, *extra_cols
        )
