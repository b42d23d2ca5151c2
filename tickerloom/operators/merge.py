"""Upsert a load into a stored table and record an audit trail of the changes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.types import StructType

from tickerloom.schemas import TEXT, schema
from tickerloom.sources.scratch import materialize
from tickerloom.sources.table import KeyedTable, CandidateRows


def classify_changes(
    target: DataFrame, source: DataFrame, keys: list[str]
) -> DataFrame:
    """Return the source rows with the target's ``old`` values and a ``merge_action``.

    The action is "inserted", "updated" or "unchanged", using null-safe comparison of the values.
    Both sides must have at most one row per key, and the source must have all the target's columns.
    """
    values = struct(*[name for name in target.columns if name not in keys])
    old = col("old")
    action = (
        when(old.isNull(), "inserted")
        .when(old == values, "unchanged")
        .otherwise("updated")
    )
    return (
        source.select(target.columns)
        .join(target.select(*keys, values.alias("old")), keys, "left")
        .withColumn("merge_action", action)
    )


class TableMerge:
    """An idempotent upsert of one load into a table.

    Only the load's rows and the values they replace are written, in a single atomic write. An
    interrupted merge leaves the table unchanged, and reapplying the same load is a no-op that
    returns the same audit result.
    """

    def __init__(self, table: KeyedTable, load_id: str):
        value_schema = StructType(
            [field for field in table.schema if field.name not in table.keys]
        )
        self._table = table
        self._values = value_schema.names
        self._load_id = load_id
        self._audited = table.with_fields(*schema(merge_action=TEXT, old=value_schema))
        self._found: CandidateRows | None = None

    def apply(self, source: DataFrame, for_account: bool = False) -> DataFrame:
        """Upsert the source rows, replacing matches in full, and return the classified rows.

        ``for_account`` materializes the stored rows that the load was compared with, which saves
        ``account`` a scan of a date-partitioned table.
        """
        if self._audited.has(self._load_id):
            return self._audited.read_write(self._load_id)
        # Stage the source because it is read twice: once for its keys and once for its values.
        source, months = self._table.stage(source)
        candidates = self._table.read_matching(source, months, exact=False)
        if for_account:
            candidates = materialize(candidates, "near-rows")
            self._found = CandidateRows(candidates, months)
        return self.record(classify_changes(candidates, source, self._table.keys))

    def record(self, changes: DataFrame) -> DataFrame:
        """Like ``apply``, but for rows already classified by ``classify_changes``."""
        return self._audited.append(changes, self._load_id)

    def account(self, untouched: str = "kept") -> DataFrame:
        """Return a table snapshot as of this load, with each row's ``merge_action`` and ``old``.

        The snapshot uses only this load's write and earlier ones, so later loads cannot change it.
        """
        merged_df = self._audited.read_write(self._load_id)
        previous_df = self._table.read(before=self._load_id)
        untouched_df = self._table.without_keys(
            previous_df, merged_df, found=self._found
        )
        audit_cols = {"merge_action": lit(untouched), "old": struct(*self._values)}
        return untouched_df.withColumns(audit_cols).unionByName(merged_df)
