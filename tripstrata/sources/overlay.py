"""Merge-on-read tables: row-level changes go to a change log and are applied at read time.

With copy-on-write, scattered changes would rewrite every data file on each batch. Logging writes
only the changes, which can be compacted into the base table periodically. The log is retained after
compaction: it holds the tombstones and change ordering that stop a stale change from being applied.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from tripstrata.sources.merge import merge_files
from tripstrata.sources.table import Table
from tripstrata.sources.versions import Mark, Version

COMPACTED_CHANGES = "folded changes"


def apply_rows(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply one change per key. The first column of `changes` is the key; `_deleted` flags deletes.

    Columns missing from `changes` keep their values. Changed rows are a separate branch of the
    union, so they are written to their own files and later updates to them don't rewrite the rest.
    """
    key = changes.columns[0]
    change_columns = set(map(str.lower, changes.columns[1:]))

    def resolve_column(name: str):
        return (
            col("_change")[name].alias(name)
            if name.lower() in change_columns
            else f"`{name}`"
        )

    preserved_df = stored.select(
        *(f"`{name}`" for name in stored.columns if name.lower() not in change_columns)
    )
    upserts_df = changes.where("_deleted IS NOT TRUE").select(
        key, struct("*").alias("_change")
    )
    changed_df = upserts_df.join(preserved_df, key, "left").select(
        *map(resolve_column, stored.columns)
    )
    return changed_df.unionByName(stored.join(changes.select(key), key, "left_anti"))


class MergeOnReadTable:
    """A base table (`stored`) and its change log (`log`).

    A change record holds the key, other table columns, `_deleted` and `_order`. For each key, the
    change with the highest `_order` applies, regardless of arrival order.
    """

    def __init__(self, stored: Table, log: Table):
        self.stored = stored
        self.log = log

    def record(self, changes: DataFrame, mark: Mark | None = None) -> None:
        """Append a batch of changes to the log. It is visible at once; base files are untouched."""
        self.stored.version().require_columns(changes.columns[:1])

        def plan(base: Version):
            return [], changes.withColumn("_delivery", lit(base.number + 1))

        self.log.change("append", plan, mark)

    def append(self, df: DataFrame, mark: Mark | None = None) -> None:
        """Append rows, skipping keys already superseded by a compacted change."""
        if compacted_version := self._folded():
            log_df = self.log.read()
            compacted_keys_df = log_df.where(
                col("_delivery") <= compacted_version
            ).select(log_df.columns[0])
            df = df.join(compacted_keys_df, compacted_keys_df.columns, "left_anti")
        self.stored.append(df, mark)

    def pending_deliveries(self) -> int:
        """Count uncompacted batches, or return 0 if the base table no longer has the key column."""
        if not self.log.exists():
            return 0
        log_version = self.log.version()
        has_key = (
            next(iter(log_version.column_types)) in self.stored.version().column_types
        )
        return log_version.number - self._folded() if has_key else 0

    def fold(self) -> None:
        """Compact pending changes into the base table in one commit. Query results don't change."""
        if self.pending_deliveries():
            log_version = self.log.version()
            log_df = self.log.rows_in(log_version)
            pending_df = log_df.sparkSession.sql(self._pending_sql("{log}"), log=log_df)
            mark = Mark(COMPACTED_CHANGES, log_version.number)
            merge_files(
                self.stored, pending_df, pending_df.columns[:1], apply_rows, mark
            )

    def rollback(self, version: int) -> None:
        """Roll the base table back to `version` and delete changes not compacted into it."""
        self.stored.rollback(version)
        if self.pending_deliveries():
            self.log.delete(f"_delivery > {self._folded()}")

    def sql(self, stored: str, log: str) -> str:
        """Build the merge-on-read query over the tables named `stored` and `log`.

        Filters are pushed down to the base files, and the join for columns missing from the log is
        optimized away if they aren't read.
        """
        key, *change_columns = self.log.version().column_types
        columns = {
            name.lower(): f"`{name}`" for name in self.stored.version().schema.names
        }
        preserved_columns = (
            column
            for name, column in columns.items()
            if name not in (key, *change_columns)
        )
        preserved_sql = ", ".join(
            [key, *(f"any_value({column}) AS {column}" for column in preserved_columns)]
        )
        return f"""
            WITH pending AS ({self._pending_sql(log)}),
                 kept AS (SELECT {preserved_sql} FROM {stored} SEMI JOIN pending USING ({key}) GROUP BY 1)
            SELECT {", ".join(columns.values())} FROM {stored} ANTI JOIN pending USING ({key})
            UNION ALL
            SELECT {", ".join(columns.values())} FROM pending LEFT JOIN kept USING ({key})
            WHERE NOT _deleted
        """

    def _pending_sql(self, log: str) -> str:
        """Build SQL for each key's latest change, if it first arrived after the last compaction."""
        key, *change_columns = self.log.version().schema.names
        latest_change = (
            f"max_by(struct({', '.join(change_columns)}), struct(_order, -_delivery))"
        )
        return f"""
            SELECT {key}, change.* FROM (SELECT {key}, {latest_change} AS change FROM {log} GROUP BY 1)
            WHERE change._delivery > {self._folded()}
        """

    def _folded(self) -> int:
        return (
            self.stored.version().marks.get(COMPACTED_CHANGES, 0)
            if self.stored.exists()
            else 0
        )
