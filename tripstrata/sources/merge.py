"""Merge incoming rows into a table by key: upserts and insert-if-absent."""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, lit, xxhash64

from tripstrata.session import fits_broadcast, get_shuffle_partitions
from tripstrata.sources.scratch import MeasuredFrame, materialize, collect_stats
from tripstrata.sources.table import Table, Transform
from tripstrata.sources.versions import Mark, Version

# Keys of these types prune by min/max range; dates and partition keys prune by distinct values.
RANGE_PRUNING_TYPES = ("int", "bigint", "timestamp_ntz")

MergeResolver = Callable[[DataFrame, DataFrame], DataFrame]


class MergeKeys:
    """Matches existing and incoming rows by key, using null-safe equality.

    Key statistics from the incoming rows let the table scan prune partitions and row groups
    that cannot contain a match, so the cost scales with the size of the incoming batch rather
    than the size of the table.
    """

    def __init__(self, keys: Sequence[str], version: Version):
        version.require_columns(keys)
        self._types = {name: version.column_types[name.lower()] for name in keys}
        self._listed = [
            c for c in keys if c in version.partition_by or self._types[c] == "date"
        ]
        self._ranged = [
            c
            for c in keys
            if c not in self._listed and self._types[c] in RANGE_PRUNING_TYPES
        ]

    def as_stored(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {c: col(c).cast(data_type) for c, data_type in self._types.items()}
        )

    def span_metrics(self) -> dict[str, Column]:
        stats_exprs = {name: f"collect_set(string({name}))" for name in self._listed}
        stats_exprs |= {
            name: f"array(string(min({name})), string(max({name})))"
            for name in self._ranged
        }
        return {
            name: expr(
                f"struct({stats_expr} AS span, bool_or({name} IS NULL) AS has_null)"
            )
            for name, stats_expr in stats_exprs.items()
        }

    def within_span(self, existing_df: DataFrame, incoming: MeasuredFrame) -> DataFrame:
        for name, (values, has_null) in incoming.metrics.items():
            column = col(name)
            literals = [lit(value).cast(self._types[name]) for value in values]
            predicate = (
                column.isin(*literals)
                if name in self._listed
                else column.between(*literals)
            )
            existing_df = existing_df.where(
                predicate | column.isNull() if has_null else predicate
            )
        return existing_df

    def matching(
        self, existing_df: DataFrame, incoming: MeasuredFrame, exact: bool = True
    ) -> DataFrame:
        """Return existing rows matching an incoming key; `exact=False` may include hash collisions."""
        return self._filtered(
            self.within_span(existing_df, incoming), incoming, "left_semi", exact
        )

    def not_matching(
        self, existing_df: DataFrame, incoming: MeasuredFrame
    ) -> DataFrame:
        return self._filtered(existing_df, incoming, "left_anti")

    def _filtered(
        self,
        existing_df: DataFrame,
        incoming: MeasuredFrame,
        how: str,
        exact: bool = True,
    ) -> DataFrame:
        # Struct equality is null-safe, and the leading hash lets a sort skip most key comparisons.
        keys_sql = ", ".join(self._types)
        keys_df = incoming.rows.selectExpr(
            f"xxhash64({keys_sql}) AS _hash", f"struct({keys_sql}) AS _key"
        )
        join_condition = expr(
            f"xxhash64({keys_sql}) = _hash AND struct({keys_sql}) = _key"
        )
        can_broadcast = fits_broadcast(
            existing_df.sparkSession, incoming.size_of(self._types)
        )
        if exact or can_broadcast or "string" not in self._types.values():
            return existing_df.join(
                keys_df.hint("broadcast" if can_broadcast else "merge"),
                join_condition,
                how,
            )
        # String keys are wider than their hash, so shuffle only the hash, once per incoming key.
        hashed_df = existing_df.withColumn("_hash", xxhash64(*self._types))
        # AQE sizes tasks by shuffle bytes, and would give each far more of these narrow rows to sort.
        hashed_df = hashed_df.repartition(
            get_shuffle_partitions(existing_df.sparkSession), "_hash"
        )
        return hashed_df.join(
            keys_df.select("_hash").distinct().hint("merge"), "_hash"
        ).drop("_hash")


def merge(
    table: Table,
    source_df: DataFrame,
    keys: Sequence[str],
    resolve: MergeResolver = lambda existing_df, incoming: incoming,
    mark: Mark | None = None,
) -> Version:
    """Upsert `source_df` in one commit, rewriting only the files that contain a matching key.

    `resolve` receives the matched existing rows and the incoming rows, and returns the rows to
    store for those keys. Any key it omits is deleted.
    """

    def rewrite_rows(
        existing_df: DataFrame, incoming: MeasuredFrame, merge_keys: MergeKeys
    ) -> DataFrame:
        resolved_df = resolve(merge_keys.matching(existing_df, incoming), incoming.rows)
        return merge_keys.not_matching(existing_df, incoming).unionByName(
            resolved_df, allowMissingColumns=True
        )

    return _rewrite_files(table, source_df, keys, resolve, rewrite_rows, mark)


def merge_files(
    table: Table,
    source_df: DataFrame,
    keys: Sequence[str],
    resolve: MergeResolver,
    mark: Mark | None = None,
) -> Version:
    """Like `merge`, but `resolve` receives all rows in the affected files and does its own matching.

    It must preserve existing rows that match no incoming key.
    """
    return _rewrite_files(
        table,
        source_df,
        keys,
        resolve,
        lambda existing_df, incoming, _: resolve(existing_df, incoming.rows),
        mark,
    )


def fold(
    table: Table,
    source_df: DataFrame,
    keys: Sequence[str],
    aggregate: Transform,
    mark: Mark | None = None,
) -> Version:
    """Merge by aggregation: `aggregate` reduces the union of existing and incoming rows by key."""

    def resolve(existing_df: DataFrame, incoming: DataFrame) -> DataFrame:
        return aggregate(existing_df.unionByName(incoming, allowMissingColumns=True))

    return merge_files(table, source_df, keys, resolve, mark)


def upsert_and_delete(
    table: Table,
    stale_keys_df: DataFrame,
    source_df: DataFrame,
    mark: Mark | None = None,
) -> Version:
    """Upsert `source_df` and delete any other keys in `stale_keys_df`, whose columns form the key."""
    upserts_df = source_df.withColumn("_stays", lit(True))
    changes_df = upserts_df.unionByName(stale_keys_df, allowMissingColumns=True)
    return merge(
        table,
        changes_df,
        stale_keys_df.columns,
        lambda _, df: df.where("_stays").drop("_stays"),
        mark,
    )


def find_new_rows(
    table: Table, source_df: DataFrame, ignored_cols: Sequence[str] = ()
) -> DataFrame:
    """Return deduplicated rows of `source_df` not already in the table, compared on source columns.

    Columns in `ignored_cols` are not compared and take the minimum value among duplicates.
    `source_df` is evaluated more than once, so it should be a plain scan.
    """
    key_cols = [name for name in source_df.columns if name not in ignored_cols]
    combined_df = source_df.withColumn("_is_stored", lit(False))
    if table.exists():
        merge_keys = MergeKeys(key_cols, table.version())
        incoming = collect_stats(
            merge_keys.as_stored(combined_df), **merge_keys.span_metrics()
        )
        can_broadcast = fits_broadcast(table.spark, incoming.size_bytes)
        existing_df = (
            merge_keys.matching if can_broadcast else merge_keys.within_span
        )(table.read(), incoming)
        existing_keys_df = existing_df.select(*key_cols, lit(True).alias("_is_stored"))
        combined_df = incoming.rows.unionByName(
            existing_keys_df, allowMissingColumns=True
        )
    min_exprs = (F.min(name).alias(name) for name in ignored_cols)
    deduplicated_df = combined_df.groupBy(*key_cols).agg(
        bool_or("_is_stored").alias("_is_stored"), *min_exprs
    )
    return deduplicated_df.where("NOT _is_stored").select(*source_df.columns)


def _rewrite_files(
    table: Table,
    source_df: DataFrame,
    keys: Sequence[str],
    resolve_initial: MergeResolver,
    rewrite_rows: Callable[[DataFrame, MeasuredFrame, MergeKeys], DataFrame],
    mark: Mark | None,
) -> Version:
    with ExitStack() as stack:
        incoming_by_layout: dict[tuple, MeasuredFrame] = {}

        def plan_merge(base_version: Version):
            if not base_version.number:
                return [], resolve_initial(source_df.limit(0), source_df)
            merge_keys = MergeKeys(keys, base_version)
            layout = (*base_version.column_types.items(), *base_version.partition_by)
            if layout not in incoming_by_layout:
                materialized = materialize(
                    merge_keys.as_stored(source_df), **merge_keys.span_metrics()
                )
                incoming_by_layout[layout] = stack.enter_context(materialized)
            incoming = incoming_by_layout[layout]
            # False-positive files are safe: `rewrite_rows` compares full keys and keeps unmatched rows.
            files = table.files_with(
                base_version,
                partial(merge_keys.matching, incoming=incoming, exact=False),
            )
            return files, rewrite_rows(
                table.rows_in(base_version, files), incoming, merge_keys
            )

        return table.change("merge", plan_merge, mark, reusable=True)
