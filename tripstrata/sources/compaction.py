"""Small-file compaction for tables."""

from contextlib import ExitStack

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    lit,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from tripstrata.operators.joins import join_lookup
from tripstrata.sources.scratch import materialize
from tripstrata.sources.table import FILE, Table, file_names
from tripstrata.sources.versions import Version

TARGET_FILE_BYTES = 128 * 1024**2


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> Version:
    """Compact each partition's small files into files of about `target_bytes`, in one commit.

    Large files and single-file groups are not rewritten. Each output file in a partition is
    written by a separate task, so large partitions do not become a bottleneck.
    """
    with ExitStack() as stack:

        def plan_compaction(base_version: Version):
            groups_df = _assign_compaction_groups(
                table.files(base_version.number),
                base_version.partition_by,
                target_bytes,
            )
            metrics = {"packs": count_if("_opens_pack"), "last": F.max("_pack")}
            groups = stack.enter_context(materialize(groups_df, **metrics))
            if not (files := file_names(groups.rows)):
                return None
            num_tasks = max(groups.metrics["packs"], groups.metrics["last"] + 1)
            task_id = pmod(col("_first_task") + col("_pack"), lit(num_tasks)).cast(
                "int"
            )
            df = table.rows_in(base_version, files).withColumn(
                FILE, col("_metadata.file_path")
            )
            repartitioned_df = join_lookup(df, groups, [FILE]).repartitionById(
                num_tasks, task_id
            )
            return files, repartitioned_df.drop(*groups.rows.columns)

        return table.change("compact", plan_compaction)


def _assign_compaction_groups(
    files_df: DataFrame, partition_by: list[str], target_bytes: int
) -> DataFrame:
    """Group each partition's small files by cumulative size, excluding single-file groups."""
    size = col("size_bytes")
    preceding_bytes = (
        F.sum(size).over(Window.partitionBy("_partition").orderBy(FILE)) - size
    )
    group_window = Window.partitionBy("_partition", "_pack")
    return (
        files_df.where(size <= target_bytes // 2)
        .withColumn("_partition", xxhash64(to_json(struct(lit(0), *partition_by))))
        .withColumn("_pack", floor(preceding_bytes / target_bytes))
        .withColumn("_opens_pack", col(FILE) == F.min(FILE).over(group_window))
        .withColumn("_files", count("*").over(group_window))
        .where("_files > 1")
        .select(FILE, "_pack", "_opens_pack", F.hash("_partition").alias("_first_task"))
    )
