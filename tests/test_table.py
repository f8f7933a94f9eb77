from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.compare import assert_rows_equal
from tripstrata.sources.compaction import compact
from tripstrata.sources.merge import fold, merge, merge_files, find_new_rows
from tripstrata.sources.overlay import apply_rows
from tripstrata.sources.table import Table

ROWS = [(1, "a", 10), (2, "a", None), (3, "b/é =%", -5), (4, None, 7)]


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(
        rows, "id int, part string, amount int"
    ).coalesce(1)


@pytest.fixture
def table(spark, tmp_path, frame) -> Table:
    table = Table(spark, str(tmp_path / "a table"), ["part"])
    table.replace(frame(*ROWS))
    return table


def list_data_files(table: Table) -> set[Path]:
    return set(Path(table.location).rglob("*.parquet"))


def test_replace_overwrites_rows_and_schema(spark, table):
    Table(spark, table.location).replace(spark.range(2))
    assert table.read().columns == ["id"]
    assert_rows_equal(table.read(), [(0,), (1,)])
    assert_rows_equal(table.read(1), ROWS)


def test_update_uses_original_values_and_skips_null_predicates(table):
    table.update("amount < 8", {"amount": "id", "id": "amount"})
    assert_rows_equal(
        table.read(), [(1, "a", 10), (2, "a", None), (-5, "b/é =%", 3), (7, None, 4)]
    )


def test_delete_rewrites_only_matching_files(table):
    files_before = set(table.read().inputFiles())
    table.delete("amount = 10")
    assert_rows_equal(table.read(), ROWS[1:])
    assert len(files_before & set(table.read().inputFiles())) == 2


def test_noop_delete_commits_new_version_with_same_files(table):
    assert table.delete("amount > 99").number == 2
    assert set(table.read().inputFiles()) == set(table.read(1).inputFiles())


def test_failed_update_leaves_table_and_data_files_unchanged(table):
    files_before = list_data_files(table)
    with pytest.raises(Exception, match="broken on purpose"):
        table.update(
            "true", {"amount": "IF(id = 3, raise_error('broken on purpose'), 0)"}
        )
    assert_rows_equal(table.read(), ROWS)
    assert {
        file for file in list_data_files(table) if "_temporary" not in file.parts
    } == files_before


def test_update_rejects_unknown_columns(table):
    with pytest.raises(ValueError, match="amuont"):
        table.update("true", {"amuont": "1"})


def test_added_column_reads_as_null_without_a_rewrite(table, frame):
    files_before = list_data_files(table)
    table.add_column("fee", "double")
    assert list_data_files(table) == files_before
    table.append(frame((5, "a", 1)).withColumn("fee", lit(0.5)))
    assert_rows_equal(table.read(), [*((*row, None) for row in ROWS), (5, "a", 1, 0.5)])
    with pytest.raises(ValueError, match="already has"):
        table.add_column("FEE", "int")


def test_replace_partitions_ignores_rows_from_other_partitions(table, frame):
    table.replace_partitions("part = 'a'", frame((8, "a", 8), (9, "z", 9)))
    assert_rows_equal(table.read(), [(8, "a", 8), *ROWS[2:]])


def test_history_persists_across_table_instances(spark, table, frame):
    table.delete("id > 1")
    for _ in range(9):
        table.rollback(1)
    reopened = Table(spark, table.location)
    assert [v.operation for v in reopened.history()] == [
        "replace",
        "delete",
        *["rollback"] * 9,
    ]
    assert_rows_equal(reopened.read(2), ROWS[:1])
    assert_rows_equal(reopened.read(), ROWS)


def test_merge_matches_null_keys_without_rewriting_other_partitions(table, frame):
    files_before = set(table.read().inputFiles())
    merge(table, frame((4, None, 70), (4, "new", 1)), ["id", "part"])
    assert_rows_equal(table.read(), [*ROWS[:3], (4, None, 70), (4, "new", 1)])
    assert len(files_before & set(table.read().inputFiles())) == 2


def test_merge_matches_keys_of_a_narrower_type(spark, tmp_path, frame):
    table = Table(spark, str(tmp_path))
    table.replace(frame(*ROWS).withColumn("id", col("id").cast("bigint")))
    merge(table, frame((1, "a", 11)), ["id"])
    assert_rows_equal(table.read(), [(1, "a", 11), *ROWS[1:]])


def test_large_merge_distinguishes_edge_case_string_keys_and_skips_unmatched_files(
    spark, tmp_path, as_if_large
):
    def make_single_partition_df(*rows):
        return spark.createDataFrame(rows, "a string, b string, amount int").coalesce(1)

    # Hashing skips nulls, so the keys (None, "x") and ("x", None) cause a hash collision.
    colliding_row = (None, "x", 1)
    unmatched_row = ("X", "", 2)
    table = Table(spark, str(tmp_path))
    table.replace(make_single_partition_df(unmatched_row))
    [unmatched_file] = table.read().inputFiles()
    for row in (colliding_row, (None, None, 3), ("", "", 4)):
        table.append(make_single_partition_df(row))
    source_rows = [("x", None, 5), (None, None, 6), ("", "", 7), ("", "", 7)]
    merge(table, make_single_partition_df(*source_rows), ["a", "b"])
    assert_rows_equal(table.read(), [colliding_row, unmatched_row, *source_rows])
    assert unmatched_file in table.read().inputFiles()


def test_find_new_rows_excludes_existing_rows_and_duplicates(table, frame):
    source_df = frame((2, "x", None), (2, "x", 1), (2, "y", 1)).select("id", "amount")
    assert_rows_equal(find_new_rows(table, source_df), [(2, 1)])


def test_rewrite_retries_after_any_concurrent_commit(spark, table, frame):
    other_writer = Table(spark, table.location)
    concurrent_writes = [
        lambda: other_writer.append(frame((9, "a", 9))),
        lambda: other_writer.delete("id = 2"),
    ]

    def double_amount(df):
        if concurrent_writes:
            concurrent_writes.pop()()
        return df.withColumn("amount", col("amount") * 2)

    table.rewrite("double", "part = 'a'", double_amount)
    assert_rows_equal(table.read(), [(1, "a", 20), *ROWS[2:], (9, "a", 18)])


@pytest.mark.parametrize(
    ("operation", "n_written", "expected"),
    [
        ("append", 1, [*ROWS, (1, "a", 0), (9, "a", 9)]),
        ("merge", 2, [(1, "a", 0), *ROWS[1:], (9, "a", 9)]),
        ("update", 3, [(1, "a", 20), *ROWS[1:], (9, "a", 18)]),
    ],
)
def test_rows_are_written_once_despite_concurrent_commit(
    spark, table, frame, monkeypatch, operation, n_written, expected
):
    row_counts, original_write = [], table._write

    def write_with_concurrent_append(df, shape):
        if not row_counts:
            Table(spark, table.location).append(frame((9, "a", 9)))
        row_counts.append(df.count())
        return original_write(df, shape)

    monkeypatch.setattr(table, "_write", write_with_concurrent_append)
    writers = {
        "append": lambda: table.append(frame((1, "a", 0))),
        "merge": lambda: merge(table, frame((1, "a", 0)), ["id"]),
        "update": lambda: table.update("part = 'a'", {"amount": "2 * amount"}),
    }
    assert writers[operation]().number == 3
    assert_rows_equal(table.read(), expected)
    assert sum(row_counts) == n_written


def test_merge_retries_after_concurrent_insert_of_matching_key(spark, table, frame):
    concurrent_writes = [
        lambda: Table(spark, table.location).append(frame((9, "a", 9)))
    ]

    def inject_conflict_once(target_df, source_df):
        if concurrent_writes:
            concurrent_writes.pop()()
        return source_df

    merge(table, frame((9, "a", 0)), ["id"], inject_conflict_once)
    assert_rows_equal(table.read(), [*ROWS, (9, "a", 0)])
    assert len(list(Path(table.location, "data").iterdir())) == 3


def test_threads_sharing_a_table_instance_update_without_retries(table, monkeypatch):
    write_calls, original_write = [], table._write
    monkeypatch.setattr(
        table, "_write", lambda *args: write_calls.append(args) or original_write(*args)
    )
    with ThreadPoolExecutor(3) as pool:
        list(
            pool.map(
                lambda _: table.update("id = 1", {"amount": "amount + 1"}), range(3)
            )
        )
    assert_rows_equal(table.read(), [(1, "a", 13), *ROWS[1:]])
    assert len(write_calls) == 3


def test_merge_writes_changed_and_unchanged_rows_to_separate_files(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(
        spark.range(100, numPartitions=2).selectExpr(
            "id", "1 AS amount", "id AS origin"
        )
    )
    changes = spark.range(0, 110, 10).selectExpr(
        "id", "-1 AS amount", "id = 0 AS _deleted"
    )
    merge_files(table, changes, ["id"], apply_rows)
    files = table.files_with(table.version(), lambda df: df.where("amount < 0"))
    changed_rows = [*((n, -1, n) for n in range(10, 100, 10)), (100, -1, None)]
    assert_rows_equal(table.rows_in(table.version(), files), changed_rows)
    assert_rows_equal(
        table.read(), [*changed_rows, *((n, 1, n) for n in range(100) if n % 10)]
    )


def test_fold_skips_unmatched_files_even_for_small_tables(table, frame):
    def sum_amounts(df):
        return df.groupBy("id", "part").agg(F.sum("amount").alias("amount"))

    files_before = set(table.read().inputFiles())
    fold(table, frame((1, "a", 5)), ["id", "part"], sum_amounts)
    assert_rows_equal(table.read(), [(1, "a", 15), *ROWS[1:]])
    assert len(files_before & set(table.read().inputFiles())) == 2


def test_concurrent_commits_are_atomic_with_no_lost_updates(spark, tmp_path):
    def open_table() -> Table:
        return Table(spark, str(tmp_path))

    open_table().replace(spark.range(100, numPartitions=4).withColumn("turns", lit(0)))
    append_df = spark.range(100, 200, numPartitions=4).withColumn(
        "turns", lit(None).cast("int")
    )
    with ThreadPoolExecutor(5) as pool:
        increment = {"turns": "turns + 1"}
        futures = [
            pool.submit(open_table().update, "id < 100", increment) for _ in range(3)
        ]
        futures += [pool.submit(open_table().append, append_df) for _ in range(2)]
        while not all(future.done() for future in futures):
            n_rows, n_distinct = (
                open_table()
                .read()
                .selectExpr("count(*)", "count(DISTINCT turns)")
                .first()
            )
            assert n_rows in (100, 200, 300) and n_distinct == 1
    assert sorted(future.result().number for future in futures) == [2, 3, 4, 5, 6]
    assert_rows_equal(
        open_table().read().groupBy("turns").count(), [(3, 100), (None, 200)]
    )


def test_compaction_combines_files_per_partition_and_preserves_rows(table, frame):
    new_rows = [(5, "a", 1), (6, None, 1)]
    table.append(frame(*new_rows))
    compact(table)
    assert_rows_equal(
        table.files().groupBy("part").count(), [("a", 1), ("b/é =%", 1), (None, 1)]
    )
    assert_rows_equal(table.read(), ROWS + new_rows)
    assert compact(table).number == 3


def test_compaction_respects_target_file_size(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(1200, numPartitions=12))
    compact(table, 4 * table.files().agg(F.max("size_bytes")).first()[0])
    assert (table.files().count(), table.read().distinct().count()) == (3, 1200)


def test_cleanup_deletes_only_files_written_by_same_instance(spark, table):
    reopened = Table(spark, table.location)
    reopened.delete("id = 1")
    reopened.discard_own_retired_files()
    assert len(table.retired_files()) == 1
    assert_rows_equal(table.read(1), ROWS)
    table.discard_own_retired_files()
    assert table.retired_files() == []
    assert_rows_equal(table.read(), ROWS[1:])
