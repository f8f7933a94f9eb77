from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, spark_partition_id

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import read_stored_rows, split_words
from tripstrata.llm import mixing
from tripstrata.llm.jobs import MIX_RECIPE, read_documents, source_mix
from tripstrata.llm.mixing import DOCUMENTS_PER_GROUP, Recipe, mix_documents, plan_mix


def test_targets_redistribute_excess_until_no_source_exceeds_cap():
    sizes = np.array([10, 0, 30, 60, 900])
    assert MIX_RECIPE.targets(list("abcde"), sizes).tolist() == [30, 0, 90, 180, 700]
    infeasible_recipe = Recipe({"a": 1, "c": 1}, volume=2, max_copies=2)
    assert infeasible_recipe.targets(list("abcde"), sizes).tolist() == [20, 0, 60, 0, 0]
    with pytest.raises(ValueError, match="negative"):
        Recipe({"a": -1}).targets(["a"], sizes[:1])


def test_source_mix_meets_targets_within_tolerance(spark, sample_dir):
    stored_rows = read_stored_rows(sample_dir, "documents", "doc_id", "source", "text")
    sizes = [
        (doc_id, source, len(split_words(text))) for doc_id, source, text in stored_rows
    ]
    mix_pdf = source_mix(spark, sample_dir).toPandas()
    mix_pdf = mix_pdf.merge(pd.DataFrame(sizes, columns=["doc_id", "source", "size"]))
    by_source = mix_pdf.groupby("source")
    weights = np.resize([5, 2, 1], len(by_source))
    targets = weights / weights.sum() * mix_pdf["size"].sum()
    assert (
        len(mix_pdf) == len(stored_rows)
        and (mix_pdf.taken <= 3 * mix_pdf["size"]).all()
    )
    assert (mix_pdf.source_size == by_source["size"].transform("sum")).all()
    assert list(by_source.target.first()) == pytest.approx(targets)
    assert list(by_source.taken.sum()) == pytest.approx(targets, rel=0.005)


def test_plan_tilts_rates_and_is_deterministic_with_split_source(spark, configure):
    source_expr = (
        "IF(id % 3 = 0, 'hot', IF(id % 100 = 1, 'Z', IF(id % 3 = 1, 'é', NULL)))"
    )
    sizes_df = spark.range(9000).selectExpr(
        "id AS doc_id",
        f"{source_expr} AS source",
        "int(exp(pmod(xxhash64(id), 800) / 100)) AS size",
    )
    plan_table = plan_mix(sizes_df, MIX_RECIPE).toArrow()
    by_source = dict(list(plan_table.to_pandas().fillna("null").groupby("source")))
    assert (by_source.pop("Z").copies == 3).all()
    targets = [by_source[name].target.iloc[0] for name in ("hot", "é", "null")]
    assert np.divide(targets, targets[1]) == pytest.approx([2, 1, 5])
    for group in by_source.values():
        tilts = (np.log(group.rate) / group["size"])[group.rate < 3]
        assert tilts.max() == pytest.approx(tilts.min())
        assert (group.copies - group.rate).abs().max() < 1
        assert group.rate @ group["size"] == pytest.approx(
            group.target.iloc[0], rel=1e-4
        )
        assert group.copies @ group["size"] == pytest.approx(
            group.target.iloc[0], rel=1e-4
        )
    configure("spark.sql.shuffle.partitions", 7)
    assert_rows_equal(
        plan_mix(sizes_df.repartition(5), MIX_RECIPE), collect_rows(plan_table)
    )


def test_edge_case_rows_are_replicated_unchanged_or_dropped(odd_documents):
    documents_df = odd_documents.withColumn(
        "source", expr("IF(text = 'one', 'unlisted', NULL)")
    )
    mixed_df = mix_documents(documents_df, Recipe({None: 1}, volume=5, max_copies=2))
    expected = Counter()
    for row in collect_rows(documents_df.where("source IS NULL")):
        expected[row] += 2 if split_words(row[1]) else 1
    assert (
        mixed_df.columns == documents_df.columns
        and Counter(collect_rows(mixed_df)) == expected
    )


def test_mix_excludes_text_from_rounding_and_matches_planned_copies(
    spark, tiny_dir, monkeypatch
):
    copies_by_id = dict(
        collect_rows(source_mix(spark, tiny_dir).select("doc_id", "copies"))
    )
    schemas, original_rounded = [], mixing._rounded

    def rounded_spy(rates_df):
        schemas.append(rates_df.schema.simpleString())
        return original_rounded(rates_df)

    monkeypatch.setattr(mixing, "_rounded", rounded_spy)
    documents_df = read_documents(spark, tiny_dir)
    expected = [
        row for row in collect_rows(documents_df) for _ in range(copies_by_id[row[0]])
    ]
    assert_rows_equal(mix_documents(documents_df, MIX_RECIPE), expected)
    assert len(schemas) == 1 and "text" not in schemas[0]


def test_plan_minimizes_target_error_with_few_long_documents(spark):
    rows = [
        (1, "a", 1000),
        (2, "a", 1000),
        (3, "a", 10),
        (4, "a", None),
        (5, "empty", 0),
    ]
    sizes_df = spark.createDataFrame(rows, "doc_id int, source string, size int")
    plan_df = plan_mix(sizes_df, Recipe({"a": 1, "empty": 1}, volume=0.5))
    totals_df = plan_df.groupBy("source").agg(
        expr("sum(size * copies)"), F.max("target")
    )
    assert dict(
        (source, abs(n_words - target))
        for source, n_words, target in totals_df.collect()
    ) == {
        "a": 5,
        "empty": 0,
    }


def test_empty_input_returns_empty_mix(no_documents):
    assert mix_documents(
        no_documents.withColumn("source", lit("a")), MIX_RECIPE
    ).isEmpty()


def test_duplicates_exceeding_group_size_span_partitions_and_meet_target(spark):
    n_duplicates = 4 * DOCUMENTS_PER_GROUP + 1
    sizes_df = spark.range(n_duplicates + 1000).selectExpr(
        f"greatest(id, {n_duplicates - 1}) AS doc_id", "'web' AS source", "10 AS size"
    )
    plan_df = plan_mix(sizes_df, Recipe({"web": 1}, volume=1.25))
    copies_pdf = plan_df.select(
        "doc_id", "copies", spark_partition_id().alias("task")
    ).toPandas()
    duplicates_pdf = copies_pdf[copies_pdf.doc_id == n_duplicates - 1]
    assert (len(copies_pdf), len(duplicates_pdf)) == (n_duplicates + 1000, n_duplicates)
    assert set(duplicates_pdf.copies) == {1, 2} and duplicates_pdf.task.nunique() > 1
    assert copies_pdf.copies.mean() == pytest.approx(1.25, rel=1e-4)
