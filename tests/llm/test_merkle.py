import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm.corpus import EDGE_CASE_ROWS, TextGenerator, create_documents_df
from tripstrata.llm.merkle import compare_trees, merkle_tree


@pytest.fixture
def differences(spark):
    def compare_texts(*pairs: tuple) -> list[tuple]:
        texts = spark.createDataFrame(pairs, "old string, new string").coalesce(1)
        diff = compare_trees(merkle_tree(col("old")), merkle_tree(col("new")))
        return [row[0] for row in texts.select(diff).collect()]

    return compare_texts


def test_root_hashes_match_iff_texts_are_equal(spark):
    similar_texts = ["a\nb", "a\nb\n", "a\n\nb", "b\na", "ab", "a\r\nb", "\n"]
    documents = create_documents_df(spark, [*EDGE_CASE_ROWS, *enumerate(similar_texts)])
    rows = documents.select("text", merkle_tree(col("text"))["root"]).collect()
    pairs = {(text or "", root) for text, root in rows}
    assert (
        len(pairs)
        == len({text for text, _ in pairs})
        == len({root for _, root in pairs})
    )


def test_tree_diff_locates_edits(spark, differences):
    generator = TextGenerator(1)
    paragraphs = [generator.text(12) for _ in range(300)]
    old = "\n".join(paragraphs)
    new = "\n".join(
        ["a new opening", *paragraphs[:200], "ünë rewritten", *paragraphs[202:]]
    )
    [(similarity, removed, added)] = differences((old, new))
    assert [old[start:end] for start, end in removed] == [
        "\n".join(paragraphs[200:202]) + "\n"
    ]
    assert [new[start:end] for start, end in added] == [
        "a new opening\n",
        "ünë rewritten\n",
    ]
    assert 0.99 < similarity < 1

    trees = create_documents_df(spark, enumerate([old, new])).select(
        merkle_tree(col("text"))
    )
    old_digests, new_digests = (
        {bytes(section.digest) for section in tree.sections}
        for (tree,) in trees.collect()
    )
    assert len(old_digests) > 20 and len(old_digests - new_digests) <= 4


@pytest.mark.parametrize("sentence_end", [". ", "。"])
def test_edit_in_long_paragraph_produces_phrase_level_diff(differences, sentence_end):
    generator = TextGenerator(3)
    sentences = [generator.text(6) + sentence_end for _ in range(400)]
    prefix = "".join(sentences[:150])
    suffix = "".join(sentences[150:])
    [(similarity, removed, added)] = differences(
        (prefix + suffix, f"{prefix}ünë insertion {suffix}")
    )
    for [(start, end)] in (removed, added):
        assert len(prefix) - 100 < start <= len(prefix) < end < len(prefix) + 1000
    assert 0.95 < similarity < 1


def test_diff_excludes_unchanged_prefix_of_paragraph_without_delimiters(differences):
    old = "".join(TextGenerator(4).words(200))
    [(similarity, [(start, end)], _)] = differences((old, old[:600] + old[600:][::-1]))
    assert 500 < start <= 600 and end == len(old) + 1
    assert similarity == pytest.approx(start / end)


def test_similarity_edge_cases(differences):
    pairs = [(None, ""), ("a", "b"), ("", "a"), ("a\nb", "b\na"), ("a\na\na", "a")]
    assert [similarity for similarity, *_ in differences(*pairs)] == [1, 0, 0, 1, 0.5]


def test_handles_null_tree_and_empty_input(odd_documents, no_documents):
    tree = merkle_tree(col("text"))
    assert (
        odd_documents.select(compare_trees(tree, when(lit(False), tree))).first()[0]
        is None
    )
    assert no_documents.select(compare_trees(tree, tree)).collect() == []
