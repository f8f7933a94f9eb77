"""Turn raw documents into a training sequence plan: filter, deduplicate, mix and pack.

Each stage consumes the output of the previous stage. Handling of nulls, empty texts and duplicate
rows is documented on the operator that each stage calls.
"""

from pyspark.sql import DataFrame, SparkSession

from tripstrata.llm import jobs
from tripstrata.llm.jaccard import JoinSettings, drop_near_duplicates
from tripstrata.llm.mixing import mix_documents
from tripstrata.llm.packing import pack_documents
from tripstrata.llm.toxicity import drop_toxic
from tripstrata.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic at a 0.5 threshold, based on the `labels` table."""
    return drop_toxic(docs, jobs.read_table(spark, sf_dir, "labels"), threshold=0.5)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate group (5-word shingles, Jaccard similarity >= 0.8)."""
    return drop_near_duplicates(docs, JoinSettings(width=5, threshold=0.8))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to source weights of 5, 2, 1 in turn. Upsampled copies keep their ID."""
    return mix_documents(docs, jobs.MIX_RECIPE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of each document copy a position in a 4,096-token sequence."""
    return pack_documents(
        docs, jobs.create_document_encoder(spark), jobs.SEQUENCE_TOKENS
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = jobs.read_documents(spark, sf_dir)
    previous = None
    for _, stage in STAGES:
        materialized = materialize(stage(spark, docs, sf_dir))
        if previous:
            previous.discard()
        docs, previous = materialized.rows, materialized
    return docs
