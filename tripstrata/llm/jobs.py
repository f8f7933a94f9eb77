"""Jobs that run the corpus operators on a data directory with production settings."""

from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit

from tripstrata.llm.jaccard import JoinSettings, find_similarity_components
from tripstrata.llm.language_model import train_language_model
from tripstrata.llm.mixing import Recipe, plan_mix
from tripstrata.llm.neighbours import find_nearest_neighbours
from tripstrata.llm.packing import pack_documents
from tripstrata.llm.sharding import write_shards
from tripstrata.llm.token_store import TokenStore
from tripstrata.llm.tokens import DocumentEncoder, resolve_tokenizer_path
from tripstrata.llm.toxicity import score_toxicity
from tripstrata.llm.words import word_count
from tripstrata.operators.parallel import ensure_min_partitions
from tripstrata.sources.datasets import dataset_path
from tripstrata.sources.scratch import materialize, create_scratch_folder

VOCABULARY_FILE = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_TOKENS = 4096
TOXICITY_THRESHOLD = 0.7
SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = tuple(f"shard-{index:03d}" for index in range(64))


def repeating_weights(sources: list[str | None]) -> list[float]:
    return list(islice(cycle(SOURCE_WEIGHTS), len(sources)))


MIX_RECIPE = Recipe(repeating_weights, volume=1.0, max_copies=3)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(dataset_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(read_table(spark, data_dir, "documents"), "doc_id")


def create_document_encoder(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> DocumentEncoder:
    return DocumentEncoder(
        spark, resolve_tokenizer_path(VOCABULARY_FILE, tokenizer_dir), END_ID
    )


def fold(n_folds: int) -> Column:
    """Assign each document a fold from the CRC32 of its id, so other tools can reproduce it."""
    return crc32(col("doc_id").cast("string")) % n_folds


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every twentieth embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.where("vec_id % 20 = 0"), k=20
    ).neighbours


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token training sequences and return each chunk's position."""
    return pack_documents(
        read_documents(spark, data_dir), create_document_encoder(spark), SEQUENCE_TOKENS
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity, holding out a third of the labels for evaluation."""
    held_out = fold(3) == 1
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    return score_toxicity(read_documents(spark, data_dir), labels).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "n_windows",
        "n_hits",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document adds to the mix, with source weights cycling 5, 2, 1."""
    size = word_count(col("text")).alias("size")
    document_sizes = materialize(
        read_documents(spark, data_dir).select("doc_id", "source", size)
    ).rows
    return plan_mix(document_sizes, MIX_RECIPE).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "rate",
        "copies",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a model trained with a 10% holdout."""
    documents = read_documents(spark, data_dir)
    held_out = fold(10) == 0
    model = train_language_model(documents.where(~held_out))
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates whose three-word shingles have a Jaccard similarity of at least 0.9."""
    settings = JoinSettings(width=3, threshold=0.9)
    return find_similarity_components(read_documents(spark, data_dir), settings)


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to a token store and read back each document's offset and checksum."""
    store = TokenStore(spark, create_scratch_folder(spark, "tokens").location)
    store.write(
        read_table(spark, data_dir, "documents"), create_document_encoder(spark)
    )
    return store.documents().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 64 shards and read back each document's slot, shard and size."""
    documents = read_table(spark, data_dir, "documents")
    sharded = write_shards(
        documents, create_scratch_folder(spark, "shards").location, SHARDS
    )
    return sharded.selectExpr(
        "doc_id", "slot", "shard", "bigint(coalesce(octet_length(text), 0)) AS n_bytes"
    )


JOBS = {
    job.__name__: job
    for job in (
        toxicity_scores,
        near_copy_components,
        source_mix,
        packed_documents,
        stored_token_ids,
        language_model_scores,
        embedding_neighbours,
        document_shards,
    )
}
