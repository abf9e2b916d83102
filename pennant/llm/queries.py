"""Corpus jobs expressed as queries over a dataset's `documents`, `labels`, `benchmark` and `embeddings` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, floor, lit, size, transform, xxhash64

from pennant.llm.corpus import (
    SENTENCEPIECE_MODEL_FILE,
    read_corpus_table,
    resolve_tokenizer_path,
)
from pennant.llm.decontamination import mark_leaks
from pennant.llm.line_dedup import remove_repeated_runs
from pennant.llm.near_duplicates import cluster_near_duplicates
from pennant.llm.pieces import PieceTokenizer
from pennant.llm.pitman_yor import train_language_model
from pennant.llm.surrogates import replace_personal_data
from pennant.llm.top_k import top_k_inner_products, is_valid_vector
from pennant.llm.toxicity import train_toxicity_model

SURROGATE_SECRET_CONF = "spark.pennant.surrogateSecret"


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model trained on four of five folds; the fifth is `held_out`."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _assign_fold(5) == 0
    model = train_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each document and report which lines were removed."""
    cleaned = remove_repeated_runs(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.withColumn("n_removed", size("removed_lines"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark passages and report the matched items and their positions."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    marked = mark_leaks(docs, read_corpus_table(spark, data_dir, "benchmark"))
    num_items = size("leaks")
    return marked.select(
        "doc_id",
        (num_items > 0).alias("contaminated"),
        num_items.alias("n_items"),
        "leaks",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, identified by its first document."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def personal_data_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace personal data in each document with surrogates and count the replacements.

    The key is read from `spark.pennant.surrogateSecret`. It defaults to a hash of all original texts,
    which is deterministic for a given corpus and cannot be derived without that corpus.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    corpus_hash = F.sum(xxhash64("text").cast("decimal(38)"))
    secret = spark.conf.get(SURROGATE_SECRET_CONF, None) or str(
        docs.agg(corpus_hash).first()[0]
    )
    return replace_personal_data(docs, secret.encode())


def piece_encodings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check whether they round-trip to the original text."""
    tokenizer = PieceTokenizer(
        resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    )
    return tokenizer.encode_documents(read_corpus_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on six of seven folds; the seventh is `held_out`."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _assign_fold(7) == 2
    model = train_language_model(docs.filter(~held_out))
    count_cols = (
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
    )
    score_cols = "base_score", "score", "perplexity"
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), *count_cols, *score_cols
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 inner-product neighbors of every 20th vector, with components quantized to steps of 1/64."""
    quantized = transform(
        "embedding", lambda component: floor(64 * component.cast("double"))
    )
    vectors = read_corpus_table(spark, data_dir, "embeddings").filter(
        is_valid_vector("embedding")
    )
    vectors = vectors.select("vec_id", quantized.alias("embedding"))
    return top_k_inner_products(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


def _assign_fold(num_folds: int) -> Column:
    """Assign each document to a fold deterministically by hashing its id."""
    return crc32(col("doc_id").cast("string")) % num_folds
