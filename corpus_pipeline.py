"""Corpus preprocessing pipeline: toxicity filtering, deduplication, decontamination and tokenisation.

Each stage takes a Spark session, the previous stage's output and the dataset directory. Every stage except
the last preserves the document columns. See the individual operators for edge case handling.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from pennant.llm.corpus import (
    SENTENCEPIECE_MODEL_FILE,
    read_corpus_table,
    resolve_tokenizer_path,
)
from pennant.llm.decontamination import drop_contaminated
from pennant.llm.line_dedup import remove_repeated_runs
from pennant.llm.near_duplicates import drop_near_duplicates
from pennant.llm.pieces import PieceTokenizer
from pennant.llm.toxicity import drop_toxic, train_toxicity_model
from pennant.llm.workspace import Workspace


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop every document it predicts to be toxic."""
    return drop_toxic(
        docs, train_toxicity_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and recompute `n_chars` if present.

    Documents that end up empty are retained here and deduplicated by the next stage.
    """
    deduplicated_df = remove_repeated_runs(docs, removed_column=None)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece token IDs and flag whether the encoding round-trips."""
    return PieceTokenizer(
        resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    ).encode_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_repeated_lines),
    ("near_dedup", without_near_duplicates),
    ("decontamination", without_benchmark_leaks),
    ("sentencepiece", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's documents, materialising each stage's output in shared storage."""
    workspace = Workspace(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = workspace.keep(name, stage(spark, docs, sf_dir))
    workspace.release(*(name for name, _ in STAGES[:-1]))
    return docs
