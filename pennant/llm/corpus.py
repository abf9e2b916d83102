"""Input helpers for the corpus jobs: dataset tables and public tokenizer files."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from pennant.sources.dataset import table_path

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table without enforcing a schema; each operator selects the columns it needs."""
    return spark.read.parquet(table_path(data_dir, table_name))


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path to `filename` in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {filename}.")
    return Path(tokenizer_dir, filename)
