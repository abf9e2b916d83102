"""Tests that the tree's incremental token count matches a full re-encoding after arbitrary edits."""

import base64

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from pennant.llm.corpus import BPE_RANKS_FILE, resolve_tokenizer_path
from pennant.llm.token_counts import GPT2_PATTERN, TokenCounter, attach_edits
from tests.llm.texts import (
    create_documents_df,
    preserves_clashing_columns,
    generate_text,
    with_clashing_columns,
)

TEXT_FRAGMENTS = [
    "'",
    "l",
    "ll",
    "s",
    "re",
    " ",
    "  ",
    "\n",
    "the",
    "é",
    "7",
    "!",
    "😀",
    "\x1c",
    " ",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join)


@pytest.fixture(scope="module")
def count():
    lines = map(
        bytes.split, resolve_tokenizer_path(BPE_RANKS_FILE).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "whole", pat_str=GPT2_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: len(encoding.encode_ordinary(text))


@pytest.fixture(scope="module", params=[1, 3])
def counter(request):
    return TokenCounter(
        resolve_tokenizer_path(BPE_RANKS_FILE), leaf_pretokens=request.param
    )


@settings(max_examples=300, deadline=None)
@given(
    TEXTS,
    st.lists(
        st.tuples(
            st.integers(0, 999),
            st.integers(0, 9),
            TEXTS | st.sampled_from(TEXT_FRAGMENTS),
        )
    ),
)
def test_incremental_count_matches_full_encoding(counter, count, text, edits):
    tree = counter.build(text)
    assert tree.stored()[0] == count(text)
    for position, length, replacement in edits:
        start = position % (len(text) + 1)
        text, _ = counter.replace(
            text, tree, start, min(start + length, len(text)), replacement
        )
        assert (tree.stored()[0], tree.chars) == (count(text), len(text))


def test_applies_edits_to_stored_trees_with_edge_case_rows(spark, tmp_path, count):
    counter = TokenCounter(resolve_tokenizer_path(BPE_RANKS_FILE))
    long_text = generate_text("long", 100_000)
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "we'l see"),
        (3, "we'l see"),
        (4, long_text),
        (5, "lost its tree"),
    ]
    docs_df = with_clashing_columns(create_documents_df(spark, rows)).withColumn(
        "edits", lit(0)
    )
    docs_df.withColumn(
        "tree", when(col("doc_id") != 5, counter.tree("text"))
    ).write.parquet(f"{tmp_path}/docs")
    edits = [
        (1, 0, None, None, "new"),
        (2, 0, 9, 9, None),
        (3, 2, 0, 2, "they"),
        (3, 1, 4, 0, "l"),
    ]
    edits += [
        (4, 0, 300_000, 7, " x "),
        (5, None, -2, 7, ""),
        (None, 0, 0, 5, ""),
        (9, 0, 0, 0, ""),
    ]
    edits_df = spark.createDataFrame(
        edits, "doc_id long, sequence int, start int, length int, replacement string"
    )
    stored_df = attach_edits(spark.read.parquet(f"{tmp_path}/docs"), edits_df)
    result = (
        stored_df.withColumn("new", counter.edited("text", "tree", "edits"))
        .orderBy("doc_id")
        .collect()
    )
    expected_texts = [
        "no id",
        "new",
        "",
        "they'll see",
        "they'll see",
        f"{long_text[:300_000]} x {long_text[300_007:]}",
        "its tree",
    ]
    assert [(row.new.text, row.new.tree.n_tokens) for row in result] == [
        (text, count(text)) for text in expected_texts
    ]
    assert (
        result[5].tree.n_tokens == count(long_text)
        and result[5].new.encoded_chars < 200
    )
    assert preserves_clashing_columns(result)


def test_handles_empty_input(spark):
    tree = TokenCounter(resolve_tokenizer_path(BPE_RANKS_FILE)).tree("text")
    assert create_documents_df(spark, []).select(tree).collect() == []
