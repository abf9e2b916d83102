"""Tests that the q-gram filter finds exactly the same benchmark leaks as brute-force pairwise alignment."""

import random
import re

import pytest

from pennant.llm import queries
from pennant.llm.decontamination import LeakRule, drop_contaminated, mark_leaks
from tests.llm.texts import (
    create_documents_df,
    edit_distance,
    edited,
    preserves_clashing_columns,
    generate_text,
    with_clashing_columns,
)

BENCHMARK_ITEM = generate_text("item", 40)


def create_benchmark_df(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def edit_distance_within_threshold(item: str, text: str, rule: LeakRule) -> int | None:
    item, text = re.sub(" +", " ", item).strip(), re.sub(" +", " ", text)
    length = min(rule.passage_chars, len(item))
    starts = range(len(item) - length + 1)
    edits = min(
        edit_distance(item[start : start + length], text, anywhere=True)
        for start in starts
    )
    return (
        edits
        if edits <= min(int(length * rule.error_rate), length // rule.gram_chars - 1)
        else None
    )


@pytest.mark.parametrize("block_chars", [2_000_000, 70])
def test_leaks_match_brute_force_near_edit_threshold(spark, block_chars):
    rule = LeakRule(30, 0.14, 4, 12)
    rng = random.Random(3)
    alphabet = "abcdé "
    items = ["".join(rng.choices(alphabet, k=length)) for length in (18, 29, 45, 70)]
    texts = [
        "".join(
            rng.choices(alphabet, k=rng.choice([0, 25]))
            + edited(rng, item, rng.randrange(len(item) // 3), alphabet)
            + rng.choices(alphabet, k=rng.choice([0, 25]))
        )
        for item in items * 30
    ]
    expected = {
        (doc_id, item_id, edits)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (edits := edit_distance_within_threshold(item, text, rule)) is not None
    }
    docs_df = create_documents_df(spark, enumerate(texts))
    benchmark_df = create_benchmark_df(spark, list(enumerate(items)))
    marked_rows = mark_leaks(docs_df, benchmark_df, rule, block_chars).collect()
    assert 30 < len(expected) < 110
    assert {
        (row.doc_id, leak.item_id, leak.edits)
        for row in marked_rows
        for leak in row.leaks
    } == expected


def test_locates_reformatted_partial_and_embedded_passages(spark):
    reformatted = BENCHMARK_ITEM.upper().replace(" ", "!!\n")
    filler = generate_text("filler", 300_000)
    texts = [
        f"... {reformatted} ...",
        f"see {BENCHMARK_ITEM[50:190]}",
        f"{filler} {BENCHMARK_ITEM}",
        BENCHMARK_ITEM[:60],
        BENCHMARK_ITEM[60:110],
    ]
    marked_df = mark_leaks(
        create_documents_df(spark, enumerate(texts)).coalesce(1),
        create_benchmark_df(spark, [(7, BENCHMARK_ITEM)]),
    )
    spans = [
        [row.text[leak.start : leak.end] for leak in row.leaks]
        for row in marked_df.collect()
    ]
    assert spans == [[reformatted], [texts[1]], [BENCHMARK_ITEM], [], []]


@pytest.mark.parametrize("edits", [0, 8])
def test_detects_passage_at_every_item_offset(spark, edits):
    def make_contaminated_text(start: int) -> str:
        passage = list(BENCHMARK_ITEM[start : start + 80])
        letter_indices = [
            index for index, character in enumerate(passage) if character != " "
        ]
        for index in letter_indices[4::7][:edits]:
            passage[index] = "0"
        return "1" * 20 + "".join(passage) + "1" * 20

    docs_df = create_documents_df(
        spark,
        [
            (start, make_contaminated_text(start))
            for start in range(len(BENCHMARK_ITEM) - 79)
        ],
    )
    marked_rows = mark_leaks(
        docs_df, create_benchmark_df(spark, [(7, BENCHMARK_ITEM)])
    ).collect()
    assert [
        [(leak.item_id, leak.edits) for leak in row.leaks] for row in marked_rows
    ] == [[(7, edits)]] * (len(BENCHMARK_ITEM) - 79)


def test_detects_leak_of_single_repeated_character(spark):
    marked_df = mark_leaks(
        create_documents_df(spark, [(1, "a" * 30_000)]),
        create_benchmark_df(spark, [(1, "a" * 90)]),
    )
    assert [tuple(leak) for leak in marked_df.first().leaks] == [(1, 0, 30_000, 0)]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, BENCHMARK_ITEM),
        (3, BENCHMARK_ITEM),
        (3, BENCHMARK_ITEM),
        (3, "clean"),
        (None, "clean"),
    ]
    docs_df = with_clashing_columns(create_documents_df(spark, rows)).selectExpr(
        "*", "0 as leaks"
    )
    benchmark_df = create_benchmark_df(
        spark,
        [
            (None, BENCHMARK_ITEM),
            (1, BENCHMARK_ITEM),
            (1, BENCHMARK_ITEM),
            (2, None),
            (3, ""),
            (4, "clean"),
            (5, "?!"),
        ],
    )
    leaked_item_ids = [
        [leak.item_id for leak in row.leaks]
        for row in mark_leaks(docs_df, benchmark_df).collect()
    ]
    assert leaked_item_ids == [[], [], [None, 1], [None, 1], [None, 1], [], []]
    clean_rows = drop_contaminated(docs_df, benchmark_df).collect()
    assert [(row.doc_id, row.leaks) for row in clean_rows] == [
        (1, 0),
        (2, 0),
        (3, 0),
        (None, 0),
    ]
    assert preserves_clashing_columns(clean_rows)


def test_handles_empty_tables(spark):
    docs_df = create_documents_df(spark, [(1, BENCHMARK_ITEM)])
    assert drop_contaminated(docs_df, create_benchmark_df(spark, [])).count() == 1
    assert (
        drop_contaminated(docs_df, create_benchmark_df(spark, [(1, None)])).count() == 1
    )
    assert (
        mark_leaks(
            create_documents_df(spark, []),
            create_benchmark_df(spark, [(1, BENCHMARK_ITEM)]),
        ).collect()
        == []
    )


def test_rejects_rule_that_violates_qgram_lemma_bound():
    with pytest.raises(ValueError, match="spoil"):
        LeakRule(error_rate=0.2)


def test_query_flags_sample_documents_containing_benchmark_items(spark, medium_data):
    items = [
        row.text.casefold()
        for row in spark.read.parquet(f"{medium_data}/benchmark.parquet").collect()
    ]
    docs = spark.read.parquet(f"{medium_data}/documents.parquet").collect()
    expected = {
        row.doc_id: any(item in row.text.casefold() for item in items) for row in docs
    }
    flagged_df = queries.benchmark_leaks(spark, medium_data).select(
        "doc_id", "contaminated"
    )
    assert any(expected.values()) and dict(flagged_df.collect()) == expected
