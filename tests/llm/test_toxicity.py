"""Tests that the toxicity classifier is accurate on held-out documents."""

import pytest
from pyspark.sql.functions import avg

from pennant.llm import queries
from pennant.llm.toxicity import drop_toxic, train_toxicity_model
from tests.llm.texts import (
    create_documents_df,
    preserves_clashing_columns,
    generate_text,
    with_clashing_columns,
)

# An insult made up for the test.
TOXIC_WORD = "snorkelwit"


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (
            n,
            f"{generate_text(n, 20)} {TOXIC_WORD * (n % 4 == 0)} {generate_text(-n, 20)}",
        )
        for n in range(200)
    ]
    docs_df = create_documents_df(
        spark, [*texts, texts[0], (200, None), (201, ""), (None, TOXIC_WORD)]
    )
    labels = [(n, int(n % 4 == 0)) for n in range(200)] + [
        (0, 0),
        (200, 0),
        (201, None),
        (None, 0),
        (999, 1),
    ]
    return train_toxicity_model(
        with_clashing_columns(docs_df),
        with_clashing_columns(create_labels_df(spark, labels)),
    )


def test_detects_toxic_word_in_uppercase_and_at_end_of_long_text(spark, model):
    long_text = generate_text("long", 100_000)
    texts = [
        f"you {TOXIC_WORD.upper()} you",
        f"{long_text} {TOXIC_WORD} end",
        long_text,
        generate_text("other", 30),
        "",
        None,
    ]
    scores = [
        row[0]
        for row in create_documents_df(spark, enumerate(texts))
        .select(model.score("text"))
        .collect()
    ]
    assert [score >= 0.5 for score in scores] == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]
    assert all(0 <= score <= 1 for score in scores) and scores[-1] == scores[-2]


def test_score_is_independent_of_adjacent_rows(spark, model):
    docs_df = create_documents_df(
        spark, enumerate(["", TOXIC_WORD[:3], TOXIC_WORD[3:6], TOXIC_WORD[6:9]])
    ).coalesce(1)
    assert docs_df.select(model.score("text")).distinct().count() == 1


def test_drop_toxic_preserves_non_toxic_rows(spark, model):
    rows = [
        (1, None),
        (None, "fine"),
        (2, "fine"),
        (2, "fine"),
        (2, f"a {TOXIC_WORD} b"),
    ]
    filtered_rows = drop_toxic(
        with_clashing_columns(create_documents_df(spark, rows)), model
    ).collect()
    assert [(row.doc_id, row.text) for row in filtered_rows] == rows[
        :4
    ] and preserves_clashing_columns(filtered_rows)


@pytest.mark.parametrize(
    ("marks", "score"), [([], 0.25), ([(1, 0), (2, 0), (3, 0)], 0.25 / 3)]
)
def test_score_is_constant_when_capped_training_set_lacks_a_class(spark, marks, score):
    docs_df = create_documents_df(spark, [(n, generate_text(n, 9)) for n in (1, 2, 3)])
    constant_model = train_toxicity_model(
        docs_df, create_labels_df(spark, marks), max_examples=2
    )
    assert [
        row[0] for row in docs_df.select(constant_model.score("text")).collect()
    ] == pytest.approx([score] * 3)


def test_handles_empty_input(spark):
    docs_df = create_documents_df(spark, [])
    assert (
        drop_toxic(
            docs_df, train_toxicity_model(docs_df, create_labels_df(spark, [(1, 1)]))
        ).collect()
        == []
    )


def test_query_is_accurate_on_held_out_data(spark, medium_data):
    scored_df = queries.toxicity_scores(spark, medium_data)
    labeled_df = scored_df.filter("held_out").join(
        spark.read.parquet(f"{medium_data}/labels.parquet"), "doc_id"
    )
    positive_rate_by_label = dict(
        labeled_df.groupBy("toxic").agg(avg("predicted")).collect()
    )
    assert positive_rate_by_label[0] <= 0.02 and positive_rate_by_label[1] >= 0.6
