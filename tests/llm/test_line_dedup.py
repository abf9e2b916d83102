"""Tests that winnowing removes the same lines as a brute-force comparison of each run with all earlier runs."""

import random
from collections import Counter
from dataclasses import replace

import pytest

from pennant.llm import queries
from pennant.llm.line_dedup import RunRule, remove_repeated_runs
from tests.llm.texts import (
    create_documents_df,
    preserves_clashing_columns,
    generate_text,
    with_clashing_columns,
)


def brute_force_dedup_lines(texts: dict[int, str], rule: RunRule) -> dict[int, str]:
    seen, cleaned = set(), {}
    line_counts = Counter(
        line.strip(" \t\r") for text in texts.values() for line in text.split("\n")
    )
    frequent = {
        (line,)
        for line, count in line_counts.items()
        if rule.min_copies and count >= rule.min_copies
    }
    for doc_id in sorted(texts):
        lines, removed = texts[doc_id].split("\n"), set()
        non_blank = [
            (index, stripped)
            for index, line in enumerate(lines)
            if (stripped := line.strip(" \t\r"))
        ]
        for start in range(len(non_blank)):
            for end in range(start, len(non_blank)):
                run = tuple(line for _, line in non_blank[start : end + 1])
                is_long = (
                    len(run) >= rule.min_lines or sum(map(len, run)) >= rule.min_chars
                )
                if run in seen and (is_long or run in frequent):
                    removed.update(
                        range(
                            non_blank[start - 1][0] + 1 if start else 0,
                            non_blank[end][0] + 1,
                        )
                    )
                seen.add(run)
        cleaned[doc_id] = "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        )
    return cleaned


@pytest.mark.parametrize("rule", [RunRule(3, 20), RunRule(5, 30), RunRule(1, 1000)])
@pytest.mark.parametrize("min_copies", [None, 110])
def test_matches_brute_force(spark, rule, min_copies):
    rule = replace(rule, min_copies=min_copies)
    rng = random.Random(rule.min_lines)
    lines = [
        "",
        " ",
        "a",
        "a \r",
        "b",
        "c",
        "d",
        "é",
        "ten chars.",
        "another ten",
        "x" * 25,
    ]
    texts = {
        doc_id: "\n".join(rng.choices(lines, k=rng.randrange(16)))
        for doc_id in range(-5, 150)
    }
    cleaned_df = remove_repeated_runs(create_documents_df(spark, texts.items()), rule)
    assert (
        dict(cleaned_df.select("doc_id", "text").collect())
        == brute_force_dedup_lines(texts, rule)
        != texts
    )


def test_removes_short_lines_only_when_frequent(spark):
    rows = [
        (doc_id, f"top {doc_id}\n\nAll rights reserved.\nend {doc_id}")
        for doc_id in range(7)
    ]
    infrequent_rows = [
        (doc_id, f"top {doc_id}\nThank you.") for doc_id in range(10, 16)
    ] * 2
    cleaned_rows = (
        remove_repeated_runs(create_documents_df(spark, rows + infrequent_rows))
        .select("doc_id", "text")
        .collect()
    )
    shortened_rows = [(doc_id, f"top {doc_id}\nend {doc_id}") for doc_id in range(1, 7)]
    assert sorted(map(tuple, cleaned_rows)) == [
        rows[0],
        *shortened_rows,
        *sorted(infrequent_rows),
    ]


def test_handles_edge_case_rows_and_clashing_columns(spark):
    run = "one\ntwo\nthree"
    long_line = generate_text("passage", 60)
    rows = [
        (1, None),
        (2, ""),
        (3, run),
        (3, run),
        (4, f"top\n{run}\n"),
        (5, run),
        (None, long_line),
        (6, long_line),
    ]
    docs_df = with_clashing_columns(create_documents_df(spark, rows)).selectExpr(
        "*", "0 as removed_lines"
    )
    cleaned_rows = remove_repeated_runs(docs_df).orderBy("doc_id").collect()
    assert [(row.doc_id, row.text, row.removed_lines) for row in cleaned_rows] == [
        (None, long_line, []),
        (1, None, []),
        (2, "", []),
        (3, run, []),
        (3, run, []),
        (4, "top\n", [1, 2, 3]),
        (5, "", [0, 1, 2]),
        (6, "", [0]),
    ]
    assert preserves_clashing_columns(cleaned_rows)


def test_deduplicates_within_long_document(spark):
    half = "\n".join(f"line {number}" for number in range(30_000))
    assert (
        remove_repeated_runs(create_documents_df(spark, [(1, f"{half}\n{half}")]))
        .first()
        .text
        == half
    )


def test_handles_empty_input(spark):
    assert remove_repeated_runs(create_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample_data(spark, small_data):
    texts = dict(
        spark.read.parquet(f"{small_data}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    cleaned_df = queries.repeated_line_removal(spark, small_data)
    assert (
        dict(cleaned_df.select("doc_id", "text").collect())
        == brute_force_dedup_lines(texts, RunRule())
        != texts
    )
