"""Tests that the Gibbs steps sample the exact posterior and the trained model is a normalized distribution."""

import re
from collections import Counter
from math import log10, prod
from zlib import crc32

import numpy as np
import pytest

from pennant.llm import queries
from pennant.llm.pitman_yor import train_language_model
from pennant.llm.seating import PitmanYor
from tests.llm.texts import create_documents_df, generate_text, with_clashing_columns

END, UNKNOWN = " ", "never-seen"


def tokenize(text: str | None) -> list[str]:
    return [
        *re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode()),
        END,
    ]


def enumerate_seating_arrangements(num_customers: int) -> list[list[int]]:
    """Return the table sizes for every seating arrangement of `num_customers` distinguishable customers."""
    if not num_customers:
        return [[]]
    previous = enumerate_seating_arrangements(num_customers - 1)
    joined = [
        [*sizes[:n], sizes[n] + 1, *sizes[n + 1 :]]
        for sizes in previous
        for n in range(len(sizes))
    ]
    return joined + [[*sizes, 1] for sizes in previous]


class Restaurant:
    """Reference Chinese restaurant process Gibbs sampler that reseats one customer at a time."""

    def __init__(
        self, prior: PitmanYor, parent: "Restaurant | float", rng: np.random.Generator
    ):
        self.prior = prior
        self.parent = parent
        self.chance = rng
        self.tables = {}

    def weights(self, word: str) -> np.ndarray:
        parent_prob = (
            self.parent
            if isinstance(self.parent, float)
            else self.parent.probability(word)
        )
        new_table_weight = (
            self.prior.opening(sum(map(len, self.tables.values()))) * parent_prob
        )
        return np.array(
            [
                *(size - self.prior.discount for size in self.tables.get(word, [])),
                new_table_weight,
            ]
        )

    def probability(self, word: str) -> float:
        return self.weights(word).sum() / (
            self.prior.strength + sum(map(sum, self.tables.values()))
        )

    def pick(self, weights) -> int:
        return int(
            np.searchsorted(np.cumsum(weights), self.chance.random() * sum(weights))
        )

    def seat(self, word: str) -> None:
        table = self.pick(self.weights(word))
        sizes = self.tables.setdefault(word, [])
        if table == len(sizes):
            sizes.append(0)
            if isinstance(self.parent, Restaurant):
                self.parent.seat(word)
        sizes[table] += 1

    def unseat(self, word: str) -> None:
        sizes = self.tables[word]
        sizes[self.pick(sizes)] -= 1
        if 0 in sizes:
            sizes.remove(0)
            if isinstance(self.parent, Restaurant):
                self.parent.unseat(word)


def compute_reference_scores(
    train_texts: list[str], texts: list[str], prior: PitmanYor
) -> list[float]:
    def get_bigrams(text: str) -> list[tuple[str, str]]:
        return list(zip([END, *tokenize(text)], tokenize(text)))

    train_bigrams = [bigram for text in train_texts for bigram in get_bigrams(text)]
    rng = np.random.default_rng(0)
    parent = Restaurant(prior, 1 / (len({word for _, word in train_bigrams}) + 1), rng)
    prob_samples = {bigram: [] for text in texts for bigram in get_bigrams(text)}
    restaurants = {
        context: Restaurant(prior, parent, rng)
        for context, _ in [*train_bigrams, *prob_samples]
    }
    for sweep in range(600):
        for context, word in train_bigrams:
            if sweep:
                restaurants[context].unseat(word)
            restaurants[context].seat(word)
        for (context, word), samples in prob_samples.items():
            samples.append(restaurants[context].probability(word))
    return [
        sum(log10(np.mean(prob_samples[bigram][20:])) for bigram in get_bigrams(text))
        for text in texts
    ]


@pytest.mark.parametrize("weight", [0.05, 1.0, 8.0])
def test_sampled_table_counts_match_exact_distribution(weight):
    prior, exact = PitmanYor(0.7, 1.0), np.zeros(7)
    for sizes in enumerate_seating_arrangements(6):
        exact[len(sizes)] += prod(
            weight * prod(n - prior.discount for n in range(1, size)) for size in sizes
        )
    samples = prior.draw_tables(
        np.full(100_000, 6), np.full(100_000, weight), np.random.default_rng(1)
    )
    assert np.bincount(samples, minlength=7) / len(samples) == pytest.approx(
        exact / exact.sum(), abs=0.006
    )


@pytest.mark.parametrize("weight", [1e-6, 0.5, 20.0, 200.0, 1e6])
def test_mean_table_count_is_consistent_across_lookup_limit(weight):
    prior = PitmanYor(0.8, 1.0)
    rng = np.random.default_rng(2)
    at_limit, above_limit = (
        prior.draw_tables(np.full(5000, n), np.full(5000, weight), rng)
        for n in (256, 257)
    )
    assert above_limit.mean() == pytest.approx(at_limit.mean(), rel=0.03)


def test_model_is_normalized_and_matches_reference_sampler(spark):
    rng = np.random.default_rng(3)
    prior = PitmanYor(0.6, 2.0)
    vocabulary = [f"w{n}" for n in range(12)]
    train_texts = [
        " ".join(f"w{min(n, 11)}" for n in np.sort(rng.geometric(0.2, 6) - 1))
        for _ in range(60)
    ]
    train_df = create_documents_df(spark, enumerate(train_texts))
    model = train_language_model(
        train_df, prior, prior, burn_in=2, samples=3, shard_bytes=300
    )
    words = [*vocabulary, UNKNOWN]
    texts = ["", *words, *(f"{first} {second}" for first in words for second in words)]
    eval_df = create_documents_df(spark, enumerate(texts))
    scores = [
        row.score
        for row in model.score(eval_df, broadcast_keys=10).orderBy("doc_id").collect()
    ]
    assert scores == pytest.approx(
        [
            row.score
            for row in model.score(eval_df, passes=1).orderBy("doc_id").collect()
        ]
    )
    assert (
        np.abs(
            np.subtract(scores, compute_reference_scores(train_texts, texts, prior))
        ).mean()
        < 0.1
    )

    # With s = P(first word), T = P(next word) and e = P(end), the texts give s(a) e(a) and s(a) T(a, b) e(b).
    # These terms are enough to sum the probabilities over texts of every length.
    empty_prob, one_word_probs, two_word_probs = np.split(
        10 ** np.array(scores), [1, 1 + len(words)]
    )
    transitions = two_word_probs.reshape(len(words), -1) / one_word_probs
    assert empty_prob[0] + np.linalg.solve(
        np.eye(len(words)) - transitions, one_word_probs
    ).sum() == pytest.approx(1, abs=1e-4)


def assert_unigram_columns(
    rows, texts: list[str | None], train_texts: list[str | None]
) -> None:
    counts = Counter(token for text in train_texts for token in tokenize(text))
    total = counts.total() + len(counts) + 1
    for row, text in zip(rows, texts, strict=True):
        token_counts = [counts[token] for token in tokenize(text)]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row.base_score == pytest.approx(
            sum(log10((count + 1) / total) for count in token_counts), rel=1e-11
        )
        assert (
            row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))
            and row.score <= 0
        )


def test_handles_edge_case_rows_and_clashing_columns(spark):
    rows = [
        (None, "Été\vÉTÉ été"),
        (0, "Été\vÉTÉ été"),
        (1, None),
        (2, ""),
        (3, " A b\ta \r\n"),
    ]
    rows += [(4, "twice"), (4, "twice"), (5, generate_text("long", 200_000))]
    docs_df = with_clashing_columns(create_documents_df(spark, rows))
    model = train_language_model(
        docs_df.filter("doc_id is null or doc_id != 3"), burn_in=0, samples=1
    )
    texts = [text for _, text in rows]
    scored_rows = model.score(docs_df, broadcast_keys=0).orderBy("doc_id").collect()
    assert_unigram_columns(scored_rows, texts, texts[:4] + texts[5:])


def test_tokenization_runs_only_during_scoring_passes(spark):
    texts = [f"{generate_text(n % 3, 20)} {generate_text(n, n)}" for n in range(12)] + [
        "",
        UNKNOWN,
    ]
    docs_df = create_documents_df(spark, enumerate(texts))
    model = train_language_model(
        docs_df.filter("doc_id < 10"), burn_in=0, samples=1, shard_bytes=300
    )
    scored_df = model.score(docs_df, broadcast_keys=50, passes=3)
    assert (
        "MapInArrow" not in scored_df._jdf.queryExecution().optimizedPlan().toString()
    )
    rows, broadcast_rows = (
        df.orderBy("doc_id").collect()
        for df in (scored_df, model.score(docs_df, passes=1))
    )
    assert_unigram_columns(rows, texts, texts[:10])
    assert [row.score for row in rows] == pytest.approx(
        [row.score for row in broadcast_rows], rel=1e-11
    )


def test_handles_empty_input(spark):
    model = train_language_model(create_documents_df(spark, []), burn_in=0, samples=1)
    assert model.score(create_documents_df(spark, [])).collect() == []
    assert_unigram_columns(
        model.score(create_documents_df(spark, [(1, "a b")])).collect(), ["a b"], []
    )


def test_query_beats_unigram_baseline_on_held_out_data(spark, medium_data):
    docs = (
        spark.read.parquet(f"{medium_data}/documents.parquet")
        .orderBy("doc_id")
        .collect()
    )
    rows = queries.language_model_scores(spark, medium_data).orderBy("doc_id").collect()
    assert [row.held_out for row in rows] == [
        crc32(str(doc.doc_id).encode()) % 7 == 2 for doc in docs
    ]
    train_texts = [doc.text for doc, row in zip(docs, rows) if not row.held_out]
    assert_unigram_columns(rows, [doc.text for doc in docs], train_texts)
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    held_out = [row for row in rows if row.held_out]
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)
