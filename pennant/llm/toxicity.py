"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes log-count ratios.

Based on Wang and Manning, "Baselines and Bigrams" (2012). A text is represented as the set of its lowercased
n-grams. Each n-gram is scaled by the log ratio of its document frequency in toxic and non-toxic texts, so
regularization penalizes the n-grams that naive Bayes finds informative less than the rest.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, desc, xxhash64

from pennant.llm import arrays
from pennant.llm.workspace import Workspace

_BUCKET_BITS = 22
_BUCKETS = 1 << _BUCKET_BITS
_BUCKETS_PER_ROW = 1 << 16

# An n-gram that is independent of the label reaches this G statistic with a probability of about 1/600.
_SIGNIFICANCE_THRESHOLD = 10.0

# N-grams with a smaller absolute log-count ratio would be scaled to near zero, so they are dropped.
_MIN_LOG_RATIO = 1.0

_BUCKET_STATS_SCHEMA = "bucket long, ratio double, g double"


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over the selected hashed n-gram features; all other n-grams have weight 0."""

    gram_lengths: tuple[int, ...]
    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the whole text is toxic. Null or empty text is scored by the intercept alone."""
        feature_mask = _bucket_mask(self.buckets)

        def predict_probabilities(texts: pa.Array) -> pa.Array:
            row_indices, buckets = _hash_ngrams(texts, self.gram_lengths, feature_mask)
            weights = self.weights[np.searchsorted(self.buckets, buckets)]
            margins = np.bincount(row_indices, weights, len(texts)) + self.intercept
            return pa.array(np.exp(-np.logaddexp(0, -margins)))

        return arrays.map_texts(predict_probabilities, text, "double")


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    gram_lengths: tuple[int, ...] = (4, 5, 6, 7),
    max_examples: int = 100_000,
    max_features: int = 50_000,
    penalty: float = 1.0,
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in `labels` (doc_id, toxic).

    Null ids and labels are ignored, and a document with conflicting labels is treated as toxic. Unless both
    classes are present, the model predicts a constant score, which is 0.25 for an empty training set.

    Args:
        max_examples: The maximum number of labels to train on, sampled by smallest id hash.
            It bounds the broadcast size, so that the texts are never shuffled.
        max_features: The maximum number of n-gram features, selected by strongest association with the label.
        penalty: The L2 regularization strength, relative to the loss summed over all examples.
    """
    workspace = Workspace(docs.sparkSession, "toxicity")
    examples = workspace.keep(
        "examples", _select_training_examples(docs, labels, max_examples)
    )
    class_counts = np.array(
        examples.agg(*(count_if(col("label") == label) for label in (0, 1))).first()
    )
    buckets, log_ratios = _select_features(
        examples, class_counts, gram_lengths, max_features
    )
    if not len(buckets):
        odds = (class_counts[1] + 0.25) / (class_counts[0] + 0.75)
        return ToxicityModel(gram_lengths, buckets, np.zeros(0), float(np.log(odds)))

    features = workspace.keep(
        "features", examples.select("label", _extract_buckets(gram_lengths, buckets))
    )
    regression = LogisticRegression(
        regParam=penalty / class_counts.sum(), standardization=False, maxIter=40
    )
    model = regression.fit(_build_scaled_features(features, buckets, log_ratios))
    workspace.release("examples", "features")
    return ToxicityModel(
        gram_lengths,
        buckets,
        model.coefficients.toArray() * log_ratios,
        model.intercept,
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged. Each row is scored independently on its text."""
    return docs.filter(model.score("text") < threshold)


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    valid_labels = (
        labels.select("doc_id", col("toxic").cast("int"))
        .dropna()
        .filter(col("toxic").isin(0, 1))
    )
    sample = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("label"))
    sample = sample.orderBy(xxhash64("doc_id"), "doc_id").limit(limit)
    texts = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    return texts.select("label", arrays.text_or_empty("text").alias("text"))


def _bucket_mask(buckets: np.ndarray) -> np.ndarray:
    mask = np.zeros(_BUCKETS, bool)
    mask[buckets] = True
    return mask


def _hash_ngrams(
    texts: pa.Array, lengths: tuple[int, ...], feature_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each text's n-grams and return the sorted, distinct (row index, bucket) pairs as two arrays."""
    code_points, offsets = arrays.code_points(pc.utf8_lower(texts))
    row_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
    pairs = []
    for length, hashes in enumerate(arrays.gram_hashes(code_points, max(lengths)), 1):
        if length in lengths:
            buckets = hashes >> (32 - _BUCKET_BITS)
            starts = (
                np.arange(len(buckets))
                if feature_mask is None
                else np.flatnonzero(feature_mask.take(buckets))
            )
            starts = starts[row_indices[starts] == row_indices[starts + length - 1]]
            pairs.append(row_indices[starts] << _BUCKET_BITS | buckets[starts])
    pairs = arrays.distinct(np.concatenate(pairs))
    return pairs >> _BUCKET_BITS, pairs & (_BUCKETS - 1)


def _count_document_frequencies(
    lengths: tuple[int, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count a partition's document frequencies per bucket and label, yielding one row per bucket range."""
    counts = np.zeros(2 * _BUCKETS, np.int32)
    for batch in batches:
        for chunk in arrays.slice_texts(batch["text"]):
            row_indices, buckets = _hash_ngrams(batch["text"][chunk], lengths)
            np.add.at(
                counts,
                2 * buckets + batch["label"][chunk].to_numpy()[row_indices],
                np.int32(1),
            )
    for start in range(0, _BUCKETS, _BUCKETS_PER_ROW):
        yield pa.record_batch(
            {
                "first": [start],
                "counts": [counts[2 * start : 2 * (start + _BUCKETS_PER_ROW)]],
            }
        )


def _compute_bucket_stats(class_counts: np.ndarray, table: pa.Table) -> pa.Table:
    """Return the log-count ratio and G statistic of each bucket in a range that is associated with the label."""
    counts = sum(
        row.values.to_numpy().astype(np.int64) for row in table["counts"]
    ).reshape(-1, 2)
    log_ratios = np.log((counts + 1) / (class_counts + 1)) @ [-1, 1]
    g_stats = np.zeros(len(counts))
    for observed in (counts, class_counts - counts):
        expected = observed.sum(axis=1, keepdims=True) * class_counts
        g_stats += 2 * (
            observed
            * np.log((observed * class_counts.sum()).clip(1) / expected.clip(1))
        ).sum(axis=1)
    selected = np.flatnonzero(
        _significance_mask(np.where(np.abs(log_ratios) >= _MIN_LOG_RATIO, g_stats, 0))
    )
    return pa.table(
        {
            "bucket": selected + table["first"][0].as_py(),
            "ratio": log_ratios[selected],
            "g": g_stats[selected],
        }
    )


def _significance_mask(g_stats: np.ndarray) -> np.ndarray:
    """Flag G statistics above the threshold, or above half the maximum as small samples cannot reach significance."""
    return g_stats > min(_SIGNIFICANCE_THRESHOLD, g_stats.max(initial=0) / 2)


def _select_features(
    examples: DataFrame, class_counts: np.ndarray, lengths: tuple[int, ...], limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select the buckets associated with the label and return them sorted, with their log-count ratios."""
    coalesced = examples.coalesce(examples.sparkSession.sparkContext.defaultParallelism)
    counts = coalesced.mapInArrow(
        partial(_count_document_frequencies, lengths), "first long, counts array<int>"
    )
    bucket_stats = counts.groupBy("first").applyInArrow(
        lambda table: _compute_bucket_stats(class_counts, table), _BUCKET_STATS_SCHEMA
    )
    buckets, log_ratios, g_stats = map(
        np.array,
        bucket_stats.orderBy(desc("g"), "bucket").limit(limit).toArrow().columns,
    )
    selected = np.flatnonzero(_significance_mask(g_stats))
    selected = selected[np.argsort(buckets[selected])]
    return buckets[selected], log_ratios[selected]


def _extract_buckets(lengths: tuple[int, ...], buckets: np.ndarray) -> Column:
    feature_mask = _bucket_mask(buckets)

    def extract_batch(texts: pa.Array) -> pa.Array:
        row_indices, matched_buckets = _hash_ngrams(texts, lengths, feature_mask)
        return arrays.to_list_array(
            np.searchsorted(row_indices, np.arange(len(texts) + 1)), matched_buckets
        )

    return (
        arrays.map_texts(extract_batch, "text", "array<long>")
        .cast("array<string>")
        .alias("buckets")
    )


def _build_scaled_features(
    df: DataFrame, buckets: np.ndarray, log_ratios: np.ndarray
) -> DataFrame:
    vectorizer = CountVectorizerModel.from_vocabulary(
        list(map(str, buckets)), "buckets", "indicators"
    )
    scaler = ElementwiseProduct(
        scalingVec=log_ratios, inputCol="indicators", outputCol="features"
    )
    return scaler.transform(vectorizer.transform(df))
