"""Score texts with a sharded language model that is too large for a single machine.

The probability of word w given context u is backoff(u) parent(w) (1 + gain(u, w)), where the gain is 0 for
bigrams not seen in training. Each token appears once as a word and once as a context, so a text's log
probability is the sum of one weight per word and one per known bigram.

The most frequent keys, up to a fixed limit, are broadcast and summed map-side, which also keeps hot keys out
of the shuffle. All other keys are shuffled to the shard that holds their weight.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lit,
    posexplode,
    sequence,
    xxhash64,
)

from pennant.llm import arrays
from pennant.llm.shards import (
    KeyIndex,
    encode,
    lengths,
    pack,
    packed_schema,
    pair_keys,
    assign_shards,
    token_keys,
    unpack,
    pack_single_row,
)
from pennant.llm.workspace import Workspace

WEIGHTS_SCHEMA = packed_schema("keys", "counts", "weights") + ", magnitudes array<long>"

_SUM_COLUMNS = ["tokens", "known", "base", "model"]
_SUM_ARRAYS = [*_SUM_COLUMNS, "ids", "text_hashes"]
_POSTING_ARRAYS = ["keys", "sizes", *_SUM_ARRAYS]
_POSTINGS_SCHEMA = packed_schema(*_POSTING_ARRAYS)
_PARTIAL_SUMS_SCHEMA = packed_schema(*_SUM_ARRAYS)
_SUMS_SCHEMA = (
    "id long, text_hash long, tokens long, known long, base double, model double"
)
_POSTING_BATCH_BYTES = 2 << 20

Weights = tuple[np.ndarray, np.ndarray, np.ndarray]


class _WeightLookup:
    """Lookup from sorted keys to their score contributions. Missing keys map to a trailing zero sentinel."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, weights: np.ndarray):
        self.index = KeyIndex(keys)
        self._base = np.append(np.log10(counts + 1), 0)
        self._model = np.append(weights, np.float32(0))

    def sums(self, indices: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """Per segment of `indices`, count the known words, sum their log10(count + 1), and sum all key weights."""
        log_counts = self._base.take(indices)
        return {
            "known": np.add.reduceat((log_counts > 0).astype(np.int64), starts),
            "base": np.add.reduceat(log_counts, starts),
            "model": np.add.reduceat(
                self._model.take(indices).astype(np.float64), starts
            ),
        }


def build_weights_row(
    shard: int, keys: np.ndarray, counts: np.ndarray, weights: np.ndarray
) -> pa.Table:
    """Build a `WEIGHTS_SCHEMA` row: sorted keys, their training counts and weights, and a log2 histogram of counts."""
    order = np.argsort(keys)
    row = pack_single_row(
        shard, keys=keys[order], counts=counts[order], weights=weights[order]
    )
    return row.append_column(
        "magnitudes", pa.array([np.bincount(np.log2(counts).astype(np.int64))])
    )


@dataclass(frozen=True)
class LanguageModel:
    """A trained, sharded bigram model.

    Attributes:
        weights: One row of unigram weights and one row of bigram weights per shard.
        tokens: The number of training tokens.
        types: The number of distinct training tokens (the vocabulary size).
        unknown: The log10 parent probability of an out-of-vocabulary word. Word weights are relative to it.
    """

    weights: DataFrame
    shards: int
    tokens: int
    types: int
    unknown: float

    def score(
        self, docs: DataFrame, broadcast_keys: int = 1 << 20, passes: int = 2
    ) -> DataFrame:
        """Score each row of `docs`. Ids may be null or duplicated, and null text is scored as just the end token.

        The result has `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `score` (log10 probability),
        `base_score` (log10 probability under an add-one smoothed unigram model) and the model's `perplexity`.

        At most `broadcast_keys` keys are broadcast. The rest are looked up in several `passes` over the
        documents, each covering a subset of the shards, which reduces peak shuffle disk usage.
        """
        spark = docs.sparkSession
        workspace = Workspace(spark, "scores")
        head = spark.sparkContext.broadcast(self._most_frequent(broadcast_keys))
        texts = docs.select(
            col("doc_id").cast("long"),
            coalesce("doc_id", lit(0)).cast("long").alias("id"),
            xxhash64("doc_id", "text").alias("text_hash"),
            arrays.text_or_empty("text").alias("text"),
        )
        partial_dfs = [texts.drop("text").withColumn("copies", lit(1))]
        for pass_index in range(min(passes, self.shards)):
            postings = texts.mapInArrow(
                partial(_build_postings, head, self.shards, passes, pass_index),
                _POSTINGS_SCHEMA,
            )
            weights = self.weights.filter(col("shard") % passes == pass_index).drop(
                "magnitudes"
            )
            colocated = weights.unionByName(
                postings, allowMissingColumns=True
            ).repartition("shard")
            colocated = colocated.sortWithinPartitions(
                "shard", isnull("weights"), isnull("keys")
            )
            sums = colocated.mapInArrow(
                partial(_compute_shard_sums, self.shards), _PARTIAL_SUMS_SCHEMA
            ).repartition("shard")
            partial_dfs.append(
                workspace.keep(
                    f"pass-{pass_index}",
                    sums.mapInArrow(_merge_partial_sums, _SUMS_SCHEMA),
                )
            )

        # Rows with the same id and text are summed together, so the totals are divided by the number of copies.
        combined = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), partial_dfs
        )
        totals = combined.groupBy("id", "text_hash").agg(
            F.max("doc_id").alias("doc_id"),
            *(F.sum(name).alias(name) for name in ("copies", *_SUM_COLUMNS)),
        )
        copies = col("copies")
        n_tokens = expr("tokens div copies")
        score = col("model") / copies + n_tokens * self.unknown
        return totals.withColumn("copy", explode(sequence(lit(1), copies))).select(
            "doc_id",
            n_tokens.alias("n_tokens"),
            expr("known div copies").alias("n_known"),
            (
                col("base") / copies - n_tokens * np.log10(self.tokens + self.types + 1)
            ).alias("base_score"),
            score.alias("score"),
            F.pow(10, -score / n_tokens).alias("perplexity"),
        )

    def _most_frequent(self, limit: int) -> Weights:
        """Collect the most frequent keys, using the lowest power-of-two count threshold that keeps at most `limit`."""
        histogram = dict(
            self.weights.select(posexplode("magnitudes"))
            .groupBy("pos")
            .sum("col")
            .collect()
        )
        min_log2_count = next(
            bits
            for bits in range(64)
            if sum(n for bucket, n in histogram.items() if bucket >= bits) <= limit
        )

        def filter_frequent(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys, counts, weights = unpack(batch, "keys", "counts", "weights")
                mask = counts >> min_log2_count > 0
                yield from pack_single_row(
                    0, keys=keys[mask], counts=counts[mask], weights=weights[mask]
                ).to_batches()

        weights_df = self.weights.drop("magnitudes")
        return _unpack_sorted_weights(
            weights_df.mapInArrow(filter_frequent, weights_df.schema).toArrow()
        )


def _unpack_sorted_weights(table: pa.Table) -> Weights:
    keys, counts, weights = unpack(table, "keys", "counts", "weights")
    order = np.argsort(keys, kind="stable")
    return keys[order], np.where(keys & 1, 0, counts)[order], weights[order]


def _keyed(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield chunks of documents with their unigram and bigram keys and each document's offset into the keys."""
    for batch in batches:
        for chunk in arrays.slice_texts(batch["text"], _POSTING_BATCH_BYTES):
            contexts, words, offsets = token_keys(batch["text"][chunk])
            yield batch[chunk], np.column_stack(
                [words, pair_keys(contexts, words)]
            ).ravel(), 2 * offsets


def _build_postings(
    head: Broadcast,
    shards: int,
    passes: int,
    turn: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For the shards in pass `turn`, yield partial sums for keys in the `head` broadcast and postings for the rest."""
    head_lookup = _WeightLookup(*head.value)
    is_active_shard = np.arange(shards) % passes == turn
    for docs, keys, offsets in _keyed(batches):
        active = np.flatnonzero(is_active_shard.take(assign_shards(keys, shards)))
        if not len(active):
            continue
        keys = keys[active]
        rows = np.repeat(
            np.arange(len(docs)), np.diff(np.searchsorted(active, offsets))
        )
        indices = head_lookup.index.find(keys)
        starts = arrays.run_starts(rows)
        sums = head_lookup.sums(indices, starts) | _get_doc_keys(docs, rows[starts])
        sums["tokens"] = np.add.reduceat(~keys & 1, starts)
        # These sums need no further lookup, so any shard can forward them.
        yield _to_postings_batch(
            pack(np.full(len(starts), sums["text_hashes"][0] % shards), 0, **sums)
        )

        misses = np.flatnonzero(indices == len(head_lookup.index))
        misses = misses[arrays.stable_argsort(assign_shards(keys[misses], shards))]
        keys, rows = keys[misses], rows[misses]
        shard_ids = assign_shards(keys, shards)
        starts = arrays.run_starts(shard_ids << 32 | rows)
        postings = pack(
            shard_ids[starts],
            0,
            sizes=np.diff(starts, append=len(keys)),
            **_get_doc_keys(docs, rows[starts]),
        )
        yield _to_postings_batch(
            postings,
            **encode(np.append(arrays.run_starts(shard_ids), len(keys)), keys=keys),
        )


def _get_doc_keys(docs: pa.RecordBatch, rows: np.ndarray) -> dict[str, np.ndarray]:
    return {
        "ids": docs["id"].to_numpy()[rows],
        "text_hashes": docs["text_hash"].to_numpy()[rows],
    }


def _to_postings_batch(
    batch: pa.RecordBatch, **extra_columns: pa.Array
) -> pa.RecordBatch:
    """Conform a batch to `_POSTINGS_SCHEMA`, filling missing array columns with nulls."""
    null_columns = dict.fromkeys(_POSTING_ARRAYS, pa.nulls(len(batch), pa.binary()))
    columns = (
        null_columns | dict(zip(batch.column_names, batch.columns)) | extra_columns
    )
    return pa.record_batch(columns).select(["shard", "sender", *_POSTING_ARRAYS])


def _compute_shard_sums(
    shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Score each shard's postings against its weights and yield partial sums.

    Each shard's rows must arrive in order: weights (buffered), postings (streamed, so unbounded), then
    precomputed sums (passed through).

    A text gets at most one partial sum per shard and one per posting. These are routed by text hash.
    """
    current_shard = None
    for batch in batches:
        shard_ids = batch["shard"].to_numpy()
        is_posting, is_sum = (
            batch[name].is_null().to_numpy(False) for name in ("weights", "keys")
        )
        starts = arrays.run_starts(3 * shard_ids + is_posting + is_sum)
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            rows = batch[start:end]
            if current_shard != shard_ids[start]:
                current_shard = shard_ids[start]
                weight_batches = []
                lookup = None
            if is_sum[start]:
                yield rows.select(["shard", "sender", *_SUM_ARRAYS])
            elif is_posting[start]:
                lookup = lookup or _WeightLookup(
                    *_unpack_sorted_weights(
                        pa.Table.from_batches(weight_batches, batch.schema)
                    )
                )
                yield from _score_postings(lookup, shards, rows)
            else:
                weight_batches.append(rows)


def _score_postings(
    lookup: _WeightLookup, shards: int, postings: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.slice_by_size(lengths(postings, "keys"), 1 << 19):
        keys, sizes, ids, text_hashes = unpack(
            postings[chunk], "keys", "sizes", "ids", "text_hashes"
        )
        sums = {"tokens": np.zeros_like(ids)} | lookup.sums(
            lookup.index.find(keys), arrays.sizes_to_offsets(sizes)[:-1]
        )
        sums |= {"ids": ids, "text_hashes": text_hashes}
        shard_ids = text_hashes % shards
        order = arrays.stable_argsort(shard_ids)
        yield pack(
            shard_ids[order], 0, **{name: sums[name][order] for name in _SUM_ARRAYS}
        )


def _merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    key_columns = ["id", "text_hash"]
    for batch in batches:
        sums = pa.table(
            unpack(batch, "ids", "text_hashes", *_SUM_COLUMNS),
            [*key_columns, *_SUM_COLUMNS],
        )
        totals = sums.group_by(key_columns, use_threads=False).aggregate(
            [(name, "sum") for name in _SUM_COLUMNS]
        )
        yield from totals.rename_columns(
            [name.removesuffix("_sum") for name in totals.column_names]
        ).to_batches()
