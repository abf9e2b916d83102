"""Train a hierarchical Pitman-Yor language model with Gibbs sampling (Teh, 2006).

In Chinese restaurant process terms, each context word has a restaurant whose customers are the words that follow
it. Each table adds a customer to a parent restaurant shared by all contexts, and the parent's tables draw from a
uniform base distribution over the vocabulary plus one unknown word.

The corpus is aggregated into bigram counts (*dishes*), sharded by both words so that even the most frequent
context is spread across all tasks. The *vocabulary* is sharded by word and stores the per-restaurant totals,
the parent's seating, and the dish shards that reference each word. Each sweep shuffles weights from the
vocabulary shards to the dish shards, resamples the table counts, and shuffles those counts back.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length

from pennant.llm import arrays
from pennant.llm.language_model import WEIGHTS_SCHEMA, LanguageModel, build_weights_row
from pennant.llm.seating import PitmanYor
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

_COUNT_BATCH_BYTES = 6 << 20

_PAIRS_SCHEMA = packed_schema("contexts", "words", "customers")
_DISHES_SCHEMA = packed_schema("keys", "context_at", "word_at", "customers")
_WORD_REFS_SCHEMA = packed_schema("keys", "counts")
_VOCABULARY_SCHEMA = (
    packed_schema("keys", "counts", "users", "used") + ", sums array<long>"
)
_WORD_PARAMS_SCHEMA = packed_schema("openings", "parents")
_TABLE_COUNTS_SCHEMA = packed_schema("opened", "ordered", "tables")
_TOTALS_SCHEMA = (
    packed_schema("opened", "ordered", "parent_tables") + ", sums array<long>"
)


@dataclass(frozen=True)
class _Sampler:
    """Sampler state shared by all tasks. Draws are deterministic given the seed, so task retries are safe."""

    contexts: PitmanYor
    parent: PitmanYor
    seed: int
    types: int
    sweep: int
    parent_customers: int
    parent_tables: int

    def chance(self, *stream_ids: int) -> np.random.Generator:
        return np.random.default_rng([self.seed, self.sweep, *stream_ids])

    def parent_probability(
        self, discounted_count: np.ndarray | float
    ) -> np.ndarray | float:
        base = self.parent.opening(self.parent_tables) / (self.types + 1)
        return (discounted_count + base) / (
            self.parent.strength + self.parent_customers
        )


def train_language_model(
    docs: DataFrame,
    contexts: PitmanYor = PitmanYor(0.8, 10.0),
    parent: PitmanYor = PitmanYor(0.7, 10.0),
    burn_in: int = 3,
    samples: int = 3,
    seed: int = 0,
    shard_bytes: int = 9 << 20,
) -> LanguageModel:
    """Train a model on the `text` column of `docs`. Nulls are treated as empty, and rows are not deduplicated.

    After `burn_in` sweeps, predictive probabilities are averaged over `samples` Gibbs samples at each level
    of the hierarchy. One shard is created per `shard_bytes` of text. If `docs` is empty, the model contains
    only the unknown word and assigns probability 1 to every text.
    """
    if samples < 1:
        raise ValueError("A model needs at least one sample.")
    workspace = Workspace(docs.sparkSession, "language-model")
    texts = docs.select(arrays.text_or_empty("text").alias("text"))
    shards = (texts.agg(F.sum(octet_length("text"))).first()[0] or 0) // shard_bytes + 1
    pairs = texts.mapInArrow(partial(_count_pairs, shards), _PAIRS_SCHEMA)
    dishes = workspace.keep(
        "dishes", pairs.groupBy("shard").applyInArrow(_merge_pairs, _DISHES_SCHEMA)
    )
    word_refs = _map_shard_rows(
        dishes, partial(_emit_word_refs, shards), _WORD_REFS_SCHEMA
    )
    vocabulary = workspace.keep(
        "vocabulary",
        word_refs.groupBy("shard").applyInArrow(_build_vocabulary, _VOCABULARY_SCHEMA),
    )
    num_tokens, vocab_size = _collect_global_sums(vocabulary)

    totals = _map_shard_rows(
        vocabulary.select("shard", "sender", "counts"),
        partial(_initialize_totals, contexts),
        _TOTALS_SCHEMA,
    )
    totals = workspace.keep("totals-0", totals.drop("sender"))
    sampler = _Sampler(
        contexts, parent, seed, vocab_size, 0, *_collect_global_sums(totals)
    )
    routes = vocabulary.select("shard", "sender", "users", "used")
    sample_states = []
    for sweep in range(1, burn_in + samples + 1):
        word_params = _map_shard_rows(
            routes.join(totals, "shard"),
            partial(_sample_word_params, sampler),
            _WORD_PARAMS_SCHEMA,
        )
        table_counts = _cogroup_shards(
            dishes.drop("keys"),
            word_params,
            partial(_reseat_dishes, sampler),
            _TABLE_COUNTS_SCHEMA,
        )
        table_counts = workspace.keep(f"tallies-{sweep}", table_counts)
        reseat_parent = partial(_reseat_parent, sampler)
        totals = _cogroup_shards(
            routes.drop("users"),
            table_counts.drop("tables"),
            reseat_parent,
            _TOTALS_SCHEMA,
        )
        totals = workspace.keep(f"totals-{sweep}", totals.drop("sender"))
        customers, tables = _collect_global_sums(totals)
        sampler = replace(
            sampler, sweep=sweep, parent_customers=customers, parent_tables=tables
        )
        if sweep > burn_in:
            sample_states.append((sampler, totals, table_counts))
        else:
            workspace.release(f"tallies-{sweep}")

    samplers = [sampler for sampler, _, _ in sample_states]
    weights = workspace.keep(
        "weights", _average_weights(vocabulary, dishes, sample_states)
    )
    workspace.release(
        "dishes", "vocabulary", *(f"tallies-{sampler.sweep}" for sampler in samplers)
    )
    return LanguageModel(
        weights,
        shards,
        num_tokens,
        vocab_size,
        float(np.log10(_unknown_probability(samplers))),
    )


def _with_sums(row: pa.Table, *sums: int) -> pa.Table:
    return row.append_column("sums", pa.array([sums], pa.list_(pa.int64())))


def _collect_global_sums(df: DataFrame) -> list[int]:
    """Sum each of the two elements of `sums` across all shards."""
    return [
        total or 0
        for total in df.agg(*(F.sum(col("sums")[i]) for i in range(2))).first()
    ]


def _map_shard_rows(df: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Flat-map `func(shard, row)` over the rows of `df`."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, shard in enumerate(batch["shard"].to_pylist()):
                yield from pa.table(func(shard, batch.slice(row_idx, 1))).to_batches()

    return df.mapInArrow(map_batches, schema)


def _cogroup_shards(
    state: DataFrame, received: DataFrame, func: Callable, schema: str
) -> DataFrame:
    """Cogroup by shard and apply `func` to each shard's id, state row and received rows."""
    cogrouped = state.groupBy("shard").cogroup(received.groupBy("shard"))
    return cogrouped.applyInArrow(
        lambda key, left, right: pa.table(func(key[0].as_py(), left, right)), schema
    )


def _sum_by_index(
    indices: np.ndarray, values: np.ndarray, min_length: int = 0
) -> np.ndarray:
    return np.bincount(indices, values, min_length).astype(np.int64)


def _count_pairs(
    shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in arrays.slice_texts(batch["text"], _COUNT_BATCH_BYTES):
            contexts, words, _ = token_keys(batch["text"][chunk])
            pairs = pair_keys(contexts, words)
            # Sort by context within each shard to improve compression. Pairs that collide on the truncated sort
            # key may be emitted as several partial counts, which the destination shard sums.
            shard_ids = assign_shards(pairs, shards)
            bits = (63 - len(pairs).bit_length() - shards.bit_length()) // 2
            sort_keys = (
                shard_ids << bits | contexts >> (63 - bits)
            ) << bits | pairs >> 1 & ((1 << bits) - 1)
            order = arrays.stable_argsort(sort_keys)
            starts = arrays.run_starts(pairs[order])
            first_idx = order[starts]
            customers = np.diff(starts, append=len(order))
            yield pack(
                shard_ids[first_idx],
                0,
                contexts=contexts[first_idx],
                words=words[first_idx],
                customers=customers,
            )


def _merge_pairs(pairs: pa.Table) -> pa.Table:
    """Merge a shard's partial counts into sorted dishes, storing contexts and words as indices into its `keys`."""
    contexts, words, customers = unpack(pairs, "contexts", "words", "customers")
    keys = arrays.distinct(
        np.concatenate([contexts[arrays.run_starts(contexts)], words])
    )
    index = KeyIndex(keys)
    bits = len(keys).bit_length()
    dishes = index.find(contexts) << bits | index.find(words)
    order = arrays.stable_argsort(dishes)
    dishes = dishes[order]
    starts = arrays.run_starts(dishes)
    dishes = dishes[starts]
    customers = np.add.reduceat(customers[order], starts)
    contexts = dishes >> bits
    words = dishes & ((1 << bits) - 1)
    return pack_single_row(
        pairs["shard"][0].as_py(),
        keys=keys,
        context_at=contexts,
        word_at=words,
        customers=customers,
    )


def _emit_word_refs(shards: int, shard: int, dishes: pa.RecordBatch) -> pa.RecordBatch:
    """Emit word keys and counts. Each token is a context exactly once, so context counts equal word counts."""
    keys, contexts, customers = unpack(dishes, "keys", "context_at", "customers")
    return pack(
        assign_shards(keys, shards),
        shard,
        keys=keys,
        counts=_sum_by_index(contexts, customers, len(keys)),
    )


def _build_vocabulary(uses: pa.Table) -> pa.Table:
    """Build a vocabulary shard, recording each reference's dish shard and word index in sender order."""
    uses = uses.sort_by("sender")
    ref_keys, counts = unpack(uses, "keys", "counts")
    keys, word_indices = np.unique(ref_keys, return_inverse=True)
    dish_shards = np.repeat(uses["sender"].to_numpy(), lengths(uses, "keys"))
    row = pack_single_row(
        uses["shard"][0].as_py(),
        keys=keys,
        counts=_sum_by_index(word_indices, counts),
        users=dish_shards,
        used=word_indices,
    )
    return _with_sums(row, counts.sum(), len(keys))


def _build_totals_row(
    shard: int,
    context_tables: np.ndarray,
    parent_customers: np.ndarray,
    parent_tables: np.ndarray,
) -> pa.Table:
    row = pack_single_row(
        shard,
        opened=context_tables,
        ordered=parent_customers,
        parent_tables=parent_tables,
    )
    return _with_sums(row, parent_customers.sum(), parent_tables.sum())


def _initialize_totals(
    contexts: PitmanYor, shard: int, words: pa.RecordBatch
) -> pa.Table:
    """Initialize the chain with a rough estimate; the starting state does not matter after burn-in."""
    estimate = np.ceil(unpack(words, "counts")[0] ** contexts.discount).astype(np.int64)
    return _build_totals_row(shard, estimate, estimate, np.ones_like(estimate))


def _emit_word_params(
    shard: int, routes: pa.Table, opening_weights: np.ndarray, parent_probs: np.ndarray
) -> pa.RecordBatch:
    """Emit each word's new-table weight and parent probability to the dish shards that reference it."""
    dish_shards, word_indices = unpack(routes, "users", "used")
    return pack(
        dish_shards.astype(np.int64),
        shard,
        openings=opening_weights.take(word_indices),
        parents=parent_probs.take(word_indices),
    )


def _sample_word_params(
    sampler: _Sampler, shard: int, words: pa.RecordBatch
) -> pa.RecordBatch:
    context_tables, parent_customers, parent_tables = unpack(
        words, "opened", "ordered", "parent_tables"
    )
    rng = sampler.chance(1, shard)
    parent_probs = sampler.parent_probability(
        rng.gamma(parent_customers - sampler.parent.discount * parent_tables)
    )
    return _emit_word_params(
        shard, words, sampler.contexts.draw_opening(context_tables, rng), parent_probs
    )


def _new_table_weights(
    contexts: np.ndarray, words: np.ndarray, offers: pa.Table
) -> np.ndarray:
    opening_weights, parent_probs = unpack(offers, "openings", "parents")
    return opening_weights.take(contexts).astype(np.float64) * parent_probs.take(words)


def _reseat_dishes(
    sampler: _Sampler, shard: int, dishes: pa.Table, offers: pa.Table
) -> pa.Table:
    """Resample table counts and return each sender's totals by context (`opened`) and by word (`ordered`)."""
    offers = offers.sort_by("sender")
    contexts, words, customers = unpack(dishes, "context_at", "word_at", "customers")
    weights = _new_table_weights(contexts, words, offers)
    tables = sampler.contexts.draw_tables(customers, weights, sampler.chance(2, shard))
    offsets = arrays.sizes_to_offsets(lengths(offers, "parents"))
    context_tables, parent_customers = (
        _sum_by_index(indices, tables, offsets[-1]) for indices in (contexts, words)
    )
    columns = {"shard": offers["sender"], "sender": offers["shard"]} | encode(
        offsets, opened=context_tables, ordered=parent_customers
    )
    return pa.table(columns | encode(np.searchsorted(contexts, offsets), tables=tables))


def _reseat_parent(
    sampler: _Sampler, shard: int, routes: pa.Table, tallies: pa.Table
) -> pa.Table:
    (word_indices,) = unpack(routes, "used")
    context_tables, parent_customers = (
        _sum_by_index(word_indices, values)
        for values in unpack(tallies, "opened", "ordered")
    )
    weight = sampler.parent.draw_opening(sampler.parent_tables, sampler.chance(3)) / (
        sampler.types + 1
    )
    tables = sampler.parent.draw_tables(
        parent_customers,
        np.full(len(parent_customers), weight),
        sampler.chance(4, shard),
    )
    return _build_totals_row(shard, context_tables, parent_customers, tables)


def _average_weights(
    vocabulary: DataFrame, dishes: DataFrame, sample_states: list[tuple]
) -> DataFrame:
    """Compute sample-averaged word and dish weights. See `LanguageModel` for how they combine into probabilities."""
    samplers, totals, table_counts = zip(*sample_states)
    totals = _union_samples(totals).withColumnRenamed("sample", "sender")
    tables = _union_samples(table_counts).selectExpr(
        "sender as shard", "shard as sender", "sample", "tables"
    )
    word_weights = _cogroup_shards(
        vocabulary.drop("users", "used"),
        totals,
        partial(_compute_word_weights, samplers),
        WEIGHTS_SCHEMA,
    )
    word_params = _cogroup_shards(
        vocabulary.drop("keys", "counts"),
        totals,
        partial(_emit_mean_word_params, samplers),
        _WORD_PARAMS_SCHEMA,
    )
    received = word_params.unionByName(tables, allowMissingColumns=True)
    return word_weights.union(
        _cogroup_shards(
            dishes, received, partial(_compute_dish_weights, samplers), WEIGHTS_SCHEMA
        )
    )


def _union_samples(dfs: tuple[DataFrame, ...]) -> DataFrame:
    return reduce(
        DataFrame.union, (df.withColumn("sample", lit(n)) for n, df in enumerate(dfs))
    )


def _unknown_probability(samplers: Sequence[_Sampler]) -> float:
    return np.mean([sampler.parent_probability(0) for sampler in samplers])


def _average_word_params(
    samplers: Sequence[_Sampler], totals: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's new-table weight and parent probability, averaged over the samples."""
    columns = unpack(totals, "opened", "ordered", "parent_tables")
    context_tables, parent_customers, parent_tables = (
        values.reshape(len(samplers), -1) for values in columns
    )
    discounted_counts = parent_customers - samplers[0].parent.discount * parent_tables
    parent_probs = [
        sampler.parent_probability(counts)
        for sampler, counts in zip(samplers, discounted_counts)
    ]
    return samplers[0].contexts.opening(context_tables.mean(axis=0)), np.mean(
        parent_probs, axis=0
    )


def _emit_mean_word_params(
    samplers: Sequence[_Sampler], shard: int, routes: pa.Table, totals: pa.Table
) -> pa.RecordBatch:
    return _emit_word_params(shard, routes, *_average_word_params(samplers, totals))


def _compute_word_weights(
    samplers: Sequence[_Sampler], shard: int, words: pa.Table, totals: pa.Table
) -> pa.Table:
    keys, counts = unpack(words, "keys", "counts")
    opening_weights, parent_probs = _average_word_params(samplers, totals)
    backoffs = opening_weights / (samplers[0].contexts.strength + counts)
    return build_weights_row(
        shard,
        keys,
        counts,
        np.log10(backoffs * parent_probs / _unknown_probability(samplers)),
    )


def _compute_dish_weights(
    samplers: Sequence[_Sampler], shard: int, dishes: pa.Table, received: pa.Table
) -> pa.Table:
    keys, contexts, words, customers = unpack(
        dishes, "keys", "context_at", "word_at", "customers"
    )
    sample = pc.field("sample")
    tables = sum(
        unpack(received.filter(sample == n), "tables")[0] for n in range(len(samplers))
    )
    discounted_counts = customers - samplers[0].contexts.discount * tables / len(
        samplers
    )
    log_gains = np.log10(
        1
        + discounted_counts
        / _new_table_weights(contexts, words, received.filter(sample.is_null()))
    )
    return build_weights_row(
        shard, pair_keys(keys[contexts], keys[words]), customers, log_gains
    )
