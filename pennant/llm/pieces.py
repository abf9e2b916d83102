"""SentencePiece encoding (by batched Viterbi search) and decoding. Token ids match SentencePiece's exactly.

Texts are split into words, and distinct words of equal length are processed together, one character per step.
The hashes of all substrings ending at that character are looked up in the sorted piece keys, and the
highest-scoring candidate becomes each word's backpointer.

For a unigram model, the best path has the highest total score. BPE scores are merge ranks, so their sum is
meaningless. However, the BPE segmentation is the only one in which every adjacent pair of pieces re-encodes
to the same pair (Berglund and van der Merwe, 2023), so for BPE the search disallows all other transitions.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, coalesce, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from pennant.llm import arrays
from pennant.llm.piece_model import KEY_FACTOR, PieceModel

_FILTER_BITS = 20
_PAIR_CACHE_SIZE = 1_048_573

# Larger slices have a lower proportion of distinct words to segment.
_SLICE_BYTES = 2 << 20


class PieceTokenizer:
    """Column functions for a SentencePiece model. The model file only needs to exist on the caller's machine.

    Rows are processed independently, with no shuffle. Null text is treated as empty and produces no tokens.
    """

    def __init__(self, model_path: Path | str):
        self._model = model = PieceModel.read(model_path)
        self._longest = model.sizes.max()
        characters, offsets = arrays.code_points(model.texts)
        self._joined, self._keyed = np.zeros((2, 1 << _FILTER_BITS), bool)
        self._joined[np.delete(_bigram_slots(characters), offsets[1:-1] - 1)] = True
        self._keyed[model.keys >> (64 - _FILTER_BITS)] = True
        self._normaliser = self._verdicts = None

    def encode(self, text: Column | str) -> Column:
        """Encode text as a struct of `token_ids` and `round_trips` (whether the ids decode to the original).

        The round trip fails if normalisation changes the text, or if the text contains U+2581, which
        SentencePiece treats as a space.
        """

        def encode_batch(texts: pa.Array) -> pa.Array:
            ids = self._encode(texts)
            round_trips = pc.equal(self._decode(ids), texts.cast(pa.binary()))
            return pa.StructArray.from_arrays(
                [ids, round_trips], ["token_ids", "round_trips"]
            )

        return arrays.map_texts(
            encode_batch,
            text,
            "token_ids array<int>, round_trips boolean",
            _SLICE_BYTES,
        )

    def encode_documents(self, docs: DataFrame) -> DataFrame:
        """Encode each row of `docs`, returning doc_id, n_tokens, token_ids and round_trips."""
        encoded = docs.select("doc_id", self.encode("text").alias("pieces"))
        return encoded.select(
            "doc_id",
            F.size("pieces.token_ids").cast("long").alias("n_tokens"),
            "pieces.*",
        )

    def decode(self, token_ids: Column | str) -> Column:
        """Decode an array of token ids to text.

        Null and out-of-vocabulary ids decode as the unknown piece. Invalid UTF-8 is replaced with U+FFFD.
        """

        @arrow_udf("binary")
        def decode_batch(ids: pa.Array) -> pa.Array:
            return self._decode(ids)

        return make_valid_utf8(
            decode_batch(coalesce(token_ids, array())).cast("string")
        )

    def _decode(self, ids: pa.Array) -> pa.Array:
        model = self._model
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(model.surfaces)),
            flat_ids,
            model.ids[model.unknown],
        )
        offsets = arrays.sizes_to_offsets(ids.value_lengths().to_numpy())
        texts = pc.binary_join(
            arrays.to_list_array(offsets, model.surfaces.take(flat_ids)), b""
        )
        if not model.dummy_prefix:
            return texts
        return pc.if_else(
            pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, ""), texts
        )

    def _encode(self, texts: pa.Array) -> pa.Array:
        if self._normaliser is None:
            self._normaliser = SentencePieceProcessor(model_proto=self._model.file)
            self._verdicts = np.full(_PAIR_CACHE_SIZE, -1)
        normalised = pa.array(
            [self._normaliser.normalize(text) for text in texts.to_pylist()],
            pa.string(),
        )
        characters, offsets = arrays.code_points(normalised)

        # Split into words wherever no piece spans two adjacent characters, such as before a space.
        is_boundary = np.ones(len(characters) + 1, bool)
        is_boundary[1:-1] = ~self._joined.take(_bigram_slots(characters))
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        buffers = [
            None,
            pa.py_buffer(bounds * characters.itemsize),
            pa.py_buffer(characters),
        ]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(bounds) - 1, buffers
        ).dictionary_encode()

        ids_by_word = self._segment(words.dictionary).take(words.indices)
        ids = ids_by_word.values.to_numpy()
        id_offsets = ids_by_word.offsets.to_numpy()[np.searchsorted(bounds, offsets)]
        return _collapse_unknown_runs(
            id_offsets, ids, self._model.ids[self._model.unknown]
        )

    def _segment(self, words: pa.Array) -> pa.ListArray:
        """Segment each UTF-32 encoded word into token ids."""
        data, byte_offsets = arrays.raw_bytes(words)
        characters = data.view(np.uint32)
        offsets = byte_offsets // 4
        char_hashes = arrays.mix64(characters)
        sizes = np.diff(offsets)
        piece_by_end = np.full(len(characters), -1)
        for size in arrays.distinct(sizes):
            positions = np.arange(size)[:, None] + offsets[:-1][sizes == size]
            piece_by_end[positions] = self._viterbi(char_hashes[positions])

        token_counts = (piece_by_end >= 0).astype(np.int64)
        fallback_bytes = np.zeros(0, np.uint8)
        is_fallback = (piece_by_end == self._model.unknown) & (
            len(self._model.byte_ids) > 0
        )
        if is_fallback.any():
            token_counts[is_fallback] += np.searchsorted(
                [0x80, 0x800, 0x10000], characters[is_fallback], side="right"
            )
            fallback_bytes = np.frombuffer(
                characters[is_fallback].tobytes().decode("utf-32-le").encode(), np.uint8
            )
        ids = np.repeat(self._model.ids[piece_by_end], token_counts)
        ids[np.repeat(is_fallback, token_counts)] = self._model.byte_ids[fallback_bytes]
        return arrays.to_list_array(arrays.sizes_to_offsets(token_counts)[offsets], ids)

    def _viterbi(self, char_hashes: np.ndarray) -> np.ndarray:
        """Segment equal-length words, one per column. Return the piece ending at each character, or -1."""
        model, (length, num_words) = self._model, char_hashes.shape
        word_indices = np.arange(num_words)
        best_scores = np.zeros((length + 1, num_words), np.float32)
        backpointers = np.full((length + 1, num_words), model.unknown)
        keys = np.zeros((length, num_words), np.uint64)
        for end in range(1, length + 1):
            starts = slice(max(0, end - self._longest), end)
            keys[starts] = keys[starts] * KEY_FACTOR + char_hashes[end - 1]
            pieces = self._probe(keys[starts])
            pieces[-1, pieces[-1] < 0] = model.unknown
            scores = best_scores[starts] + model.scores.take(pieces)
            if model.merge_scores is not None:
                active = np.flatnonzero(scores > -np.inf)
                scores.flat[
                    active[
                        ~self._may_follow(
                            backpointers[starts].take(active), pieces.take(active)
                        )
                    ]
                ] = -np.inf
            best_indices = scores.argmax(axis=0)
            best_scores[end], backpointers[end] = (
                scores[best_indices, word_indices],
                pieces[best_indices, word_indices],
            )

        piece_by_end = np.full((length, num_words), -1)
        ends = np.full(num_words, length)
        while len(word_indices):
            piece_by_end[ends - 1, word_indices] = pieces = backpointers[
                ends, word_indices
            ]
            ends -= model.sizes[pieces]
            word_indices = word_indices[ends > 0]
            ends = ends[ends > 0]
        return piece_by_end

    def _probe(self, keys: np.ndarray) -> np.ndarray:
        """Look up each key's piece index, or -1 if absent. A prefilter skips the binary search for most misses."""
        pieces = np.full(keys.shape, -1)
        candidates = np.flatnonzero(
            self._keyed.take((keys >> (64 - _FILTER_BITS)).view(np.int64))
        )
        pieces.put(
            candidates, arrays.find(self._model.keys[:-2], keys.take(candidates))
        )
        return pieces

    def _may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Evaluate `_stay_apart` through a fixed-size cache whose entries pack a pair key and its result bit."""
        pair_keys = left * len(self._model.keys) + right
        entries = self._verdicts.take(pair_keys % _PAIR_CACHE_SIZE)
        cache_misses = np.flatnonzero(entries >> 1 != pair_keys)
        if len(cache_misses):
            new_keys, inverse = np.unique(pair_keys[cache_misses], return_inverse=True)
            new_entries = new_keys << 1 | self._stay_apart(
                *np.divmod(new_keys, len(self._model.keys))
            )
            self._verdicts[new_keys % _PAIR_CACHE_SIZE], entries[cache_misses] = (
                new_entries,
                new_entries[inverse],
            )
        return (entries & 1).astype(bool)

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether BPE builds each pair of adjacent pieces without merging across their boundary.

        Merges are replayed highest score first, with ties going to the leftmost.
        """
        model = self._model
        is_valid = np.ones(len(left), bool)
        pairs = np.arange(len(left))
        left_step, right_step = np.zeros((2, len(left)), np.int64)
        while len(pairs):
            left_index = (left[pairs], left_step[pairs])
            right_index = (right[pairs], right_step[pairs])
            left_part = model.last_parts[left_index]
            right_part = model.first_parts[right_index]
            shift = KEY_FACTOR ** model.sizes[right_part].astype(np.uint64)
            boundary_score = model.scores[
                self._probe(model.keys[left_part] * shift + model.keys[right_part])
            ]
            left_score = model.merge_scores[left_index]
            right_score = model.merge_scores[right_index]
            is_valid[pairs] = (boundary_score <= left_score) | (
                boundary_score < right_score
            )
            left_step[pairs] += left_score >= right_score
            right_step[pairs] += left_score < right_score
            pairs = pairs[
                is_valid[pairs] & (np.maximum(left_score, right_score) > -np.inf)
            ]
        return is_valid


def _bigram_slots(characters: np.ndarray) -> np.ndarray:
    _, bigram_hashes = arrays.gram_hashes(characters, 2)
    return bigram_hashes >> (32 - _FILTER_BITS)


def _collapse_unknown_runs(
    offsets: np.ndarray, ids: np.ndarray, unknown_id: int
) -> pa.ListArray:
    """Build the token id lists, collapsing each run of consecutive unknown ids into one."""
    is_repeat = np.zeros(len(ids) + 1, bool)
    is_repeat[1:-1] = (ids[1:] == unknown_id) & (ids[:-1] == unknown_id)
    is_repeat[offsets] = False
    return arrays.to_list_array(
        offsets - np.searchsorted(np.flatnonzero(is_repeat), offsets),
        ids[~is_repeat[:-1]],
    )
