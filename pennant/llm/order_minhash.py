"""Order MinHash: a locality-sensitive hash for edit similarity (Marçais et al., 2019).

A text is a sequence of k-mers (here, word shingles), each labelled with its occurrence number.
A signature samples the k-mers with the smallest hashes and lists them in text order. Two texts share a
signature only if those k-mers, their occurrence numbers and their order all match.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from pennant.llm import arrays

_NUM_MINHASHES = 64
_HASH_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class NearDuplicateRule:
    """Similarity threshold and LSH parameters for near-duplicates. Case and whitespace type are ignored.

    Attributes:
        shingle_words: Number of words per k-mer. A shorter or empty text is a single k-mer.
        similarity: Minimum edit similarity of two k-mer sequences, defined as
            1 - edit distance / length of the longer sequence.
        sampled: Number of k-mers per signature.
        signatures: Number of signatures per text. With the defaults, the false negative rate for a pair
            exactly at the threshold is about 1 in 100,000.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    sampled: int = 3
    signatures: int = 32

    def shingles(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the k-mer hashes of each text."""
        for batch_slice in arrays.slice_texts(texts):
            hashes, offsets = arrays.word_hashes(pc.utf8_lower(texts[batch_slice]))
            for words in np.split(hashes, offsets[1:])[:-1]:
                if len(words) < self.shingle_words:
                    words = np.pad(words, (0, self.shingle_words - len(words)))
                num_shingles = len(words) - self.shingle_words + 1
                yield _combine_hashes(
                    [
                        words[start : start + num_shingles]
                        for start in range(self.shingle_words)
                    ]
                )

    def sketch(self, text: Column | str) -> Column:
        """Return a struct of `shingles` (count), `signatures` and `minima` (64 standard one-byte MinHashes)."""
        multipliers = arrays.mix64(np.arange(self.signatures + _NUM_MINHASHES))[
            :, None
        ] | np.uint64(1)
        signature_multipliers = multipliers[: self.signatures]
        minhash_multipliers = multipliers[self.signatures :]

        def sketch_batch(texts: pa.Array) -> pa.Array:
            sizes, signatures, minhashes = [], [], []
            for shingles in self.shingles(texts):
                hashes = _hash_with_occurrence(shingles)
                in_text_order = hashes[
                    np.sort(_least(hashes, signature_multipliers, self.sampled), axis=1)
                ]
                sizes.append(len(shingles))
                signatures.append(
                    _combine_hashes(
                        [signature_multipliers[:, 0], *in_text_order.T]
                    ).view(np.int64)
                )
                minhashes.append(
                    hashes[_least(hashes, minhash_multipliers, 1)]
                    .astype(np.uint8)
                    .tobytes()
                )
            return pa.StructArray.from_arrays(
                [sizes, signatures, minhashes], ["shingles", "signatures", "minima"]
            )

        return arrays.map_texts(
            sketch_batch, text, "shingles long, signatures array<long>, minima binary"
        )

    def may_match(self, minhashes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return a mask of the `candidates` that share enough MinHash values to be possible near-duplicates.

        Near-duplicates have a Jaccard similarity of at least s / (2 - s), where s is `similarity`. The cutoff
        is five standard deviations below that. This avoids aligning most texts that only share a passage.
        """
        jaccard = self.similarity / (2 - self.similarity)
        return (candidates == minhashes).sum(
            axis=1
        ) >= _NUM_MINHASHES * jaccard - 5 * sqrt(
            _NUM_MINHASHES * jaccard * (1 - jaccard)
        )

    def budget(self, max_lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance allowed for each pair, given the k-mer count of its longer text."""
        return ((1 - self.similarity) * max_lengths + 1e-6).astype(np.int64)


def _combine_hashes(hash_arrays: list[np.ndarray]) -> np.ndarray:
    """Combine hash arrays element-wise into order-sensitive hashes."""
    combined = hash_arrays[0]
    for hashes in hash_arrays[1:]:
        combined = combined * np.uint64(0xD1342543DE82EF95) + hashes
    return combined


def _hash_with_occurrence(shingles: np.ndarray) -> np.ndarray:
    order = np.argsort(shingles, kind="stable")
    sorted_shingles = shingles[order]
    occurrence_numbers = np.empty(len(order), np.uint64)
    occurrence_numbers[order] = np.arange(len(order)) - np.searchsorted(
        sorted_shingles, sorted_shingles
    )
    return arrays.mix64(shingles + occurrence_numbers)


def _least(hashes: np.ndarray, multipliers: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of the `count` smallest k-mers under each multiplicative hash function."""
    count, step = min(count, len(hashes)), _HASH_BATCH_SIZE // len(hashes) + 1
    batches = (
        multipliers[start : start + step] * hashes
        for start in range(0, len(multipliers), step)
    )
    if count == 1:
        return np.concatenate(
            [batch.argmin(axis=1, keepdims=True) for batch in batches]
        )
    return np.concatenate(
        [batch.argpartition(count - 1, axis=1)[:, :count].copy() for batch in batches]
    )
