"""Detect benchmark passages in documents, even if reformatted or edited, using q-gram filtering and alignment.

By the q-gram lemma, a passage of m characters that occurs with at most e edits shares at least
m + 1 - q(e + 1) q-grams with that occurrence, all within e + 1 adjacent diagonals. Counting shared q-grams in
overlapping diagonal bands therefore filters out nearly all text with no false negatives. The remaining candidates
are verified by banded alignment. Based on Rasmussen, Stoye and Myers, "Efficient q-gram filters" (2006).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from pennant.llm import arrays
from pennant.llm.alignment import align_banded
from pennant.llm.workspace import Workspace

LEAKS_SCHEMA = "array<struct<item_id: bigint, start: bigint, end: bigint, edits: int>>"

_SLOT_BITS = 21
_HIT_BATCH_SIZE = 1 << 20
_BAND_BATCH_SIZE = 1 << 13
_SPACE, _OUTSIDE = 0x20, 0


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for leak detection. Matching ignores case and collapses non-alphanumeric runs to one space.

    Attributes:
        passage_chars: Length of the sliding window that splits an item into passages (about 13 words by default).
            One matching passage is enough, so partial leaks are detected too. A shorter item is a single passage.
        error_rate: Edits allowed per character of a passage. Capped for short passages so that at least one
            q-gram stays intact.
        gram_chars: The q-gram length, q.
        min_chars: Minimum item length. Shorter items are skipped because they cause false positives.
    """

    passage_chars: int = 80
    error_rate: float = 0.1
    gram_chars: int = 8
    min_chars: int = 20

    def __post_init__(self) -> None:
        if not 1 < self.gram_chars <= self.min_chars <= self.passage_chars:
            raise ValueError(
                "A q-gram must fit in the shortest item, and that in a passage."
            )
        if (
            self.gram_chars * (int(self.error_rate * self.passage_chars) + 1)
            > self.passage_chars
        ):
            raise ValueError(
                "That many edits could spoil every q-gram of a passage; choose shorter q-grams."
            )

    def budget(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance allowed for each passage length."""
        return np.minimum(
            (lengths * self.error_rate).astype(np.int64), lengths // self.gram_chars - 1
        )


def mark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    block_chars: int = 2_000_000,
) -> DataFrame:
    """Add or replace a `leaks` column listing the benchmark items found in each document.

    Each entry has the `item_id`, the `start` and `end` character offsets spanning its matching passages (`start`
    is accurate to within the edit distance), and the minimum `edits` among them. Null or empty text has no entries.
    Rows are processed independently, so ids may be null or duplicated. Null and duplicate items have no effect.

    The documents are never shuffled. `benchmark` (item_id, text) is scanned for its size and sent to the executors
    in blocks of about `block_chars` characters, with one pass over the documents per block.
    """
    leaks_df = _find_leaks(docs, benchmark, rule, block_chars)
    return leaks_df.select(
        col("row").withField("leaks", col("leaks")).alias("row")
    ).select("row.*")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    block_chars: int = 2_000_000,
) -> DataFrame:
    """Drop the rows in which `mark_leaks` finds a leak, leaving the others unchanged."""
    return (
        _find_leaks(docs, benchmark, rule, block_chars)
        .filter(size("leaks") == 0)
        .select("row.*")
    )


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule, block_chars: int
) -> DataFrame:
    items = benchmark.select(
        col("item_id").cast("long"), arrays.text_or_empty("text").alias("text")
    )
    items = items.distinct()
    num_blocks = ceil(
        (items.agg(F.sum(F.length("text") + 1)).first()[0] or 0) / block_chars
    )
    workspace = Workspace(docs.sparkSession, "leaks")
    leaks_df = docs.select(
        struct("*").alias("row"), array().cast(LEAKS_SCHEMA).alias("leaks")
    )
    for block in range(num_blocks):
        if block:
            leaks_df = workspace.keep(f"block-{block}", leaks_df)
            workspace.release(f"block-{block - 1}")
        index = _PassageIndex(
            items.filter(pmod(xxhash64("*"), num_blocks) == block).toArrow(), rule
        )
        leaks = concat(
            "leaks",
            arrays.map_texts(
                index.search, "row.text", LEAKS_SCHEMA, 4 * arrays.SLICE_BYTES
            ),
        )
        leaks_df = leaks_df.withColumn("leaks", sort_array(leaks))
    return leaks_df


class _PassageIndex:
    """Inverted index from q-gram hashes to their positions in benchmark passages.

    Passages with consecutive start offsets are indexed together as a single section that spans them.
    A section contains every hit of its passages, so filtering by section has no false negatives.
    """

    def __init__(self, items: pa.Table, rule: LeakRule):
        self.rule = rule
        self.item_ids = items["item_id"].combine_chunks()
        self.is_alphanumeric = np.char.isalnum(
            np.arange(0x110000, dtype=np.uint32).view("U1")
        )
        characters, offsets, _ = self._normalise(items["text"].combine_chunks())

        sections = [
            (item, *section)
            for item in range(len(items))
            for section in self._cut(characters, offsets[item], offsets[item + 1])
        ]
        self.items, self.starts, self.counts, self.lengths = (
            np.array(sections, np.int64).reshape(-1, 4).T
        )
        self.characters = characters
        self.budgets = rule.budget(self.lengths)
        self.needed = self.lengths + 1 - rule.gram_chars * (self.budgets + 1)

        # Each posting in `places` stores the section index in its high 32 bits. Adding a document position
        # leaves the hit's diagonal, offset by 2 * `passage_chars`, in the low 32 bits.
        gram_counts = self.lengths + self.counts - rule.gram_chars
        first_postings = np.arange(len(sections)) << 32 | 2 * rule.passage_chars
        slots = self._slots(characters)[arrays.concat_ranges(self.starts, gram_counts)]
        self.places = -arrays.concat_ranges(-first_postings, gram_counts)[
            np.argsort(slots)
        ]
        slot_sizes = np.bincount(slots, minlength=1 << _SLOT_BITS)
        self.occupied = slot_sizes > 0
        self.slot_offsets = arrays.sizes_to_offsets(slot_sizes).astype(np.int32)

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the leaks found in each text."""
        characters, offsets, source_positions = self._normalise(texts)
        leaks: list[dict[int, tuple[int, int, int]]] = [{} for _ in range(len(texts))]
        for sections, shifts, diagonals in self._candidates(characters):
            for row, item, match_start, match_end, edits in self._verify(
                characters, offsets, sections, shifts, diagonals
            ):
                span = np.clip(
                    [match_start, match_end - 1], offsets[row], offsets[row + 1] - 1
                )
                start, last = (
                    source_positions[span] - source_positions[offsets[row]]
                ).tolist()
                existing = leaks[row].get(item, (start, last, edits))
                leaks[row][item] = (
                    min(existing[0], start),
                    max(existing[1], last + 1),
                    min(existing[2], edits),
                )
        fields = [
            ("item_id", pa.int64()),
            ("start", pa.int64()),
            ("end", pa.int64()),
            ("edits", pa.int32()),
        ]
        rows = [
            [(self.item_ids[item].as_py(), *leak) for item, leak in row.items()]
            for row in leaks
        ]
        return pa.array(rows, pa.list_(pa.struct(fields)))

    def _normalise(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the normalised code points, each text's offset into them, and their original positions."""
        characters, offsets = arrays.code_points(pc.utf8_lower(texts))
        is_alnum = self.is_alphanumeric.take(characters)
        keep_mask = np.append(is_alnum, False)
        keep_mask[1:] |= is_alnum
        keep_mask[offsets] = True
        positions = np.flatnonzero(keep_mask[:-1])
        return (
            np.where(is_alnum, characters, _SPACE).take(positions),
            np.searchsorted(positions, offsets),
            positions,
        )

    def _cut(
        self, characters: np.ndarray, start: int, end: int
    ) -> list[tuple[int, int, int]]:
        """Split an item into sections, returning (start offset, passage count, passage length) for each."""
        non_space = start + np.flatnonzero(characters[start:end] != _SPACE)
        if not len(non_space) or non_space[-1] + 1 - non_space[0] < self.rule.min_chars:
            return []
        start, end = non_space[0], non_space[-1] + 1
        length = min(self.rule.passage_chars, end - start)
        stop, step = end - length + 1, length // 2
        return [
            (offset, min(step, stop - offset), length)
            for offset in range(start, stop, step)
        ]

    def _slots(self, characters: np.ndarray) -> np.ndarray:
        for hashes in arrays.gram_hashes(characters, self.rule.gram_chars):
            qgram_hashes = hashes
        return qgram_hashes >> (32 - _SLOT_BITS)

    def _dense_bands(
        self, characters: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the section and first diagonal of each band that meets the q-gram lemma's hit threshold.

        A band starts at every hit, so bands overlap and no match is split across two of them.
        """
        slots = self._slots(characters)
        positions = np.flatnonzero(self.occupied.take(slots))
        slot_starts = self.slot_offsets[slots[positions]]
        slot_sizes = self.slot_offsets[slots[positions] + 1] - slot_starts
        for chunk in arrays.slice_by_size(slot_sizes, _HIT_BATCH_SIZE):
            chunk = slice(chunk.start, chunk.stop + 2 * self.rule.passage_chars)
            postings = self.places[
                arrays.concat_ranges(slot_starts[chunk], slot_sizes[chunk])
            ]
            hits = np.sort(postings + np.repeat(positions[chunk], slot_sizes[chunk]))
            sections = hits >> 32
            last_required_hit = np.arange(len(hits)) + self.needed[sections] - 1
            within_band = (
                hits.take(last_required_hit, mode="clip") - hits
                <= self.budgets[sections]
            )
            bands = arrays.distinct(hits[within_band & (last_required_hit < len(hits))])
            for offset in range(0, len(bands), _BAND_BATCH_SIZE):
                band_batch = bands[offset : offset + _BAND_BATCH_SIZE]
                yield band_batch >> 32, (
                    band_batch & 0xFFFFFFFF
                ) - 2 * self.rule.passage_chars

    def _candidates(
        self, characters: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each candidate passage's section, shift from the section start, and diagonal.

        All passages in a section share its middle, so a band is pruned if the middle alone exceeds the edit budget.
        """
        for sections, diagonals in self._dense_bands(characters):
            max_shifts = self.counts[sections] - 1
            regions = characters.take(self._around(diagonals + max_shifts), mode="clip")
            edits, _ = self._align(
                self.starts[sections] + max_shifts,
                self.lengths[sections] - max_shifts,
                regions,
            )
            within_budget = edits <= self.budgets[sections]
            sections = sections[within_budget]
            diagonals = diagonals[within_budget]
            for chunk in arrays.slice_by_size(self.counts[sections], _BAND_BATCH_SIZE):
                counts = self.counts[sections[chunk]]
                shifts = arrays.concat_ranges(np.zeros_like(counts), counts)
                yield np.repeat(sections[chunk], counts), shifts, np.repeat(
                    diagonals[chunk], counts
                ) + shifts

    def _verify(
        self,
        characters: np.ndarray,
        offsets: np.ndarray,
        sections: np.ndarray,
        shifts: np.ndarray,
        diagonals: np.ndarray,
    ) -> list[list[int]]:
        """Align the candidates and return confirmed matches as [text row, item, start, end, minimum edits]."""
        lengths = self.lengths[sections]
        positions = self._around(diagonals)
        rows = arrays.segment_indices(
            offsets, np.clip(diagonals + lengths // 2, 0, len(characters) - 1)
        )
        in_bounds = (positions >= offsets[rows, None]) & (
            positions < offsets[rows + 1, None]
        )
        regions = np.where(in_bounds, characters.take(positions, mode="clip"), _OUTSIDE)
        edits, ends = self._align(self.starts[sections] + shifts, lengths, regions)
        ends += positions[:, 0]
        matches = np.column_stack(
            [rows, self.items[sections], ends - lengths, ends, edits]
        )
        matches = matches[edits <= self.budgets[sections]]
        group_starts = arrays.run_starts(matches[:, 0] << 32 | matches[:, 1])
        merged = np.minimum.reduceat(matches, group_starts)
        merged[:, 3] = np.maximum.reduceat(matches[:, 3], group_starts)
        return merged.tolist()

    def _around(self, diagonals: np.ndarray) -> np.ndarray:
        """Return, for each diagonal, the text positions that an alignment touching it can cover."""
        max_edits = self.budgets.max()
        return diagonals[:, None] + np.arange(
            -max_edits, self.rule.passage_chars + max_edits
        )

    def _align(
        self, starts: np.ndarray, lengths: np.ndarray, regions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        patterns = self.characters.take(
            starts[:, None] + np.arange(self.rule.passage_chars), mode="clip"
        )
        return align_banded(patterns, lengths, regions)
