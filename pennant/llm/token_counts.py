"""Update token counts incrementally after edits, without re-encoding the whole document.

A byte-level BPE tokenizer splits text into pre-tokens with a regex and encodes each independently. Each document
stores a segment tree whose leaves are short runs of pre-tokens and whose nodes sum character and token counts.
An edit locates its leaf by character offset, re-encodes from just before the edit until the new pre-tokens
realign with an existing leaf boundary, and updates the ancestors of the changed leaves.
"""

import base64
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, collect_list, sort_array, struct

from pennant.llm import arrays

# GPT-2's published pre-tokenization regex. It has no lookbehind and reads at most two characters past a match.
GPT2_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

TREE_SCHEMA = "struct<n_tokens: long, nodes: binary>"
EDITS_SCHEMA = "array<struct<start: long, length: long, replacement: string>>"

_ARROW_TREE_TYPE = pa.struct([("n_tokens", pa.int64()), ("nodes", pa.binary())])
_ARROW_EDIT_RESULT_TYPE = pa.struct(
    [("text", pa.string()), ("tree", _ARROW_TREE_TYPE), ("encoded_chars", pa.int64())]
)
_CHARS, _TOKENS = 0, 1
_PRETOKEN_CACHE_SIZE = 200_000


class TokenCounter:
    """Token-counting column functions for a tiktoken ranks file, which only needs to exist on the driver.

    Rows are processed independently, with no shuffle. Null text is treated as empty and has no tokens.
    Special-token strings are encoded as ordinary text.

    Args:
        pattern: Pre-tokenization regex. Must cover the entire text and must not use lookbehind.
        context_chars: Must exceed the pattern's maximum lookahead past the end of a pre-token.
        leaf_pretokens: Pre-tokens per new leaf. Larger values shrink the tree but make edits more expensive.
    """

    def __init__(
        self,
        ranks_path: Path | str,
        pattern: str = GPT2_PATTERN,
        context_chars: int = 4,
        leaf_pretokens: int = 8,
    ):
        self._counts = _PretokenCountCache(Path(ranks_path).read_bytes())
        self._pattern = regex.compile(pattern)
        self._context_chars = context_chars
        self._leaf_pretokens = leaf_pretokens

    def tree(self, text: Column | str) -> Column:
        """Build a `TREE_SCHEMA` column to store alongside the text; `n_tokens` holds the token count."""

        def build_trees(texts: pa.Array) -> pa.Array:
            return pa.array(
                [self.build(text).stored() for text in texts.to_pylist()],
                _ARROW_TREE_TYPE,
            )

        return arrays.map_texts(build_trees, text, TREE_SCHEMA)

    def edited(
        self, text: Column | str, tree: Column | str, edits: Column | str
    ) -> Column:
        """Apply `edits` (`EDITS_SCHEMA`) and return a struct of the new `text`, `tree` and `encoded_chars` count.

        Each edit replaces `length` characters at `start` with `replacement`. Offsets are zero-based and refer to
        the text after all previous edits. Ranges are clamped to the text, null fields default to 0 or empty, and
        null edits are skipped. The tree is rebuilt if it is null or its length does not match the text.
        """

        @arrow_udf(f"text string, tree {TREE_SCHEMA}, encoded_chars long")
        def apply(texts: pa.Array, trees: pa.Array, edit_lists: pa.Array) -> pa.Array:
            def process_chunk(chunk: slice) -> pa.Array:
                columns = (
                    column[chunk].to_pylist() for column in (texts, trees, edit_lists)
                )
                return pa.array(
                    list(map(self._apply_all, *columns)), _ARROW_EDIT_RESULT_TYPE
                )

            return pa.concat_arrays(
                [process_chunk(chunk) for chunk in arrays.slice_texts(texts)]
            )

        return apply(arrays.text_or_empty(text), tree, edits)

    def build(self, text: str) -> "SegmentTree":
        """Build the segment tree for an entire text."""
        pretokens = self._pattern.findall(text)
        return SegmentTree.over(
            self._leaves(pretokens, len(pretokens) // self._leaf_pretokens + 1)
        )

    def replace(
        self, text: str, tree: "SegmentTree", start: int, end: int, replacement: str
    ) -> tuple[str, int]:
        """Apply one edit, updating `tree` in place. Return the new text and the number of characters re-encoded."""
        text = text[:start] + replacement + text[end:]
        length_delta = len(replacement) - (end - start)
        first, scan_start = tree.leaf_at(max(0, start - self._context_chars))
        matches = self._pattern.finditer(text, scan_start)
        pretokens = []
        scan_end = scan_start
        for last, old_end in tree.leaf_ends(first, scan_start):
            if old_end >= end:
                while scan_end < old_end + length_delta:
                    pretokens.append(next(matches)[0])
                    scan_end += len(pretokens[-1])
                if scan_end == old_end + length_delta:
                    break
        num_leaves = max(last + 1 - first, len(pretokens) // (2 * self._leaf_pretokens))
        tree.replace(first, last + 1, self._leaves(pretokens, num_leaves))
        return text, scan_end - scan_start

    def _apply_all(
        self, text: str, stored_tree: dict | None, edits: list[dict | None] | None
    ) -> tuple:
        tree = (
            SegmentTree.load(stored_tree["nodes"])
            if stored_tree and stored_tree["nodes"]
            else None
        )
        encoded_chars = 0
        if tree is None or tree.chars != len(text):
            tree, encoded_chars = self.build(text), len(text)
        for edit in filter(None, edits or ()):
            start, length = edit["start"] or 0, max(edit["length"] or 0, 0)
            start, end = (
                min(max(offset, 0), len(text)) for offset in (start, start + length)
            )
            text, reencoded_chars = self.replace(
                text, tree, start, end, edit["replacement"] or ""
            )
            encoded_chars += reencoded_chars
        return text, tree.stored(), encoded_chars

    def _leaves(self, pretokens: list[str], num_leaves: int) -> np.ndarray:
        """Split the pre-tokens evenly into `num_leaves` leaves and return their character and token counts."""
        prefix_sums = np.zeros((len(pretokens) + 1, 2), np.int32)
        for column, count_func in ((_CHARS, len), (_TOKENS, self._counts.__getitem__)):
            prefix_sums[1:, column] = np.fromiter(
                map(count_func, pretokens), np.int32, len(pretokens)
            ).cumsum()
        bounds = prefix_sums[np.arange(num_leaves + 1) * len(pretokens) // num_leaves]
        return bounds[1:] - bounds[:-1]


def attach_edits(docs: DataFrame, edits: DataFrame) -> DataFrame:
    """Add an `edits` array column to `docs` from a table of (doc_id, sequence, start, length, replacement).

    Edits are sorted by `sequence`, with ties broken by the other columns. Rows with a null id get no edits.
    """
    edit = struct("start", "length", "replacement").alias("edit")
    ordered_edits = (
        sort_array(collect_list(struct("sequence", edit)))
        .getField("edit")
        .cast(EDITS_SCHEMA)
    )
    rows = docs.select("doc_id", struct("*").alias("row"))
    joined = rows.join(
        edits.groupBy("doc_id").agg(ordered_edits.alias("edits")), "doc_id", "left"
    )
    return joined.select(
        col("row").withField("edits", col("edits")).alias("row")
    ).select("row.*")


class SegmentTree:
    """Segment tree of character and token counts. Node 1 is the root, and node n has children 2n and 2n + 1."""

    def __init__(self, nodes: np.ndarray):
        self.nodes = nodes

    @classmethod
    def over(cls, leaves: np.ndarray) -> "SegmentTree":
        """Build a tree from `leaves`, padded with empty leaves to a power of two."""
        tree = cls(np.zeros((2 << (len(leaves) - 1).bit_length(), 2), "<i4"))
        tree.replace(0, len(leaves), leaves)
        return tree

    @classmethod
    def load(cls, nodes: bytes) -> "SegmentTree":
        """Deserialize a tree from its node bytes."""
        return cls(np.frombuffer(nodes, "<i4").reshape(-1, 2).copy())

    def stored(self) -> tuple[int, bytes]:
        """Return the total token count and the serialized nodes."""
        return int(self.nodes[1, _TOKENS]), self.nodes.tobytes()

    @property
    def chars(self) -> int:
        """The length of the text in characters."""
        return int(self.nodes[1, _CHARS])

    def leaf_at(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the first leaf that ends at or after `position`."""
        node = 1
        start = 0
        num_leaves = len(self.nodes) // 2
        while node < num_leaves:
            node *= 2
            if (left_end := start + self.nodes.item(node, _CHARS)) < position:
                node, start = node + 1, left_end
        return node - num_leaves, start

    def leaf_ends(self, first: int, start: int) -> Iterator[tuple[int, int]]:
        """Yield (index, end offset) for each leaf from `first`, which begins at offset `start`."""
        num_leaves = len(self.nodes) // 2
        for leaf in range(first, num_leaves):
            start += self.nodes.item(num_leaves + leaf, _CHARS)
            yield leaf, start

    def replace(self, first: int, stop: int, leaves: np.ndarray) -> None:
        """Replace the range [first, stop) with `leaves`. If the count is unchanged, only ancestors are recomputed."""
        num_leaves = len(self.nodes) // 2
        first = num_leaves + first
        stop = num_leaves + stop
        if len(leaves) != stop - first:
            spliced = np.concatenate(
                [self.nodes[num_leaves:first], leaves, self.nodes[stop:]]
            )
            self.nodes = self.over(spliced[spliced[:, _CHARS] > 0]).nodes
            return
        self.nodes[first:stop] = leaves
        while first > 1:
            first, stop = first // 2, (stop + 1) // 2
            self.nodes[first:stop] = (
                self.nodes[2 * first : 2 * stop : 2]
                + self.nodes[2 * first + 1 : 2 * stop : 2]
            )


class _PretokenCountCache(dict):
    """Bounded cache of token counts per pre-token, computed on first access."""

    def __init__(self, ranks_bytes: bytes):
        super().__init__()
        self._ranks_file = ranks_bytes
        self._encode: Callable[[str], list[int]] | None = None

    def __missing__(self, pretoken: str) -> int:
        if self._encode is None:
            lines = map(bytes.split, self._ranks_file.splitlines())
            ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
            encoding = tiktoken.Encoding(
                "unsplit", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
            )
            self._encode = encoding.encode_ordinary
        if len(self) >= _PRETOKEN_CACHE_SIZE:
            self.clear()
        self[pretoken] = count = len(self._encode(pretoken))
        return count
