"""Incremental token counting that applies edits without re-encoding whole documents.

A byte-level BPE tokenizer first splits text into pre-tokens and never merges across them, so text can be split at
pre-token boundaries into *leaves* whose token counts are additive. Each document stores a segment tree over its leaves
with the character and token counts of every subtree. An edit locates the affected leaves using the character counts,
re-encodes only those leaves, and updates their ancestors' sums. Neither step requires a shuffle.

Text is never truncated. Every row gets a tree, including rows with a null or duplicate id. Empty input produces empty
output, and extra columns are ignored.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from arborline.llm.arrays import decode_texts, split_batches
from arborline.llm.tables import repartition_small_scan
from arborline.operators.keyed import aggregate

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization regex used with the rank files.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Positions that always start a new pre-token, regardless of context beyond the two adjacent characters.
SAFE_BOUNDARY_PATTERN = r"(?<=\P{White_Space})(?=[\t\n\r ])|(?<=[\p{L}\p{N}])(?=\p{P})"
LEAF_CHARS = 128
# The tokenizer's regex overflows its stack on long runs of whitespace, so longer leaves are pre-tokenized separately.
MAX_PLAIN_LEAF_CHARS = 10_000

_SUMS_TYPE = pa.list_(pa.int32())
TREE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "n_tokens": pa.int64(),
        "chars": _SUMS_TYPE,
        "tokens": _SUMS_TYPE,
    }
)
EDITED_TREE_SCHEMA = pa.schema(
    [
        *TREE_SCHEMA,
        *(
            (name, pa.int64())
            for name in ("n_tokens_before", "n_edits", "n_chars_encoded")
        ),
    ]
)

# (character count, token count)
Leaf = tuple[int, int]
# (start, end, replacement)
Edit = tuple[int, int, str]


def load_encoding(ranks_file: str | None = None) -> tiktoken.Encoding:
    """Load a tokenizer from a ``.tiktoken`` rank file, by default ``DEFAULT_RANKS_FILE`` in ``$TOKENIZER_DIR``."""
    with open(
        ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE),
        "rb",
    ) as lines:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
    return tiktoken.Encoding(
        "ranks", pat_str=PRE_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def make_leaf_encoder(
    encoding: tiktoken.Encoding, leaf_chars: int
) -> Callable[[str], list[Leaf]]:
    """Return a function that splits text into leaves and counts the characters and tokens in each.

    A leaf ends at the first safe boundary after ``leaf_chars`` characters.
    """
    split_leaves = regex.compile(
        rf".{{{leaf_chars}}}.*?(?:{SAFE_BOUNDARY_PATTERN})|.+", regex.DOTALL
    ).findall

    @functools.cache
    def get_unsplit_encoding() -> tiktoken.Encoding:
        ranks = {
            token: encoding.encode_single_token(token)
            for token in encoding.token_byte_values()
        }
        return tiktoken.Encoding(
            "whole", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
        )

    def count_leaf_tokens(leaf: str) -> int:
        if len(leaf) <= MAX_PLAIN_LEAF_CHARS:
            return len(encoding.encode_ordinary(leaf))
        return sum(
            len(get_unsplit_encoding().encode_ordinary(match[0]))
            for match in regex.finditer(PRE_TOKEN_PATTERN, leaf)
        )

    return lambda text: [
        (len(leaf), count_leaf_tokens(leaf)) for leaf in split_leaves(text)
    ]


@dataclass
class SegmentTree:
    """Character and token sums stored in heap order: node 1 is the root, and node n has children 2n and 2n + 1."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, leaves: list[Leaf]) -> SegmentTree:
        width = 1 << max(0, len(leaves) - 1).bit_length()

        def build_sums(values: list[int]) -> list[int]:
            nodes = [0] * width + values + [0] * (width - len(values))
            for node in range(width - 1, 0, -1):
                nodes[node] = nodes[2 * node] + nodes[2 * node + 1]
            return nodes

        return cls(
            build_sums([chars for chars, _ in leaves]),
            build_sums([tokens for _, tokens in leaves]),
        )

    def leaf_at(self, position: int) -> tuple[int, int]:
        """Return the node index and start offset of the leaf containing ``position``, clamped to the text bounds."""
        position = max(0, min(position, self.chars[1] - 1))
        node = 1
        start = 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def put(self, node: int, leaves: list[Leaf]) -> None:
        """Set a leaf node to the combined counts of ``leaves`` and update its ancestors."""
        char_delta = sum(chars for chars, _ in leaves) - self.chars[node]
        token_delta = sum(tokens for _, tokens in leaves) - self.tokens[node]
        while node:
            self.chars[node] += char_delta
            self.tokens[node] += token_delta
            node //= 2

    def split(self, replacements: dict[int, list[Leaf]]) -> SegmentTree:
        """Return a rebuilt tree with each node in ``replacements`` expanded into its list of leaves."""
        nodes = (
            node
            for node in range(len(self.chars) // 2, len(self.chars))
            if self.chars[node]
        )
        return self.over(
            [
                leaf
                for node in nodes
                for leaf in replacements.get(
                    node, [(self.chars[node], self.tokens[node])]
                )
            ]
        )


@dataclass
class _DirtyRegion:
    """Consecutive leaves covering one or more edits, plus one character on either side of each edit."""

    first_node: int
    start: int
    last_node: int = 0
    end: int = 0
    edits: list[Edit] = field(default_factory=list)


def _find_dirty_regions(tree: SegmentTree, edits: list[Edit]) -> list[_DirtyRegion]:
    regions: list[_DirtyRegion] = []
    for edit in edits:
        (first_node, start), (last_node, last_start) = tree.leaf_at(
            edit[0] - 1
        ), tree.leaf_at(edit[1])
        if not regions or first_node > regions[-1].last_node:
            regions.append(_DirtyRegion(first_node, start))
        regions[-1].last_node, regions[-1].end = (
            last_node,
            last_start + tree.chars[last_node],
        )
        regions[-1].edits.append(edit)
    return regions


def _sort_edits(edits: list[dict | None] | None, n_chars: int) -> list[Edit]:
    sorted_edits, cursor = [], 0
    for edit in sorted(
        (edit for edit in edits or [] if edit and edit["start"] is not None),
        key=lambda e: e["start"],
    ):
        start = min(max(edit["start"], cursor), n_chars)
        cursor = min(max(edit["start"] + (edit["length"] or 0), start), n_chars)
        sorted_edits.append((start, cursor, edit["replacement"] or ""))
    return sorted_edits


def _splice_edits(text: str, start: int, end: int, edits: list[Edit]) -> str:
    pieces = []
    for edit_start, edit_end, replacement in edits:
        pieces += [text[start:edit_start], replacement]
        start = edit_end
    return "".join(pieces) + text[start:end]


def edit_document(row: dict, encode: Callable[[str], list[Leaf]]) -> dict:
    """Apply one row's edits and update its token counts. See :func:`apply_edits`."""
    tree = SegmentTree(row["chars"], row["tokens"])
    edits = _sort_edits(row["edits"], len(row["text"]))
    n_tokens_before = tree.tokens[1]
    n_encoded = 0
    nodes_to_split = {}
    for region in _find_dirty_regions(tree, edits):
        region_text = _splice_edits(row["text"], region.start, region.end, region.edits)
        leaves = encode(region_text)
        n_encoded = n_encoded + len(region_text)
        for i, node in enumerate(range(region.first_node, region.last_node)):
            tree.put(node, leaves[i : i + 1])
        remaining_leaves = leaves[region.last_node - region.first_node :]
        tree.put(region.last_node, remaining_leaves)
        if len(remaining_leaves) > 2:
            nodes_to_split[region.last_node] = remaining_leaves
    text = _splice_edits(row["text"], 0, len(row["text"]), edits)
    edited_row = _to_tree_row(
        row["doc_id"], text, tree.split(nodes_to_split) if nodes_to_split else tree
    )
    return {
        **edited_row,
        "n_tokens_before": n_tokens_before,
        "n_edits": len(edits),
        "n_chars_encoded": n_encoded,
    }


def _to_tree_row(doc_id: int | None, text: str, tree: SegmentTree) -> dict:
    return {
        "doc_id": doc_id,
        "text": text,
        "n_tokens": tree.tokens[1],
        "chars": tree.chars,
        "tokens": tree.tokens,
    }


def count_tokens(
    docs: DataFrame, encoding: tiktoken.Encoding, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Return ``doc_id``, ``text``, ``n_tokens`` and the segment tree arrays ``chars`` and ``tokens`` for each row.

    Null text is treated as an empty string with zero tokens. Special token strings are encoded as ordinary text.
    """
    broadcast_encoding = docs.sparkSession.sparkContext.broadcast(encoding)

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = make_leaf_encoder(broadcast_encoding.value, leaf_chars)
        for batch in split_batches(batches, "text"):
            rows = zip(
                batch["doc_id"].to_pylist(), decode_texts(batch["text"]), strict=True
            )
            trees = [
                _to_tree_row(doc_id, text, SegmentTree.over(encode(text)))
                for doc_id, text in rows
            ]
            yield pa.RecordBatch.from_pylist(trees, TREE_SCHEMA)

    return repartition_small_scan(
        docs.selectExpr("CAST(doc_id AS bigint)", "text")
    ).mapInArrow(build_trees, from_arrow_schema(TREE_SCHEMA))


def with_edits(trees: DataFrame, edits: DataFrame) -> DataFrame:
    """Add an ``edits`` array column to ``trees`` by grouping and deduplicating the rows of ``edits`` per ``doc_id``."""
    edits_by_doc = aggregate(
        edits,
        ["doc_id"],
        "sort_array(collect_set(struct(start, length, replacement))) AS edits",
    )
    return trees.select(*TREE_SCHEMA.names).join(edits_by_doc, "doc_id", "left")


def apply_edits(
    trees: DataFrame, encoding: tiktoken.Encoding, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Apply the ``edits`` column to the output of :func:`count_tokens` and update the token counts.

    ``edits`` is an array of structs, each replacing ``length`` code points at ``start`` with ``replacement``. Offsets
    are zero-based and refer to the original text. Edits with the same start are applied in array order. Ranges are
    clipped to the text bounds and to exclude overlap with earlier edits. A null array, edit or start is a no-op, and a
    null length or replacement is treated as empty. The result adds ``n_tokens_before``, ``n_edits`` and
    ``n_chars_encoded``, and can be edited again.
    """
    broadcast_encoding = trees.sparkSession.sparkContext.broadcast(encoding)

    def update_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = make_leaf_encoder(broadcast_encoding.value, leaf_chars)
        for batch in split_batches(batches, "text"):
            yield pa.RecordBatch.from_pylist(
                [edit_document(row, encode) for row in batch.to_pylist()],
                EDITED_TREE_SCHEMA,
            )

    return trees.select("doc_id", "text", "chars", "tokens", "edits").mapInArrow(
        update_trees, from_arrow_schema(EDITED_TREE_SCHEMA)
    )
