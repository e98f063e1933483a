"""Merkle tree fingerprints of documents, with levels for the root, sections, paragraphs and sentences.

Equal roots imply equal texts, shared nodes measure similarity, and traversing the differing subtrees locates
edits without needing either text. A paragraph is a line. A section ends at a blank line, before a Markdown
heading, or after about one in eight paragraphs, selected by hash (content-defined chunking), so an insertion
shifts no other boundary. Long sentences, such as unpunctuated text, are chunked the same way at word boundaries.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from bisect import bisect_left
from collections import defaultdict, deque
from collections.abc import Iterator
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    arrow_udf,
    col,
    concat,
    size,
)

from platewise.llm.frames import make_text_udf

# Each level stores its nodes' digests, truncated to 64 bits, and the offsets of their children in the next level.
# For sentences, the offsets are code point positions in the text.
LEVELS = ("sections", "paragraphs", "sentences")

_LEVEL_TYPE = "struct<hashes: array<long>, bounds: array<int>>"
_TREE_TYPE = (
    f"struct<root: string, {', '.join(f'{level}: {_LEVEL_TYPE}' for level in LEVELS)}>"
)
_ARROW_LEVEL_TYPE = pa.struct(
    {"hashes": pa.list_(pa.int64()), "bounds": pa.list_(pa.int32())}
)
_ARROW_TREE_TYPE = pa.struct(
    {"root": pa.string()} | dict.fromkeys(LEVELS, _ARROW_LEVEL_TYPE)
)
_EDIT_FIELDS = ("old_start", "old_end", "new_start", "new_end")

_PARAGRAPH_PATTERN = re.compile(r"[^\n]+[\r\n]*|[\r\n]+")
_SENTENCE_PATTERN = re.compile(r"[^.!?。！？]+[.!?。！？]*\s*|[.!?。！？]+\s*")
_WORD_PATTERN = re.compile(r"[!-\u07ff]+\s*|.\s*", re.DOTALL)
_PARAGRAPHS_PER_SECTION = 8
_LONG_SENTENCE_THRESHOLD = 256
_WORDS_PER_CLAUSE = 16


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add the Merkle ``tree`` of each full text and its root hash as ``fingerprint``, overwriting those columns.

    Null text is treated as empty, giving a root with no children. Only ``text`` is read, so other columns are
    unconstrained and equal texts produce equal trees. Empty input returns an empty result.
    """
    return docs.withColumn("tree", merkle_tree("text")).withColumn(
        "fingerprint", col("tree.root")
    )


def merkle_tree(text: Column | str) -> Column:
    """Return a struct with the hex SHA-256 ``root`` and one field for each of the ``LEVELS``."""
    return make_text_udf(
        lambda texts: pa.array(
            list(map(_build_tree, texts.to_pylist())), _ARROW_TREE_TYPE
        ),
        _TREE_TYPE,
    )(text)


def likeness(tree: Column, other_tree: Column) -> Column:
    """Return the Dice similarity of two trees' distinct nodes, which is 1 if and only if the texts are equal."""
    hashes, other_hashes = (
        array_distinct(concat(*[t[level]["hashes"] for level in LEVELS]))
        for t in (tree, other_tree)
    )
    n_shared = size(array_intersect(hashes, other_hashes)) + (
        tree["root"] == other_tree["root"]
    ).cast("int")
    return 2 * n_shared / (size(hashes) + size(other_hashes) + 2)


def locate_edits(old_tree: Column | str, new_tree: Column | str) -> Column:
    """Diff two trees, returning the ordered spans to replace to turn the old text into the new text.

    Each span covers whole leaves and has code point offsets ``old_start``, ``old_end``, ``new_start`` and ``new_end``.
    Returns null if either tree is null.
    """

    @arrow_udf(f"array<struct<{', '.join(f'{field}: int' for field in _EDIT_FIELDS)}>>")
    def diff_batch(old_trees: pa.Array, new_trees: pa.Array) -> pa.Array:
        edits = [
            old and new and _diff_trees(old, new)
            for old, new in zip(old_trees.tolist(), new_trees.tolist())
        ]
        return pa.array(
            edits, pa.list_(pa.struct(dict.fromkeys(_EDIT_FIELDS, pa.int32())))
        )

    return diff_batch(old_tree, new_tree)


def _build_tree(text: str) -> dict:
    paragraphs = _PARAGRAPH_PATTERN.findall(text)
    leaves_by_paragraph = [_split_into_leaves(paragraph) for paragraph in paragraphs]
    sentences = [sentence for leaves in leaves_by_paragraph for sentence in leaves]
    sentence_digests = [
        hashlib.sha256(b"sentence" + sentence.encode()).digest()
        for sentence in sentences
    ]
    paragraph_bounds = [0, *accumulate(map(len, leaves_by_paragraph))]
    paragraph_digests = _hash_parent_nodes(
        b"paragraph", sentence_digests, paragraph_bounds
    )
    section_bounds = [0, *_find_section_ends(paragraphs, paragraph_digests)]
    section_digests = _hash_parent_nodes(b"section", paragraph_digests, section_bounds)
    return {
        "root": hashlib.sha256(b"document" + b"".join(section_digests)).hexdigest(),
        "sections": _level(section_digests, section_bounds),
        "paragraphs": _level(paragraph_digests, paragraph_bounds),
        "sentences": _level(sentence_digests, [0, *accumulate(map(len, sentences))]),
    }


def _split_into_leaves(paragraph: str) -> list[str]:
    leaves = []
    for sentence in _SENTENCE_PATTERN.findall(paragraph):
        if len(sentence) <= _LONG_SENTENCE_THRESHOLD:
            leaves.append(sentence)
            continue
        words = _WORD_PATTERN.finditer(sentence)
        chunk_ends = {
            word.end()
            for word in words
            if zlib.crc32(word[0].encode()) % _WORDS_PER_CLAUSE == 0
        }
        leaves += [
            sentence[start:end]
            for start, end in pairwise(sorted({0, *chunk_ends, len(sentence)}))
        ]
    return leaves


def _hash_parent_nodes(
    level_tag: bytes, child_digests: list[bytes], bounds: list[int]
) -> list[bytes]:
    """Hash each group of children, prefixed with ``level_tag`` for domain separation between levels."""
    return [
        hashlib.sha256(level_tag + b"".join(child_digests[start:end])).digest()
        for start, end in pairwise(bounds)
    ]


def _find_section_ends(paragraphs: list[str], digests: list[bytes]) -> Iterator[int]:
    for end, (paragraph, digest) in enumerate(zip(paragraphs, digests), 1):
        is_explicit_boundary = (
            end == len(paragraphs)
            or paragraph.count("\n") > 1
            or paragraphs[end].startswith("#")
        )
        if is_explicit_boundary or digest[-1] % _PARAGRAPHS_PER_SECTION == 0:
            yield end


def _level(digests: list[bytes], bounds: list[int]) -> dict:
    return {
        "hashes": [int.from_bytes(digest[:8], signed=True) for digest in digests],
        "bounds": bounds,
    }


def _diff_trees(old_tree: dict, new_tree: dict) -> list[tuple[int, int, int, int]]:
    """Diff two trees top-down, aligning nodes in each changed range and descending into the unmatched ones."""
    if old_tree["root"] == new_tree["root"]:
        return []
    changes = [
        (0, len(old_tree["sections"]["hashes"]), 0, len(new_tree["sections"]["hashes"]))
    ]
    for level in LEVELS:
        changes = [
            child
            for parent in changes
            for child in _find_unmatched_ranges(
                old_tree[level], new_tree[level], *parent
            )
        ]
    return changes


def _find_unmatched_ranges(
    old_level: dict,
    new_level: dict,
    old_start: int,
    old_end: int,
    new_start: int,
    new_end: int,
) -> Iterator[tuple]:
    old_hashes = old_level["hashes"]
    new_hashes = new_level["hashes"]
    old_start, old_end, new_start, new_end = _trim_common_affixes(
        old_hashes, new_hashes, old_start, old_end, new_start, new_end
    )
    matches = _align_nodes(
        old_hashes, new_hashes, range(old_start, old_end), range(new_start, new_end)
    )
    for prev_match, next_match in pairwise(
        [(old_start - 1, new_start - 1), *matches, (old_end, new_end)]
    ):
        old_from, old_to, new_from, new_to = _trim_common_affixes(
            old_hashes,
            new_hashes,
            prev_match[0] + 1,
            next_match[0],
            prev_match[1] + 1,
            next_match[1],
        )
        if old_from < old_to or new_from < new_to:
            yield old_level["bounds"][old_from], old_level["bounds"][old_to], new_level[
                "bounds"
            ][new_from], new_level["bounds"][new_to]


def _trim_common_affixes(
    old_hashes: list[int],
    new_hashes: list[int],
    old_start: int,
    old_end: int,
    new_start: int,
    new_end: int,
) -> tuple:
    """Return both ranges with their common prefix and suffix removed."""
    while (
        old_start < old_end
        and new_start < new_end
        and old_hashes[old_start] == new_hashes[new_start]
    ):
        old_start = old_start + 1
        new_start = new_start + 1
    while (
        old_start < old_end
        and new_start < new_end
        and old_hashes[old_end - 1] == new_hashes[new_end - 1]
    ):
        old_end, new_end = old_end - 1, new_end - 1
    return old_start, old_end, new_start, new_end


def _align_nodes(
    old_hashes: list[int], new_hashes: list[int], old_range: range, new_range: range
) -> list[tuple[int, int]]:
    """Match the n-th occurrence of each hash on both sides and return the largest order-preserving set of matches.

    Each node has at most one match, so this is a longest increasing subsequence problem even when hashes repeat.
    """
    positions_by_hash = defaultdict(deque)
    for new_pos in new_range:
        positions_by_hash[new_hashes[new_pos]].append(new_pos)
    tails, chains = [], [None]
    for old_pos in old_range:
        if positions_by_hash[old_hashes[old_pos]]:
            new_pos = positions_by_hash[old_hashes[old_pos]].popleft()
            length = bisect_left(tails, new_pos)
            tails[length : length + 1] = [new_pos]
            chains[length + 1 : length + 2] = [((old_pos, new_pos), chains[length])]
    pairs, chain = [], chains[-1]
    while chain:
        pair, chain = chain
        pairs.append(pair)
    return pairs[::-1]
