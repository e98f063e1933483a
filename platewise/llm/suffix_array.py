"""Deduplicate passages using a sparse, word-level suffix array.

Only suffixes that start at a minimiser are kept, and Spark sorts them globally. Comparing adjacent suffixes
extends each match to the right; suffixes with a long enough common prefix are then compared word by word to
the left. Identical windows have their minimiser at the same offset, so dropping all other suffixes misses no
duplicates. Each suffix is truncated to the windows that selected it, because the next minimiser continues
any longer match.

The array is processed in bounded-size blocks, so even a passage quoted by a third of all documents causes
no skew. Matches that touch a block boundary are resolved afterwards by digest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline_outer

from platewise.llm.arrays import is_run_start, to_list_array, expand_group_indices
from platewise.llm.frames import make_text_udf
from platewise.llm.passages import (
    DOCUMENT_KEYS,
    SPAN_COLUMNS,
    Minimisers,
    remove_passages,
    with_earliest_doc_id,
)
from platewise.llm.words import WordSpans, to_utf8_bytes
from platewise.session import materialize

_NO_WORD = 0


def remove_repeated_suffixes(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every passage of at least ``window`` words that also occurs in a document with a smaller ID.

    Adds or replaces ``n_words``, ``n_removed``, ``removed_spans`` and ``kept_text``. The remaining text keeps
    its whitespace. Texts are not truncated. A null text has no words and stays null; rows with a null ID are
    excluded from matching. Duplicates within a document, or among rows with the same ID, are kept.
    Empty input returns an empty result.
    """
    return remove_passages(docs, window, _find_duplicate_spans)


def _find_duplicate_spans(regions: DataFrame, window: int) -> DataFrame:
    suffix_udf = make_text_udf(
        partial(_extract_suffixes, window),
        "array<struct<place: int, before: string, suffix: string>>",
    )
    sort_keys = "suffix", "doc_id", "place"
    suffix_array = (
        regions.select(*DOCUMENT_KEYS, "start", inline_outer(suffix_udf("text")))
        .selectExpr(*DOCUMENT_KEYS, "start + place AS place", "before", "suffix")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    schema = f"{regions.select(*DOCUMENT_KEYS).schema.toDDL()}, start int, end int, digest binary"
    matches = materialize(
        suffix_array.mapInArrow(partial(_match_blocks, window), schema)
    )
    cross_block_matches = with_earliest_doc_id(
        matches.filter("digest IS NOT NULL")
    ).filter("doc_id > earliest")
    return (
        matches.filter("digest IS NULL")
        .select(*SPAN_COLUMNS)
        .union(cross_block_matches.select(*SPAN_COLUMNS))
    )


def _extract_suffixes(window: int, texts: pa.Array) -> pa.Array:
    """Extract the left context and suffix at each anchor. Every word ends in a space, so sorting is by whole words."""
    words = WordSpans.of(texts)
    anchors = Minimisers.of(words, window)
    offsets = words.bounds[anchors.owners]
    text_bytes = words.buffer.tobytes()
    starts, anchor_starts = (
        words.starts[offsets + pos].tolist() for pos in (anchors.starts, anchors.places)
    )
    ends = (words.ends[offsets + anchors.ends - 1] + 1).tolist()
    segments = [
        pa.array([text_bytes[start:end] for start, end in zip(*bounds)], pa.string())
        for bounds in ((starts, anchor_starts), (anchor_starts, ends))
    ]
    suffixes = pa.StructArray.from_arrays(
        [anchors.places, *segments], ["place", "before", "suffix"]
    )
    return to_list_array(
        suffixes, np.searchsorted(anchors.owners, np.arange(len(texts) + 1))
    )


def _match_blocks(
    window: int, blocks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in blocks:
        is_duplicate, is_unresolved = _flag_duplicate_windows(block, window)
        rows, leads = np.nonzero(is_duplicate)
        is_first = is_run_start(rows)
        min_leads = leads[is_first]
        max_leads = leads[np.roll(is_first, -1)]
        yield _build_span_batch(
            block,
            rows[is_first],
            max_leads,
            window - min_leads,
            pa.nulls(len(min_leads), pa.binary()),
        )
        rows, leads = np.nonzero(is_unresolved)
        yield _build_span_batch(
            block,
            rows,
            leads,
            window - leads,
            _digest_windows(block.take(rows), leads, window),
        )


def _flag_duplicate_windows(
    block: pa.RecordBatch, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks indexed by suffix and ``lead``, the number of words a window starts before the suffix.

    The first marks windows that also occur in an earlier document in this block. The second marks the
    earliest occurrences of windows that may also occur in an adjacent block.
    """
    right = _encode_word_ids(block["suffix"], window, leftwards=False)
    left = _encode_word_ids(block["before"], window, leftwards=True)
    lcp_lengths = np.logical_and.accumulate(
        (right[1:] == right[:-1]) & (right[1:] != _NO_WORD), 1
    ).sum(1)
    doc_ranks = pc.rank(block["doc_id"], tiebreaker="dense").to_numpy().astype(np.int64)

    is_duplicate, is_unresolved = np.zeros((2, len(block), window), bool)
    left_class = np.zeros(len(block), np.int64)
    has_left_context = np.ones(len(block), bool)
    for lead in range(window):
        right_class = np.concatenate([[0], np.cumsum(lcp_lengths < window - lead)])
        rows = np.flatnonzero(
            has_left_context & (right[:, window - lead - 1] != _NO_WORD)
        )
        window_ids = _factorize_pairs(right_class[rows], left_class[rows])
        min_ranks = np.full(len(rows), np.iinfo(np.int64).max)
        np.minimum.at(min_ranks, window_ids, doc_ranks[rows])
        is_duplicate[rows, lead] = doc_ranks[rows] > min_ranks[window_ids]
        is_unresolved[rows, lead] = ~is_duplicate[rows, lead] & np.isin(
            right_class[rows], right_class[[0, -1]]
        )
        left_class = _factorize_pairs(left_class, left[:, lead])
        has_left_context = left[:, lead] != _NO_WORD
    return is_duplicate, is_unresolved


def _encode_word_ids(texts: pa.Array, width: int, leftwards: bool) -> np.ndarray:
    """Dictionary-encode words into a matrix with one row per text, ordered by distance from the anchor."""
    words = pc.split_pattern(texts, " ")
    counts = pc.list_value_length(words).to_numpy() - 1
    rows, positions = expand_group_indices(counts)
    word_ids = (
        words.flatten()
        .dictionary_encode()
        .indices.to_numpy()[np.arange(len(rows)) + rows]
        + 1
    )
    matrix = np.full((len(texts), width), _NO_WORD)
    matrix[rows, counts[rows] - 1 - positions if leftwards else positions] = word_ids
    return matrix


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Assign a dense integer ID to each distinct pair."""
    return np.unique(first << 32 | second, return_inverse=True)[1]


def _digest_windows(
    suffixes: pa.RecordBatch, leads: np.ndarray, window: int
) -> pa.Array:
    digests = []
    for before, suffix, lead in zip(
        to_utf8_bytes(suffixes["before"]),
        to_utf8_bytes(suffixes["suffix"]),
        leads.tolist(),
    ):
        start = before.count(b" ") - lead
        digests.append(
            hashlib.sha256(
                b" ".join((before + suffix).split()[start : start + window])
            ).digest()
        )
    return pa.array(digests, pa.binary())


def _build_span_batch(
    block: pa.RecordBatch,
    rows: np.ndarray,
    left_lengths: np.ndarray,
    right_lengths: np.ndarray,
    digests: pa.Array,
) -> pa.RecordBatch:
    positions = block["place"].to_numpy()[rows]
    bounds = [
        (positions - left_lengths).astype(np.int32),
        (positions + right_lengths).astype(np.int32),
    ]
    key_columns = block.select(DOCUMENT_KEYS).take(rows).columns
    return pa.RecordBatch.from_arrays(
        [*key_columns, *bounds, digests], [*SPAN_COLUMNS, "digest"]
    )
