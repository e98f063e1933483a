"""Candidate filtering and span removal shared by the two passage deduplication methods.

Both remove every word covered by a window of consecutive words that also occurs in a document with a smaller
id. Windows are matched against the original input. Spans are 0-based word offsets with an exclusive end.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    inline,
    inline_outer,
    lit,
    regexp_replace,
    sort_array,
    struct,
    trim,
    xxhash64,
)

from platewise.llm.arrays import is_run_start, to_list_array
from platewise.llm.frames import packed, make_text_udf, text_digest, unpack_row
from platewise.llm.sieve import bloom_filter_join
from platewise.llm.words import (
    WORD_PATTERN,
    WordSpans,
    chunks,
    doubling_steps,
    to_utf8_bytes,
    window_hashes,
)
from platewise.operators.keyed import join_skewed
from platewise.session import materialize, stored

# The text hash distinguishes rows that share an id.
DOCUMENT_KEYS = ["doc_id", "text_hash"]
SPAN_COLUMNS = [*DOCUMENT_KEYS, "start", "end"]

_WORD_WITH_WHITESPACE_PATTERN = re.compile(rf"({WORD_PATTERN}\s*)".encode())


@dataclass(frozen=True)
class Minimisers:
    """The minimisers of a batch of texts: the n-gram with the smallest hash in each window.

    Identical windows select the same relative offset wherever they occur. Each minimiser is at word offset
    ``places`` of text ``owners``, and the windows that select it together cover the words from ``starts`` to ``ends``.
    """

    owners: np.ndarray
    places: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, words: WordSpans, window: int) -> Minimisers:
        ngram_size = -(-window // 3)
        min_hashes = window_hashes(words.hashes(), ngram_size)
        min_positions = np.arange(len(min_hashes))
        for step in doubling_steps(window - ngram_size + 1):
            min_positions = np.where(
                min_hashes[step:] < min_hashes[:-step],
                min_positions[step:],
                min_positions[:-step],
            )
            min_hashes = np.minimum(min_hashes[step:], min_hashes[:-step])

        text_indices, window_starts = words.windows(window)
        is_new_minimiser = is_run_start(min_positions[window_starts])
        first_windows = window_starts[is_new_minimiser]
        last_windows = window_starts[np.roll(is_new_minimiser, -1)]
        text_offsets = words.bounds[text_indices[is_new_minimiser]]
        ranges = (
            min_positions[first_windows] - text_offsets,
            first_windows - text_offsets,
            last_windows + window - text_offsets,
        )
        return cls(
            text_indices[is_new_minimiser],
            *(values.astype(np.int32) for values in ranges),
            min_hashes[first_windows],
        )


def remove_passages(
    docs: DataFrame, window: int, search: Callable[[DataFrame, int], DataFrame]
) -> DataFrame:
    """Remove duplicate passages, adding ``n_words``, ``n_removed``, ``removed_spans`` and ``kept_text`` to every row.

    ``search`` receives the candidate regions of text, each with its ``region_id``, its ``DOCUMENT_KEYS``
    and its ``start`` word offset, and returns the spans to remove as ``SPAN_COLUMNS``. A window can be a
    duplicate only if its minimiser occurs in two documents, so about one row per 18 words is shuffled to
    find these regions. Later copies of a whole text skip the search, and a text that shares nothing is not shuffled.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    packed_docs = packed(docs, "doc_id", "text", xxhash64("text").alias("text_hash"))
    minimisers_udf = make_text_udf(
        partial(_extract_minimisers, window),
        "struct<n_words: int, anchors: array<struct<key: long, start: int, end: int>>>",
    )
    fingerprints = stored(
        packed_docs.filter("doc_id IS NOT NULL")
        .select(
            *DOCUMENT_KEYS, text_digest("text"), minimisers_udf("text").alias("survey")
        )
        .select(*DOCUMENT_KEYS, "digest", "survey.*")
    ).filter(col("n_words") >= window)
    with_earliest = with_earliest_doc_id(fingerprints)
    duplicate_doc_spans = (
        with_earliest.filter("doc_id > earliest")
        .select(*DOCUMENT_KEYS, lit(0), "n_words")
        .toDF(*SPAN_COLUMNS)
    )
    regions = _find_candidate_regions(
        with_earliest.filter("doc_id = earliest"), packed_docs
    )
    spans_to_remove = materialize(
        _merged(duplicate_doc_spans.unionByName(search(regions, window)))
    )

    remove_spans_udf = arrow_udf(
        _remove_spans, "struct<n_words: long, kept_text: string>"
    )
    cleaned = bloom_filter_join(
        packed_docs, spans_to_remove, DOCUMENT_KEYS, "left"
    ).select(
        "row",
        coalesce("spans", array()).alias("spans"),
        remove_spans_udf("text", "spans").alias("cut"),
    )
    return unpack_row(
        cleaned,
        n_words=col("cut.n_words"),
        n_removed=aggregate(
            "spans",
            lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        ),
        removed_spans=col("spans"),
        kept_text=col("cut.kept_text"),
    )


def with_earliest_doc_id(occurrences: DataFrame) -> DataFrame:
    """Add ``earliest``, the smallest ``doc_id`` with the same ``digest``. The input should already be stored."""
    earliest = occurrences.groupBy("digest").agg(F.min("doc_id").alias("earliest"))
    return join_skewed(occurrences, earliest, "digest")


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse whitespace to single spaces and trim the text. Null becomes an empty string."""
    return trim(
        regexp_replace(coalesce(text, lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )


def _find_candidate_regions(originals: DataFrame, packed_docs: DataFrame) -> DataFrame:
    anchors = originals.select(*DOCUMENT_KEYS, inline("anchors"))
    shared_keys = (
        anchors.groupBy("key")
        .agg((F.min("doc_id") < F.max("doc_id")).alias("shared"))
        .filter("shared")
    )
    candidate_spans = materialize(
        _merged(join_skewed(anchors, shared_keys, "key", "left_semi"))
    )
    excerpts_udf = arrow_udf(
        _extract_excerpts, "array<struct<start: int, text: string>>"
    )
    return stored(
        bloom_filter_join(packed_docs, candidate_spans, DOCUMENT_KEYS)
        .select(*DOCUMENT_KEYS, inline_outer(excerpts_udf("text", "spans")))
        .withColumn("region_id", xxhash64(*DOCUMENT_KEYS, "start"))
    )


def _merged(spans: DataFrame) -> DataFrame:
    """Merge adjacent and overlapping spans into one sorted ``spans`` array per document."""
    doc_window = Window.partitionBy(*DOCUMENT_KEYS).orderBy("start")
    previous_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", col("start") > previous_max_end)
        .withColumn("stretch", count_if("opens").over(doc_window))
        .groupBy(*DOCUMENT_KEYS, "stretch")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy(*DOCUMENT_KEYS)
        .agg(sort_array(collect_list("span")).alias("spans"))
    )


def _extract_minimisers(window: int, texts: pa.Array) -> pa.Array:
    words = WordSpans.of(texts)
    minimisers = Minimisers.of(words, window)
    fields = [minimisers.hashes.view(np.int64), minimisers.starts, minimisers.ends]
    anchors = to_list_array(
        pa.StructArray.from_arrays(fields, ["key", "start", "end"]),
        np.searchsorted(minimisers.owners, np.arange(len(texts) + 1)),
    )
    return pa.StructArray.from_arrays(
        [words.counts.astype(np.int32), anchors], ["n_words", "anchors"]
    )


def _extract_excerpts(texts: pa.Array, spans: pa.Array) -> pa.Array:
    excerpts = [
        [
            (span["start"], b" ".join(words[span["start"] : span["end"]]))
            for span in doc_spans
        ]
        for words, doc_spans in zip(
            map(bytes.split, to_utf8_bytes(texts)), spans.to_pylist()
        )
    ]
    return pa.array(
        excerpts, pa.list_(pa.struct([("start", pa.int32()), ("text", pa.string())]))
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove the words covered by the spans, along with each word's trailing whitespace."""
    cleaned_texts = texts.cast(pa.large_binary()).to_pylist()
    for row, doc_spans in enumerate(spans.to_pylist()):
        if doc_spans:
            leading_whitespace, *pieces = _WORD_WITH_WHITESPACE_PATTERN.split(
                cleaned_texts[row]
            )
            words = pieces[::2]
            for span in reversed(doc_spans):
                del words[span["start"] : span["end"]]
            cleaned_texts[row] = leading_whitespace + b"".join(words)
    word_counts = np.concatenate(
        [WordSpans.of(chunk).counts for chunk in chunks(texts)]
    )
    return pa.StructArray.from_arrays(
        [word_counts, pa.array(cleaned_texts, pa.string())], ["n_words", "kept_text"]
    )
