"""Deduplicate passages by finding the nonbranching paths of a word-level De Bruijn graph.

Every window of k words is an edge from its first k - 1 words to its last k - 1. A single aggregation finds the
edges shared by multiple documents and the junctions where their walks merge or branch. Joining the result back to
the walks splits them into maximal nonbranching paths of any length without iterative traversal (based on
Minkin, Pham and Medvedev, 2017). Edges are only hashes, so each path is then verified against its source
text and removed only if an earlier document contains the same words.
"""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    bit_and,
    bit_or,
    col,
    collect_list,
    count_if,
    inline_outer,
    lag,
    posexplode_outer,
    struct,
)

from platewise.llm.arrays import counts_to_offsets, to_list_array
from platewise.llm.frames import make_text_udf
from platewise.llm.passages import (
    DOCUMENT_KEYS,
    SPAN_COLUMNS,
    remove_passages,
    with_earliest_doc_id,
)
from platewise.llm.words import WordSpans, to_utf8_bytes, window_hashes
from platewise.operators.keyed import join_skewed
from platewise.session import materialize

# An edge's ``flanks`` packs the previous word's hash into the high 32 bits and the next word's into the low 32 bits.
_LOW_32_BITS_MASK = (1 << 32) - 1


def remove_repeated_paths(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every run of ``window`` consecutive words that also occurs in a document with a smaller id.

    Adds ``n_words``, ``n_removed``, ``removed_spans`` and ``kept_text``, replacing existing columns of these names.
    The remaining text keeps its whitespace. Texts are processed in full. A null text has no words and stays null;
    rows with a null id are excluded from matching. Duplicates within a document, or among rows that share
    an id, are kept. Empty input returns an empty result.
    """
    return remove_passages(docs, window, _find_duplicate_path_spans)


def _find_duplicate_path_spans(regions: DataFrame, window: int) -> DataFrame:
    paths = _compact_paths(_find_repeated_edges(regions, window), window)
    digest_udf = arrow_udf(_digest_paths, "array<binary>")
    path_digests = materialize(
        regions.join(paths, "region_id")
        .withColumn("digest", digest_udf("text", "path"))
        .select(*DOCUMENT_KEYS, "start", inline_outer(arrays_zip("path", "digest")))
        .selectExpr(
            *DOCUMENT_KEYS,
            "digest",
            "start + path.start AS start",
            "start + path.end AS end",
        )
    )
    return (
        with_earliest_doc_id(path_digests)
        .filter("doc_id > earliest")
        .select(*SPAN_COLUMNS)
    )


def _find_repeated_edges(regions: DataFrame, window: int) -> DataFrame:
    """Return each occurrence of an edge shared by multiple documents.

    ``place`` is its word offset, ``meets`` flags a merge before the edge and ``parts`` flags a branch after it.
    """
    edges_udf = make_text_udf(
        partial(_extract_edges, window), "array<struct<edge: long, flanks: long>>"
    )
    edges_df = regions.select(
        "doc_id",
        "region_id",
        posexplode_outer(edges_udf("text")).alias("place", "step"),
    )
    edges_df = edges_df.select("doc_id", "region_id", "place", "step.*")
    differing_bits = bit_or("flanks").bitwiseXOR(bit_and("flanks"))
    graph = edges_df.groupBy("edge").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("repeated"),
        (differing_bits.bitwiseAND(~_LOW_32_BITS_MASK) != 0).alias("meets"),
        (differing_bits.bitwiseAND(_LOW_32_BITS_MASK) != 0).alias("parts"),
    )
    return join_skewed(edges_df, graph.filter("repeated"), "edge").select(
        "region_id", "place", "meets", "parts"
    )


def _compact_paths(edges_df: DataFrame, window: int) -> DataFrame:
    """Compact repeated edges into nonbranching paths and collect each region's word spans in ``path``."""
    region_window = Window.partitionBy("region_id").orderBy("place")
    offset_delta = col("place") - lag("place").over(region_window)
    starts_new_path = (offset_delta > 1) | (offset_delta == 1) & (
        col("meets") | lag("parts").over(region_window)
    )
    span = struct(F.min("place").alias("start"), (F.max("place") + window).alias("end"))
    return (
        edges_df.withColumn("breaks", starts_new_path)
        .withColumn(
            "path_no",
            count_if("breaks").over(
                region_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy("region_id", "path_no")
        .agg(span.alias("span"))
        .groupBy("region_id")
        .agg(collect_list("span").alias("path"))
    )


def _extract_edges(window: int, texts: pa.Array) -> pa.Array:
    words = WordSpans.of(texts)
    hashes = words.hashes()
    text_indices, starts = words.windows(window)
    hashes32 = np.append(hashes >> np.uint64(32), np.uint64(0))
    prev_hashes = hashes32[starts - 1] * (starts > words.bounds[text_indices])
    next_hashes = hashes32[starts + window] * (
        starts + window < words.bounds[text_indices + 1]
    )
    fields = (
        window_hashes(hashes, window)[starts],
        prev_hashes << np.uint64(32) | next_hashes,
    )
    edges = pa.StructArray.from_arrays(
        [field.view(np.int64) for field in fields], ["edge", "flanks"]
    )
    return to_list_array(
        edges, counts_to_offsets(np.bincount(text_indices, minlength=len(texts)))
    )


def _digest_paths(texts: pa.Array, paths: pa.Array) -> pa.Array:
    digests = [
        [
            hashlib.sha256(b" ".join(words[path["start"] : path["end"]])).digest()
            for path in text_paths
        ]
        for words, text_paths in zip(
            map(bytes.split, to_utf8_bytes(texts)), paths.to_pylist()
        )
    ]
    return pa.array(digests, pa.list_(pa.binary()))
