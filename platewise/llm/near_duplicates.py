"""Near-duplicate detection: locality-sensitive hashing (LSH) finds candidates, and exact Jaccard verifies them.

Identical texts are deduplicated before the search. Documents whose sketches match in a band share a
bucket, but buckets are never expanded into all pairs:

1. Each document is compared with one central member of its buckets, which connects most of a cluster.
2. Only buckets that still span multiple components can contain a match that changes the result. Oversized ones use
   prefix filtering instead, keyed on combinations of the rarest shingles; any matching pair must share such a key.
3. Cross-component pairs that pass exact overlap bounds are verified on their full shingle sets.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    coalesce,
    col,
    collect_list,
    explode,
    isnotnull,
    isnull,
    least,
    min_by,
    mode,
    struct,
    to_json,
    when,
)

from platewise.llm.arrays import counts_to_offsets, to_list_array
from platewise.llm.components import find_connected_components
from platewise.llm.frames import (
    null_to_empty,
    packed,
    make_text_udf,
    text_digest,
    unpack_row,
)
from platewise.llm.prefix_keys import build_prefix_keys
from platewise.llm.sieve import bloom_filter_join
from platewise.llm.sketching import PARITY_WORDS, ShingleSets
from platewise.llm.words import to_utf8_bytes
from platewise.operators.keyed import join_skewed
from platewise.session import materialize, stored


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if the Jaccard similarity of their ``shingle_words``-word shingles is at least ``percent``.

    Words are split on ASCII whitespace, and only A to Z are lowercased. The default bands have a false
    negative rate of about one in eight million at exactly 80% similarity; a lower threshold needs more or
    shorter bands. ``crowded_above`` is the bucket size above which prefix filtering is used, and does not affect recall.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    bins_per_band: int = 5
    crowded_above: int = 16


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the cluster) and ``kept`` per row.

    Texts are not truncated. Text that is null or has no words never matches. Neither does a row with a null id,
    which is kept with a null component. Duplicate rows each get an output row. Different texts with the same id
    are treated as connected, unless a smaller id has the same text. Other columns are ignored, and empty input
    returns an empty result.
    """
    return _label_duplicates(docs, similarity).drop("digest")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicates`` with all their columns, deduplicated by id and text."""
    join_keys = ["doc_id", "digest"]
    labels = _label_duplicates(docs, similarity).filter("doc_id IS NOT NULL")
    duplicate_keys = materialize(
        labels.groupBy(*join_keys, "kept").count().filter("NOT kept OR count > 1")
    )
    flagged_rows = bloom_filter_join(
        packed(docs, "doc_id", text_digest("text")), duplicate_keys, join_keys, "left"
    )
    retained_rows = flagged_rows.filter("kept IS NULL").select("row")
    if duplicate_keys.filter("kept").count():
        deduplicated_rows = (
            flagged_rows.filter("kept")
            .groupBy(*join_keys)
            .agg(min_by("row", to_json("row")).alias("row"))
        )
        retained_rows = retained_rows.union(deduplicated_rows.select("row"))
    return unpack_row(retained_rows)


def _label_duplicates(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    texts = docs.select("doc_id", null_to_empty("text").alias("text"))
    sketch_udf = make_text_udf(
        partial(_compute_lsh_buckets, similarity),
        "struct<n_shingles: long, buckets: array<long>>",
    )
    sketches = stored(
        texts.select(
            "doc_id", text_digest("text"), sketch_udf("text").alias("sketch")
        ).select("doc_id", "digest", "sketch.*")
    )
    eligible_docs = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    unique_docs = eligible_docs.groupBy("digest", "buckets").agg(
        F.min("doc_id").alias("doc_id")
    )
    components = _cluster_documents(unique_docs, texts, similarity).toDF(
        "original", "component_id"
    )

    canonical_ids = eligible_docs.groupBy("digest").agg(
        F.min("doc_id").alias("original")
    )
    component_id = coalesce("component_id", "original", "doc_id")
    return join_skewed(
        sketches, canonical_ids.join(components, "original", "left"), "digest", "left"
    ).select(
        "doc_id",
        "digest",
        "n_shingles",
        when(isnotnull("doc_id"), component_id).alias("component_id"),
        (isnull("doc_id") | (col("doc_id") == component_id)).alias("kept"),
    )


def _cluster_documents(
    unique_docs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    collisions = materialize(_find_bucket_collisions(unique_docs))
    bucket_members = collisions.select(
        "doc_id", "centrality", explode("keys").alias("key")
    )
    parity_udf = make_text_udf(
        partial(_compute_parity_sketches, similarity),
        "struct<size: long, parity: array<long>>",
    )
    candidate_docs = stored(
        bloom_filter_join(texts, collisions.select("doc_id"), ["doc_id"], "left_semi")
        .select("doc_id", "text", parity_udf("text").alias("outline"))
        .select("doc_id", "text", "outline.*")
    )

    initial_clusters = find_connected_components(
        _verify_pairs(
            _pair_with_bucket_leaders(bucket_members), candidate_docs, similarity
        )
    )
    labelled_members = bucket_members.join(initial_clusters, "doc_id", "left").select(
        "key", "doc_id", coalesce("component_id", "doc_id").alias("family")
    )
    cross_cluster_entries = materialize(_filter_cross_cluster_keys(labelled_members))
    is_oversized = col("population") > similarity.crowded_above
    oversized_bucket_docs = (
        cross_cluster_entries.filter(is_oversized)
        .select("doc_id", "family")
        .distinct()
        .join(candidate_docs, "doc_id")
    )
    entries = cross_cluster_entries.filter(~is_oversized).unionByName(
        _filter_cross_cluster_keys(
            _key_by_rarest_shingles(oversized_bucket_docs, similarity)
        ),
        allowMissingColumns=True,
    )
    entries_with_parity = materialize(
        entries.join(candidate_docs.drop("text"), "doc_id")
    )
    cross_cluster_edges = _verify_pairs(
        _plausible_bridges(entries_with_parity, similarity.percent),
        candidate_docs,
        similarity,
    )
    return find_connected_components(initial_clusters.union(cross_cluster_edges))


def _find_bucket_collisions(unique_docs: DataFrame) -> DataFrame:
    """Return documents that share a bucket, with those buckets' ``keys`` and their total size as ``centrality``."""
    entries = unique_docs.select("doc_id", explode("buckets").alias("key"))
    shared_buckets = entries.groupBy("key").count().filter("count > 1")
    return (
        join_skewed(entries, shared_buckets, "key")
        .groupBy("doc_id")
        .agg(collect_list("key").alias("keys"), F.sum("count").alias("centrality"))
    )


def _pair_with_bucket_leaders(bucket_members: DataFrame) -> DataFrame:
    """Pair each document with the most frequent leader among its buckets.

    A bucket's leader is its most central member, which is the least edited copy and so the most likely match.
    """
    leaders = bucket_members.groupBy("key").agg(
        F.max(struct("centrality", "doc_id"))["doc_id"].alias("other")
    )
    return (
        join_skewed(bucket_members, leaders, "key")
        .filter("doc_id != other")
        .groupBy("doc_id")
        .agg(mode("other", deterministic=True).alias("other"))
    )


def _filter_cross_cluster_keys(entries: DataFrame) -> DataFrame:
    """Keep entries whose key spans clusters, adding its size (``population``) and largest cluster (``dominant``)."""
    cross_cluster_keys = (
        entries.groupBy("key", "family")
        .count()
        .groupBy("key")
        .agg(
            F.max(struct("count", "family")).alias("largest"),
            F.sum("count").alias("population"),
        )
        .filter("population > largest.count")
        .select("key", "population", col("largest.family").alias("dominant"))
    )
    return join_skewed(entries, cross_cluster_keys, "key")


def _key_by_rarest_shingles(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build prefix-filter keys from the shingles that could be the rarest shared with a match in another cluster."""
    shingles_udf = make_text_udf(
        partial(_compute_shingle_hashes, similarity), "array<long>"
    )
    shingle_sets = materialize(
        docs.select("doc_id", "family", "size", shingles_udf("text").alias("shingles"))
    )
    return build_prefix_keys(shingle_sets, similarity.percent)


def _plausible_bridges(entries: DataFrame, percent: int) -> DataFrame:
    """Return cross-cluster candidate pairs that share a key, pruned by the ``reach`` and ``parity`` overlap bounds.

    A key's dominant cluster appears on only one side of the self-join, so its members are never paired together.
    """
    non_dominant = entries.filter("family != dominant").select(
        "key", struct("*").alias("own")
    )
    pairs = join_skewed(
        entries.select("key", struct("*").alias("met")), non_dominant, "key"
    )
    total_size = col("own.size") + col("met.size")
    max_overlap = least("own.reach", "met.reach", "own.size", "met.size")
    min_symmetric_diff = sum(
        bit_count(col("own.parity")[i].bitwiseXOR(col("met.parity")[i]))
        for i in range(PARITY_WORDS)
    )
    return (
        pairs.filter("met.family = met.dominant OR met.family > own.family")
        .filter((100 + percent) * max_overlap >= percent * total_size)
        .filter((100 + percent) * min_symmetric_diff <= (100 - percent) * total_size)
        .select(col("own.doc_id"), col("met.doc_id").alias("other"))
        .distinct()
    )


def _verify_pairs(
    pairs: DataFrame, candidate_docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the pairs that meet the Jaccard threshold on their full shingle sets, comparing words, not hashes."""

    @arrow_udf("boolean")
    def is_similar(texts: pa.Array, other_texts: pa.Array) -> pa.Array:
        return pa.array(
            map(
                partial(_meets_jaccard_threshold, similarity),
                to_utf8_bytes(texts),
                to_utf8_bytes(other_texts),
            ),
            pa.bool_(),
        )

    texts = candidate_docs.select("doc_id", "text")
    text_pairs = join_skewed(
        join_skewed(pairs, texts, "doc_id"), texts.toDF("other", "other_text"), "other"
    )
    return text_pairs.filter(is_similar("text", "other_text")).select("doc_id", "other")


def _meets_jaccard_threshold(
    similarity: SimilarityConfig, text: bytes, other: bytes
) -> bool:
    def build_shingles(words: list[bytes]) -> set[tuple[bytes, ...]]:
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(similarity.shingle_words, len(words)))
                )
            )
        )

    shingles = build_shingles(text.lower().split())
    other_shingles = build_shingles(other.lower().split())
    overlap = len(shingles & other_shingles)
    return overlap > 0 and 100 * overlap >= similarity.percent * (
        len(shingles) + len(other_shingles) - overlap
    )


def _build_shingle_sets(similarity: SimilarityConfig, texts: pa.Array) -> ShingleSets:
    return ShingleSets.of(pc.ascii_lower(texts), similarity.shingle_words)


def _compute_lsh_buckets(similarity: SimilarityConfig, texts: pa.Array) -> pa.Array:
    shingle_sets = _build_shingle_sets(similarity, texts)
    buckets = _matrix_to_list_array(
        shingle_sets.band_keys(similarity.bands, similarity.bins_per_band)
    )
    return pa.StructArray.from_arrays(
        [shingle_sets.sizes, buckets], ["n_shingles", "buckets"]
    )


def _compute_parity_sketches(similarity: SimilarityConfig, texts: pa.Array) -> pa.Array:
    shingle_sets = _build_shingle_sets(similarity, texts)
    return pa.StructArray.from_arrays(
        [shingle_sets.sizes, _matrix_to_list_array(shingle_sets.parities())],
        ["size", "parity"],
    )


def _compute_shingle_hashes(similarity: SimilarityConfig, texts: pa.Array) -> pa.Array:
    shingle_sets = _build_shingle_sets(similarity, texts)
    return to_list_array(
        shingle_sets.hashes.view(np.int64), counts_to_offsets(shingle_sets.sizes)
    )


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return to_list_array(
        matrix.ravel().view(np.int64), np.arange(len(matrix) + 1) * matrix.shape[1]
    )
