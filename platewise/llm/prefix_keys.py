"""Lossless blocking keys from prefix filtering, for large groups of documents that are similar but do not match.

Shingles are ordered globally, rarest first. Two matching documents can skip only a few shingles before their first
shared one, so that shingle works as a join key. Pages built from one template still produce hot keys. The same
bound holds for the second shared shingle, the third and so on, so a hot key is extended by one shingle at a
time for as long as this reduces the candidate pairs. No match is lost at any key length.

An entry is a (document, key) pair. Its ``reach`` is the maximum possible overlap with a document whose rarest shared
shingles are those of the key, and its ``need`` is the minimum overlap required for a match under that key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from platewise.operators.keyed import join_skewed, union_by_name
from platewise.session import materialize, stored

# Extended keys replace their parent only if they leave at most this fraction of its candidate pairs.
MAX_SHARE_LEFT = 0.75
# Approximate number of candidate pairs that can be rejected for the cost of shuffling one more entry.
PAIRS_PER_ENTRY = 4

_BUNDLE_HASHES = 4
_MEMBER_COLUMNS = ("doc_id", "family", "size")


def build_prefix_keys(shingle_sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return ``key``, ``doc_id``, ``family`` and ``reach`` so that matching documents of different families share a key.

    ``shingle_sets`` holds stored rows of ``doc_id``, ``family``, ``size`` and hashed ``shingles``. A document with too
    much unique text gets no key, which stops a widely quoted passage from pairing all the documents that quote it.
    """
    doc_bundles = materialize(_build_shingle_bundles(shingle_sets))
    overlap_bounds = (
        "steps[0].ahead AS reach",
        f"{threshold_pct} * size DIV 100 AS need",
    )
    root_entries = doc_bundles.selectExpr(
        *_MEMBER_COLUMNS, *overlap_bounds, "0L AS key", "0D AS pairs", "0 AS place"
    )
    entries, final_entries = _extended(root_entries, doc_bundles, threshold_pct), []
    while not (hot_entries := entries.filter("crowded")).isEmpty():
        extended_entries = _extended(hot_entries, doc_bundles, threshold_pct)
        unimproved_keys = materialize(
            extended_entries.groupBy("parent")
            .agg(
                (F.sum("rivals") > MAX_SHARE_LEFT * F.max("parent_pairs")).alias(
                    "futile"
                )
            )
            .filter("futile")
            .select("parent")
        )
        final_entries += [
            entries.filter("NOT crowded"),
            join_skewed(hot_entries, unimproved_keys.toDF("key"), "key", "left_semi"),
        ]
        entries = join_skewed(extended_entries, unimproved_keys, "parent", "left_anti")
    return union_by_name(
        df.select("key", "doc_id", "family", "reach")
        for df in [*final_entries, entries]
    )


def _build_shingle_bundles(shingle_sets: DataFrame) -> DataFrame:
    """Return each document's ``steps``: its bundles of shingles shared with other families, rarest first.

    A bundle groups shingles that occur in roughly the same documents, such as those containing one word. It counts as
    one step, since its other shingles filter no more than the first. A step's ``weight`` is the number of the
    document's shingles in it, and ``ahead`` is that weight plus those of all later steps. An empty sentinel step at
    the end lets documents share a key when they have no further shingles in common.
    """
    occurrences = shingle_sets.select(
        *_MEMBER_COLUMNS, explode("shingles").alias("shingle")
    )
    doc_minhashes = [
        F.min(xxhash64("doc_id", lit(seed))) for seed in range(_BUNDLE_HASHES)
    ]
    bundles = (
        occurrences.groupBy("shingle")
        .agg(
            xxhash64(*doc_minhashes).alias("bundle"),
            count("*").alias("frequency"),
            (F.min("family") != F.max("family")).alias("bridges"),
        )
        .filter("bridges")
        # All shingles of a bundle occur in a single document, which bounds the size of this window partition.
        .select(
            "shingle",
            "bundle",
            F.max("frequency").over(Window.partitionBy("bundle")).alias("frequency"),
        )
    )
    by_frequency_desc = Window.partitionBy(*_MEMBER_COLUMNS).orderBy(
        desc("frequency"), "bundle"
    )
    steps = sort_array(collect_list(struct("ahead", "weight", "bundle")), asc=False)
    return (
        join_skewed(occurrences, bundles, "shingle")
        .groupBy(*_MEMBER_COLUMNS, "frequency", "bundle")
        .agg(count("*").alias("weight"))
        .withColumn("ahead", F.sum("weight").over(by_frequency_desc))
        .groupBy(*_MEMBER_COLUMNS)
        .agg(
            array_append(
                steps, expr("struct(0L AS ahead, 0L AS weight, 0L AS bundle)")
            ).alias("steps")
        )
    )


def _extended(
    entries: DataFrame, doc_bundles: DataFrame, threshold_pct: int
) -> DataFrame:
    """Extend each entry's key by one step, emitting an entry for every step that keeps ``reach`` at least ``need``."""
    skipped_weight = col("steps")[col("place")]["ahead"] - col("step.ahead")
    next_steps_sql = "slice(steps, place + 1, int(greatest(reach - need + 1, 0)))"
    eligible_steps = expr(
        f"filter({next_steps_sql}, step -> steps[place].ahead - step.ahead <= reach - need)"
    )
    extended_entries = (
        entries.filter("reach >= need")
        .join(doc_bundles, list(_MEMBER_COLUMNS))
        .select("*", posexplode(eligible_steps).alias("skipped", "step"))
        .select(
            *_MEMBER_COLUMNS,
            "need",
            col("key").alias("parent"),
            col("pairs").alias("parent_pairs"),
            xxhash64("key", "step.bundle").alias("key"),
            expr("place + skipped + 1 AS place"),
            expr("size(steps) - place - skipped - 1 AS steps_left"),
            (col("reach") - skipped_weight).alias("reach"),
        )
    )
    return _filter_candidate_entries(materialize(extended_entries), threshold_pct)


def _filter_candidate_entries(entries: DataFrame, threshold_pct: int) -> DataFrame:
    """Keep entries whose key spans several families and whose ``reach`` suffices for the key's smallest document.

    Each entry is paired with the key's ``rivals``, the documents outside its largest family. A key is flagged as hot
    (``crowded``) if its ``pairs`` cost more than all its possible extensions (``ways``) would, so an unsuccessful
    extension at most doubles the work.
    """
    num_extensions = F.sum(expr("least(steps_left, reach - need + 1)"))
    num_outside_largest_family = (F.sum("members") - F.max("members")).cast("double")
    num_pairs = F.sum("members") * num_outside_largest_family
    is_hot_key = (F.sum("ways") > 0) & (num_pairs > PAIRS_PER_ENTRY * F.sum("ways"))
    key_stats = (
        entries.groupBy("key", "family")
        .agg(
            count("*").alias("members"),
            F.min("size").alias("size"),
            num_extensions.alias("ways"),
        )
        .groupBy("key")
        .agg(
            num_outside_largest_family.alias("rivals"),
            num_pairs.alias("pairs"),
            is_hot_key.alias("crowded"),
            F.min("size").alias("smallest"),
        )
        .filter("rivals > 0")
    )
    min_overlap = expr(
        f"greatest(need, {threshold_pct} * (size + smallest) DIV {100 + threshold_pct})"
    )
    return stored(
        join_skewed(entries, key_stats, "key")
        .withColumn("need", min_overlap)
        .filter("reach >= need")
    )
