"""Group spelling variants in a corpus: rare words at edit distance 1 from a much more frequent word.

To avoid pairwise comparisons, each task probes all single edits of its words against Bloom filters of the full
vocabulary. Only the few candidates that pass are shuffled and joined to the vocabulary to remove false positives.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    lower,
    octet_length,
    overlay,
    regexp_extract_all,
    struct,
    translate,
    when,
    xxhash64,
)

from platewise.llm.edit_filters import (
    BLOCK_BYTES,
    DELETION,
    LANES,
    EditBloomFilter,
    FilterShards,
)
from platewise.operators.keyed import join_skewed, union_by_name
from platewise.session import materialize, stored

# Maximum size of one broadcast. A vocabulary with larger Bloom filters is searched in multiple passes.
MAX_FILTER_BYTES = 32 << 20

# The ASCII letters and the upper part of Latin-1.
LATIN_LETTER = r"[A-Za-zÀ-ÿ]"

_EDIT_SCHEMA = "word string, n long, place long, letter string"


def extract_word_occurrences(
    docs: DataFrame, min_length: int = 1, letter_pattern: str = LATIN_LETTER
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` letters, lowercasing A-Z.

    Texts are not truncated, null or empty texts yield no words, and duplicate rows are not removed. IDs may be
    null, and other columns are ignored.
    """
    matches = regexp_extract_all("text", lit(f"{letter_pattern}{{{min_length},}}+"), 0)
    word = col("word")
    ascii_lowercased = translate(word, string.ascii_uppercase, string.ascii_lowercase)
    lowercased = when(F.length(word) == octet_length(word), lower(word)).otherwise(
        ascii_lowercased
    )
    return docs.select("doc_id", explode(matches).alias("word")).withColumn(
        "word", lowercased
    )


def count_words(
    occurrences: DataFrame, min_length: int = 6, min_count: int = 5
) -> DataFrame:
    """Build the vocabulary: each ``word`` that meets the length and count thresholds, with its count ``n``."""
    word_counts = (
        occurrences.filter(F.length("word") >= min_length)
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    return word_counts.filter(col("n") >= min_count)


def group_spellings(
    vocabulary: DataFrame, dominance: float = 5, filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return each vocabulary ``word`` with its ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point; ``n_near`` counts a
    word's neighbours. ``form`` is the most frequent neighbour, with ties broken by ascending code point order, if it
    is at least ``dominance`` times as frequent as the word, and null otherwise. ``root`` ends the chain of forms.

    Rows with a null word or without a positive ``n`` are ignored, as are other columns. Counts of duplicate
    words are summed. Words may be of any length and script. Empty input returns an empty result.
    """
    if dominance <= 1:
        raise ValueError(
            "The dominance must exceed 1, or forms could lead in a circle."
        )
    valid_df = vocabulary.filter(isnotnull("word") & (col("n") > 0))
    # Probing is CPU-heavy relative to the data size, so repartition explicitly to use all shuffle partitions.
    partitions = int(vocabulary.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    words = materialize(
        valid_df.groupBy("word")
        .agg(F.sum("n").alias("n"))
        .repartition(partitions, xxhash64("word"))
    )
    symmetric_pairs = "inline(array(struct(word, near, near_n), struct(near AS word, word AS near, n AS near_n)))"
    neighbour_stats = (
        find_single_edit_pairs(words, filter_bytes)
        .selectExpr(symmetric_pairs)
        .groupBy("word")
        .agg(
            count("*").alias("n_near"),
            F.min(struct(-col("near_n"), "near", "near_n")).alias("best"),
        )
    )
    form = when(col("best.near_n") >= dominance * col("n"), col("best"))
    forms = stored(
        words.join(neighbour_stats, "word", "left")
        .select(
            "word",
            form["near"].alias("form"),
            "n",
            "n_near",
            form["near_n"].alias("form_n"),
        )
        .fillna(0, "n_near")
    )
    with_roots = forms.join(_resolve_roots(forms), "word", "left")
    return with_roots.select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def find_single_edit_pairs(
    words: DataFrame, filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return each pair at edit distance 1 once, as ``word``, ``n``, ``near`` and ``near_n``.

    ``words`` must be materialized and deduplicated.
    """
    edited_word = overlay("word", "letter", (col("place") + 1).cast("int"), 1).alias(
        "near"
    )
    candidates = likely_edits(words, filter_bytes).select("word", "n", edited_word)
    return candidates.join(words.selectExpr("word AS near", "n AS near_n"), "near")


def likely_edits(words: DataFrame, filter_bytes: int = MAX_FILTER_BYTES) -> DataFrame:
    """Return edits that pass the Bloom filters: the ``letter`` (empty for a deletion) to put at index ``place``."""
    length = F.length("word")
    # Safe to collect: one row per word length, and k distinct lengths require about k * k / 2 characters.
    shards = FilterShards.sized_for(dict(words.groupBy(length).count().collect()))
    blocks = range(shards.bounds[-1])
    step = max(filter_bytes // BLOCK_BYTES, 1)
    edit_dfs = [
        _find_candidate_edits(words, shards, blocks[start : start + step])
        for start in blocks[::step]
    ]
    return union_by_name(
        edit_dfs or [words.sparkSession.createDataFrame([], _EDIT_SCHEMA)]
    )


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each word that has a form, using pointer jumping.

    Each iteration doubles the distance covered. Counts grow geometrically along a chain, so chains are short.
    """
    links = forms.filter(isnotnull("form")).selectExpr(
        "word", "form AS root", "true AS moved"
    )
    while not links.filter("moved").isEmpty():
        next_hop = join_skewed(
            links, links.selectExpr("word AS root", "root AS further"), "root", "left"
        )
        links = materialize(
            next_hop.selectExpr(
                "word", "nvl(further, root) AS root", "further IS NOT NULL AS moved"
            )
        )
    return links.drop("moved")


def _find_candidate_edits(
    words: DataFrame, shards: FilterShards, blocks: range
) -> DataFrame:
    """Return the edits that hash to ``blocks`` and pass the Bloom filter.

    The result is materialized so that the broadcast filter can be destroyed.
    """
    (min_length, max_length), length = shards.lengths_in(blocks), F.length("word")
    build_words = words.filter(length.between(min_length, max_length))
    broadcast_filter = words.sparkSession.sparkContext.broadcast(
        _build_filter(build_words, shards, blocks)
    )

    def probe_filter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, positions, code_points in broadcast_filter.value.likely_edits(
                batch["word"]
            ):
                letters = pa.array(
                    ["" if cp == DELETION else chr(cp) for cp in code_points.tolist()],
                    pa.string(),
                )
                yield batch.take(rows).append_column(
                    "place", pa.array(positions)
                ).append_column("letter", letters)

    probe_words = words.filter(length.between(min_length, max_length + 1)).select(
        "word", "n"
    )
    try:
        return stored(probe_words.mapInArrow(probe_filter, _EDIT_SCHEMA))
    finally:
        broadcast_filter.destroy()


def _build_filter(
    words: DataFrame, shards: FilterShards, blocks: range
) -> EditBloomFilter:
    """Build the Bloom filter on the executors, collecting only one row per block and per distinct code point."""
    lanes = [f"lane_{lane}" for lane in range(LANES)]

    def hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_ids, bits = shards.entries(batch["word"])
            yield pa.record_batch(
                [block_ids, *[lane.view(np.int64) for lane in bits]], ["block", *lanes]
            )

    entries = words.select("word").mapInArrow(
        hash_words, ", ".join(f"{name} long" for name in ["block", *lanes])
    )
    in_range_df = entries.filter(col("block").between(blocks[0], blocks[-1]))
    merged = (
        in_range_df.groupBy("block")
        .agg(*[bit_or(lane).alias(lane) for lane in lanes])
        .toArrow()
    )
    bits = np.zeros((len(blocks), LANES), np.int64)
    bits[merged["block"].to_numpy() - blocks[0]] = np.column_stack(
        [merged[lane].to_numpy() for lane in lanes]
    )
    letters = (
        words.select(explode(regexp_extract_all("word", lit("(?s)."), 0)))
        .distinct()
        .collect()
    )
    alphabet = np.array(sorted(ord(letter) for (letter,) in letters), np.int64)
    return EditBloomFilter(shards, blocks[0], bits.view(np.uint64), alphabet)
