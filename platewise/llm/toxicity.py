"""Score toxicity with a factorization machine over hashed terms.

A term is a lowercased word or a stem (prefix) of a longer word, so inflections unseen in training still
contribute. Besides per-term weights, the model learns pairwise interactions, such as an insult combined with the
name of a group, each of which may be harmless alone. Terms are hashed into a fixed number of buckets; none is dropped.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, broadcast, col, xxhash64

from platewise.llm.arrays import counts_to_offsets, mix64, expand_group_indices
from platewise.llm.factorization import FactorizationMachine, SparseRows, TrainingConfig
from platewise.llm.frames import null_to_empty, make_text_udf
from platewise.llm.words import WordSpans

TOXICITY_THRESHOLD = 0.5
STEM_BYTE_LENGTHS = range(3, 13)
# Cap term counts so that repetition alone cannot dominate the score.
MAX_TERM_COUNT = 3
NUM_HASH_BUCKETS = 1 << 22
EXAMPLES_PER_FETCH = 500

_IS_WORD_BYTE = np.array(
    [byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256)]
)
# The Latin-1, general and CJK punctuation blocks.
_UNICODE_PUNCTUATION_PATTERN = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
# A packed term count stores the hash bucket in its high bits and the count in its low bits.
_COUNT_BITS = MAX_TERM_COUNT.bit_length()
_TERM_COUNT_DTYPE = np.dtype("<i4")


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine with ``NUM_HASH_BUCKETS`` features, one per hash bucket."""

    machine: FactorizationMachine

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null and empty texts are scored by the bias alone."""

        def probabilities(texts: pa.Array) -> pa.Array:
            return pa.array(
                self.machine.probabilities(_build_features(*_count_terms(texts))),
                pa.float64(),
            )

        return make_text_udf(probabilities, "double")(text)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 30_000,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a model to the texts in ``docs`` and the ``toxic`` column of ``labels``, joined on ``doc_id``.

    Uses at most ``max_rows`` labelled documents, sampled by ID hash. Features are spilled to a temporary file,
    so training holds one batch in memory at a time. Null IDs and labels are ignored. Identical texts are
    deduplicated and count as toxic if any of their labels is toxic. With no training data, all texts score
    below ``TOXICITY_THRESHOLD``.
    """
    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .select("doc_id", col("toxic").cast("boolean"))
        .orderBy(xxhash64("doc_id"), "toxic")
        .limit(max_rows)
    )
    examples = (
        docs.select("doc_id", null_to_empty("text").alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(bool_or("toxic").alias("toxic"))
    )
    encoded = examples.select(
        xxhash64("text").alias("order"),
        "toxic",
        make_text_udf(_pack_term_counts, "binary")("text"),
    )
    num_partitions = sampled_labels.count() // EXAMPLES_PER_FETCH + 1
    with tempfile.TemporaryFile() as spill_file:
        spill_index = sorted(
            (sort_key, toxic, spill_file.tell(), spill_file.write(packed_counts))
            for sort_key, toxic, packed_counts in encoded.repartition(
                num_partitions, "order"
            ).toLocalIterator()
        )
        _, toxic, offsets, sizes = np.array(spill_index, np.int64).reshape(-1, 4).T

        def read_row(row: int) -> np.ndarray:
            spill_file.seek(offsets[row])
            return np.frombuffer(spill_file.read(sizes[row]), _TERM_COUNT_DTYPE)

        def load_batch(rows: np.ndarray) -> SparseRows:
            batch = list(map(read_row, rows))
            return _build_features(
                np.concatenate(batch), counts_to_offsets(list(map(len, batch)))
            )

        return ToxicityModel(training.fit(load_batch, toxic, NUM_HASH_BUCKETS))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``score`` and ``predicted``, which is 1 for scores of at least ``TOXICITY_THRESHOLD``.

    Only ``text`` is read, without truncation, so nulls in other columns have no effect and identical texts get
    the same score. A null text is scored as empty. Empty input returns an empty result.
    """
    scored = docs.withColumn("score", model.score("text"))
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows that score below ``TOXICITY_THRESHOLD``, unchanged."""
    return docs.filter(model.score("text") < TOXICITY_THRESHOLD)


def _hash_terms(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield text indices and hashes for all words, then for all stems, one stem length at a time."""
    words = WordSpans.of(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), _UNICODE_PUNCTUATION_PATTERN, " "
        ),
        _IS_WORD_BYTE,
    )
    text_indices, _ = expand_group_indices(words.counts)
    yield text_indices, words.hashes()
    for stem_length in STEM_BYTE_LENGTHS:
        longer = np.flatnonzero(words.ends - words.starts > stem_length)
        yield text_indices[longer], mix64(
            words.hash_ranges(words.starts[longer], np.full(len(longer), stem_length))
        )


def _count_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a packed term count for each non-empty hash bucket of each text, and the per-text offsets."""
    keys = [
        rows * NUM_HASH_BUCKETS + hashes.view(np.int64) % NUM_HASH_BUCKETS
        for rows, hashes in _hash_terms(texts)
    ]
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    packed = unique_keys % NUM_HASH_BUCKETS << _COUNT_BITS | np.minimum(
        counts, MAX_TERM_COUNT
    )
    return packed.astype(_TERM_COUNT_DTYPE), unique_keys.searchsorted(
        np.arange(len(texts) + 1) * NUM_HASH_BUCKETS
    )


def _pack_term_counts(texts: pa.Array) -> pa.Array:
    packed_counts, offsets = _count_terms(texts)
    return pa.array(
        [packed_counts[start:end].tobytes() for start, end in pairwise(offsets)],
        pa.binary(),
    )


def _build_features(packed_counts: np.ndarray, offsets: np.ndarray) -> SparseRows:
    counts = packed_counts & (1 << _COUNT_BITS) - 1
    return SparseRows(
        offsets,
        packed_counts >> _COUNT_BITS,
        np.log2(1 + counts, dtype=np.float32),
        NUM_HASH_BUCKETS,
    )
