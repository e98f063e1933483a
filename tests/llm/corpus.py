"""Synthetic test documents and pure-Python reference implementations of the operators."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "One\x0btwo\x0cthree",
    "ünï çödé 🙂\u00a0wide\u2003space",
    "\x00 \ufeff",
]
# Column names that collide with the operators' intermediate columns.
CLASHING_COLUMNS = (
    "row",
    "start",
    "end",
    "key",
    "digest",
    "count",
    "size",
    "spans",
    "text_hash",
    "a.b c",
)


def table(
    spark: SparkSession, schema: dict[str, pa.DataType], rows: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(schema, row)) for row in rows], pa.schema(schema)
        )
    )


def documents(
    spark: SparkSession, rows: Iterable[Sequence], clashing: bool = False
) -> DataFrame:
    """Create a documents DataFrame from rows of ``doc_id``, ``text`` and an optional ``source``."""
    extra_columns = dict.fromkeys(CLASHING_COLUMNS, pa.string()) if clashing else {}
    schema = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "source": pa.string(),
    } | extra_columns
    return table(spark, schema, [(*(*row, None)[:3], *extra_columns) for row in rows])


def has_clashing_columns(rows: Iterable) -> bool:
    return all(row[name] == name for row in rows for name in CLASHING_COLUMNS)


def generate_words(seed: object, length: int, vocabulary_size: int = 5000) -> list[str]:
    rng = random.Random(str(seed))
    return [f"w{rng.randrange(vocabulary_size)}" for _ in range(length)]


def apply_random_edits(words: Sequence[str], seed: object, num_edits: int) -> list[str]:
    rng = random.Random(str(seed))
    edited = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        edited[index] = f"x{rng.randrange(10**6)}"
    return edited


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\n\v\f\r]+", text or "")


def build_shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width, 0) + 1)
    } - {()}


def components_of(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_near_duplicates(
    texts: dict[int, str | None], width: int
) -> list[tuple]:
    shingles = {doc_id: build_shingles(text, width) for doc_id, text in texts.items()}

    def are_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= 80 * (len(left) + len(right) - overlap)

    roots = components_of(
        shingles,
        [
            (a, b)
            for a, b in combinations(shingles, 2)
            if are_similar(shingles[a], shingles[b])
        ],
    )
    return [
        (doc_id, len(shingles[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in sorted(shingles)
    ]


def brute_force_kept_words(
    texts: dict[int, str | None], width: int
) -> dict[int, list[str]]:
    seen, kept_words = set(), {}
    for doc_id in sorted(texts):
        words = split_words(texts[doc_id])
        ngrams = [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]
        duplicated = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(width)
        }
        kept_words[doc_id] = [
            word for index, word in enumerate(words) if index not in duplicated
        ]
        seen.update(ngrams)
    return kept_words
