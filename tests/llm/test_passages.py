"""Test de Bruijn and suffix array passage deduplication against a brute-force check of every window."""

from __future__ import annotations

import random

import pytest

from platewise.llm.de_bruijn import remove_repeated_paths
from platewise.llm.suffix_array import remove_repeated_suffixes
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_words,
    split_words,
)

pytestmark = pytest.mark.parametrize(
    "remove", [remove_repeated_paths, remove_repeated_suffixes]
)


def assert_matches_brute_force(spark, remove, texts, window):
    texts = dict(zip(random.Random(0).sample(range(-999, 999), len(texts)), texts))
    expected = corpus.brute_force_kept_words(texts, window)
    rows = remove(documents(spark, texts.items()), window).collect()
    assert {row.doc_id: split_words(row.kept_text) for row in rows} == expected
    assert all(
        row.n_words
        == len(split_words(row.text))
        == row.n_removed + len(expected[row.doc_id])
        for row in rows
    )
    assert len(rows) == len(texts)


def test_handles_shared_passages_near_duplicates_cycles_and_edge_cases(spark, remove):
    passage = generate_words("passage", 120)
    base_words = generate_words("family", 400)
    long = generate_words("long", 150_000)
    word_lists = [
        generate_words(seed, seed)
        + passage[seed % 40 : 80 + seed % 50]
        + generate_words(-seed, 9)
        for seed in range(70)
    ]
    word_lists += [
        apply_random_edits(base_words, seed, seed % 6) for seed in range(30)
    ] + [base_words] * 50
    word_lists += [
        ["loop"] * 300,
        ["loop"] * 50,
        ["loop"] * 49,
        ["a", "b"] * 90,
        ["b", "a"] * 60,
    ]
    word_lists += [
        long,
        long[-50:],
        long[-49:],
        long[70_000:90_000],
        generate_words("own", 60) * 3,
    ]
    assert_matches_brute_force(
        spark,
        remove,
        [
            *map(" ".join, word_lists),
            "\n".join(passage),
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
        ],
        50,
    )


@pytest.mark.parametrize(("window", "vocabulary"), [(1, 900), (4, 6), (10, 2)])
def test_handles_dense_branching_and_matches_across_batches(
    spark, tiny_batches, remove, window, vocabulary
):
    assert_matches_brute_force(
        spark,
        remove,
        [" ".join(generate_words(seed, seed % 45, vocabulary)) for seed in range(60)],
        window,
    )


def test_handles_duplicate_rows_null_ids_whitespace_and_extra_columns(spark, remove):
    first, later = "a b c d", "  x\ty a b\nc d\n\nz "
    rows = [
        (1, first),
        (1, first),
        (1, "b c d e"),
        (2, later),
        (2, later),
        (2, "p q r"),
        (None, first),
        (3, None),
    ]
    result = (
        remove(documents(spark, rows, clashing=True), 3)
        .orderBy("doc_id", "text")
        .collect()
    )
    assert [row.kept_text for row in result] == [
        first,
        first,
        first,
        "b c d e",
        *["  x\ty z "] * 2,
        "p q r",
        None,
    ]
    assert [tuple(span) for span in result[4].removed_spans] == [(2, 6)]
    assert corpus.has_clashing_columns(result)


def test_empty_input_returns_empty_result(spark, remove):
    assert remove(documents(spark, [])).collect() == []
