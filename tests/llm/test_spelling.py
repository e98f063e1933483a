"""Test spelling groups against a brute-force all-pairs comparison. Words are synthetic and deliberately misspelt."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest

from platewise.llm import edit_filters
from platewise.llm.spelling import (
    count_words,
    group_spellings,
    likely_edits,
    find_single_edit_pairs,
    extract_word_occurrences,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, table
from tests.llm.plain_readings import extract_letter_tokens, brute_force_spelling_groups

EXTRA_COLUMNS = ("near", "form", "root", "place", "letter", "best", "a.b c")


def make_vocabulary_df(spark, counts):
    schema = {"word": pa.string(), "n": pa.int64()} | dict.fromkeys(
        EXTRA_COLUMNS, pa.string()
    )
    return table(spark, schema, [(*row, *EXTRA_COLUMNS) for row in counts])


def generate_dense_word_counts(
    alphabet: str = "abé🙂", size: int = 500
) -> dict[str, int]:
    rng = random.Random(0)
    words = ["".join(rng.choices(alphabet, k=rng.randrange(8))) for _ in range(size)]
    return {word: 5 ** rng.randrange(7) for word in words}


@pytest.mark.parametrize("filter_bytes", [512, 1 << 20])
def test_groups_match_brute_force_with_single_or_multiple_passes(
    spark, tiny_batches, filter_bytes
):
    counts = generate_dense_word_counts()
    result_df = group_spellings(
        make_vocabulary_df(spark, counts.items()), filter_bytes=filter_bytes
    )
    assert sorted(result_df.collect()) == brute_force_spelling_groups(counts)


def test_join_removes_false_positives_from_saturated_filter(spark, monkeypatch):
    monkeypatch.setattr(edit_filters, "BLOCK_BYTES", 1 << 20)
    counts = generate_dense_word_counts(size=1200)
    words = make_vocabulary_df(spark, counts.items()).select("word", "n")
    assert likely_edits(words).count() > 1.5 * find_single_edit_pairs(words).count()
    assert sorted(group_spellings(words).collect()) == brute_force_spelling_groups(
        counts
    )


def test_few_false_positive_edits_are_shuffled(spark):
    words = make_vocabulary_df(
        spark, generate_dense_word_counts("abcdefghijklmnopqrstuvwxyz", 5000).items()
    ).select("word", "n")
    assert (
        likely_edits(words).count() - find_single_edit_pairs(words).count()
        < 0.05 * words.count()
    )


def test_resolves_variants_to_root_and_breaks_ties_lexicographically(spark):
    counts = [
        ("colour", 100),
        ("colour", 25),
        ("colout", 125),
        ("colou", 25),
        ("colo", 5),
        ("cola", 2),
    ]
    result_df = group_spellings(
        make_vocabulary_df(spark, [*counts, (None, 9), ("colon", None), ("color", 0)])
    )
    assert sorted(result_df.collect()) == [
        ("cola", None, "cola", 2, 1, None),
        ("colo", "colou", "colour", 5, 2, 25),
        ("colou", "colour", "colour", 25, 3, 125),
        ("colour", None, "colour", 125, 2, None),
        ("colout", None, "colout", 125, 2, None),
    ]


def test_groups_very_long_words(spark):
    long = "".join(random.Random(1).choices("abc", k=200_000))
    counts = {
        long: 50,
        long[:-9] + long[-8:]: 5,
        "x" + long[1:]: 11,
        "a" * 100_000: 5,
        "a" * 100_001: 25,
    }
    result_df = group_spellings(make_vocabulary_df(spark, counts.items()))
    assert sorted(result_df.collect()) == brute_force_spelling_groups(counts)


def test_word_counts_cover_full_text_and_lowercase_only_ascii(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "ÉCOLES Écoles écoles, STRAßE×2 naïvely-Naïvely" * 3,
        "padding " * 100_000 + "Ending " * 5,
    ]
    docs = documents(spark, [(None, text) for text in texts * 2], clashing=True)
    counts = Counter(word for text in texts * 2 for word in extract_letter_tokens(text))
    assert dict(count_words(extract_word_occurrences(docs), 1, 1).collect()) == counts
    expected = {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}
    assert dict(count_words(extract_word_occurrences(docs, 6)).collect()) == expected


def test_empty_input_returns_empty_result(spark):
    assert (
        group_spellings(
            count_words(extract_word_occurrences(documents(spark, [])))
        ).collect()
        == []
    )


def test_rejects_dominance_that_allows_cycles(spark):
    with pytest.raises(ValueError, match="circle"):
        group_spellings(make_vocabulary_df(spark, []), dominance=1)
