from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from platewise.llm import near_duplicates, prefix_keys
from platewise.llm.components import find_connected_components
from platewise.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from platewise.llm.sketching import EMPTY_BIN, ShingleSets
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_words,
)


def test_single_shingle_fills_all_sketch_bins():
    sketches = ShingleSets.of(
        pa.array(["one", "", " ".join(generate_words(1, 3000))]), 5
    ).sketches(200)
    assert (sketches == EMPTY_BIN).sum(axis=1).tolist() == [0, 200, 0]


@pytest.mark.parametrize("size", [10, 100, 1000])
def test_sketches_estimate_jaccard_as_accurately_as_standard_minhash(size):
    word_lists = [[f"{trial}-{word}" for word in range(size)] for trial in range(200)]
    texts = [
        " ".join(subset)
        for words in word_lists
        for subset in (words[: size * 9 // 10], words[size // 10 :])
    ]
    sketches = ShingleSets.of(pa.array(texts), 1).sketches(200)
    estimates = (sketches[0::2] == sketches[1::2]).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.8, abs=0.01)
    assert estimates.std() < 1.1 * np.sqrt(0.8 * 0.2 / 200)


def test_sketch_is_independent_of_other_texts_in_batch():
    single = ShingleSets.of(pa.array(["a b"]), 5).sketches(64)
    batched = ShingleSets.of(
        pa.array(["c d e", "a  b\n", " ".join(generate_words(2, 500))]), 5
    ).sketches(64)
    assert (single[0] == batched[1]).all()


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = list(pairwise(rng.sample(range(300), 300))) + [
        (900, node) for node in range(300, 600)
    ]
    edges += [(rng.randrange(600, 900), rng.randrange(600, 900)) for _ in range(200)]
    expected = corpus.components_of(range(901), edges)
    result_df = find_connected_components(
        corpus.table(spark, {"one": pa.int64(), "other": pa.int64()}, edges)
    )
    assert sorted(map(tuple, result_df.collect())) == [
        pair for pair in expected.items() if pair[0] != pair[1]
    ]


@pytest.mark.parametrize("crowded_above", [1, 16, 10_000])
def test_components_match_brute_force_for_any_bucket_size_threshold(
    spark, crowded_above
):
    base_words = generate_words("family", 150)
    passage = generate_words("passage", 100)
    sliding_words = generate_words("drifting", 400)
    word_lists = [apply_random_edits(base_words, seed, seed % 9) for seed in range(90)]
    word_lists += [passage + generate_words(seed, 5 + seed) for seed in range(60)]
    word_lists += [sliding_words[start : start + 100] for start in range(0, 300, 10)]
    word_lists += [base_words] * 80 + [generate_words(seed, 40) for seed in range(30)]
    texts = [
        *map(" ".join, word_lists),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É b",
        "é b",
    ]
    texts = dict(zip(random.Random(1).sample(range(-500, 500), len(texts)), texts))
    result_df = find_near_duplicates(
        documents(spark, texts.items()),
        SimilarityConfig(4, crowded_above=crowded_above),
    )
    assert sorted(
        map(tuple, result_df.collect())
    ) == corpus.brute_force_near_duplicates(texts, 4)


def generate_templated_pages(count: int) -> dict[int, str]:
    """Generate pages from a 200-word template with 17 slots of 8 possible values each.

    Most pairs fall just below the similarity threshold.
    """
    rng = random.Random(count)

    def generate_word(pos: int) -> str:
        return (
            f"slot{pos}-{rng.randrange(8)}"
            if pos % 11 == 10 and pos < 190
            else f"fixed{pos}"
        )

    return {doc_id: " ".join(map(generate_word, range(200))) for doc_id in range(count)}


def test_candidate_pairs_grow_subquadratically_for_templated_pages(spark, monkeypatch):
    pair_counts = []
    original_fn = near_duplicates._plausible_bridges

    def record_pair_count(entries_df, threshold_percent):
        pairs_per_key_df = entries_df.groupBy("key").agg(
            expr("count(*) * count_if(family != dominant) AS pairs")
        )
        pair_counts.append(pairs_per_key_df.agg(F.sum("pairs")).first()[0])
        return original_fn(entries_df, threshold_percent)

    monkeypatch.setattr(near_duplicates, "_plausible_bridges", record_pair_count)
    for count in (1000, 4000):
        find_near_duplicates(
            documents(spark, generate_templated_pages(count).items()),
            SimilarityConfig(4),
        )
    assert pair_counts[1] < 8 * pair_counts[0]
    assert pair_counts[1] < 4000 * 3999 / 2


def test_variable_length_prefix_keys_cover_all_similar_pairs(spark, monkeypatch):
    monkeypatch.setattr(prefix_keys, "PAIRS_PER_ENTRY", 0)
    monkeypatch.setattr(prefix_keys, "MAX_SHARE_LEFT", 1.0)
    rng, shingle_sets = random.Random(3), []
    for _ in range(400):
        slots = [
            100 * slot + 10 * rng.randrange(4)
            for slot in range(1, 6)
            if rng.random() < 0.9
        ]
        shingle_sets.append(
            {
                *range(30),
                *(
                    value + offset
                    for value in slots
                    for offset in range(1 + value // 100 % 3)
                ),
            }
        )
    schema = dict.fromkeys(["doc_id", "family", "size"], pa.int64()) | {
        "shingles": pa.list_(pa.int64())
    }
    rows = [
        (doc_id, doc_id // 3, len(shingles), sorted(shingles))
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    overlap_bounds = defaultdict(dict)
    for entry in prefix_keys.build_prefix_keys(
        corpus.table(spark, schema, rows), 80
    ).collect():
        overlap_bounds[entry.doc_id][entry.key] = entry.reach
    similar_pairs = [
        (i, j)
        for i, j in combinations(range(len(shingle_sets)), 2)
        if i // 3 != j // 3
        and 100 * len(shingle_sets[i] & shingle_sets[j])
        >= 80 * len(shingle_sets[i] | shingle_sets[j])
    ]
    assert len(similar_pairs) > 1000
    for i, j in similar_pairs:
        pair_bounds = [
            min(bound, overlap_bounds[j].get(key, 0))
            for key, bound in overlap_bounds[i].items()
        ]
        assert max(pair_bounds) >= len(shingle_sets[i] & shingle_sets[j])


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    short = [f"s{word}" for word in range(104)]
    long = generate_words("long", 200_000)
    other = [f"o{word}" for word in range(104)]
    word_lists = [
        short,
        short[:84],
        other,
        other[:83],
        long,
        apply_random_edits(long, 1, 900),
        long[:150_000] + generate_words(2, 50_000),
    ]
    result_df = find_near_duplicates(
        documents(spark, enumerate(map(" ".join, word_lists)))
    )
    assert [row.component_id for row in result_df.orderBy("doc_id").collect()] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
    ]


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, "A  b c"),
        (3, None),
        (4, None),
        (None, "a b c"),
        (5, "d"),
    ]
    docs = documents(spark, rows, clashing=True)
    deduplicated_df = drop_near_duplicates(docs).orderBy("doc_id")
    assert deduplicated_df.columns == docs.columns
    assert [row.doc_id for row in deduplicated_df.collect()] == [None, 1, 3, 4, 5]
    assert corpus.has_clashing_columns(deduplicated_df.collect())


def test_empty_input_returns_empty_result(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
