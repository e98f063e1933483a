from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from platewise.llm.factorization import FactorizationMachine, SparseRows, TrainingConfig
from platewise.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words


def labels(spark, rows):
    return corpus.table(spark, {"doc_id": pa.int64(), "toxic": pa.int32()}, rows)


def held_out_accuracy(spark, examples, **options):
    docs = documents(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(examples)]
    )
    labels_df = labels(
        spark,
        [(doc_id, label) for doc_id, (_, label) in enumerate(examples) if doc_id % 5],
    )
    scored_df = score_toxicity(docs, train_toxicity(docs, labels_df, **options)).filter(
        "doc_id % 5 = 0"
    )
    return np.mean(
        [row.predicted == examples[row.doc_id][1] for row in scored_df.collect()]
    )


@pytest.fixture(scope="module")
def model(spark):
    # "blarg" and its inflections are synthetic toxic terms.
    texts = [
        " ".join(generate_words(n, 40) + [f"Blarg{n % 50}ish!", "blarg"] * (n % 7 == 0))
        for n in range(700)
    ]
    label_rows = [(n, int(n % 7 == 0)) for n in range(700)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (700, 0),
        (9999, 1),
    ]
    return train_toxicity(
        documents(spark, enumerate([*texts, None]), clashing=True),
        labels(spark, label_rows),
    )


def test_learns_term_interactions_that_linear_model_misses(spark):
    # Synthetic XOR data: each word appears in one toxic and one non-toxic pair, so no word is predictive on its own.
    pair_labels = {
        "rotten elves": 1,
        "rotten apples": 0,
        "sweet elves": 0,
        "sweet apples": 1,
    }
    samples = random.Random(0).choices(list(pair_labels), k=1200)
    examples = [
        (" ".join([*generate_words(n, 8, 300), pair]), pair_labels[pair])
        for n, pair in enumerate(samples)
    ]
    assert held_out_accuracy(spark, examples) > 0.97
    assert held_out_accuracy(spark, examples, training=TrainingConfig(rank=0)) < 0.8


def test_learns_infrequent_term_interactions_in_large_vocabulary(spark):
    # Synthetic data: one in seven texts contains a term pair, and half of the rest contain one of many toxic terms.
    pair_labels = {
        "rotten elves": 1,
        "rotten apples": 0,
        "sweet elves": 0,
        "sweet apples": 1,
    }
    rng = random.Random(0)
    suffixes = [
        rng.choice(
            list(pair_labels) if n % 7 == 0 else ["", f"bad{rng.randrange(200)}"]
        )
        for n in range(5000)
    ]
    true_labels = [pair_labels.get(suffix, int(suffix != "")) for suffix in suffixes]
    docs = documents(
        spark,
        [
            (n, " ".join([*generate_words(n, 30, 40_000), suffix]))
            for n, suffix in enumerate(suffixes)
        ],
    )
    model = train_toxicity(
        docs, labels(spark, enumerate(true_labels)).filter("doc_id % 5 > 0")
    )
    held_out = score_toxicity(docs.filter("doc_id % 35 = 0"), model).collect()
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in held_out]) > 0.95
    )


def test_training_respects_max_rows(spark):
    docs = documents(spark, [(n, f"text {n}") for n in range(50)])
    model = train_toxicity(docs, labels(spark, [(n, 0) for n in range(50)]), max_rows=9)
    assert score_toxicity(docs, model).first().score == pytest.approx(0.5 / 10.5)


def test_training_does_not_materialize_full_feature_matrix(spark):
    docs = spark.range(2000).selectExpr(
        "id AS doc_id", "array_join(sequence(id, id + 1999), ' ') AS text"
    )
    memory_bytes = {}

    class MemoryTrackingConfig(TrainingConfig):
        def fit(self, get_features, labels, num_features):
            memory_bytes["held"] = (
                tracemalloc.get_traced_memory()[0]
                + pa.total_allocated_bytes()
                - arrow_baseline
            )
            memory_bytes["features"] = get_features(
                np.arange(len(labels))
            ).columns.nbytes

    arrow_baseline = pa.total_allocated_bytes()
    labels_df = labels(spark, [(n, n % 2) for n in range(2000)])
    # Warm up first so that module imports are excluded from the memory measurement.
    train_toxicity(docs.limit(1), labels_df, training=MemoryTrackingConfig())
    tracemalloc.start()
    try:
        train_toxicity(docs, labels_df, training=MemoryTrackingConfig())
    finally:
        tracemalloc.stop()
    assert (
        memory_bytes["features"] > 4 * 2000 * 2000
        and memory_bytes["held"] < memory_bytes["features"] / 4
    )


def test_scores_match_formula_and_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    features = rng.random((1, 5)) + 1
    targets = np.ones(1)
    rows = SparseRows(np.array([0, 5]), np.arange(5), features[0], 5)
    fm = FactorizationMachine(
        rng.normal(size=1), rng.normal(size=5), rng.normal(size=(5, 3))
    )
    interactions = (
        np.triu(fm.factors @ fm.factors.T * np.outer(features, features), 1).sum()
        / (features**2).sum()
    )
    (probability,) = fm.probabilities(rows)
    assert np.log(probability / (1 - probability)) == pytest.approx(
        (fm.bias + features @ fm.weights + interactions)[0]
    )

    gradient = fm.loss_gradients(features, targets)[2][1, 2]
    fm.factors[1, 2] += 1e-6
    assert np.log(probability / fm.probabilities(rows)[0]) / 1e-6 == pytest.approx(
        gradient, rel=1e-3
    )


def test_detects_unseen_inflection_at_end_of_long_text(spark, model):
    long_text = " ".join(generate_words("long", 300_000))
    docs = documents(
        spark, [(1, long_text), (2, f"{long_text} «BLARGING» blargs, blarg")]
    )
    assert [
        row.doc_id for row in drop_toxic(docs, model).select("doc_id").collect()
    ] == [1]


def test_scoring_handles_edge_case_texts_duplicate_rows_and_extra_columns(spark, model):
    docs = documents(
        spark, [(None, text) for text in EDGE_CASE_TEXTS * 2], clashing=True
    ).selectExpr("*", "'x' AS score")
    rows = score_toxicity(docs, model).collect()
    assert all(0 < row.score < 0.5 and row.predicted == 0 for row in rows)
    assert (
        len({(row.text or "", row.score) for row in rows}) == len(EDGE_CASE_TEXTS) - 1
    )
    assert corpus.has_clashing_columns(rows)
    assert score_toxicity(docs.limit(0), model).collect() == []


@pytest.mark.parametrize("known", [[], [(1, 0), (2, 0)]])
def test_keeps_all_documents_when_trained_without_toxic_examples(spark, known):
    docs = documents(spark, [(1, "a b"), (2, "a c")])
    assert drop_toxic(docs, train_toxicity(docs, labels(spark, known))).count() == 2
