from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql.functions import col, expr

from platewise.llm.merkle import (
    fingerprint_documents,
    likeness,
    locate_edits,
    merkle_tree,
)
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents


def collect_tree_comparisons(spark, pairs):
    schema = {"n": pa.int32(), "old": pa.string(), "new": pa.string()}
    texts = corpus.table(spark, schema, [(n, *pair) for n, pair in enumerate(pairs)])
    trees = texts.withColumns(
        {"before": merkle_tree("old"), "after": merkle_tree("new")}
    )
    result_columns = {
        "edits": locate_edits("before", "after"),
        "likeness": likeness(col("before"), col("after")),
    }
    return trees.withColumns(result_columns).sort("n").collect()


def test_root_hashes_detect_equality_and_edits_reconstruct_new_text(spark):
    rng, fragments = random.Random(0), [
        "a",
        "b. ",
        "c!",
        "🙂",
        " ",
        "\n",
        "\n\n",
        "\r\n",
        "# h",
        "。",
        ".",
    ]
    pairs = []
    for _ in range(600):
        old = rng.choices(fragments, k=rng.randrange(60))
        new = [
            rng.choice(["", *fragments]) if rng.random() < 0.05 else fragment
            for fragment in old
        ]
        pairs.append(("".join(old), "".join(new)))
    for row in collect_tree_comparisons(
        spark, [*pairs, ("", "a"), ("a", ""), ("a\nb\n", "b\na\n")]
    ):
        assert (
            (row.old == row.new)
            == (row.before.root == row.after.root)
            == (row.likeness == 1)
        )
        assert 0 <= row.likeness <= 1
        patched = row.old
        for edit in reversed(row.edits):
            patched = (
                patched[: edit.old_start]
                + row.new[edit.new_start : edit.new_end]
                + patched[edit.old_end :]
            )
        assert patched == row.new


def test_single_edit_in_long_text_changes_one_branch(spark):
    old = "".join(f"Line {n} begins. It ends with {n}.\n" for n in range(20_000))
    changed, inserted, unrelated = collect_tree_comparisons(
        spark,
        [
            (old, old.replace("with 19990.", "without.")),
            (old, f"New.\n{old}"),
            (old, "Other words."),
        ],
    )
    assert [changed.new[edit.new_start : edit.new_end] for edit in changed.edits] == [
        "It ends without.\n"
    ]
    assert list(map(tuple, inserted.edits)) == [(0, 0, 0, 5)]
    assert (
        len(set(inserted.after.sections.hashes) - set(inserted.before.sections.hashes))
        == 1
    )
    assert changed.likeness > 0.999 and unrelated.likeness == 0


def test_edits_separated_by_repeated_sentences_are_not_merged(spark):
    fillers = [
        f"Same.{separator}" * count
        for separator in (" ", "\n")
        for count in (150, 300, 30_000)
    ]
    for row in collect_tree_comparisons(
        spark, [(f"One. {filler}Two.", f"Uno. {filler}Dos.") for filler in fillers]
    ):
        assert [row.new[edit.new_start : edit.new_end] for edit in row.edits] == [
            "Uno. ",
            "Dos.",
        ]


def test_scores_similarity_and_locates_edit_in_unpunctuated_text(spark):
    words = corpus.generate_words("unpunctuated", 2000)
    (row,) = collect_tree_comparisons(
        spark, [(" ".join(words), " ".join([*words[:700], "more", *words[700:]]))]
    )
    (edit,) = row.edits
    assert row.likeness > 0.9 and edit.new_end - edit.new_start < 500


def test_locate_edits_returns_null_for_null_tree(spark):
    trees = fingerprint_documents(documents(spark, [(1, "a")])).withColumn(
        "none", expr("if(doc_id = 0, tree, NULL)")
    )
    assert trees.select(
        locate_edits("tree", "none"), locate_edits("none", "tree")
    ).first() == (None, None)


def test_fingerprinting_handles_edge_cases_duplicate_rows_and_extra_columns(spark):
    docs = documents(
        spark, [(None, text) for text in EDGE_CASE_TEXTS * 2], clashing=True
    ).selectExpr("*", "1 AS tree")
    rows = fingerprint_documents(docs).collect()
    assert (
        len({row.fingerprint for row in rows})
        == len({(row.text or "", row.fingerprint) for row in rows})
        == 6
    )
    assert corpus.has_clashing_columns(rows)
    assert fingerprint_documents(documents(spark, [])).collect() == []
