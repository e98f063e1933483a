"""Integration tests for the report jobs and the corpus pipeline, using the sample tables."""

from __future__ import annotations

import os
import re
import struct
from collections import Counter
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from platewise.llm import jobs, sieve
from platewise.llm.chat import format_chats
from platewise.llm.credentials import scan_secrets
from platewise.llm.inputs import VOCABULARY_FILE
from platewise.llm.tokenization import decode_ids
from platewise.statements import build_statement
from tests.llm import corpus

STATEMENTS = [
    (jobs.near_duplicate_groups, "near_duplicate_groups"),
    (jobs.repeated_path_removal, "words_outside_repeats"),
    (jobs.repeated_suffix_removal, "words_outside_repeats"),
]


def sample_documents(sample_root) -> list[dict]:
    return (
        pq.read_table(sample_root / "sf0.01/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    )


@pytest.mark.parametrize(
    "block_bits", [sieve._BLOCK_BITS, 1], ids=["sifted", "shuffled"]
)
@pytest.mark.parametrize(("job", "name"), STATEMENTS)
def test_job_matches_reference_sql(
    spark, sample_root, monkeypatch, job, name, block_bits
):
    # With a single bit, the prefilter matches every text.
    monkeypatch.setattr(sieve, "MAX_SIEVE_BYTES", 0)
    monkeypatch.setattr(sieve, "_BLOCK_BITS", block_bits)
    connection = duckdb.connect()
    connection.register(
        "documents", pq.read_table(sample_root / "sf0.01/documents.parquet")
    )
    rows = job(spark, str(sample_root / "sf0.01")).collect()
    assert sorted(map(tuple, rows)) == sorted(
        connection.sql(build_statement(name)).fetchall()
    )


def test_token_report_hashes_match_tokenizers_library(spark, sample_root):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    expected = []
    for document in sample_documents(sample_root):
        ids = tokenizer.encode(document["text"], add_special_tokens=False).ids
        results = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                document["doc_id"],
                len(ids),
                *[sha256(result).hexdigest() for result in results],
            )
        )
    assert (
        sorted(jobs.token_round_trip(spark, str(sample_root / "sf0.01")).collect())
        == expected
    )


def test_secret_report_counts_and_hashes_match_regex_reference(spark, sample_root):
    patterns = {
        "assign": (
            r"(?ai:password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)",
            8,
        ),
        "access": ("(AKIA[A-Z0-9]+)", 16),
        "hex": ("([0-9a-f]+)", 32),
    }
    actual = sorted(jobs.secret_findings(spark, str(sample_root / "sf0.01")).collect())
    for row, document in zip(actual, sample_documents(sample_root), strict=True):
        matches = [
            (kind, match)
            for kind in patterns
            for match in re.finditer(patterns[kind][0], document["text"])
        ]
        spans = [
            (kind, *match.span())
            for kind, match in matches
            if len(match[1]) >= patterns[kind][1]
        ]
        serialized = ",".join(
            f"{kind}:{start}:{end}"
            for kind, start, end in sorted(spans, key=lambda span: span[1])
        )
        counts = [sum(span[0] == kind for span in spans) for kind in patterns]
        assert row[:5] == (
            document["doc_id"],
            *counts,
            sha256(serialized.encode()).hexdigest(),
        )


def test_source_mix_approximates_targets_with_whole_document_copies(spark, sample_root):
    documents = sample_documents(sample_root)
    sizes = Counter()
    sampled = Counter()
    targets = {}
    actual = sorted(jobs.source_mix(spark, str(sample_root / "sf0.01")).collect())
    for row, document in zip(actual, documents, strict=True):
        assert row.size == len(corpus.split_words(document["text"])) and row.taken in [
            n * row.size for n in range(4)
        ]
        sizes[document["source"]] += row.size
        sampled[document["source"]] += row.taken
        targets[document["source"]] = row.target
    assert [row.source_size for row in actual] == [
        sizes[document["source"]] for document in documents
    ]
    assert sum(targets.values()) == pytest.approx(sizes.total()) and dict(
        sampled
    ) == pytest.approx(targets, rel=0.01)


def test_toxicity_has_high_recall_and_low_false_positive_rate_on_held_out_set(
    spark, sample_root
):
    labels = spark.read.parquet(str(sample_root / "sf0.1/labels.parquet"))
    held_out = (
        jobs.toxicity_scores(spark, str(sample_root / "sf0.1"))
        .where("held_out")
        .join(labels, "doc_id")
    )
    positive_rates = dict(held_out.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01


def test_similar_vectors_meets_recall_target(spark, sample_root):
    table = pq.read_table(sample_root / "sf0.1/embeddings.parquet").sort_by("vec_id")
    ids = table["vec_id"].to_numpy()
    vectors = np.array(table["embedding"].to_pylist())
    expected = {
        (query_id, vec_id)
        for query_id, query_vector in zip(ids[ids % 100 == 0], vectors[ids % 100 == 0])
        for vec_id in ids[
            np.argsort(np.linalg.norm(vectors - query_vector, axis=1))[1:11]
        ]
    }
    actual = {
        (row.query_id, row.vec_id)
        for row in jobs.similar_vectors(spark, str(sample_root / "sf0.1")).collect()
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_mixing_scanning_and_chat_formatting_use_no_python_udfs(
    spark, sample_root, capsys
):
    data_dir = str(sample_root / "sf0.001")
    chats = format_chats(spark.read.parquet(f"{data_dir}/conversations.parquet"))
    for df in (
        jobs.source_mix(spark, data_dir),
        jobs.secret_findings(spark, data_dir),
        chats,
    ):
        df.explain()
    plans = capsys.readouterr().out
    assert not any(node in plans for node in ("EvalPython", "InPandas", "InArrow"))


def test_each_pipeline_stage_consumes_previous_stage_output(
    spark, sample_root, vocabulary, out_dir
):
    data_dir = str(sample_root / "sf0.01")
    encoded = corpus_pipeline.run_pipeline(spark, data_dir, out_dir)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    nontoxic, deduped, redacted, mixed = (
        spark.read.parquet(f"{out_dir}/{n}") for n, _ in corpus_pipeline.STAGES[:-1]
    )
    assert (
        nontoxic.dtypes
        == deduped.dtypes
        == redacted.dtypes
        == mixed.dtypes
        == docs.dtypes
    )

    def count_texts(df, column="text"):
        return Counter(map(tuple, df.select("doc_id", column).collect()))

    dropped = spark.read.parquet(f"{data_dir}/labels.parquet").join(
        nontoxic, "doc_id", "left_anti"
    )
    assert {row.toxic for row in dropped.collect()} == {1}
    groups = corpus.brute_force_near_duplicates(dict(count_texts(nontoxic).keys()), 5)
    kept_ids = [doc_id for doc_id, *_, is_kept in groups if is_kept]
    assert (
        sorted(row.doc_id for row in deduped.collect())
        == sorted(row.doc_id for row in redacted.collect())
        == kept_ids
    )
    secret_free = scan_secrets(deduped).where("size(secrets) = 0")
    assert (
        count_texts(deduped) & count_texts(redacted)
        == count_texts(secret_free)
        != count_texts(deduped)
    )
    assert (
        scan_secrets(redacted)
        .where("size(secrets) > 0 OR n_chars != length(text)")
        .isEmpty()
    )
    assert count_texts(mixed).keys() < count_texts(redacted).keys() and set(
        count_texts(mixed).values()
    ) == {1, 2, 3}
    assert count_texts(decode_ids(encoded, vocabulary), "decoded") == count_texts(mixed)


@pytest.mark.parametrize(
    "texts", [[], [*corpus.EDGE_CASE_TEXTS, "word " * 200_000]], ids=["empty", "odd"]
)
def test_pipeline_handles_empty_input_edge_cases_and_extra_columns(
    spark, tmp_path, texts
):
    rows = [*enumerate(texts), *enumerate(texts), *((None, text) for text in texts[:2])]
    extra_cols = [f"'mine' AS {name}" for name in ("decoded", "ids", "lossless")]
    docs = corpus.documents(spark, rows, clashing=True).selectExpr(
        "*", "cast(NULL AS long) AS n_chars", *extra_cols
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    docs.selectExpr("doc_id", "nullif(0, doc_id) AS toxic").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    encoded = (
        corpus_pipeline.run_pipeline(spark, str(tmp_path)).sort("doc_id").collect()
    )
    assert [row.doc_id for row in encoded] == [None] * len(texts[:2]) + list(
        range(len(texts))
    )
    assert corpus.has_clashing_columns(encoded)
    assert all(
        row.decoded == "mine" and row.lossless is True and len(row.ids) == row.n_tokens
        for row in encoded
    )
