"""Report jobs, each applying one corpus operator to a full table in an input directory.

Reports contain hashes instead of texts so that runs are cheap to compare; the operators return the full texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from platewise.llm.byte_pairs import encode_and_decode
from platewise.llm.conversation_repair import audit_conversations
from platewise.llm.credentials import DETECTORS, scan_secrets
from platewise.llm.de_bruijn import remove_repeated_paths
from platewise.llm.inputs import (
    is_held_out,
    load_ranks,
    load_vocabulary,
    read_table,
    rotating_weights,
    train_toxicity_model,
)
from platewise.llm.mixing import plan_mix
from platewise.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from platewise.llm.neighbours import find_nearest_neighbours
from platewise.llm.passages import normalize_whitespace
from platewise.llm.spelling import (
    count_words,
    group_spellings,
    extract_word_occurrences,
)
from platewise.llm.suffix_array import remove_repeated_suffixes
from platewise.llm.tokenization import round_trip
from platewise.llm.toxicity import score_toxicity


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag the 20% whose labels were held out from training."""
    scored = score_toxicity(
        read_table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 4
) -> DataFrame:
    """Label each document with the smallest id in its near-duplicate cluster, which is the document to keep."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words)
    )


def source_mix(spark: SparkSession, data_dir: str, max_copies: int = 3) -> DataFrame:
    """Report the number of words sampled from each document in a corpus-sized mix using ``rotating_weights``."""
    plan = plan_mix(
        read_table(spark, data_dir, "documents"),
        rotating_weights,
        max_copies=max_copies,
    )
    return plan.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def similar_vectors(
    spark: SparkSession, data_dir: str, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Search all embeddings for the ``k`` nearest neighbours of those whose id is a multiple of ``query_every``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % query_every == 0), k
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and hash each document's high-confidence secret findings, and list them with the linked weak ones."""

    def format_spans(findings: Column) -> Column:
        labels = transform(
            findings,
            lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return array_join(labels, ",")

    def count_findings(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return scan_secrets(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *[count_findings(detector.kind) for detector in DETECTORS if not detector.weak],
        sha2(format_spans(F.filter("secrets", lambda span: ~span["weak"])), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Encode and decode every document, reporting its token count and hashes of the token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return _build_token_report(
        round_trip(docs, load_vocabulary(vocabulary_path), packed=True)
    )


def byte_round_trip(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Build the ``token_round_trip`` report from a BPE ranks file, treating special tokens as ordinary text."""
    return _build_token_report(
        encode_and_decode(
            read_table(spark, data_dir, "documents"), load_ranks(ranks_path)
        )
    )


def conversation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each conversation's errors and report the minimum-cost edits that make its roles alternate."""
    return audit_conversations(read_table(spark, data_dir, "conversations"))


def spelling_variants(
    spark: SparkSession, data_dir: str, min_length: int = 6, min_count: int = 5
) -> DataFrame:
    """Map each word in the corpus to a much more frequent spelling at edit distance 1, if there is one."""
    occurrences = extract_word_occurrences(
        read_table(spark, data_dir, "documents"), min_length
    )
    return group_spellings(count_words(occurrences, min_length, min_count))


def repeated_path_removal(
    spark: SparkSession, data_dir: str, window: int = 50
) -> DataFrame:
    """Summarize each document after removing the duplicate passages found by De Bruijn graph compaction."""
    return _build_removal_report(
        remove_repeated_paths(read_table(spark, data_dir, "documents"), window)
    )


def repeated_suffix_removal(
    spark: SparkSession, data_dir: str, window: int = 50
) -> DataFrame:
    """Summarize each document after removing the duplicate passages found by a sparse suffix array."""
    return _build_removal_report(
        remove_repeated_suffixes(read_table(spark, data_dir, "documents"), window)
    )


def _build_token_report(encoded: DataFrame) -> DataFrame:
    return encoded.selectExpr(
        "doc_id",
        "octet_length(ids) DIV 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def _build_removal_report(deduplicated: DataFrame) -> DataFrame:
    digest = sha2(normalize_whitespace("kept_text"), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )
