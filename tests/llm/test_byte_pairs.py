"""Test byte-level BPE encoding against tiktoken, the library that defines the rank file format."""

from __future__ import annotations

import hashlib
import os
import random
import struct
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from platewise.llm import byte_pairs
from platewise.llm.byte_pairs import (
    SPLIT_PATTERN,
    ByteRanks,
    decode_to_bytes,
    encode_and_decode,
    encode_by_ranks,
)
from platewise.llm.inputs import load_ranks, read_table
from platewise.llm.jobs import byte_round_trip
from platewise.llm.rank_queue import RankQueue
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, has_clashing_columns, table


def expected_ids(vocabulary: ByteRanks, texts: list[str | None]) -> list[list[int]]:
    encoding = tiktoken.Encoding(
        "plain",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return [encoding.encode_ordinary(text or "") for text in texts]


def assert_round_trip(spark, vocabulary: ByteRanks, texts: list[str | None]) -> None:
    docs = documents(spark, enumerate(texts), clashing=True).selectExpr(
        "*", "0 AS ids", "0 AS decoded"
    )
    rows = sorted(
        decode_to_bytes(encode_by_ranks(docs, vocabulary), vocabulary).collect()
    )
    assert [row.ids for row in rows] == expected_ids(vocabulary, texts)
    assert [bytes(row.decoded) for row in rows] == [
        (text or "").encode() for text in texts
    ]
    assert has_clashing_columns(rows)


def test_rank_queue_pops_buckets_in_rank_order_across_levels():
    queue = RankQueue(300_000)
    ranks = [299_999, 64, 0, 4096, 63, 262_144, 64]
    for position, rank in enumerate(ranks):
        queue.push(rank, np.array([position]))
    popped = [queue.pop() for _ in set(ranks)]
    assert [rank for rank, _ in popped] == sorted(set(ranks)) and not queue
    assert popped[2][1].tolist() == [1, 6]


@pytest.mark.parametrize(
    "file", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_encoding_matches_tiktoken_for_edge_cases_and_long_pre_tokens(
    spark, tiny_batches, monkeypatch, file
):
    monkeypatch.setattr(byte_pairs, "BULK_BYTES", 5000)
    rng = random.Random(0)
    unicode_sample = "".join(
        f"{chr(code_point)}'s" for code_point in range(0xE000, 0x34000, 7)
    )
    fuzzed = ["".join(rng.choices("ab '\n\tsé1٣.🙂\x1c\x85", k=60)) for _ in range(60)]
    long_texts = [
        "a" * 100_001,
        " " * 30_000 + "x",
        "=-" * 20_000,
        "".join(rng.choices("ethans", k=100_000)),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "I'll say <|endoftext|> it's  done",
        unicode_sample,
        *fuzzed,
        *long_texts,
    ]
    assert_round_trip(
        spark, ByteRanks.load(Path(os.environ["TOKENIZER_DIR"], file)), texts
    )


def test_handles_merges_that_create_lower_rank_pairs_or_unreachable_tokens(spark):
    rng = random.Random(1)
    tokens = [
        bytes(letters)
        for length in range(2, 6)
        for letters in product(b"ab", repeat=length)
    ]
    ranked_tokens = [bytes([byte]) for byte in range(256)] + rng.sample(tokens, 45)
    texts = ["".join(rng.choices("aab", k=rng.randrange(1, 40))) for _ in range(400)]
    assert_round_trip(
        spark,
        ByteRanks({token: rank for rank, token in enumerate(ranked_tokens)}),
        texts,
    )


def test_decoding_skips_invalid_ids_and_preserves_partial_utf8(spark):
    vocabulary = load_ranks()
    df = table(
        spark,
        {"ids": pa.list_(pa.int32())},
        [[None], [[]], [[None, -1, vocabulary.ranks[b"\xc3"], 10**6]]],
    )
    assert [
        bytes(row.decoded) for row in decode_to_bytes(df, vocabulary).collect()
    ] == [b"", b"", b"\xc3"]


def test_handles_empty_input_and_null_text(spark):
    vocabulary = load_ranks()
    assert encode_and_decode(documents(spark, []), vocabulary).collect() == []
    (row,) = encode_and_decode(documents(spark, [(None, None)]), vocabulary).collect()
    assert row.ids == row.decoded == b""


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        ByteRanks({b"a": 0})


def test_report_hashes_token_ids_and_decoded_bytes(spark, sample_root):
    data_dir = str(sample_root / "sf0.01")
    doc_ids, texts = zip(
        *sorted(
            read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
        )
    )
    packed = [
        struct.pack(f"<{len(tokens)}I", *tokens)
        for tokens in expected_ids(load_ranks(), texts)
    ]
    assert sorted(byte_round_trip(spark, data_dir).collect()) == [
        (
            doc_id,
            len(tokens) // 4,
            hashlib.sha256(tokens).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, tokens, text in zip(doc_ids, packed, texts)
    ]
