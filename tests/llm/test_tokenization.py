from __future__ import annotations

import os
import random
import sys
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from platewise.llm.inputs import VOCABULARY_FILE
from platewise.llm.merges import ID_TYPE, MergeTable
from platewise.llm.tokenization import Vocabulary, decode_ids, encode_texts, round_trip
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)))


@pytest.mark.parametrize("packed", [False, True])
def test_token_ids_match_tokenizers_library_and_round_trip(
    spark, vocabulary, tokenizer, packed
):
    rng = random.Random(0)
    fragments = [*" \n\t\r\x1c\x85\xa0'sltd09aé中🙂-=!", "  ", "the", "ing", "'ll"]
    fragments += ["<|endoftext|>", "<|endof", "e\u0301", "½"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(2000)
    ] + EDGE_CASE_TEXTS * 2
    texts += [
        "a" * 100_001,
        "".join(rng.choices("etaoin", k=100_000)),
        " ".join(corpus.generate_words(0, 300_000)),
    ]
    docs = documents(spark, [(None, text) for text in texts], clashing=True).selectExpr(
        "*", "1 AS ids"
    )
    rows = decode_ids(encode_texts(docs, vocabulary, packed), vocabulary).collect()
    assert rows == round_trip(docs, vocabulary, packed).collect()
    assert len(rows) == len(texts) and corpus.has_clashing_columns(rows)
    for row in rows:
        ids = np.frombuffer(row.ids, ID_TYPE).tolist() if packed else row.ids
        assert ids == tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == (row.text or "")


def test_splitting_matches_tokenizers_library_for_all_unicode_letters_and_numbers(
    spark, vocabulary, tokenizer
):
    chars = regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1))))
    # The contraction "'s" stays in one piece only if the preceding character is classified as a letter or number.
    texts = [
        "'s ".join(chars[start : start + 16]) + "'s"
        for start in range(0, len(chars), 16)
    ]
    rows = encode_texts(documents(spark, enumerate(texts)), vocabulary).collect()
    expected = tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [row.doc_id for row in rows if row.ids != expected[row.doc_id].ids] == []


def test_falls_back_to_bpe_merges_only_for_incorrect_proposals(vocabulary, monkeypatch):
    table = MergeTable(vocabulary.tokens, vocabulary.merges)
    rng = random.Random(1)
    words = [
        b" the",
        b" unbelievably",
        *("".join(rng.choices("aeinrst", k=7)).encode() for _ in range(500)),
    ]
    ids, word_indices = table.propose(words)
    mismatched_words = [
        word
        for n, word in enumerate(words)
        if ids[word_indices == n].tolist() != table.merge(word)
    ]
    merged_words = []
    monkeypatch.setattr(
        table, "merge_all", lambda failed_words: merged_words.extend(failed_words) or []
    )
    table.encode(words)
    assert merged_words == mismatched_words and 0 < len(mismatched_words) < len(words)


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 99), st.integers(0, 99)), max_size=14))
def test_pair_validation_matches_bpe_merges_for_small_vocabularies(index_pairs):
    tokens = {byte: bytes([byte]) for byte in range(256)}
    merges = []
    mergeable_ids = list(b"ab")
    for left, right in (
        [mergeable_ids[index % len(mergeable_ids)] for index in pair]
        for pair in index_pairs
    ):
        if tokens[left] + tokens[right] not in tokens.values():
            mergeable_ids.append(len(tokens))
            merges.append((left, right, len(tokens)))
            tokens[len(tokens)] = tokens[left] + tokens[right]
    table = MergeTable(tokens, merges)
    words = [
        bytes(word) for length in range(1, 8) for word in product(b"ab", repeat=length)
    ]
    assert [
        np.frombuffer(ids, ID_TYPE).tolist() for ids in table.encode(words)
    ] == list(map(table.merge, words))


def test_decode_handles_partial_characters_unknown_ids_and_nulls(
    spark, vocabulary, tokenizer
):
    partial_char_ids = tokenizer.encode("🙂").ids[:1]
    rows = [
        (0, partial_char_ids),
        (1, [64, None, -5, 10**9, 50256]),
        (2, None),
        (3, []),
    ]
    decoded_df = decode_ids(
        corpus.table(spark, {"n": pa.int32(), "ids": pa.list_(pa.int32())}, rows),
        vocabulary,
    )
    texts = [row.decoded for row in decoded_df.sort("n").collect()]
    assert texts == [tokenizer.decode(partial_char_ids), "a<|endoftext|>", "", ""]


def test_empty_input_returns_empty_result(spark, vocabulary):
    assert (
        decode_ids(encode_texts(documents(spark, []), vocabulary), vocabulary).collect()
        == []
    )


def test_rejects_non_byte_level_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
