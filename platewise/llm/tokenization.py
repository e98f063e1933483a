"""Encode and decode texts with a byte-level BPE vocabulary. No shuffle is required."""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from platewise.llm.arrays import counts_to_offsets, to_list_array
from platewise.llm.merges import ID_TYPE, MergeTable
from platewise.llm.words import chunks, to_utf8_bytes

MAX_CACHED_WORDS = 300_000

# Pre-tokenization pattern for byte-level BPE. Merges never cross word boundaries.
_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Code points missing from Arrow's Unicode tables. Regex engines disagree on which of them are letters.
_RECENT_CODE_POINT_PATTERN = r"[^\p{L}\p{M}\p{N}\p{P}\p{S}\p{Z}\p{Cc}\p{Cf}\p{Co}]"
# Bytes that map to themselves in a vocabulary file. The rest map to code points starting at 256.
_PRINTABLE_BYTES = frozenset(
    chain(range(0x21, 0x7F), range(0xA1, 0xAD), range(0xAE, 0x100))
)


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes by ID, merges as ``(left, right, merged)`` IDs in priority order, and special token IDs."""

    tokens: dict[int, bytes]
    merges: list[tuple[int, int, int]]
    specials: dict[str, int]

    @classmethod
    def load(cls, path: str | Path) -> Vocabulary:
        """Load a ``tokenizer.json`` file, which only needs to exist on the driver."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        added_tokens = spec["added_tokens"]
        unsupported_options = [
            spec["normalizer"],
            pre_tokenizer.get("add_prefix_space"),
            not pre_tokenizer.get("use_regex", True),
            *map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            ),
            *(
                token[option]
                for token in added_tokens
                for option in ("single_word", "lstrip", "rstrip")
            ),
        ]
        if (model.get("type"), pre_tokenizer.get("type")) != (
            "BPE",
            "ByteLevel",
        ) or any(unsupported_options):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")

        code_points = count(256)
        char_to_byte = {
            chr(byte if byte in _PRINTABLE_BYTES else next(code_points)): byte
            for byte in range(256)
        }
        ids = model["vocab"]
        specials = {token["content"]: token["id"] for token in added_tokens}
        merge_pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        return cls(
            {
                token_id: bytes(map(char_to_byte.get, token))
                for token, token_id in ids.items()
                if token not in specials
            },
            [(ids[left], ids[right], ids[left + right]) for left, right in merge_pairs],
            specials,
        )


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, packed: bool = False
) -> DataFrame:
    """Add or replace ``ids``: an array of token IDs or, if ``packed``, their little-endian uint32 bytes.

    Texts are not truncated and no tokens are added; special tokens in a text are encoded as their IDs. Null or
    empty texts yield no IDs. Only ``text`` is read, so other columns are unconstrained and duplicate rows are
    allowed. Empty input returns an empty result.
    """

    @arrow_udf("binary" if packed else "array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from _Encoder(vocabulary).encode(batches, packed)

    return docs.withColumn("ids", encode("text"))


def decode_ids(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``decoded``, the text decoded from packed or unpacked ``ids``, keeping special tokens.

    Null decodes to an empty string, null and unknown IDs are skipped, and invalid UTF-8 becomes U+FFFD.
    """

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(_Decoder(vocabulary).decode, batches)

    return df.withColumn("decoded", decode("ids"))


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, packed: bool = False
) -> DataFrame:
    """Apply ``encode_texts`` and then ``decode_ids`` using one Python worker per task instead of two."""

    @arrow_udf(f"struct<ids: {'binary' if packed else 'array<int>'}, decoded: string>")
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _Decoder(vocabulary)
        for ids in _Encoder(vocabulary).encode(batches, packed):
            yield pa.StructArray.from_arrays(
                [ids, decoder.decode(ids)], ["ids", "decoded"]
            )

    result_df = docs.withColumn("ids", encode_and_decode("text"))
    return result_df.withColumns(
        {name: col("ids")[name] for name in ("ids", "decoded")}
    )


class _Decoder:
    def __init__(self, vocabulary: Vocabulary) -> None:
        id_to_bytes = vocabulary.tokens | {
            token_id: text.encode() for text, token_id in vocabulary.specials.items()
        }
        self._unknown = max(id_to_bytes) + 1
        self._spellings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(self._unknown + 1)]
        )

    def decode(self, batch: pa.Array) -> pa.Array:
        id_lists = (
            batch if pa.types.is_list(batch.type) else _unpack_ids(to_utf8_bytes(batch))
        )
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        tokens = self._spellings.take(
            np.where((ids < 0) | (ids > self._unknown), self._unknown, ids)
        )
        offsets = counts_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        joined = pc.binary_join(to_list_array(tokens, offsets), b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())


class _Encoder:
    """Encodes each distinct word in a chunk once and keeps a bounded cache of words for later chunks."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._table = MergeTable(vocabulary.tokens, vocabulary.merges)
        self._specials = {
            text: np.array(token_id, ID_TYPE).tobytes()
            for text, token_id in vocabulary.specials.items()
        }
        special_patterns = map(
            regex.escape, sorted(self._specials, key=len, reverse=True)
        )
        self._split_at_specials = regex.compile(
            f"({'|'.join(special_patterns) or '(?!)'})"
        ).split
        self._find_words = regex.compile(_WORD_PATTERN).findall
        self._slow_splitter = Split(Regex(_WORD_PATTERN), "isolated")
        self._known = dict(self._specials)

    def encode(self, batches: Iterator[pa.Array], packed: bool) -> Iterator[pa.Array]:
        for texts in chain.from_iterable(map(chunks, batches)):
            encoded = self._packed_ids(texts)
            yield pa.array(encoded, pa.binary()) if packed else _unpack_ids(encoded)

    def _packed_ids(self, texts: pa.Array) -> list[bytes]:
        if len(self._known) > MAX_CACHED_WORDS:
            self._known = dict(self._specials)
        has_recent_code_points = pc.match_substring_regex(
            texts, _RECENT_CODE_POINT_PATTERN
        )
        words_per_text = list(
            map(self._words, texts.to_pylist(), has_recent_code_points.to_pylist())
        )
        uncached_words = list(set().union(*words_per_text).difference(self._known))
        self._known.update(
            zip(
                uncached_words,
                self._table.encode([word.encode() for word in uncached_words]),
            )
        )
        return [
            b"".join(map(self._known.__getitem__, words)) for words in words_per_text
        ]

    def _words(self, text: str, has_recent_code_points: bool) -> list[str]:
        find_words = (
            self._find_recent_words if has_recent_code_points else self._find_words
        )
        words = []
        for segment in self._split_at_specials(text):
            words += [segment] if segment in self._specials else find_words(segment)
        return words

    def _find_recent_words(self, text: str) -> list[str]:
        """Pre-tokenize with the reference ``tokenizers`` library to match its Unicode tables. Several times slower."""
        return [word for word, _ in self._slow_splitter.pre_tokenize_str(text)]


def _unpack_ids(packed: list[bytes]) -> pa.ListArray:
    ids = np.frombuffer(b"".join(packed), ID_TYPE).astype(np.int32)
    return to_list_array(
        ids, counts_to_offsets([len(row) for row in packed]) // ID_TYPE.itemsize
    )
