"""Byte-level BPE encoding and decoding based on a rank file. No shuffle is required.

Each task pre-tokenizes a few megabytes of text at a time and merges the distinct pre-tokens in one rank queue.
"""

from __future__ import annotations

import base64
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import accumulate, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from platewise.llm.arrays import counts_to_offsets, to_list_array
from platewise.llm.rank_queue import PairRanks, merge_pretokens
from platewise.llm.words import chunks

# Each rank in use costs one queue iteration regardless of how often it occurs, so texts are merged in large batches.
BULK_BYTES = 6 << 20

# The rank files' pre-tokenization pattern, and a representative character for each Unicode class it uses.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_CLASS_MEMBERS = {r"\p{L}": "x", r"\p{N}": "0"}
_UNCLASSIFIED_CHAR = "#"

_PACKED_ID_DTYPE = np.dtype("<u4")


@dataclass(frozen=True)
class ByteRanks:
    """A vocabulary mapping each token's bytes to its rank, which is both its id and its merge priority."""

    ranks: dict[bytes, int]

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )

    @classmethod
    def load(cls, path: str | Path) -> ByteRanks:
        """Load a ``.tiktoken`` file, which only needs to exist on the driver."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
        )

    def spellings(self) -> pa.Array:
        """Return the token bytes indexed by id, with empty bytes for unused ids."""
        tokens = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [tokens.get(rank, b"") for rank in range(max(tokens) + 1)], pa.binary()
        )


def encode_by_ranks(docs: DataFrame, vocabulary: ByteRanks) -> DataFrame:
    """Add or replace ``ids`` with the token ids of the full ``text``. Special tokens are encoded as ordinary text.

    Null or empty text yields no ids. Only ``text`` is read, so other columns are unconstrained and duplicate
    rows get the same ids. Pre-tokens have no length limit. Empty input produces empty output.
    """
    encoder = _Encoder(vocabulary)

    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from encoder.encode(batches)

    return docs.withColumn("ids", encode("text"))


def decode_to_bytes(df: DataFrame, vocabulary: ByteRanks) -> DataFrame:
    """Add or replace ``decoded`` with the bytes of the ``ids`` array, which may end mid-character.

    A null array yields empty bytes, and null or unknown ids are skipped.
    """
    token_bytes = vocabulary.spellings()

    @arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return _ids_to_bytes(token_bytes, ids)

    return df.withColumn("decoded", decode("ids"))


def encode_and_decode(docs: DataFrame, vocabulary: ByteRanks) -> DataFrame:
    """Encode and decode in one Python worker per task. ``ids`` is packed as little-endian uint32 values."""
    encoder = _Encoder(vocabulary)

    @arrow_udf("struct<ids: binary, decoded: binary>")
    def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in encoder.encode(batches):
            yield pa.StructArray.from_arrays(
                [_pack_ids(ids), _ids_to_bytes(encoder.spellings, ids)],
                ["ids", "decoded"],
            )

    round_trip_df = docs.withColumn("ids", round_trip("text"))
    return round_trip_df.withColumns(
        {name: col("ids")[name] for name in ("ids", "decoded")}
    )


class _Encoder:
    def __init__(self, vocabulary: ByteRanks) -> None:
        self.spellings = vocabulary.spellings()
        self._pairs = PairRanks(vocabulary.ranks)
        self._pattern = regex.compile(SPLIT_PATTERN)
        self._stand_ins = _stand_ins()
        self._disputed = (
            f"[{''.join(map(chr, self._stand_ins))}]" if self._stand_ins else r"\b\B"
        )

    def encode(self, batches: Iterator[pa.Array]) -> Iterator[pa.ListArray]:
        buffered_chunks, buffered_bytes = [], 0
        for texts in chain.from_iterable(map(chunks, batches)):
            needs_substitution = pc.match_substring_regex(
                texts, self._disputed
            ).to_pylist()
            buffered_chunks.append(
                pa.array(
                    list(map(self._split, texts.to_pylist(), needs_substitution)),
                    pa.list_(pa.binary()),
                )
            )
            buffered_bytes += texts.nbytes
            if buffered_bytes >= BULK_BYTES:
                yield from self._merged(buffered_chunks)
                buffered_chunks, buffered_bytes = [], 0
        yield from self._merged(buffered_chunks)

    def _split(self, text: str, needs_substitution: bool) -> list[str]:
        if not needs_substitution:
            return self._pattern.findall(text)
        offsets = accumulate(
            map(len, self._pattern.findall(text.translate(self._stand_ins))), initial=0
        )
        return [text[start:end] for start, end in pairwise(offsets)]

    def _merged(self, buffered_chunks: list[pa.ListArray]) -> Iterator[pa.ListArray]:
        """Apply BPE merges to chunks of pre-tokenized texts and yield the token ids for each chunk."""
        if not buffered_chunks:
            return
        pretokens = pa.concat_arrays(
            [chunk.values for chunk in buffered_chunks]
        ).dictionary_encode()
        distinct = pretokens.dictionary
        offsets = counts_to_offsets(pc.binary_length(distinct).to_numpy())
        data = np.frombuffer(distinct.buffers()[2] or b"", np.uint8, offsets[-1])
        merged_ids = to_list_array(*merge_pretokens(self._pairs, data, offsets))
        # A pre-token found in the vocabulary maps directly to its id, even if no merge sequence produces it.
        exact_ids = pc.index_in(distinct, self.spellings)
        pretoken_ids = pc.if_else(
            exact_ids.is_valid(),
            to_list_array(exact_ids, np.arange(len(exact_ids) + 1)),
            merged_ids,
        )
        for chunk, start in zip(
            buffered_chunks,
            counts_to_offsets([len(chunk.values) for chunk in buffered_chunks]),
        ):
            ids = pretoken_ids.take(pretokens.indices.slice(start, len(chunk.values)))
            yield to_list_array(
                ids.values, ids.offsets.to_numpy()[chunk.offsets.to_numpy()]
            )


@cache
def _stand_ins() -> dict[int, str]:
    """Map each code point that ``regex`` and ``tiktoken`` classify differently to a substitute they agree on.

    The two use different Unicode versions. Given a character class as its pattern, ``tiktoken`` drops all other characters.
    """
    all_chars = "".join(
        map(chr, chain(range(0xD800), range(0xE000, sys.maxunicode + 1)))
    )
    single_byte_ranks = {bytes([byte]): byte for byte in range(256)}
    substitutions = {}
    for pattern, representative in _CLASS_MEMBERS.items():
        encoding = tiktoken.Encoding(
            "class",
            pat_str=pattern,
            mergeable_ranks=single_byte_ranks,
            special_tokens={},
        )
        tiktoken_chars = set(encoding.decode(encoding.encode_ordinary(all_chars)))
        regex_chars = set(regex.findall(pattern, all_chars))
        substitutions = (
            dict.fromkeys(regex_chars - tiktoken_chars, _UNCLASSIFIED_CHAR)
            | substitutions
            | dict.fromkeys(tiktoken_chars - regex_chars, representative)
        )
    return str.maketrans(dict(sorted(substitutions.items())))


def _ids_to_bytes(token_bytes: pa.Array, id_lists: pa.ListArray) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    tokens = token_bytes.take(
        pa.array(ids, mask=(ids < 0) | (ids >= len(token_bytes)))
    ).fill_null(b"")
    return pc.binary_join(
        to_list_array(
            tokens,
            counts_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy()),
        ),
        b"",
    )


def _pack_ids(id_lists: pa.ListArray) -> pa.Array:
    ids = id_lists.values.to_numpy().astype(_PACKED_ID_DTYPE)
    return pa.array(
        [
            ids[start:end].tobytes()
            for start, end in pairwise(id_lists.offsets.to_pylist())
        ],
        pa.binary(),
    )
