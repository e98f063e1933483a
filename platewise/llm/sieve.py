"""Join a corpus with results for a subset of its documents, without shuffling the text of all the others.

The results grow with the corpus, so they are never broadcast. Instead, a blocked Bloom filter of their keys, capped at
``MAX_SIEVE_BYTES``, is broadcast, and only rows that pass it enter the join. It uses only built-in Spark functions.
Beyond its capacity of about 20 million keys, the false positive rate rises but the join result stays the same.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    broadcast,
    coalesce,
    col,
    conv,
    explode,
    getbit,
    lit,
    pmod,
    shiftright,
    substring,
    xxhash64,
)

from platewise.session import materialize

MAX_SIEVE_BYTES = 32 << 20
MATCHED_COLUMN = "_listed"

# Size of the bitmaps produced by Spark's ``bitmap_construct_agg``.
_BLOCK_BITS = 1 << 15
_BITS_PER_KEY = 12
_NUM_PROBES = 3


def sifted(df: DataFrame, keys_df: DataFrame, key: Column | str) -> DataFrame:
    """Add ``MATCHED_COLUMN``: true where ``key`` occurs in the stored ``keys_df``, with about 1% false positives."""
    num_blocks = max(
        min(
            -(-keys_df.count() * _BITS_PER_KEY // _BLOCK_BITS),
            8 * MAX_SIEVE_BYTES // _BLOCK_BITS,
        ),
        1,
    )
    block = pmod(xxhash64(key), lit(num_blocks))
    bits = [
        pmod(xxhash64(key, lit(probe)), lit(_BLOCK_BITS))
        for probe in range(_NUM_PROBES)
    ]
    bloom_filter = materialize(
        keys_df.select(block.alias("_block"), explode(array(*bits)).alias("bit"))
        .groupBy("_block")
        .agg(bitmap_construct_agg("bit").alias("_bitmap"))
    )
    might_contain = coalesce(reduce(and_, map(_is_bit_set, bits)), lit(False))
    probed = df.join(broadcast(bloom_filter), block == col("_block"), "left")
    return probed.withColumn(MATCHED_COLUMN, might_contain).drop("_block", "_bitmap")


def bloom_filter_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an ``inner``, ``left_semi`` or ``left`` join with the stored ``right``, prefiltering on the first join key."""
    flagged = sifted(left, right, on[0])
    joined = (
        flagged.filter(MATCHED_COLUMN).drop(MATCHED_COLUMN).join(right, list(on), how)
    )
    if how != "left":
        return joined
    return joined.unionByName(
        flagged.filter(~col(MATCHED_COLUMN)).drop(MATCHED_COLUMN),
        allowMissingColumns=True,
    )


def _is_bit_set(bit: Column) -> Column:
    byte = substring("_bitmap", (shiftright(bit, 3) + 1).cast("int"), 1)
    return getbit(conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int")) == 1
