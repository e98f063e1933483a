"""DataFrame and column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    concat,
    decode,
    encode,
    lit,
    octet_length,
    regexp_count,
    sha2,
    struct,
    substring,
    to_json,
    transform,
    unhex,
)

from platewise.llm.words import WORD_PATTERN, chunks

MAX_BROADCAST_BYTES = 32 << 20

# The decoder strips one leading byte order mark, so one is prepended to each slice to preserve its content.
_UTF32_BOM = b"\x00\x00\xfe\xff"


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to bounded chunks of whole texts, treating null as empty."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in chunks(texts)])

    return arrow_udf(apply, result_type)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its size as JSON is at most ``MAX_BROADCAST_BYTES``.

    Larger DataFrames are returned unchanged, to be shuffled.
    """
    (size_bytes,) = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()
    return broadcast(df) if (size_bytes or 0) <= MAX_BROADCAST_BYTES else df


def packed(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Pack all input columns into a ``row`` struct to avoid name collisions, and select ``columns`` alongside it."""
    return df.select(struct("*").alias("row"), *columns)


def unpack_row(df: DataFrame, **result_cols: Column) -> DataFrame:
    """Unpack the ``row`` struct and add ``result_cols``, replacing any columns of the same name."""
    original_cols = {
        name.lower(): F.col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    return df.select(
        *(
            original_cols | {name: col.alias(name) for name, col in result_cols.items()}
        ).values()
    )


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def text_digest(text: Column | str) -> Column:
    """Return a SHA-256 ``digest`` that is safe to compare in place of the text, treating null as empty."""
    return unhex(sha2(null_to_empty(text), 256)).alias("digest")


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return regexp_count(null_to_empty(text), lit(WORD_PATTERN)).cast("long")


def text_slices(text: Column, spans: Column) -> Column:
    """Extract the substring for each ``(start, end)`` span of code points.

    ``substring`` scans from the start of the text for every span, which is quadratic for a long text with
    many spans. Encoding the text once as fixed-width UTF-32 makes each slice linear in its own length.
    """

    def extract_span(utf32_bytes: Column, span: Column) -> Column:
        span_bytes = substring(
            utf32_bytes, 4 * span["start"] + 1, 4 * (span["end"] - span["start"])
        )
        return decode(concat(lit(_UTF32_BOM), span_bytes), "UTF-32")

    encoded_array = array(encode(text, "UTF-32"))
    return transform(
        encoded_array,
        lambda utf32_bytes: transform(
            spans, lambda span: extract_span(utf32_bytes, span)
        ),
    )[0]
