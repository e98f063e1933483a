"""Apply a chat template to conversations with typed content parts, using only built-in Spark functions.

Each turn is rendered as ``<|im_start|>role<|im_sep|>content<|im_end|>`` plus a newline. A visitor flattens the
content: text is escaped, and each image, audio clip or document becomes a numbered placeholder such as
``<|image_2|>`` with a reference and the number of tokens that a model's processor will expand it to.

Every special token starts with ``<|``, so escaping inserts an extra backslash between ``<`` and ``|``.
This is reversible, leaves other text unchanged, and prevents a role or text from injecting a turn or placeholder.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    format_string,
    from_json,
    greatest,
    isnull,
    length,
    lit,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from platewise.llm.frames import null_to_empty, text_slices, word_count
from platewise.operators.sequences import RunningSum, plan_running_measures

TURN_START = "<|im_start|>"
ROLE_END = "<|im_sep|>"
TURN_END = "<|im_end|>\n"
PART_TYPE = "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"

_MARKER_TOKENS = 3
# Accumulator for flattening a turn: its text, the conversation's running attachment count, and each part's offsets.
_FLATTENED_TYPE = (
    "struct<text: string, attached: long, "
    "parts: array<struct<number: long, kind: string, uri: string, tokens: long, start: int, end: int>>>"
)


@dataclass(frozen=True)
class PartVisitor:
    """Computes token counts, with one method per content part type. Unknown sizes count as one unit.

    Text is counted in words unless ``text_tokens`` is set to a tokenizer's column function.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256
    text_tokens: Callable[[Column], Column] = word_count

    def visit_text(self, part: Column) -> Column:
        return self.text_tokens(null_to_empty(part["text"]))

    def visit_image(self, part: Column) -> Column:
        width_patches, height_patches = (
            _round_up_units(part[dim] / self.patch_pixels)
            for dim in ("width", "height")
        )
        return width_patches * height_patches

    def visit_audio(self, part: Column) -> Column:
        return _round_up_units(
            coalesce(part["seconds"], lit(1)) * self.tokens_per_second
        )

    def visit_document(self, part: Column) -> Column:
        return _round_up_units(part["pages"]) * self.tokens_per_page

    def visit(self, part: Column) -> Column:
        """Annotate the part with ``kind`` and ``tokens``. An unknown type is a document if it has a URI, else text."""
        content_fields = [part[name].alias(name) for name in ("text", "uri")]

        def visit_as(kind: str) -> Column:
            tokens = getattr(self, f"visit_{kind}")(part).cast("long")
            return struct(
                *content_fields, lit(kind).alias("kind"), tokens.alias("tokens")
            )

        type_cases = [
            when(part["type"] == kind, visit_as(kind))
            for kind in ("text", "image", "audio", "document")
        ]
        return coalesce(
            *type_cases,
            when(part["uri"].isNotNull(), visit_as("document")),
            visit_as("text"),
        )


def text_to_parts(text: Column | str) -> Column:
    """Wrap plain text in an array containing a single text part."""
    empty_part = from_json(lit('{"type": "text"}'), PART_TYPE)
    return array(empty_part.withField("text", null_to_empty(text)))


def escape_markers(text: Column | str) -> Column:
    return regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape(text: Column | str) -> Column:
    return regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def render_turns(
    turns: DataFrame,
    parts: Column | None = None,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
) -> DataFrame:
    """Format conversations like ``format_chats``, but return one row per turn, numbered by ``turn_no``.

    Span offsets and attachment numbers are relative to the whole conversation. A skewed conversation with a
    large share of all turns is split across many tasks.
    """
    content = text_to_parts("text") if parts is None else coalesce(parts, array())
    normalized_df = turns.select(
        "conv_id", "turn", null_to_empty("role").alias("role"), content.alias("parts")
    )
    add_running_measures = plan_running_measures(
        normalized_df, "conv_id", [isnull("turn"), "turn"], ties=["role", "parts"]
    )

    annotated_parts = transform("parts", visitor.visit)
    attachment_count = size(
        F.filter(annotated_parts, lambda part: part["kind"] != "text")
    )
    initial_state = struct(
        concat(lit(TURN_START), escape_markers("role"), lit(ROLE_END)),
        col("attached") - attachment_count,
        array(),
    )
    flattened_df = add_running_measures(
        normalized_df, turn_no=RunningSum(lit(1)), attached=RunningSum(attachment_count)
    ).select(
        "*",
        aggregate(
            annotated_parts, initial_state.cast(_FLATTENED_TYPE), _append_part
        ).alias("flat"),
    )
    formatted = concat("flat.text", lit(TURN_END))

    def select_spans(kind_filter: Callable[[Column], Column], *fields: str) -> Column:
        def to_conversation_span(part: Column) -> Column:
            span = [
                (part[bound] + col("through") - col("length")).alias(bound)
                for bound in ("start", "end")
            ]
            return struct(*[part[name].alias(name) for name in fields], *span)

        return transform(
            F.filter("flat.parts", lambda part: kind_filter(part["kind"])),
            to_conversation_span,
        )

    overhead_tokens = (_MARKER_TOKENS + visitor.text_tokens(col("role"))).cast("long")
    return add_running_measures(
        flattened_df.withColumn("length", length(formatted)),
        through=RunningSum(col("length")),
    ).select(
        "conv_id",
        "turn_no",
        formatted.alias("formatted"),
        select_spans(
            lambda kind: (kind == "text") & (col("role") == trained_role)
        ).alias("loss_spans"),
        select_spans(
            lambda kind: kind != "text", "number", "kind", "uri", "tokens"
        ).alias("attachments"),
        aggregate(
            "flat.parts.tokens", overhead_tokens, lambda total, tokens: total + tokens
        ).alias("n_tokens"),
    )


def format_chats(
    turns: DataFrame,
    parts: Column | None = None,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
) -> DataFrame:
    """Return one row per ``conv_id`` with its ``formatted`` text, ``loss_spans``, ``attachments`` and ``n_tokens``.

    ``turns`` must have ``conv_id``, ``turn``, ``role`` and either ``text`` or the ``PART_TYPE`` array selected by
    ``parts``; other columns are ignored. Null roles, texts and parts are treated as empty, and rows with a null id
    form one conversation. Null turns sort last, ties are broken by role and content, and duplicate rows are kept
    as repeated turns. Spans are in code points and cover the text of ``trained_role``. Nothing is truncated, so use
    ``render_turns`` for conversations too long to fit in one row. Empty input produces empty output.
    """
    sorted_turns = sort_array(
        collect_list(struct("turn_no", "formatted", "loss_spans", "attachments"))
    )
    return (
        render_turns(turns, parts, visitor, trained_role)
        .groupBy("conv_id")
        .agg(sorted_turns.alias("turns"), F.sum("n_tokens").alias("n_tokens"))
        .select(
            "conv_id",
            array_join("turns.formatted", "").alias("formatted"),
            *[
                flatten(f"turns.{name}").alias(name)
                for name in ("loss_spans", "attachments")
            ],
            "n_tokens",
        )
    )


def parse_turns(formatted: Column | str) -> Column:
    """Parse a formatted conversation into the ``role`` and unescaped ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role_and_text = split(replace(turn, lit(TURN_START)), re.escape(ROLE_END))
        return struct(
            unescape(role_and_text[0]).alias("role"),
            unescape(role_and_text[1]).alias("text"),
        )

    return transform(
        array_remove(split(formatted, re.escape(TURN_END)), ""), parse_turn
    )


def extract_loss_span_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text covered by each span of the loss mask."""
    return transform(text_slices(formatted, loss_spans), unescape)


def _append_part(flat: Column, part: Column) -> Column:
    is_text = part["kind"] == "text"
    attachment_number = flat["attached"] + (~is_text).cast("int")
    # Separate adjacent text parts with a newline so that they cannot combine into a special token.
    separator = when(try_element_at(flat["parts"], lit(-1))["kind"] == "text", "\n")
    placeholder = format_string("<|%s_%d|>", part["kind"], attachment_number)
    text = concat(
        flat["text"],
        when(is_text, concat_ws("", separator, escape_markers(part["text"]))).otherwise(
            placeholder
        ),
    )
    part_span = struct(
        attachment_number.alias("number"),
        *[part[name].alias(name) for name in ("kind", "uri", "tokens")],
        length(flat["text"]).alias("start"),
        length(text).alias("end"),
    )
    return struct(text, attachment_number, array_append(flat["parts"], part_span)).cast(
        _FLATTENED_TYPE
    )


def _round_up_units(amount: Column) -> Column:
    return greatest(ceil(amount), lit(1))
