"""Repair the structure of conversations by parallel Viterbi with rank convergence (Maleki et al., 2014).

Conversations are split into bounded chunks that are solved in parallel. Each chunk computes its backward costs
from an initial guess of its successor's costs. Fix-up passes then recompute it from the successor's result, until
no result changes by more than a constant. The combined costs drive a forward trace of the minimum-cost edits.
These passes use only one code per turn; the texts stay in storage.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_contains,
    array_join,
    array_position,
    array_repeat,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    get,
    isnull,
    left,
    length,
    lit,
    posexplode,
    right,
    rtrim,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from platewise.llm import viterbi
from platewise.llm.frames import null_to_empty
from platewise.llm.viterbi import AT_END, BLANK, DUPLICATE, GUESS, START
from platewise.operators.sequences import (
    SLICE_COLUMN,
    UNSLICED,
    with_position,
    with_slices,
)
from platewise.session import materialize, stored

CHUNK_TURNS = 256
# A long text counts as several turns toward the chunk size limit.
BYTES_PER_TURN = 16_384
# Chunks that have not converged after this many passes (e.g. a long run of one role) fall back to pointer doubling.
FIX_UP_PASSES = 3

_WHITESPACE = " \t\n\v\f\r"
_VALID_ROLE_TRANSITIONS = (("s", "u"), ("u", "a"), ("a", "u"))
_CHUNK_KEYS = ["conversation", "chunk"]
_INT_LIST_TYPE = pa.list_(pa.int32())
_EDITS_TYPE = pa.list_(
    pa.struct(
        {
            "edit": pa.string(),
            "offset": pa.int32(),
            "role": pa.string(),
            "cost": pa.int32(),
        }
    )
)
_COUNT_FIELDS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def repair_conversations(turns: DataFrame, chunk_turns: int = CHUNK_TURNS) -> DataFrame:
    """Return the minimum-cost edits that repair each conversation, one row per edit.

    The columns are ``conv_id``, ``chunk``, ``step``, ``edit``, ``cost``, ``fault``, ``turn``, ``role`` and ``text``.
    Ordered by ``chunk`` and ``step``, the rows whose edit is not D form the repaired conversation: either empty,
    or an optional system turn followed by user/assistant pairs. Roles are compared by their first letter.
    A turn is kept (K, cost 0), assigned a new role (R, 2) or deleted (D, 3), and empty turns can be inserted (I, 2).
    Its fault is the first that applies of ``blank`` and ``duplicate`` (role and text seen earlier), which must be
    deleted, and ``truncated`` (not ending in ``.``, ``!`` or ``?``), which costs 1 more to retain. Ties go to the
    repair whose edits sort first. No task holds more than one chunk, regardless of conversation length.

    Turns are ordered by ``turn``, nulls first, then by role and text; a repeated row is a duplicate. A null role
    or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    Empty input returns an empty result.
    """
    chunks = DataFrame.unionByName(*_compute_chunk_edits(turns, chunk_turns))
    steps = chunks.select(
        "conversation.conv_id", "chunk", posexplode(_steps()).alias("step", "done")
    )
    return steps.select("conv_id", "chunk", "step", "done.*")


def audit_conversations(turns: DataFrame, chunk_turns: int = CHUNK_TURNS) -> DataFrame:
    """Summarize the faults and edits of ``repair_conversations``, one row per ``conv_id``.

    Counts the turn numbers missing between the minimum and maximum (``gaps``), the turns with each fault, and the
    invalid role transitions between adjacent turns (``illegal``). ``cost`` is the total edit cost and ``audit`` is
    the concatenated edit codes. ``repaired_sha256`` is the hash of the repaired ``role:text`` lines; to compute it,
    a long conversation is streamed through one task, chunk by chunk. Nulls and repeated rows are handled as in
    ``repair_conversations``.
    """
    single_chunk_df, multi_chunk_df = _compute_chunk_edits(turns, chunk_turns)
    id_type = turns.select("conv_id").limit(0).toArrow().schema.field(0).type
    string_fields = dict.fromkeys(("audit", "repaired_sha256"), pa.string())
    schema = pa.schema(
        {"conv_id": id_type} | dict.fromkeys(_COUNT_FIELDS, pa.int64()) | string_fields
    )

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        conversations = groupby(
            (chunk for batch in batches for chunk in batch.to_pylist()),
            itemgetter("conv_id"),
        )
        reports = (
            {"conv_id": conv_id, **_build_audit_report(chunks)}
            for conv_id, chunks in conversations
        )
        while report_batch := list(islice(reports, 1024)):
            yield pa.RecordBatch.from_pylist(report_batch, schema)

    def build_reports(chunks: DataFrame) -> DataFrame:
        retained_steps = F.filter(_steps(), lambda step: step["edit"] != "D")
        return chunks.select(
            "conversation.conv_id",
            "codes",
            array_join("turns.initial", "").alias("initials"),
            array_compact("turns.turn").alias("numbers"),
            aggregate("edits.cost", lit(0), lambda acc, cost: acc + cost).alias("cost"),
            array_join("edits.edit", "").alias("audit"),
            array_join(
                transform(
                    retained_steps,
                    lambda step: concat_ws(":", step["role"], step["text"]),
                ),
                "\n",
            )
            .cast("binary")
            .alias("lines"),
        ).mapInArrow(summarize_batches, from_arrow_schema(schema))

    return build_reports(single_chunk_df).union(
        build_reports(
            multi_chunk_df.repartition("conversation").sortWithinPartitions(
                *_CHUNK_KEYS
            )
        )
    )


def _compute_chunk_edits(
    turns: DataFrame, chunk_turns: int
) -> tuple[DataFrame, DataFrame]:
    """Return the chunks of single-chunk and of multi-chunk conversations, each with an ``edits`` column.

    Single-chunk conversations are handled separately because their boundary conditions are already known.
    """
    chunks = stored(_split_conversations(turns, chunk_turns), "is_whole")
    local_codes = _encode_turns(
        lambda turn, offset: array_position("turns.digest", turn["digest"]) <= offset
    )
    boundary_cols = {
        "chunk": lit(1).cast("long"),
        "after": lit(AT_END),
        "state": lit(START),
        "is_last": lit(True),
    }
    single_chunk_df = chunks.where("is_whole").withColumns(
        {"codes": local_codes, **boundary_cols}
    )
    multi_chunk_df = chunks.where("NOT is_whole")
    if multi_chunk_df.isEmpty():
        multi_chunk_df = single_chunk_df.limit(0)
    else:
        multi_chunk_df = multi_chunk_df.join(
            _with_entry_states(_with_backward_costs(_encode_chunks(multi_chunk_df))),
            ["conversation", "part"],
        )
    edits = _apply_chunk_udf(
        viterbi.trace, _EDITS_TYPE, "codes", "after", "state", "is_last"
    )
    return single_chunk_df.withColumn("edits", edits), multi_chunk_df.withColumn(
        "edits", edits
    )


def _split_conversations(turns: DataFrame, chunk_turns: int) -> DataFrame:
    """Split each ``conversation`` into arrays of ``turns``, with ``part`` as their sort key."""
    normalized_df = turns.select(
        struct("conv_id").alias("conversation"),
        col("turn").cast("long"),
        *[null_to_empty(name).alias(name) for name in ("role", "text")],
    )
    # The text prefix only determines slice boundaries. Within a slice, the full text breaks ties.
    keyed_df = normalized_df.withColumn("key", xxhash64("conversation"))
    sliced_df = with_slices(
        keyed_df, "key", ["turn", "role", substring("text", 1, 64).alias("opening")]
    )
    slice_window = Window.partitionBy("conversation", SLICE_COLUMN).orderBy(
        "turn", "role", "text"
    )
    turn_size = expr(f"1 + octet_length(text) DIV {BYTES_PER_TURN}")
    running_size, total_size = (
        F.sum(turn_size).over(slice_window.rowsBetween(Window.unboundedPreceding, end))
        for end in (Window.currentRow, Window.unboundedFollowing)
    )
    last_char = right(rtrim("text", lit(_WHITESPACE)), lit(1))
    role_initial = left("role", lit(1))
    turn = struct(
        "filled",
        "turn",
        "role",
        "text",
        when(role_initial.isin(*"sua"), role_initial).otherwise("o").alias("initial"),
        (last_char == "").alias("is_blank"),
        (~last_char.isin(*".!?")).alias("is_truncated"),
        unhex(sha2(concat_ws(":", length("role"), "role", "text"), 256)).alias(
            "digest"
        ),
    )
    return (
        sliced_df.withColumns(
            {
                "filled": running_size - turn_size,
                "is_whole": (col(SLICE_COLUMN) == UNSLICED)
                & (total_size <= chunk_turns),
            }
        )
        .groupBy(
            "conversation",
            SLICE_COLUMN,
            expr(f"filled DIV {chunk_turns}").alias("number"),
            "is_whole",
        )
        .agg(sort_array(collect_list(turn)).alias("turns"))
        .select(
            "conversation",
            struct(SLICE_COLUMN, "number").alias("part"),
            "turns",
            "is_whole",
        )
    )


def _encode_turns(is_duplicate: Callable[[Column, Column], Column]) -> Column:
    def encode_turn(turn: Column, offset: Column) -> Column:
        role_code = when(
            turn["is_truncated"], translate(turn["initial"], "suao", "SUAO")
        ).otherwise(turn["initial"])
        return (
            when(turn["is_blank"], BLANK)
            .when(is_duplicate(turn, offset), DUPLICATE)
            .otherwise(role_code)
        )

    return array_join(transform("turns", encode_turn), "")


def _encode_chunks(chunks: DataFrame) -> DataFrame:
    """Number the chunks of long conversations from 1 and replace their turns with ``codes``."""
    part_keys = ["conversation", "part"]
    first_occurrences = (
        chunks.select(*part_keys, posexplode("turns.digest").alias("offset", "digest"))
        .groupBy("conversation", "digest")
        .agg(F.min(struct("part", "offset")).alias("first"))
        .groupBy("conversation", "first.part")
        .agg(collect_list("first.offset").alias("originals"))
    )
    turn_metadata = arrays_zip(
        *[
            col(f"turns.{name}").alias(name)
            for name in ("initial", "is_blank", "is_truncated")
        ]
    )
    codes = _encode_turns(
        lambda _, offset: isnull("originals") | ~array_contains("originals", offset)
    )
    metadata_df = chunks.select(*part_keys, turn_metadata.alias("turns")).join(
        first_occurrences, part_keys, "left"
    )
    encoded_df = materialize(
        metadata_df.select(*part_keys, "conversation.conv_id", codes.alias("codes"))
    )
    numbered_df = with_position(encoded_df, "conv_id", ["part"], "chunk").drop(
        "conv_id"
    )
    with_next_df = _beside(
        numbered_df, numbered_df.withColumn("more", lit(True)), 1, "more"
    )
    return with_next_df.selectExpr(*numbered_df.columns, "more IS NULL AS is_last")


def _with_backward_costs(chunks: DataFrame) -> DataFrame:
    """Add ``after``, the backward cost vector at the end of each chunk."""
    initial_df = chunks.withColumn(
        "after", when(col("is_last"), AT_END).otherwise(GUESS)
    )
    costs_df = materialize(
        initial_df.withColumn(
            "before",
            _apply_chunk_udf(viterbi.run_backward, pa.int32(), "codes", "after"),
        )
    )
    for _ in range(FIX_UP_PASSES):
        with_next_df = _beside(
            costs_df, costs_df.withColumn("offered", col("before")), 1, "offered"
        ).fillna(AT_END, "offered")
        updated_costs = _apply_chunk_udf(
            viterbi.fix_up, pa.int32(), "codes", "offered", "after", "before"
        )
        costs_df = materialize(
            with_next_df.withColumn("rerun", updated_costs).selectExpr(
                *chunks.columns,
                "offered AS after",
                "rerun AS before",
                "rerun != before AS changed",
            )
        )
        if costs_df.where("changed").isEmpty():
            return costs_df.drop("before", "changed")
    transitions = _apply_chunk_udf(viterbi.outcomes, _INT_LIST_TYPE, "codes")
    return _carried(costs_df.select(*chunks.columns), transitions, 1, AT_END, "after")


def _with_entry_states(chunks: DataFrame) -> DataFrame:
    """Add the ``state`` in which the forward trace enters each chunk."""
    return _carried(
        chunks,
        _apply_chunk_udf(viterbi.exit_states, _INT_LIST_TYPE, "codes", "after"),
        -1,
        START,
        "state",
    )


def _carried(
    chunks: DataFrame,
    transitions: Column,
    direction: int,
    initial_value: int,
    name: str,
) -> DataFrame:
    """Propagate ``initial_value`` from one end of the conversation and add each chunk's input value as ``name``.

    ``transitions`` is a chunk's lookup table from input value to output value. Most tables are constant. The rest
    are composed by pointer doubling, until they are constant too or reach the end of the conversation.
    """
    transitions_df = materialize(
        chunks.select(*_CHUNK_KEYS, transitions.alias("outcomes"))
    )
    stride = direction
    while not transitions_df.where(
        "array_min(outcomes) < array_max(outcomes)"
    ).isEmpty():
        paired_df = _beside(
            transitions_df,
            transitions_df.withColumnRenamed("outcomes", "incoming"),
            stride,
            "incoming",
        )
        incoming = coalesce(
            "incoming", array_repeat(lit(initial_value), size("outcomes"))
        )
        composed = transform(incoming, lambda value: col("outcomes")[value])
        transitions_df = stored(
            paired_df.select(*_CHUNK_KEYS, composed.alias("outcomes"))
        )
        stride = 2 * stride
    return _beside(
        chunks, transitions_df.withColumn(name, col("outcomes")[0]), direction, name
    ).fillna(initial_value, name)


def _beside(
    chunks: DataFrame, others: DataFrame, distance: int, column: str
) -> DataFrame:
    """Left join ``column`` from the chunk of ``others`` that is ``distance`` ahead in the same conversation."""
    shifted_df = others.select(
        "conversation", (col("chunk") - distance).alias("chunk"), column
    )
    return chunks.join(shifted_df, _CHUNK_KEYS, "left")


def _apply_chunk_udf(func: Callable, result_type: pa.DataType, *columns: str) -> Column:
    def apply(chunks: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *[field.to_pylist() for field in chunks.flatten()])),
            result_type,
        )

    return arrow_udf(apply, from_arrow_type(result_type))(struct(*columns))


def _steps() -> Column:
    """Return a traced chunk's edits, each combined with the turn it outputs or deletes."""

    def build_step(edit: Column) -> Column:
        turn = get("turns", edit["offset"])
        code = substr("codes", edit["offset"] + 1, lit(1))
        fault = when(code == BLANK, "blank").when(code == DUPLICATE, "duplicate")
        return struct(
            edit["edit"].alias("edit"),
            edit["cost"].alias("cost"),
            fault.when(turn["is_truncated"], "truncated").alias("fault"),
            turn["turn"].alias("turn"),
            coalesce(edit["role"], turn["role"]).alias("role"),
            null_to_empty(turn["text"]).alias("text"),
        )

    return transform("edits", build_step)


def _build_audit_report(chunks: Iterable[dict]) -> dict:
    counts = Counter(dict.fromkeys(_COUNT_FIELDS, 0))
    edit_codes = []
    digest = hashlib.sha256()
    initials, turn_numbers, separator = "", [], b""
    for chunk in chunks:
        initials, turn_numbers, codes = (
            initials[-1:] + chunk["initials"],
            turn_numbers[-1:] + chunk["numbers"],
            chunk["codes"],
        )
        counts.update(
            gaps=sum(
                max(current - previous - 1, 0)
                for previous, current in pairwise(turn_numbers)
            ),
            blank=codes.count(BLANK),
            duplicate=codes.count(DUPLICATE),
            truncated=sum(map(str.isupper, codes)),
            illegal=sum(
                pair not in _VALID_ROLE_TRANSITIONS for pair in pairwise(initials)
            ),
            cost=chunk["cost"],
        )
        edit_codes.append(chunk["audit"])
        if chunk["lines"]:
            digest.update(separator + chunk["lines"])
            separator = b"\n"
    counts["gaps"] = min(counts["gaps"], 2**63 - 1)
    return {
        **counts,
        "audit": "".join(edit_codes),
        "repaired_sha256": digest.hexdigest(),
    }
