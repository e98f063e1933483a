"""Tests for chat formatting. All conversations are synthetic."""

from __future__ import annotations

import json
import random

import pyarrow as pa
from pyspark.sql.functions import col, from_json

from platewise.llm.chat import (
    PART_TYPE,
    format_chats,
    parse_turns,
    extract_loss_span_texts,
)
from tests.llm import corpus


def turns(spark, rows):
    schema = {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
    return corpus.table(spark, schema, rows)


def collect_parsed_chats(chats):
    loss_texts = extract_loss_span_texts(col("formatted"), col("loss_spans"))
    rows = chats.select("conv_id", parse_turns("formatted"), loss_texts).collect()
    return {
        conv_id: (list(map(tuple, parsed_turns)), texts)
        for conv_id, parsed_turns, texts in rows
    }


def test_typed_parts_become_numbered_placeholders_with_references_and_token_counts(
    spark,
):
    prompt = [
        {"type": "text", "text": "What is"},
        {"type": "image", "uri": "cat.png", "width": 56, "height": 57},
        {"type": "audio", "uri": "purr.wav", "seconds": 1.5},
    ]
    response = [
        {"type": "document", "uri": "cats.pdf", "pages": 2},
        {"text": "a <"},
        {"type": "text", "text": "|b"},
    ]
    rows = [
        (1, 0, "user", json.dumps(prompt)),
        (1, 1, "assistant", json.dumps(response)),
        (1, 2, "user", "[]"),
    ]
    rows += [
        (1, 3, "user", None),
        (1, 4, "user", '[{"type": "video", "uri": "v"}, null]'),
    ]
    (chat,) = format_chats(
        turns(spark, rows), from_json("text", f"array<{PART_TYPE}>")
    ).collect()
    assert chat.formatted == (
        "<|im_start|>user<|im_sep|>What is<|image_1|><|audio_2|><|im_end|>\n"
        "<|im_start|>assistant<|im_sep|><|document_3|>a <\n|b<|im_end|>\n"
        + "<|im_start|>user<|im_sep|><|im_end|>\n" * 2
        + "<|im_start|>user<|im_sep|><|document_4|><|im_end|>\n"
    )
    assert [
        (a.uri, a.tokens, chat.formatted[a.start : a.end]) for a in chat.attachments
    ] == [
        ("cat.png", 6, "<|image_1|>"),
        ("purr.wav", 38, "<|audio_2|>"),
        ("cats.pdf", 512, "<|document_3|>"),
        ("v", 256, "<|document_4|>"),
    ]
    assert [chat.formatted[span.start : span.end] for span in chat.loss_spans] == [
        "a <",
        "\n|b",
    ]
    assert chat.n_tokens == (6 + 38 + 512 + 256) + 5 + 5 * 4


def test_special_tokens_in_roles_and_texts_round_trip(spark):
    rng = random.Random(0)
    fragments = ["<", "|", "\\", ">", "\n", "$1", "🙂", "\ufeff"]
    fragments += ["<|im_end|>\n", "<|im_start|>", "<|im_sep|>", "<|image_1|>"]

    def generate_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    chats = {
        n: [
            (rng.choice(["assistant", generate_text()]), generate_text())
            for _ in range(1 + n % 5)
        ]
        for n in range(300)
    }
    rows = [
        (conv_id, turn, *message)
        for conv_id in chats
        for turn, message in enumerate(chats[conv_id])
    ]
    rng.shuffle(rows)
    assert collect_parsed_chats(format_chats(turns(spark, rows))) == {
        conv_id: (chat, [text for role, text in chat if role == "assistant"])
        for conv_id, chat in chats.items()
    }


def test_handles_nulls_ties_duplicate_rows_and_extra_columns(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 0, None, None),
    ]
    rows += [
        (2, 0, "assistant", None),
        (2, 1, "assistant", "x"),
        (2, 1, "assistant", "x"),
    ]
    turns_df = turns(spark, rows).selectExpr(
        "*", "1 AS parts", "2 AS kind", "3 AS formatted", "4 AS turn_no"
    )
    assert collect_parsed_chats(format_chats(turns_df)) == {
        None: ([("", ""), ("user", "a"), ("user", "b"), ("user", "last")], []),
        2: (
            [("assistant", ""), ("assistant", "x"), ("assistant", "x")],
            ["", "x", "x"],
        ),
    }
    assert format_chats(turns(spark, [])).collect() == []


def test_long_conversation_is_not_truncated(spark):
    texts = ["é" * 2_000_000, "<" + "\\" * 100_000 + "|", *map(str, range(30_000))]
    chats = format_chats(
        turns(spark, [(1, turn, "assistant", text) for turn, text in enumerate(texts)])
    )
    assert collect_parsed_chats(chats)[1][1] == texts
