"""Tests for secret scanning and redaction. All credentials are fake."""

from __future__ import annotations

import random
import re

from platewise.llm.credentials import redact_secrets, scan_secrets
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents

ACCESS = "AKIA" + "MADEUP00" * 2
KEY = "MadeUp/Key" * 4
HEX = "0123456789abcdef" * 2


def evident_by_plain_search(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        (*m.span(), "assign")
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 8
    ]
    spans += [
        (*m.span(), "access")
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    spans += [
        (*m.span(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[0])


def collect_secrets(spark, texts, **options):
    return [
        row.secrets
        for row in scan_secrets(documents(spark, enumerate(texts)), **options)
        .sort("doc_id")
        .collect()
    ]


def test_high_confidence_secret_spans_match_regex_reference(spark):
    rng = random.Random(0)
    fragments = [
        "token",
        "SECRET",
        "api_Key",
        "toKen",
        "=",
        ": ",
        '"',
        " ",
        "🙂",
        "é",
        "\n\n",
        "AKIA",
        "1234567",
        HEX[:16],
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(1500)]
    texts += [
        "token=secret: abcdefghij",
        ACCESS[:15],
        ACCESS[:16],
        HEX[:31],
        f"passwd='{HEX}'",
    ]
    actual = [
        [(s.start, s.end, s.kind) for s in spans if not s.weak]
        for spans in collect_secrets(spark, texts)
    ]
    assert actual == list(map(evident_by_plain_search, texts))


def test_weak_candidates_require_nearby_complementary_match_in_same_scope(spark):
    cases = {
        f"just {KEY}": [],
        "user: ann at https://example.com/a host=db1": [],
        f"pwd=abc {KEY}": [],
        f"{ACCESS} {KEY}": ["access", "key"],
        "user: ann\npwd=abc\nhost=db1": ["account", "password", "host"],
        "user: ann\n \npwd=abc": [],
        "[dev]\nuser=ann\n[live]\npwd=abc": [],
        "postgres://ann:abc@db.example.com:5432/shop": ["url", "userinfo"],
        f"login=ann{' ' * 40}pwd=abc": ["account", "password"],
        f"login=ann{' ' * 41}pwd=abc": [],
        f"{ACCESS}\n\n{KEY}": ["access"],
    }
    findings = collect_secrets(spark, cases, reach=40)
    assert (
        dict(zip(cases, ([span.kind for span in spans] for spans in findings))) == cases
    )
    assert (findings[3][0].linked, findings[-1][0].linked) == (True, False)


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    secret_text = f'\ufeff🙂 token = "{HEX}" and {ACCESS}'
    rows = [
        (1, secret_text),
        (1, secret_text),
        (None, HEX),
        *enumerate(EDGE_CASE_TEXTS, 2),
    ]
    docs = documents(spark, rows, clashing=True).selectExpr(
        "*", "'own' AS secrets", "7 AS row_id"
    )
    redacted = redact_secrets(docs, "#").sort("doc_id")
    assert [row.text for row in redacted.collect()] == [
        "#",
        *['\ufeff🙂 #" and #'] * 2,
        *EDGE_CASE_TEXTS,
    ]
    assert redacted.dtypes == docs.dtypes
    assert corpus.has_clashing_columns(redacted.collect())
    assert redact_secrets(documents(spark, [])).collect() == []


def test_redacts_long_texts_with_many_or_large_findings(spark):
    texts = [
        "é user=ann pwd=abc; " * 20_000,
        "f" * 1_000_000,
        f"{'z' * 1_000_000} {ACCESS}",
    ]
    redacted = redact_secrets(documents(spark, enumerate(texts)), "#").sort("doc_id")
    assert [row.text for row in redacted.collect()] == [
        "é # #; " * 20_000,
        "#",
        f"{'z' * 1_000_000} #",
    ]
