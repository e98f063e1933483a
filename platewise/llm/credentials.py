"""Detect and redact credentials in text using only built-in Spark functions.

Strong matches, such as a password assignment or a cloud access key, are always reported. Weak candidates,
such as a username, a host or a random-looking token, are harmless on their own. A credential has several
parts, so a weak candidate is reported only if a complementary part occurs nearby in the same scope:
a secret near an identifier or endpoint, or vice versa. A blank line or a ``[section]`` header
starts a new scope.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    flatten,
    floor,
    inline_outer,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from platewise.llm.frames import null_to_empty, packed, text_slices, unpack_row
from platewise.llm.sieve import MATCHED_COLUMN, sifted
from platewise.session import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
BOUNDARY = "boundary"


@dataclass(frozen=True)
class Detector:
    """A rule that finds the leftmost matches of ``pattern`` whose ``group`` has at least ``min_length`` characters.

    ``clue`` is a much cheaper prefilter regex: a text that does not match it cannot match ``pattern``.
    """

    kind: str
    role: str
    clue: str
    pattern: str
    weak: bool = False
    group: int = 0
    min_length: int = 0


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_PATTERN = r"""[^\s"',;]+"""
_BASE64_CHAR = "[A-Za-z0-9+/]"
_MIXED_CASE_LOOKAHEAD = f"(?={_BASE64_CHAR}*?[a-z])(?={_BASE64_CHAR}*?[A-Z])"
_URL_SCHEME_PATTERN = "(?<![a-z0-9+])[a-z][a-z0-9+]*+"
_SEPARATOR = "[:=]"
_LONG_WORD = f"{_BASE64_CHAR}{{32}}"


def _build_setting_detector(kind: str, role: str, key_pattern: str) -> Detector:
    return Detector(
        kind,
        role,
        _SEPARATOR,
        rf"(?i)(?<![a-z])(?:{key_pattern}){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
        weak=True,
    )


DETECTORS = (
    Detector(
        "assign",
        SECRET,
        _SEPARATOR,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
    ),
    Detector("access", IDENTIFIER, "AKIA", "AKIA[A-Z0-9]{12,}"),
    Detector("hex", SECRET, _LONG_WORD, "[0-9a-f]{32,}"),
    _build_setting_detector("password", SECRET, "pass(?:word|wd|phrase)?|pwd|secret"),
    Detector(
        "key",
        SECRET,
        _LONG_WORD,
        rf"(?<!{_BASE64_CHAR})(?={_LONG_WORD}){_MIXED_CASE_LOOKAHEAD}{_BASE64_CHAR}+=*",
        weak=True,
    ),
    Detector(
        "userinfo", SECRET, _SEPARATOR, r"(?<=://)[^\s/:@]*+:[^\s/@]++(?=@)", weak=True
    ),
    _build_setting_detector(
        "account", IDENTIFIER, "user(?:_?name)?|login|(?:account|client|key|user)_?id"
    ),
    Detector(
        "url",
        ENDPOINT,
        _SEPARATOR,
        rf"(?i){_URL_SCHEME_PATTERN}://(?:[^\s/@]++@)?[\w.-]+(?::\d+)?",
        weak=True,
    ),
    _build_setting_detector("host", ENDPOINT, "host(?:_?name)?|server|endpoint"),
)

_SCOPE_START = Detector("scope", BOUNDARY, r"\n", r"\n[\x20\t\r]*+(?=\n|\[[^\]\n]++\])")
_FINDINGS_TYPE = "array<struct<start: long, end: long, kind: string, weak: boolean, linked: boolean>>"


def scan_secrets(docs: DataFrame, reach: int = 256) -> DataFrame:
    """Add a ``secrets`` column with each finding's ``start``, ``end``, ``kind``, and ``weak`` and ``linked`` flags.

    Credential parts are linked if they are at most ``reach`` characters apart. Spans are zero-based, end-exclusive
    code point offsets, ordered by start and then by position in ``DETECTORS``. Texts are scanned in full; null and
    empty texts have no findings. Rows are scanned independently, so ids may be null or duplicated. An existing
    ``secrets`` column is replaced. Empty input returns an empty result. Rows that cannot contain a finding are
    never shuffled.
    """
    if reach < 1:
        raise ValueError("The reach must be at least one character.")
    packed_df = packed(docs)
    text = null_to_empty(col("row")["text"])
    is_flagged = _has_match(
        text,
        [
            detector
            for detector in DETECTORS
            if detector.role == SECRET or not detector.weak
        ],
    )
    flagged_df = materialize(
        packed_df.filter(is_flagged).withColumn("row_id", monotonically_increasing_id())
    )
    findings = _filter_reportable_findings(
        materialize(_find_candidates(flagged_df, text)), reach
    )
    # The prefilter avoids evaluating the regexes a second time for nearly all clean texts.
    clean_df = (
        sifted(packed_df, flagged_df, text)
        .filter(~col(MATCHED_COLUMN) | ~is_flagged)
        .drop(MATCHED_COLUMN)
    )
    scanned_df = flagged_df.join(findings, "row_id", "left").unionByName(
        clean_df, allowMissingColumns=True
    )
    return unpack_row(
        scanned_df, secrets=coalesce("secrets", array().cast(_FINDINGS_TYPE))
    )


def redact_secrets(
    docs: DataFrame, marker: str = "[REDACTED]", reach: int = 256
) -> DataFrame:
    """Replace each finding or run of overlapping findings in ``text`` with ``marker``, keeping all rows and columns."""
    scanned_df = scan_secrets(packed(docs, "text"), reach)
    # With starts and ends sorted separately, the text to keep lies exactly between the n-th end and the next start.
    gap_starts = array_prepend(sort_array(col("secrets.end")), 0)
    gap_ends = array_append(col("secrets.start"), length("text").cast("long"))
    gaps = zip_with(
        gap_starts,
        gap_ends,
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
    clean_segments = text_slices(
        col("text"), F.filter(gaps, lambda span: span["start"] <= span["end"])
    )
    return unpack_row(
        scanned_df,
        text=when(size("secrets") > 0, array_join(clean_segments, marker)).otherwise(
            col("text")
        ),
    )


def _has_match(text: Column, detectors: list[Detector]) -> Column:
    def has_match_with(prefilter: str) -> Column:
        return text.rlike(prefilter) & reduce(
            or_, [text.rlike(d.pattern) for d in detectors if d.clue == prefilter]
        )

    return reduce(
        or_, map(has_match_with, dict.fromkeys(detector.clue for detector in detectors))
    )


def _find_candidates(flagged_df: DataFrame, text: Column) -> DataFrame:
    """Return every match with its span and ``scope`` number.

    Spark does not report match offsets, so they are derived from a running sum of match and gap lengths.
    """
    matches = [
        _extract_matches(text, detector, rank)
        for rank, detector in enumerate([*DETECTORS, _SCOPE_START])
    ]
    row_window = Window.partitionBy("row_id")
    detector_window = Window.partitionBy("row_id", "rank").orderBy("ordinal")
    return (
        flagged_df.select("row_id", inline_outer(flatten(array(*matches))))
        .repartition("row_id")
        .withColumn("end", F.sum(col("gap") + col("length")).over(detector_window))
        .withColumn("start", col("end") - col("length"))
        .withColumn(
            "scope", count_if(col("role") == BOUNDARY).over(row_window.orderBy("start"))
        )
        .filter(col("passes") & (col("role") != BOUNDARY))
        .select("row_id", "scope", "start", "end", "rank", "kind", "role", "weak")
    )


def _extract_matches(text: Column, detector: Detector, rank: int) -> Column:
    def build_match_struct(match: Column, ordinal: Column) -> Column:
        constants = {
            "rank": rank,
            "kind": detector.kind,
            "role": detector.role,
            "weak": detector.weak,
        }
        return struct(
            *[lit(value).alias(name) for name, value in constants.items()],
            ordinal.alias("ordinal"),
            length(match["gap"]).alias("gap"),
            length(match["whole"]).alias("length"),
            (length(match["judged"]) >= detector.min_length).alias("passes"),
        )

    raw_matches = arrays_zip(
        split(text, detector.pattern).alias("gap"),
        regexp_extract_all(text, lit(detector.pattern), 0).alias("whole"),
        regexp_extract_all(text, lit(detector.pattern), detector.group).alias("judged"),
    )
    return when(
        _has_match(text, [detector]), transform(raw_matches, build_match_struct)
    ).otherwise(array())


def _filter_reportable_findings(candidates: DataFrame, reach: int) -> DataFrame:
    """Collect the candidates of each row that are strong or linked.

    The interval join uses bins of ``reach`` characters. Matches of the same kind do not overlap, so the number
    per bin stays small regardless of how many the text contains.
    """

    def explode_bins(start: Column, end: Column) -> DataFrame:
        return candidates.withColumn(
            "cell", explode(sequence(floor(start / reach), floor(end / reach)))
        )

    join_keys = ["row_id", "scope", "cell"]
    start, end = col("start"), col("end")
    neighbors_df = explode_bins(start, end).select(
        *join_keys, struct("start", "end", "role").alias("other")
    )
    is_near = (col("other.start") <= end + reach) & (col("other.end") >= start - reach)
    is_complementary = (col("role") == SECRET) != (col("other.role") == SECRET)
    finding = struct("start", "end", "kind", "weak", "linked").alias("finding")
    return (
        explode_bins(start - reach, end + reach)
        .join(neighbors_df, join_keys)
        .groupBy("row_id", "start", "end", "rank", "kind", "weak")
        .agg(bool_or(is_near & is_complementary).alias("linked"))
        .filter("linked OR NOT weak")
        .groupBy("row_id")
        .agg(
            sort_array(collect_list(struct("start", "rank", finding)))["finding"].alias(
                "secrets"
            )
        )
    )
