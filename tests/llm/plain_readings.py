"""Naive reference implementations of conversation repair and spelling groups."""

from __future__ import annotations

import hashlib
import heapq
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from itertools import pairwise

VALID_ROLE_PATTERN = re.compile("(s?(ua)+)?")
VALID_ROLE_PREFIX_PATTERN = re.compile("s?(ua)*u?")


def find_turn_faults(rows: list[tuple]) -> list[str | None]:
    seen, faults = set(), []
    for _, role, text in rows:
        chars = re.findall(r"[^ \t\n\v\f\r]", text)
        checks = {
            "blank": not chars,
            "duplicate": (role, text) in seen,
            "truncated": chars and chars[-1] not in ".!?",
        }
        faults.append(
            next((fault for fault, detected in checks.items() if detected), None)
        )
        seen.add((role, text))
    return faults


def find_min_cost_repair(rows: list[tuple]) -> tuple[int, str, tuple[str, ...]]:
    """Return the cost, audit string and repaired lines via best-first search over all edits the role pattern allows."""
    faults = find_turn_faults(rows)
    visited = set()
    queue = [(0, "", 0, "", ())]
    while True:
        cost, audit, index, roles, lines = heapq.heappop(queue)
        if (
            not VALID_ROLE_PREFIX_PATTERN.fullmatch(roles)
            or (index, roles[-1:]) in visited
        ):
            continue
        visited.add((index, roles[-1:]))
        if index == len(rows) and VALID_ROLE_PATTERN.fullmatch(roles):
            return cost, audit, lines
        edits = [("I", 2, 0, role, "") for role in ("user", "assistant")]
        if index < len(rows):
            heapq.heappush(queue, (cost + 3, audit + "D", index + 1, roles, lines))
            (_, old_role, text), penalty = rows[index], faults[index] == "truncated"
            if faults[index] not in ("blank", "duplicate"):
                edits += [
                    ("K", penalty, 1, old_role, text),
                    *[("R", 2 + penalty, 1, r, text) for r in ("user", "assistant")],
                ]
        for edit, edit_cost, consumed, role, text in edits:
            line = f"{role}:{text}"
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    audit + edit,
                    index + consumed,
                    roles + line[0],
                    (*lines, line),
                ),
            )


def group_by_conversation(turns: Iterable[tuple]) -> dict[object, list[tuple]]:
    grouped = defaultdict(list)
    for conv_id, turn, role, text in turns:
        grouped[conv_id].append((turn, role or "", text or ""))
    for rows in grouped.values():
        rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1:]))
    return grouped


def audit_conversation(rows: list[tuple]) -> tuple:
    turn_numbers = {turn for turn, *_ in rows} - {None}
    faults = Counter(find_turn_faults(rows))
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    invalid_transitions = sum(
        prev[1][:1] + curr[1][:1] not in ("su", "ua", "au")
        for prev, curr in pairwise(rows)
    )
    cost, audit, lines = find_min_cost_repair(rows)
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return (
        gaps,
        faults["blank"],
        faults["duplicate"],
        faults["truncated"],
        invalid_transitions,
        cost,
        audit,
        digest,
    )


def extract_letter_tokens(text: str | None) -> list[str]:
    return re.findall(
        "[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )


def is_within_one_edit(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(left, right)) == 1
    prefix_length = next(
        (index for index, (a, b) in enumerate(zip(shorter, longer)) if a != b),
        len(shorter),
    )
    return shorter[prefix_length:] == longer[prefix_length + 1 :]


def brute_force_spelling_groups(counts: Mapping[str, int]) -> list[tuple]:
    neighbours = {
        word: [other for other in counts if is_within_one_edit(word, other)]
        for word in counts
    }
    best = {
        word: min(others, key=lambda w: (-counts[w], w))
        for word, others in neighbours.items()
        if others
    }
    parents = {
        word: candidate
        for word, candidate in best.items()
        if counts[candidate] >= 5 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(parents[word]) if word in parents else word

    return [
        (
            w,
            parents.get(w),
            find_root(w),
            counts[w],
            len(neighbours[w]),
            counts.get(parents.get(w)),
        )
        for w in sorted(counts)
    ]
