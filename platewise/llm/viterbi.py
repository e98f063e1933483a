"""Find the minimum-cost edits that make a conversation's roles alternate, one chunk of turns at a time.

A conversation is valid if it is empty, or has an optional system turn followed by user/assistant pairs.
A *cost vector* gives, for each state of that grammar, the minimum cost of repairing the remaining turns.
Adding a constant to a vector does not affect any decision, so vectors are normalized to a minimum of 0. Since
inserting turns moves from any state to the others at a small cost, only a few dozen such vectors exist. Each is
assigned an ID, so a step of the Viterbi recurrence becomes a table lookup.

A chunk is a string with one code per turn: ``s``, ``u`` or ``a`` for the role's initial and ``o`` for any other role,
in uppercase if the text is truncated, or ``BLANK`` or ``DUPLICATE`` for a turn that must be deleted.
"""

from __future__ import annotations

from collections.abc import Iterator

BLANK, DUPLICATE = "b", "d"
TURN_CODES = "suaoSUAO" + BLANK + DUPLICATE

# Costs of deleting, inserting, keeping and relabelling a turn, and the penalty for retaining a truncated one.
EDIT_COSTS = {"D": 3, "I": 2, "K": 0, "R": 2}
TRUNCATED_COST = 1

STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)

CostVector = tuple[int, ...]
# (operation code, turn offset or None for an insertion, assigned role if any, cost)
Edit = tuple[str, int | None, str | None, int]


def _next_role_and_state(state: int) -> tuple[str, int]:
    """Return the role that an edit can assign in ``state``, and the resulting state."""
    return (
        ("assistant", AFTER_ASSISTANT) if state == AFTER_USER else ("user", AFTER_USER)
    )


def _enumerate_transitions(
    code: str, state: int
) -> Iterator[tuple[list[tuple[str, str | None, int]], int]]:
    """Yield each candidate edit sequence that consumes one turn, with the resulting state."""
    penalty = TRUNCATED_COST * code.isupper()
    insertions = []
    yield [("D", None, EDIT_COSTS["D"])], state
    if code in (BLANK, DUPLICATE):
        return
    if state == START and code.lower() == "s":
        yield [("K", None, penalty)], AFTER_SYSTEM
    for _ in range(2):
        role, state = _next_role_and_state(state)
        op = "K" if code.lower() == role[0] else "R"
        yield [
            *insertions,
            (op, role if op == "R" else None, EDIT_COSTS[op] + penalty),
        ], state
        insertions = [("I", role, EDIT_COSTS["I"])]


def _generate_closing_edits(state: int) -> Iterator[Edit]:
    while state not in (START, AFTER_ASSISTANT):
        role, state = _next_role_and_state(state)
        yield "I", None, role, EDIT_COSTS["I"]


def _build_transition_tables(
    *initial_vectors: CostVector,
) -> tuple[list[CostVector], list[dict], list[dict]]:
    """Return all reachable cost vectors and two lookup tables indexed by vector ID and turn code.

    The first table gives the preceding vector's ID, and the second the best transition from each state.
    """
    vectors = list(initial_vectors)
    predecessors = []
    best_transitions = []
    for next_vector in vectors:
        predecessors.append({})
        best_transitions.append({})

        def sort_key(transition: tuple) -> tuple[int, str]:
            edits, state = transition
            return sum(cost for *_, cost in edits) + next_vector[state], "".join(
                op for op, *_ in edits
            )

        for code in TURN_CODES:
            best_transitions[-1][code] = [
                min(_enumerate_transitions(code, state), key=sort_key)
                for state in STATES
            ]
            costs = [
                sort_key(transition)[0] for transition in best_transitions[-1][code]
            ]
            vector = tuple(cost - min(costs) for cost in costs)
            if vector not in vectors:
                vectors.append(vector)
            predecessors[-1][code] = vectors.index(vector)
    return vectors, predecessors, best_transitions


# IDs of the end-of-conversation cost vector and of the all-zero initial guess, which favours no state.
AT_END, GUESS = 0, 1
VECTORS, _EARLIER, _CHOICES = _build_transition_tables(
    tuple(sum(cost for *_, cost in _generate_closing_edits(state)) for state in STATES),
    (0,) * len(STATES),
)


def run_backward(codes: str, vector: int) -> int:
    """Return the ID of the cost vector before a chunk, given the ID of the one after it."""
    for code in reversed(codes):
        vector = _EARLIER[vector][code]
    return vector


def fix_up(codes: str, vector: int, assumed: int, outcome: int) -> int:
    """Compute ``run_backward``, reusing the ``outcome`` of a speculative pass from the ``assumed`` vector.

    Exits early once the two passes differ only by a constant, since they stay converged from then on.
    """
    for code in reversed(codes):
        if vector == assumed:
            return outcome
        vector = _EARLIER[vector][code]
        assumed = _EARLIER[assumed][code]
    return vector


def outcomes(codes: str) -> list[int]:
    """Return the result of ``run_backward`` for every starting vector, merging passes as they converge."""
    origins = {vector: [vector] for vector in range(len(VECTORS))}
    for code in reversed(codes):
        merged: dict[int, list[int]] = {}
        for vector, starts in origins.items():
            merged.setdefault(_EARLIER[vector][code], []).extend(starts)
        origins = merged
    return [
        vector
        for _, vector in sorted(
            (start, vector) for vector, starts in origins.items() for start in starts
        )
    ]


def exit_states(codes: str, vector: int) -> list[int]:
    """Return the exit state of the optimal path through a chunk for each possible entry state."""
    states = list(STATES)
    for transitions in _get_best_transitions(codes, vector):
        states = [transitions[state][1] for state in states]
    return states


def trace(codes: str, vector: int, state: int, is_last: bool) -> list[Edit]:
    """Return a chunk's edits in the minimum-cost repair, breaking ties lexicographically by operation code."""
    edits = []
    for offset, transitions in enumerate(_get_best_transitions(codes, vector)):
        turn_edits, state = transitions[state]
        edits += [
            (op, None if op == "I" else offset, role, cost)
            for op, role, cost in turn_edits
        ]
    return [*edits, *_generate_closing_edits(state)] if is_last else edits


def _get_best_transitions(codes: str, vector: int) -> list[list[tuple]]:
    transitions = []
    for code in reversed(codes):
        transitions.append(_CHOICES[vector][code])
        vector = _EARLIER[vector][code]
    return transitions[::-1]
