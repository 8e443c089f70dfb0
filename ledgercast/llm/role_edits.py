"""The cheapest edits that bring a stretch of chat turns into the order ``(s?(ua)+)?`` of role initials.

That order is an automaton with four states, so all that a row can do is a 4 x 4 matrix of costs, and rows in
succession multiply their matrices with (min, +). A run of equal rows is crossed by the cached binary powers of its
matrix, in as many steps as its length has set bits.

A row is a *symbol*: ``s``, ``u``, ``a`` or, for any other role, ``x``; in upper case if its text is truncated; and
``-`` if it must go. An *audit* has a letter per edit: Keep, Rerole, Delete or Insert.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import wraps
from itertools import groupby
from operator import add, itemgetter
from typing import NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
FORCE_DELETE = "-"
REROLE_COST = 2
DELETE_COST = 3
INSERT_COST = 2
TRUNCATED_COST = 1

# By state: the role that is due, the state after a turn of that role, and the inserts that end a conversation.
_EXPECTED_ROLE = "uuau"
_NEXT_STATE = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
_CLOSING_INSERTS = ("", "II", "I", "")

_CACHE_SIZE = 2**14

Runs = tuple[tuple[str, int], ...]
Costs = tuple[float, ...]


class SegmentPath(NamedTuple):
    """The best way through a stretch from one state to another, and the number of ``turns`` that it leaves."""

    entry: int
    exit: int
    cost: int
    turns: int


def run_length_encode(rows: Iterable[tuple[str, int]]) -> Runs:
    """Collapse equal neighbours among rows that are given as a symbol and a number of copies. Copies must go."""
    parts = (
        part
        for symbol, copies in rows
        for part in ((symbol, 1), (FORCE_DELETE, copies - 1))
        if part[1]
    )
    return tuple(
        (symbol, sum(size for _, size in run))
        for symbol, run in groupby(parts, itemgetter(0))
    )


def crossings(runs: Runs) -> list[SegmentPath]:
    """The ways through a stretch between all pairs of states that have one, in the ASCII order of their audits.

    All of them edit the same rows, so none is a prefix of another and that order holds whatever follows.
    """
    found = []
    for exit_state in STATES:
        steps, costs = _backward_pass(runs, exit_state)
        for entry in (state for state in STATES if costs[state] < math.inf):
            audit = _trace_edits(steps, entry)
            found.append(
                (
                    audit,
                    SegmentPath(
                        entry, exit_state, costs[entry], len(audit) - audit.count("D")
                    ),
                )
            )
    return [crossing for _, crossing in sorted(found)]


def find_best_path(
    stretches: Sequence[Sequence[SegmentPath]],
) -> tuple[list[SegmentPath], str]:
    """From the crossings of all stretches of a conversation: the one to take in each, and the closing inserts."""
    ahead = [tuple(INSERT_COST * len(closing) for closing in _CLOSING_INSERTS)]
    for options in stretches[:0:-1]:
        onward = [
            (option.entry, option.cost + ahead[-1][option.exit]) for option in options
        ]
        ahead.append(
            tuple(
                min(cost for entry, cost in onward if entry == state)
                for state in STATES
            )
        )
    state, route = START, []
    for options, after in zip(stretches, reversed(ahead)):
        open_options = (option for option in options if option.entry == state)
        route.append(
            min(open_options, key=lambda option: option.cost + after[option.exit])
        )
        state = route[-1].exit
    return route, _CLOSING_INSERTS[state]


def audit_of(runs: Runs, entry: int, exit_state: int) -> str:
    """The ASCII-least of the cheapest audits that cross a stretch between two states."""
    return _trace_edits(_backward_pass(runs, exit_state)[0], entry)


def _memoize(function: Callable) -> Callable:
    """A bounded cache that can travel with the tasks. Those of ``functools`` are pickled only by name."""
    results = {}

    @wraps(function)
    def remembering(*arguments):
        if arguments not in results:
            if len(results) >= _CACHE_SIZE:
                results.clear()
            results[arguments] = function(*arguments)
        return results[arguments]

    return remembering


def _candidate_edits(symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Letters, cost and next state of each way to deal with a row, in ASCII order.

    Two inserts before a row are never the cheapest way, and an insert before a deletion can as well follow it.
    """
    yield "D", DELETE_COST, state
    if symbol != FORCE_DELETE:
        role = symbol.lower()
        penalty = TRUNCATED_COST * symbol.isupper()
        for insert, cost, at in (
            ("I", penalty + INSERT_COST, _NEXT_STATE[state]),
            ("", penalty, state),
        ):
            if role == _EXPECTED_ROLE[at]:
                yield insert + "K", cost, _NEXT_STATE[at]
            elif role == "s" and at == START:
                yield "K", cost, AFTER_SYSTEM
            yield insert + "R", cost + REROLE_COST, _NEXT_STATE[at]


def _min_plus_product(matrix: Sequence[Costs], costs: Costs) -> Costs:
    return tuple(min(map(add, row, costs)) for row in matrix)


@_memoize
def _cost_matrix_power(symbol: str, doublings: int) -> tuple[Costs, ...]:
    """The least cost of 2 ** ``doublings`` rows of a symbol, from each state to each."""
    if doublings:
        half = _cost_matrix_power(symbol, doublings - 1)
        return tuple(_min_plus_product(tuple(zip(*half)), row) for row in half)
    return tuple(
        tuple(
            min(
                (cost for _, cost, to in _candidate_edits(symbol, state) if to == end),
                default=math.inf,
            )
            for end in STATES
        )
        for state in STATES
    )


@_memoize
def _backward_step(symbol: str, doublings: int, after: Costs) -> tuple[float, Costs]:
    """The costs to go before some rows, as the least of them and each state's excess, which takes few values."""
    costs = _min_plus_product(_cost_matrix_power(symbol, doublings), after)
    least = min(costs)
    return least, tuple(cost - least for cost in costs)


def _backward_pass(
    runs: Runs, exit_state: int
) -> tuple[list[tuple[str, int, Costs]], Costs]:
    """A stretch as powers of symbols with the costs to go after each, and its cost from each state."""
    steps, spent, after = (
        [],
        0,
        tuple(0 if state == exit_state else math.inf for state in STATES),
    )
    for symbol, size in reversed(runs):
        for doublings in (bit for bit in range(size.bit_length()) if size >> bit & 1):
            steps.append((symbol, doublings, after))
            least, after = _backward_step(symbol, doublings, after)
            spent += least
    return steps[::-1], tuple(spent + cost for cost in after)


def _trace_edits(steps: Iterable[tuple[str, int, Costs]], state: int) -> str:
    audit = []
    for step in steps:
        letters, state = _unroll(*step, state)
        audit.append(letters)
    return "".join(audit)


@_memoize
def _unroll(symbol: str, doublings: int, after: Costs, state: int) -> tuple[str, int]:
    """The audit of a power of a symbol and the state that it ends in, from those of its two halves."""
    if not doublings:
        letters, _, state = min(
            _candidate_edits(symbol, state), key=lambda move: move[1] + after[move[2]]
        )
        return letters, state
    first, state = _unroll(
        symbol, doublings - 1, _backward_step(symbol, doublings - 1, after)[1], state
    )
    second, state = _unroll(symbol, doublings - 1, after, state)
    return first + second, state
