"""All chat turns in these tests, including the malformed ones, are synthetic."""

import hashlib
import itertools
import random
import re
import subprocess
import sys
from collections import defaultdict
from functools import cache, partial

import pytest
from pyspark import cloudpickle

from ledgercast.llm import role_edits
from ledgercast.llm.conversations import FAULTS, repair_conversations
from tests.llm.support import (
    sort_nulls_first,
    max_partition_fraction,
    with_colliding_columns,
)
from tests.support import create_df, collect_sorted_tuples

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def find_min_cost_repair(rows: list[tuple[str, str | None]]) -> tuple[int, str, tuple]:
    """Brute-force the optimal repair of (role, fault) rows; return its cost, audit and (role, row index) pairs."""

    @cache
    def search(index: int, role_prefix: str, insert_count: int) -> tuple:
        if not re.fullmatch("s?(ua)*u?", role_prefix):
            return float("inf"), "", ()
        candidates = (
            [(0, "", ())]
            if index == len(rows) and re.fullmatch("(s?(ua)+)?", role_prefix)
            else []
        )
        edits = [
            ("I", 2, role, None) for role in ("user", "assistant") if insert_count < 3
        ]
        if index < len(rows):
            original_role, fault = rows[index]
            edits.append(("D", 3, None, index))
            if fault in (None, "truncated"):
                edits.append(("K", int(bool(fault)), original_role, index))
                edits += [
                    ("R", 2 + bool(fault), role, index)
                    for role in ("user", "assistant")
                ]
        for op, cost, role, source in edits:
            next_prefix = (
                role_prefix if role is None else role_prefix + (role[:1] or "?")
            ).replace("uaua", "ua")
            suffix = search(
                index + (op != "I"), next_prefix, insert_count + 1 if op == "I" else 0
            )
            candidates.append(
                (
                    cost + suffix[0],
                    op + suffix[1],
                    ((role, source),) * (op != "D") + suffix[2],
                )
            )
        return min(
            candidates,
            key=lambda candidate: candidate[:2],
            default=(float("inf"), "", ()),
        )

    return search(0, "", 0)


def reference_repairs(turns) -> dict:
    """Compute the expected report and repaired turns for each conversation, row by row."""
    conversations, repairs = defaultdict(list), {}
    for conv_id, turn, *fields in turns:
        conversations[conv_id].append(
            (turn, *(" " if field is None else field for field in fields))
        )
    for conv_id, rows in conversations.items():
        rows, faults = sort_nulls_first(rows), []
        for i, (_, role, text) in enumerate(rows):
            last_char = text.rstrip(" \t\n\v\f\r")[-1:]
            is_duplicate = (role, text) in [row[1:] for row in rows[:i]]
            fault_flags = {
                "blank": not last_char,
                "duplicate": is_duplicate,
                "truncated": last_char not in ".!?",
            }
            faults.append(
                next(
                    (fault for fault, detected in fault_flags.items() if detected), None
                )
            )
        cost, audit, repaired = find_min_cost_repair(
            [(row[1], fault) for row, fault in zip(rows, faults)]
        )
        turn_numbers = {row[0] for row in rows} - {None}
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        illegal_transitions = sum(
            a[1][:1] + b[1][:1] not in ("su", "ua", "au")
            for a, b in itertools.pairwise(rows)
        )
        report = (
            gaps,
            *map(faults.count, ("blank", "duplicate", "truncated")),
            illegal_transitions,
            cost,
            audit,
        )
        repairs[conv_id] = report, [
            (role, "" if source is None else rows[source][2])
            for role, source in repaired
        ]
    return repairs


def hash_turns(turns) -> str:
    return hashlib.sha256(
        "\n".join(f"{role}:{text}" for role, text in turns).encode()
    ).hexdigest()


def repair_by_runs(symbols: str, split_points: tuple[int, ...] = ()) -> tuple[int, str]:
    bounds = itertools.pairwise([0, *split_points, len(symbols)])
    segments = [
        role_edits.run_length_encode((symbol, 1) for symbol in symbols[start:stop])
        for start, stop in bounds
    ]
    path, trailing_inserts = role_edits.find_best_path(
        list(map(role_edits.crossings, segments))
    )
    audits = (
        role_edits.audit_of(runs, transition.entry, transition.exit)
        for runs, transition in zip(segments, path)
    )
    return (
        sum(transition.cost for transition in path) + 2 * len(trailing_inserts),
        "".join(audits) + trailing_inserts,
    )


def repair_by_brute_force(symbols: str) -> tuple[int, str]:
    faults = [
        "blank" if symbol == "-" else "truncated" if symbol.isupper() else None
        for symbol in symbols
    ]
    return find_min_cost_repair(list(zip(symbols.lower(), faults)))[:2]


def test_short_conversations_get_lexicographically_smallest_min_cost_audit():
    for symbols in (
        "".join(chars)
        for size in range(1, 5)
        for chars in itertools.product("suaxSUA-", repeat=size)
    ):
        assert repair_by_runs(symbols) == repair_by_brute_force(symbols), symbols


def test_long_run_audit_is_independent_of_split_points():
    rng = random.Random(1)
    for _ in range(150):
        symbols = "".join(
            rng.choice("suaxSUAX-") * rng.choice([1, 1, 2, 3, 7, 16, 21])
            for _ in range(5)
        )
        split_points = tuple(sorted(rng.sample(range(1, len(symbols)), 3)))
        assert (
            repair_by_runs(symbols)
            == repair_by_runs(symbols, split_points)
            == repair_by_brute_force(symbols)
        ), (symbols, split_points)


def test_step_count_is_logarithmic_in_run_length(monkeypatch):
    calls, original_unroll = [], role_edits._unroll
    monkeypatch.setattr(
        role_edits,
        "_unroll",
        lambda *args: calls.append(args) or original_unroll(*args),
    )
    audit = role_edits.audit_of(
        (("u", 3_000_000),), role_edits.START, role_edits.AFTER_ASSISTANT
    )
    assert audit == "KR" * 1_500_000 and len(calls) < 200


def test_pickled_search_runs_without_package_installed():
    script = "import pickle, sys; sys.modules['ledgercast'] = None; print(pickle.load(sys.stdin.buffer)())"
    task = cloudpickle.dumps(
        partial(
            role_edits.audit_of,
            (("u", 2),),
            role_edits.START,
            role_edits.AFTER_ASSISTANT,
        )
    )
    assert (
        subprocess.check_output([sys.executable, "-c", script], input=task).strip()
        == b"KR"
    )


@pytest.mark.parametrize("stretch_rows", [3, 8192])
def test_repairs_match_brute_force_search(spark, stretch_rows):
    rng = random.Random(2)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "admin", "", None]
    texts = [
        f"{prefix}{suffix}" for prefix in "abcdefg" for suffix in (".", "?\n", "")
    ] + ["", " \t", None, " ", "é!"]
    rows = [
        (
            conv_id,
            rng.choice([None, *range(-2, 14)]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id in [None, *range(120)]
        for _ in range(rng.randrange(1, 14))
    ]
    rows += [
        *rows[::7],
        *rows[::21],
        (200, None, "user", "x" * 2_000_000),
        (201, 0, "user", ""),
    ]
    repairs = repair_conversations(
        with_colliding_columns(create_df(spark, TURN_SCHEMA, rows)), stretch_rows
    )
    expected = reference_repairs(rows).items()
    assert collect_sorted_tuples(repairs.report()) == sort_nulls_first(
        (conv_id, *report) for conv_id, (report, _) in expected
    )
    assert collect_sorted_tuples(
        repairs.turns(), "conv_id", "position", "role", "text"
    ) == sort_nulls_first(
        (conv_id, position, *turn)
        for conv_id, (_, turns) in expected
        for position, turn in enumerate(turns)
    )
    assert collect_sorted_tuples(repairs.digests()) == sort_nulls_first(
        (conv_id, hash_turns(turns)) for conv_id, (_, turns) in expected if turns
    )


def test_repaired_turns_record_lineage(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "assistant", "Hello."),
        (1, 4, "user", "Why"),
        (1, 5, "user", "So."),
    ]
    repairs = repair_conversations(create_df(spark, TURN_SCHEMA, rows))
    assert collect_sorted_tuples(repairs.report()) == [(1, 2, 0, 0, 1, 2, 5, "KIKKR")]
    assert collect_sorted_tuples(
        repairs.turns(), "position", "role", "edit", "turn"
    ) == [
        (0, "system", "K", 0),
        (1, "user", "I", None),
        (2, "assistant", "K", 1),
        (3, "user", "K", 4),
        (4, "assistant", "R", 5),
    ]


def test_skewed_conversation_is_distributed_across_partitions(rigid_spark):
    turns_df = rigid_spark.range(60_000).selectExpr(
        "if(id < 20000, -1, id div 4) AS conv_id",
        "id AS turn",
        "if(id % 2 = 0 OR id = 9001, 'user', 'assistant') AS role",
        "concat(id, '.') AS text",
    )
    repairs = repair_conversations(turns_df)
    assert repairs.stretches.selectExpr("max(size(rows))").first()[0] < 0.12 * 60_000
    assert max_partition_fraction(repairs.turns(), "text") < 0.12
    assert collect_sorted_tuples(repairs.report().filter("cost > 0")) == [
        (-1, 0, 0, 0, 0, 2, 2, "K" * 9001 + "R" + "K" * 10998)
    ]


def test_empty_input_returns_no_rows(spark):
    repairs = repair_conversations(create_df(spark, TURN_SCHEMA, []))
    assert (
        repairs.report().isEmpty()
        and repairs.turns().isEmpty()
        and repairs.digests().isEmpty()
    )


def test_edits_cover_each_row_once_and_sum_to_min_cost(spark):
    rng = random.Random(8)
    roles = ["user", "assistant", "system", "tool", None]
    texts = ["Hi.", "So?", "cut", "Yes!", "", None]
    rows = [
        (
            rng.choice([None, *range(15)]),
            rng.choice([None, *range(8)]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for _ in range(150)
    ]
    rows += rows[:30]
    edits_by_conv_id = defaultdict(list)
    repairs = repair_conversations(
        with_colliding_columns(create_df(spark, TURN_SCHEMA, rows)), stretch_rows=4
    )
    for edit in repairs.edits().orderBy("step").collect():
        edits_by_conv_id[edit.conv_id].append(edit)
    for conv_id, ((_, *fault_counts, _, cost, audit), _) in reference_repairs(
        rows
    ).items():
        conv_edits = edits_by_conv_id[conv_id]
        assert [(edit.step, edit.edit) for edit in conv_edits] == list(enumerate(audit))
        assert sum(edit.cost for edit in conv_edits) == cost
        assert [
            sum(edit.fault == fault for edit in conv_edits) for fault in FAULTS
        ] == fault_counts
        input_turns = sort_nulls_first(
            (turn, role or " ")
            for row_conv_id, turn, role, _ in rows
            if row_conv_id == conv_id
        )
        assert [
            (edit.turn, edit.role) for edit in conv_edits if edit.edit != "I"
        ] == input_turns
    assert repair_conversations(create_df(spark, TURN_SCHEMA, [])).edits().isEmpty()
