"""Tests comparing conversation repair with an exhaustive search. All turns are synthetic."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from windfare.llm import repair
from windfare.llm.turn_edits import EditCosts

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
WHITESPACE = " \t\n\v\f\r"


def detect_faults(turns: list[tuple]) -> list[str | None]:
    faults, seen = [], set()
    for _, role, text in turns:
        last_char = text.rstrip(WHITESPACE)[-1:]
        checks = {
            "blank": not last_char,
            "duplicate": (role, text) in seen,
            "truncated": last_char not in ".!?",
        }
        faults.append(next((name for name, applies in checks.items() if applies), None))
        seen.add((role, text))
    return faults


def find_min_cost_script(
    turns: list[tuple], costs: EditCosts
) -> tuple[int, str, tuple]:
    """Find the minimum-cost edit script by best-first search, breaking ties lexicographically.

    Only the last role constrains the next turn, so visited states are keyed by position and last role.
    """
    faults = detect_faults(turns)
    queue = [(0, "", 0, ())]
    visited = set()
    while True:
        cost, script, position, output_turns = heapq.heappop(queue)
        last_role = output_turns[-1][0][:1] if output_turns else "^"
        if (position, last_role) in visited:
            continue
        visited.add((position, last_role))
        if position == len(turns) and re.fullmatch(
            "(s?(ua)+)?", "".join(role[:1] for role, _ in output_turns)
        ):
            return cost, script, output_turns
        edits = [("I", costs.insert, 0, (role, "")) for role in ("user", "assistant")]
        if position < len(turns):
            heapq.heappush(
                queue, (cost + costs.delete, script + "D", position + 1, output_turns)
            )
            if faults[position] in (None, "truncated"):
                penalty = costs.truncated * bool(faults[position])
                edits.append(("K", penalty, 1, turns[position][1:]))
                edits += [
                    ("R", costs.rerole + penalty, 1, (role, turns[position][2]))
                    for role in ("user", "assistant")
                ]
        for opcode, edit_cost, consumed, turn in edits:
            if last_role + turn[0][:1] in ("^s", "^u", "su", "ua", "au"):
                heapq.heappush(
                    queue,
                    (
                        cost + edit_cost,
                        script + opcode,
                        position + consumed,
                        (*output_turns, turn),
                    ),
                )


def brute_force_repair(
    rows: list[tuple], costs: EditCosts = EditCosts()
) -> tuple[dict, dict]:
    """Return the expected report row and repaired turns for each conversation."""
    conversations = defaultdict(list)
    reports = {}
    repaired = {}
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn, role or "", text or ""))
    for conv_id, turns in conversations.items():
        turns.sort(key=lambda turn: (turn[0] is not None, turn[0] or 0, *turn[1:]))
        turn_numbers = {turn[0] for turn in turns} - {None}
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        fault_counts = map(
            detect_faults(turns).count, ("blank", "duplicate", "truncated")
        )
        invalid_transitions = sum(
            a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
        )
        cost, script, output_turns = find_min_cost_script(turns, costs)
        digest = hashlib.sha256(
            "\n".join(map(":".join, output_turns)).encode()
        ).hexdigest()
        reports[conv_id] = (
            gaps,
            *fault_counts,
            invalid_transitions,
            cost,
            script,
            digest,
        )
        repaired |= {
            (conv_id, turn_number): turn
            for turn_number, turn in enumerate(output_turns)
        }
    return reports, repaired


def assert_repaired(
    turns_df, rows: list[tuple], costs: EditCosts = EditCosts(), **size_options
) -> None:
    steps_df, (expected_reports, expected_turns) = repair.plan_repairs(
        turns_df, costs, **size_options
    ), brute_force_repair(rows, costs)
    assert {
        row[0]: row[1:] for row in repair.build_repair_report(steps_df).collect()
    } == expected_reports
    actual_turns = repair.apply_repairs(steps_df).collect()
    assert (
        len(actual_turns) == len(expected_turns)
        and {row[:2]: row[2:] for row in actual_turns} == expected_turns
    )


def generate_random_turns(
    conv_id: int | None, num_turns: int, rng: random.Random
) -> list[tuple]:
    roles = ["user", "assistant"] * 3 + ["system", "system", "tool", "admin", None]
    endings = [".", "?", "! \n", ".", "", ".\xa0"]
    texts = [
        None,
        " \v",
        *(f"line {n}{rng.choice(endings)}" for n in range(2 * num_turns)),
    ]
    turn_numbers = [None, *range(2**60, 2**60 + 2 * num_turns)]
    return [
        (conv_id, rng.choice(turn_numbers), rng.choice(roles), rng.choice(texts))
        for _ in range(num_turns)
    ]


@pytest.fixture
def tiny_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_plans_match_hand_computed_examples(spark):
    roles = {"s": "system", "u": "user", "a": "assistant"}
    expected_plans = {
        "sua": (0, "KKK"),
        "u": (2, "KI"),
        "a": (2, "IK"),
        "s": (3, "D"),
        "uu": (2, "KR"),
        "uua": (2, "KIKK"),
    }
    rows = [
        (name, n, roles[initial], f"line {n}.")
        for name in expected_plans
        for n, initial in enumerate(name)
    ]
    turns_df = spark.createDataFrame(
        rows, TURNS_SCHEMA.replace("conv_id long", "conv_id string")
    )
    conversations_df = spark.createDataFrame(
        [("u",), ("none",), ("none",)], "conv_id string"
    )
    report = {
        row.conv_id: row
        for row in repair.build_repair_report(
            repair.plan_repairs(turns_df), conversations_df
        ).collect()
    }
    assert tuple(report.pop("none")) == (
        "none",
        0,
        0,
        0,
        0,
        0,
        0,
        "",
        hashlib.sha256().hexdigest(),
    )
    assert {
        name: (row.cost, row.audit) for name, row in report.items()
    } == expected_plans
    assert (
        report["u"].repaired_sha256
        == hashlib.sha256(b"user:line 0.\nassistant:").hexdigest()
    )


@pytest.mark.parametrize("block_bytes", [1, 900, 1 << 22])
@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=5, delete=1, insert=3, truncated=2)]
)
def test_plans_match_brute_force_across_batches_and_spills(
    spark, hints_only, tiny_batches, costs, block_bytes
):
    rng = random.Random(block_bytes)
    rows = [
        row
        for conv_id in range(250)
        for row in generate_random_turns(2**62 + conv_id, rng.randint(1, 14), rng)
    ]
    assert_repaired(
        spark.createDataFrame(rows, TURNS_SCHEMA), rows, costs, block_bytes=block_bytes
    )


def test_large_conversation_is_split_across_partitions(spark, hints_only):
    rng = random.Random(0)
    rows = generate_random_turns(None, 1500, rng) + [
        (7, n, "user", f"line {n % 1200}.") for n in range(1500)
    ]
    rows += [
        row
        for conv_id in range(10, 60)
        for row in generate_random_turns(conv_id, 6, rng)
    ]
    turns_df = spark.createDataFrame(rows, TURNS_SCHEMA)
    assert_repaired(turns_df, rows, block_bytes=10_000)
    partition_counts_df = (
        repair._with_faults(turns_df).groupBy("conv_id", F.spark_partition_id()).count()
    )
    assert partition_counts_df.agg(F.max("count")).first()[0] < 750


def test_duplicate_turns_are_split_across_tasks_and_preaggregated_for_report(
    spark, hints_only, monkeypatch
):
    rows = [
        (1, 0, "user", "Anyone?"),
        *[(1, 1, "assistant", "Here.")] * 3000,
        (1, 5, "user", "Good"),
    ]
    turns_df = spark.createDataFrame(rows, TURNS_SCHEMA).repartition(12)
    map_sorted, captured_dfs = repair.map_sorted, []
    monkeypatch.setattr(
        repair,
        "map_sorted",
        lambda df, *args: captured_dfs.append(df) or map_sorted(df, *args),
    )
    assert_repaired(turns_df, rows)
    assert captured_dfs[-1].count() < 50
    chunk_counts_df = repair._with_faults(turns_df).groupBy("chunk").count()
    assert chunk_counts_df.agg(F.max("count")).first()[0] < 600


def test_report_is_independent_of_input_row_order(spark):
    rng = random.Random(3)
    rows = [
        row
        for conv_id in range(60)
        for row in generate_random_turns(conv_id, rng.randint(1, 14), rng)
    ]
    steps_df = repair.plan_repairs(spark.createDataFrame(rows, TURNS_SCHEMA))
    shuffled_df = steps_df.repartition(3, "step").sortWithinPartitions(
        "conv_id", F.xxhash64("conv_id", "step")
    )
    assert {
        row[0]: row[1:] for row in repair.build_repair_report(shuffled_df).collect()
    } == brute_force_repair(rows)[0]


def test_handles_edge_case_rows(spark):
    rows = [
        (None, None, None, None),
        (1, None, "user", "Hello."),
        (1, None, "user", "Hello."),
        (1, None, "", "Hm."),
    ]
    rows += [
        (2, -n, ("user", "assistant")[n % 2], text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, ". " * 3_000_000 + "x"])
    ]
    turns_df = with_conflicting_columns(
        spark.createDataFrame(rows, TURNS_SCHEMA), "chunk", "fault", "step", "said"
    )
    assert_repaired(turns_df, rows)
    assert_repaired(turns_df.limit(0), [])
    with pytest.raises(ValueError, match="cost"):
        repair.plan_repairs(turns_df, EditCosts(insert=0))
