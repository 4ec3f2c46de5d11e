"""Repair conversation structure by streaming over turns sorted by Spark.

Turns are partitioned by conversation and sorted by turn. ``mapInPandas`` carries the ``turn_edits`` frontier
across Arrow batches and repairs each conversation as soon as it ends.

Oversized conversations are never fully loaded into memory. They are split into blocks, which span several tasks
if the conversation is a hot key. Each block is solved for every possible entry state, and its turns are spilled
to the shared scratch directory with four bytes of backpointers each. A pass over the per-block summaries then
resolves the states at block boundaries, and the blocks are backtracked in parallel.
"""

from __future__ import annotations

import hashlib
import json
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windfare.llm import turn_edits
from windfare.llm.frames import (
    BATCH_BYTES,
    iter_row_batches,
    map_partitions,
    map_sorted,
    configure_python_workers,
    materialize,
)
from windfare.llm.turn_edits import (
    BLANK,
    DELETE,
    DUPLICATE,
    INSERT,
    START,
    STATES,
    TRUNCATED,
    Edit,
    EditCosts,
    Transition,
)
from windfare.operators.skew import salted_join, split_hot_groups

_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"
_FINISHED = r"[.!?][\x20\x09-\x0D]*+\z"
_VALID_ROLE_TRANSITIONS = {("s", "u"), ("u", "a"), ("a", "u")}

_SORT_COLUMNS = ["turn", "role", "text"]
_UNSPLIT = -1
_BYTES_PER_TURN = 256

# Pass ids and turn numbers through pandas as strings, because it converts long columns containing nulls to doubles.
_STEPS_SCHEMA = (
    "conv_id string, step long, edit string, cost long, turn string, role string, text string, "
    "source_turn string, source_role string, fault string"
)
_SCANNED_SCHEMA = f"{_STEPS_SCHEMA}, block long, backpointers binary, crossings string"
_ROUTES_SCHEMA = "conv_id string, block long, entry int, exit int, first_step long, first_turn long, is_last boolean"
_METRIC_NAMES = ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")
_STEP_RUNS_SCHEMA = (
    "conv_id string, step long, audit string, lines binary, figures array<long>, "
    "first_turn long, first_role string, last_turn long, last_role string"
)
_REPORT_SCHEMA = (
    "conv_id string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
    "audit string, repaired_sha256 string"
)


class _Turn(NamedTuple):
    text: str
    number: str | None
    role: str
    fault: str | None


def plan_repairs(
    turns_df: DataFrame, costs: EditCosts = EditCosts(), block_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Find the minimum-cost edits that make each conversation in (``conv_id``, ``turn``, ``role``, ``text``) valid.

    A valid conversation is empty, or has an optional system turn followed by user/assistant pairs. Roles are matched
    by first letter. A turn's ``fault`` is the first match among blank (only ASCII whitespace), duplicate (same role
    and text as an earlier turn) and truncated (does not end in ``.``, ``!`` or ``?``). Blank and duplicate turns are
    deleted. Others may be kept, deleted or relabelled as user or assistant, and empty turns may be inserted.

    Returns one row per zero-based ``step`` with its ``edit`` (K, R, D or I) and ``cost``; the repaired zero-based
    ``turn``, ``role`` and ``text`` (only ``text`` is set for deletions); and ``source_turn``, ``source_role`` and
    ``fault`` (null for insertions). Ties between plans are broken by the lexicographic order of their edit codes.

    Null roles and texts are treated as empty strings, and long texts are processed in full. Null turn numbers sort
    first, and ties are ordered by role and text. Rows with a null ``conv_id`` form one conversation. Other columns
    are ignored, and empty input returns no rows. ``block_bytes`` limits the data buffered per task and does not
    affect the result.
    """
    if min(costs.rerole, costs.delete, costs.insert) < 1 or costs.truncated < 0:
        raise ValueError("every edit must cost at least 1, and truncation at least 0")
    configure_python_workers(turns_df.sparkSession)
    string_columns = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    sorted_df = _with_faults(
        turns_df.select("conv_id", F.col("turn").cast("long"), *string_columns)
    )
    stringified_df = sorted_df.select(
        F.col("conv_id").cast("string"),
        "chunk",
        "text",
        F.col("turn").cast("string"),
        "role",
        "fault",
    )
    scanned_df = materialize(
        stringified_df.mapInPandas(partial(_scan, costs, block_bytes), _SCANNED_SCHEMA),
        "repairs",
    )

    steps_df = scanned_df.where("edit IS NOT NULL").drop(
        "block", "backpointers", "crossings"
    )
    if not (spilled_df := scanned_df.where("edit IS NULL")).isEmpty():
        steps_df = steps_df.union(_trace_spilled_blocks(spilled_df, costs))
    output_types = {
        "conv_id": turns_df.select("conv_id").schema[0].dataType,
        "turn": "long",
        "source_turn": "long",
    }
    return steps_df.withColumns(
        {name: F.col(name).cast(data_type) for name, data_type in output_types.items()}
    )


def apply_repairs(steps: DataFrame) -> DataFrame:
    """Apply the steps from ``plan_repairs`` and return the repaired conversations with the original columns."""
    return steps.where(F.col("edit") != DELETE).select(
        "conv_id", "turn", "role", "text"
    )


def build_repair_report(
    steps: DataFrame, conversations_df: DataFrame | None = None
) -> DataFrame:
    """Summarize each conversation's faults and repairs from the output of ``plan_repairs``.

    ``gaps`` counts missing turn numbers between the first and last turn; ``blank``, ``duplicate`` and ``truncated``
    count faults; and ``illegal`` counts invalid role transitions. ``cost`` is the total edit cost and ``audit`` the
    concatenated edit codes. ``repaired_sha256`` hashes the repaired turns as ``role:text`` lines. Hashing is
    sequential, so one task streams those bytes; everything else is pre-aggregated within each partition, with no
    ordering requirement. A ``conv_id`` found only in ``conversations_df`` is reported as empty.
    """
    key = F.col("conv_id").cast("string").alias("conv_id")
    text = F.when(F.col("edit") != DELETE, F.col("text")).alias("text")
    projected_df = steps.select(
        key, "step", "edit", "cost", "role", text, "source_turn", "source_role", "fault"
    )
    runs_df = map_partitions(projected_df, _summarize_step_runs, _STEP_RUNS_SCHEMA)
    if conversations_df is not None:
        runs_df = runs_df.unionByName(
            conversations_df.select(key).distinct(), allowMissingColumns=True
        )
    report_df = map_sorted(
        runs_df, ["conv_id"], ["step"], _build_report_rows, _REPORT_SCHEMA
    )
    return report_df.withColumn(
        "conv_id", F.col("conv_id").cast(steps.schema["conv_id"].dataType)
    )


def _with_faults(turns_df: DataFrame) -> DataFrame:
    """Add a ``fault`` column and return the turns sorted within partitions keyed by conversation and ``chunk``.

    Duplicates are detected by sorting in Spark, so tasks do not need an in-memory set of seen texts. Identical
    rows are interchangeable, so large groups of them are split by input partition id.
    """
    content_hash = F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)
    with_origin_df = turns_df.withColumn("origin", F.spark_partition_id())
    regular_df, hot_df = split_hot_groups(
        with_origin_df, ["conv_id"], [*_SORT_COLUMNS, "origin"]
    )
    chunked_df = regular_df.withColumns(
        {"chunk": F.lit(_UNSPLIT), "first_chunk": F.lit(_UNSPLIT)}
    )
    if hot_df is not None:
        keyed_df = hot_df.withColumn(
            "key", F.struct("conv_id", content_hash.alias("said"))
        )
        first_chunks_df = keyed_df.groupBy("key").agg(
            F.min("chunk").alias("first_chunk")
        )
        chunked_df = chunked_df.unionByName(
            salted_join(keyed_df, first_chunks_df, ["key"], "chunk").drop("key")
        )

    # The window must use the repartition key. With a finer key, Spark may reshuffle and split up a conversation.
    previous_hash = F.lag("said").over(
        Window.partitionBy("conv_id", "chunk").orderBy("said", "turn")
    )
    partitioned_df = (
        chunked_df.drop("origin")
        .repartition("conv_id", "chunk")
        .withColumn("said", content_hash)
    )
    partitioned_df = partitioned_df.withColumn(
        "is_copy", previous_hash.eqNullSafe(F.col("said"))
    )
    fault = (
        F.when(~F.col("text").rlike(_NON_WHITESPACE_PATTERN), BLANK)
        .when(F.col("is_copy") | (F.col("chunk") > F.col("first_chunk")), DUPLICATE)
        .when(~F.col("text").rlike(_FINISHED), TRUNCATED)
    )
    return partitioned_df.withColumn("fault", fault).sortWithinPartitions(
        "conv_id", "chunk", *_SORT_COLUMNS, "is_copy"
    )


class _TurnBlock:
    """A block of consecutive turns, with a frontier and backpointers for each possible entry state."""

    def __init__(
        self, block_id: int, entry_states: Sequence[int], costs: EditCosts
    ) -> None:
        self.number = block_id
        self.costs = costs
        self.size = 0
        self.turns: list[_Turn] = []
        self.frontiers = {
            entry_state: ((entry_state, 0),) for entry_state in entry_states
        }
        self.backpointers = {entry_state: bytearray() for entry_state in entry_states}

    def add(self, turn: _Turn) -> None:
        self.turns.append(turn)
        self.size += len(turn.text) + _BYTES_PER_TURN
        for entry_state, frontier in self.frontiers.items():
            self.frontiers[entry_state], packed_pointers = turn_edits.advance_over_turn(
                frontier, turn.role[:1], turn.fault, self.costs
            )
            self.backpointers[entry_state].append(packed_pointers)

    def repaired(self) -> Iterator[tuple]:
        """Return the repair steps for a block that contains an entire conversation."""
        final_state = turn_edits.best_final_state(self.frontiers[START], self.costs)
        edits = _reconstruct_edits(
            self.turns, self.backpointers[START], final_state, self.costs, is_last=True
        )
        return (
            (*step, self.number, None, None)
            for step in _edits_to_steps(self.turns, edits)
        )

    def spilled(self) -> Iterator[tuple]:
        """Yield unresolved turns with their backpointers. The first row also carries the block's state transitions."""
        for position, (turn, *backpointers) in enumerate(
            zip(self.turns, *self.backpointers.values())
        ):
            transitions_json = None if position else json.dumps(list(self._crossings()))
            yield position, None, 0, None, None, *turn, self.number, bytes(
                backpointers
            ), transitions_json

    def _crossings(self) -> Iterator[tuple[int, ...]]:
        """Yield each (entry, exit) state pair with its cost, tie-break rank, step count and repaired turn count."""
        for entry_state, frontier in self.frontiers.items():
            for rank, (exit_state, _) in enumerate(frontier):
                edits = _reconstruct_edits(
                    self.turns,
                    self.backpointers[entry_state],
                    exit_state,
                    self.costs,
                    is_last=False,
                )
                cost = sum(edit.cost for edit in edits)
                turn_count = sum(edit.letter != DELETE for edit in edits)
                yield entry_state, exit_state, cost, rank, len(edits), turn_count


def _scan(
    costs: EditCosts, block_bytes: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Repair or spill each conversation. Blocks span Arrow batches, so batch boundaries do not affect the result."""

    def generate_rows() -> Iterator[tuple]:
        rows = (
            row
            for batch in batches
            for row in batch.to_numpy(object, na_value=None).tolist()
        )
        for (conv_id, chunk), group in groupby(rows, itemgetter(0, 1)):
            block = first_block = _TurnBlock(
                chunk << 32, [START] if chunk == _UNSPLIT else STATES, costs
            )
            for row in group:
                if block.size >= block_bytes:
                    yield from ((conv_id, *fields) for fields in block.spilled())
                    block = _TurnBlock(block.number + 1, STATES, costs)
                block.add(_Turn(*row[2:]))
            is_single_block = chunk == _UNSPLIT and block is first_block
            yield from (
                (conv_id, *fields)
                for fields in (block.repaired() if is_single_block else block.spilled())
            )

    return map(pd.DataFrame, iter_row_batches(generate_rows()))


def _reconstruct_edits(
    turns: Sequence[_Turn],
    backpointers: Sequence[int],
    exit_state: int,
    costs: EditCosts,
    is_last: bool,
) -> list[Edit]:
    path = turn_edits.trace_best_path(backpointers, exit_state)
    transitions = (
        turn_edits.turn_moves(turn.role[:1], turn.fault, costs)[state_pair]
        for turn, state_pair in zip(turns, path)
    )
    closing_edits = turn_edits.closing_edits(exit_state, costs) if is_last else ()
    return [
        *(edit for transition in transitions for edit in transition.order),
        *closing_edits,
    ]


def _edits_to_steps(
    turns: Sequence[_Turn],
    edits: Sequence[Edit],
    first_step: int = 0,
    first_turn: int = 0,
) -> Iterator[tuple]:
    source_turns = iter(turns)
    turn_number = first_turn
    for step, edit in enumerate(edits, first_step):
        source = ("", None, None, None) if edit.letter == INSERT else next(source_turns)
        if edit.letter == DELETE:
            yield step, edit.letter, edit.cost, None, None, *source
        else:
            yield step, edit.letter, edit.cost, str(
                turn_number
            ), edit.role or source.role, *source
            turn_number += 1


def _trace_spilled_blocks(spilled_df: DataFrame, costs: EditCosts) -> DataFrame:
    """Reconstruct the repair steps for spilled turns. Each block is grouped with its route row, which sorts first."""
    summaries_df = spilled_df.where("crossings IS NOT NULL").select(
        "conv_id", "block", "crossings"
    )
    routes_df = map_sorted(
        summaries_df,
        ["conv_id"],
        ["block"],
        partial(_find_block_routes, costs),
        _ROUTES_SCHEMA,
    )
    headers_df = routes_df.select(
        "conv_id", "block", F.struct(*routes_df.columns[2:]).alias("route")
    )
    turns_df = spilled_df.select(
        "conv_id",
        "block",
        "text",
        "source_turn",
        "source_role",
        "fault",
        "backpointers",
        "step",
    )

    def backtrack_blocks(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (conv_id, _), (header, *turn_rows) in groupby(rows, itemgetter(0, 1)):
            entry_state, exit_state, first_step, first_turn, is_last = header[
                -1
            ].values()
            turns = [_Turn(*row[2:6]) for row in turn_rows]
            edits = _reconstruct_edits(
                turns,
                [row[6][entry_state] for row in turn_rows],
                exit_state,
                costs,
                is_last,
            )
            yield from (
                (conv_id, *step)
                for step in _edits_to_steps(turns, edits, first_step, first_turn)
            )

    combined_df = turns_df.unionByName(headers_df, allowMissingColumns=True)
    return map_sorted(
        combined_df, ["conv_id", "block"], ["step"], backtrack_blocks, _STEPS_SCHEMA
    )


def _find_block_routes(costs: EditCosts, summaries: Iterator[tuple]) -> Iterator[tuple]:
    """Resolve each block's entry and exit states with a shortest-path search over block-level transitions."""
    for conv_id, group in groupby(summaries, itemgetter(0)):
        frontier, backpointers, blocks = ((START, 0),), bytearray(), []
        for _, block_id, transitions_json in group:
            transitions = {
                (entry_state, exit_state): stats
                for entry_state, exit_state, *stats in json.loads(transitions_json)
            }
            frontier, packed_pointers = turn_edits.advance_frontier(
                frontier,
                {
                    state_pair: Transition(*stats[:2])
                    for state_pair, stats in transitions.items()
                },
                costs,
            )
            backpointers.append(packed_pointers)
            blocks.append(
                (
                    block_id,
                    {
                        exit_state: transitions[
                            turn_edits.trace_best_path([packed_pointers], exit_state)[0]
                        ][2:]
                        for exit_state, _ in frontier
                    },
                )
            )
        path = turn_edits.trace_best_path(
            backpointers, turn_edits.best_final_state(frontier, costs)
        )
        first_step = 0
        first_turn = 0
        for (block_id, counts), (entry_state, exit_state) in zip(blocks, path):
            yield conv_id, block_id, entry_state, exit_state, first_step, first_turn, block_id == blocks[
                -1
            ][
                0
            ]
            first_step = first_step + counts[exit_state][0]
            first_turn = first_turn + counts[exit_state][1]


class _RepairMetrics:
    """Metrics for a run of consecutive steps, with the number and role of its ``first`` and ``last`` source turns."""

    def __init__(self) -> None:
        self.counts = Counter()
        self.first = (None, None)
        self.last = (None, None)

    def extend(self, first: tuple, last: tuple) -> None:
        """Append source turns ``first`` to ``last``, counting gaps and invalid role transitions at the boundary."""
        (previous_turn, previous_role), (next_turn, next_role) = self.last, first
        if previous_role is None:
            self.first = first
        else:
            self.counts["gaps"] += (
                0 if previous_turn is None else max(next_turn - previous_turn - 1, 0)
            )
            self.counts["illegal"] += (
                previous_role[:1],
                next_role[:1],
            ) not in _VALID_ROLE_TRANSITIONS
        self.last = last

    def figures(self) -> list[int]:
        return [self.counts[name] for name in _METRIC_NAMES]


def _summarize_step_runs(steps: Iterator[tuple]) -> Iterator[tuple]:
    """Yield one summary row per run of consecutive steps, splitting long runs into batches of a few megabytes."""
    for (conv_id, _), run in groupby(
        enumerate(steps), lambda item: (item[1][0], item[1][1] - item[0])
    ):
        for batch in iter_row_batches(step for _, step in run):
            metrics = _RepairMetrics()
            edit_codes = []
            lines = []
            for _, _, edit, cost, role, text, source_turn, source_role, fault in batch:
                edit_codes.append(edit)
                metrics.counts["cost"] += cost
                if edit != DELETE:
                    lines.append(f"{role}:{text}")
                if edit != INSERT:
                    metrics.counts[fault] += 1
                    metrics.extend(
                        (source_turn, source_role), (source_turn, source_role)
                    )
            repaired_bytes = "\n".join(lines).encode()
            yield conv_id, batch[0][1], "".join(
                edit_codes
            ), repaired_bytes, metrics.figures(), *metrics.first, *metrics.last


def _build_report_rows(stretches: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, runs in groupby(stretches, itemgetter(0)):
        metrics = _RepairMetrics()
        edit_codes = []
        digest = hashlib.sha256()
        separator = b""
        for (
            _,
            step,
            run_edit_codes,
            lines,
            metric_values,
            first_turn,
            first_role,
            last_turn,
            last_role,
        ) in runs:
            if step is None:
                continue
            edit_codes.append(run_edit_codes)
            metrics.counts.update(dict(zip(_METRIC_NAMES, metric_values)))
            if lines:
                digest.update(separator + lines)
                separator = b"\n"
            if first_role is not None:
                metrics.extend((first_turn, first_role), (last_turn, last_role))
        yield conv_id, *metrics.figures(), "".join(edit_codes), digest.hexdigest()
