"""Repair conversation logs so that user and assistant turns alternate after an optional system turn.

Input rows are materialised once and not shuffled; faults and edits are computed from role initials and content
hashes. Each conversation is parsed with `role_grammar` in blocks of bounded size. In a multi-block conversation,
each block is first parsed from every state, and only these summaries are grouped to resolve the boundary states.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripflow.llm import role_grammar
from tripflow.llm.role_grammar import (
    BLANK,
    DELETE,
    DUPLICATE,
    INSERT,
    KEEP,
    TRUNCATED,
    Costs,
    State,
    Token,
)
from tripflow.llm.rows import join_decisions, numbered, unwrap_rows, with_tiebreak_text
from tripflow.llm.tasks import (
    Batches,
    apply_arrow_udf,
    map_batches,
    map_groups,
    to_record_batches,
    stored,
    stores_result,
)
from tripflow.operators.scans import with_running_aggregates

DEFAULT_COSTS = Costs()
BLOCK_ROWS = 1024
# Allowed pairs of consecutive role initials.
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")

_WHITESPACE = " \t\n\x0b\x0c\r"
_EDITS_TYPE = pa.list_(
    pa.list_(
        pa.struct({"action": pa.string(), "initial": pa.string(), "cost": pa.int64()})
    )
)
_TRANSITIONS_TYPE = pa.list_(pa.list_(pa.int64()))
_COUNT_COLUMNS = ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")


def plan_repairs(
    turns: DataFrame, costs: Costs = DEFAULT_COSTS, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Compute the minimum-cost repair plan for a log with columns `conv_id`, `turn`, `role` and `text`.

    Returns every input row plus one row per inserted turn. Adds the sort keys (`position`, `step`), `fault`,
    `edit` (the initial of Keep, Rerole, Delete or Insert), the edit's `cost`, and `repaired_role`. Cost ties are
    broken by the lexicographically smallest sequence of edit codes.

    A row's fault is the first that applies: `blank`, a `duplicate` of an earlier role and text, or `truncated`
    if it does not end in `.`, `!` or `?`. Blank and duplicate rows are always deleted. A null role or text is
    treated as empty. Null turns sort first, and ties on `turn` are broken by role and text. Rows with a null
    `conv_id` form one conversation. Texts and conversations may be of any length. Other columns pass through and
    are null in inserted rows. Empty input produces empty output.
    """
    if min(costs) < 0 or costs.insert == 0 or block_rows < 1:
        raise ValueError(
            "Costs cannot be negative, an insertion must cost something, and a block must hold a row."
        )
    rows = numbered(turns)
    steps = join_decisions(
        rows, _compute_row_decisions(rows, costs, block_rows)
    ).select(
        "row",
        "decision.position",
        "decision.fault",
        F.posexplode("decision.edits").alias("step", "edit"),
    )
    action = F.col("edit.action")
    is_original = F.col("edit.action") != INSERT
    new_role = F.when(F.col("edit.initial") == "u", "user").when(
        F.col("edit.initial") == "a", "assistant"
    )
    return unwrap_rows(
        steps.withColumns(
            {"conv_id": F.col("row.conv_id"), "row": F.when(is_original, F.col("row"))}
        ),
        **{name: F.col(name) for name in ("conv_id", "position", "step")},
        fault=F.when(is_original, F.col("fault")),
        edit=action,
        cost=F.col("edit.cost"),
        repaired_role=F.when(action == KEEP, F.col("row.role")).otherwise(new_role),
    )


def apply_repairs(plan: DataFrame) -> DataFrame:
    """Return the repaired log: `conv_id`, `turn` (consecutive from 0), `role` and `text` (empty if inserted)."""
    retained = plan.where(F.col("edit") != DELETE).select(
        "conv_id", "position", "step", "repaired_role", "text"
    )
    block = F.floor(F.col("position") / BLOCK_ROWS)
    aggregates = {"count": (F.sum, F.lit(1).cast("long"))}
    return with_running_aggregates(
        retained, ["conv_id"], ["position", "step"], aggregates, block
    ).select(
        "conv_id",
        (F.col("count") - 1).alias("turn"),
        F.col("repaired_role").alias("role"),
        _null_to_empty("text"),
    )


def build_repair_report(
    plan: DataFrame, expected: DataFrame | None = None
) -> DataFrame:
    """Build one report row per `conv_id` in `plan` or `expected`, with zero counts for those missing from `plan`.

    `gaps` counts missing turn numbers, `blank`, `duplicate` and `truncated` count faults, and `illegal` counts
    invalid role transitions. `cost` is the total repair cost, `audit` is the sequence of edit codes, and
    `repaired_sha256` hashes the repaired `role:text` lines. The hash is order-dependent, so each conversation is
    streamed through a single task, which accumulates one edit code per row and no text.
    """
    rows = plan.select(
        "conv_id",
        "position",
        "step",
        "turn",
        "role",
        "text",
        "fault",
        "edit",
        "cost",
        "repaired_role",
    )
    if expected is not None:
        rows = rows.unionByName(
            expected.select("conv_id").distinct(), allowMissingColumns=True
        )
    counts_ddl = ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
    ddl = f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, {counts_ddl}, audit string, repaired_sha256 string"
    sorted_rows = rows.repartition("conv_id").sortWithinPartitions(
        "conv_id", "position", "step"
    )
    return map_batches(
        sorted_rows,
        partial(_build_report_batches, schema=to_arrow_schema(StructType.fromDDL(ddl))),
        ddl,
    )


@stores_result
def _compute_row_decisions(rows: DataFrame, costs: Costs, block_rows: int) -> DataFrame:
    """Return a `decision` struct per `row_id` with its position, fault and edits, including adjacent insertions."""
    members = F.sort_array(
        F.collect_list(
            F.struct("position", "row_id", F.struct("initial", "fault").alias("token"))
        )
    )
    blocks = stored(
        _tokenize_turns(rows)
        .groupBy(
            "conv_id", F.floor((F.col("position") - 1) / block_rows).alias("block")
        )
        .agg(F.min("row_id").alias("name"), members.alias("members"))
    )
    chained_blocks = blocks.where(
        (F.col("block") > 0) | (F.size("members") == block_rows)
    )
    transitions = apply_arrow_udf(
        chained_blocks,
        partial(_compute_block_transitions, costs=costs),
        "array<array<long>>",
        "members.token",
    )
    summaries = chained_blocks.select(
        "conv_id", "block", "name", transitions.alias("ways")
    )
    states = map_groups(
        summaries,
        ["conv_id"],
        partial(_resolve_boundary_states, costs=costs),
        "name long, entry long, exit long",
    )

    blocks_with_states = blocks.join(states, "name", "left")
    return_type = "array<array<struct<action: string, initial: string, cost: long>>>"
    edits = apply_arrow_udf(
        blocks_with_states,
        partial(_compute_block_edits, costs=costs),
        return_type,
        "members.token",
        "entry",
        "exit",
    )
    return (
        blocks_with_states.select("members", edits.alias("edits"))
        .select(F.inline(F.arrays_zip("members", "edits")))
        .select(
            "members.row_id",
            F.struct("members.position", "members.token.fault", "edits").alias(
                "decision"
            ),
        )
    )


@stores_result
def _tokenize_turns(rows: DataFrame) -> DataFrame:
    """Compute each row's 1-based `position` in its conversation, its role `initial` and its `fault`."""
    turns = rows.select(
        "row_id",
        "row.conv_id",
        "row.turn",
        _null_to_empty("row.role"),
        _null_to_empty("row.text"),
    )
    trimmed = F.rtrim("text", F.lit(_WHITESPACE))
    has_end_punctuation = (
        trimmed.endswith(".") | trimmed.endswith("!") | trimmed.endswith("?")
    )
    content_hash = F.unhex(F.md5(F.concat_ws(":", F.length("role"), "role", "text")))
    turns = turns.withColumns(
        {
            "fault": F.when(trimmed == "", BLANK).when(~has_end_punctuation, TRUNCATED),
            "content": content_hash,
        }
    )

    sort_keys = stored(with_tiebreak_text(turns, ["conv_id", "turn", "role"]))
    ranked = with_running_aggregates(
        sort_keys,
        ["conv_id"],
        ["turn", "role", "text", "row_id"],
        {"position": (F.sum, F.lit(1))},
    )
    ranked = stored(
        ranked.withColumn("initial", F.left("role", F.lit(1))).drop(
            "turn", "role", "text"
        )
    )
    # Join on `row_id` to avoid skew: many rows may share the same content hash.
    first_occurrences = ranked.groupBy("conv_id", "content").agg(
        F.min_by("row_id", "position").alias("row_id")
    )
    flagged = ranked.join(
        first_occurrences.select("row_id", F.lit(True).alias("is_first")),
        "row_id",
        "left",
    )
    fault = F.when(
        F.col("is_first") | (F.col("fault") == BLANK), F.col("fault")
    ).otherwise(DUPLICATE)
    return flagged.select(
        "row_id", "conv_id", "position", "initial", fault.alias("fault")
    )


def _compute_block_transitions(blocks: pa.Array, costs: Costs) -> pa.Array:
    """Return each block's minimum-cost transitions as [entry state, exit state, cost], sorted by edit sequence."""

    def compute_transitions(tokens: tuple[Token, ...]) -> list[list[int]]:
        parses_by_entry = {
            entry: role_grammar.parse(tokens, costs, entry)
            for entry in role_grammar.TRANSITIONS
        }
        transitions = [
            (entry, state, parse)
            for entry, parses in parses_by_entry.items()
            for state, parse in parses.items()
        ]
        transitions.sort(
            key=lambda transition: [edit.action for edit in transition[-1].edits()]
        )
        return [[entry, state, parse.cost] for entry, state, parse in transitions]

    return pa.array(
        map(compute_transitions, _iter_block_tokens(blocks)), _TRANSITIONS_TYPE
    )


def _resolve_boundary_states(summaries: pa.Table, costs: Costs) -> pa.Table:
    """Find each block's entry and exit state in the optimal repair. The last block must end the conversation."""
    summaries, best, backpointers = (
        summaries.sort_by("block"),
        {State.START: (0, 0)},
        [],
    )
    for transitions in summaries["ways"]:
        paths = [
            (best[entry][0] + cost, best[entry][1], order, entry, state)
            for order, (entry, state, cost) in enumerate(transitions.as_py())
            if entry in best
        ]
        best_paths = sorted(
            {path[-1]: path for path in sorted(paths, reverse=True)}.values(),
            key=itemgetter(1, 2),
        )
        best = {
            state: (cost, rank) for rank, (cost, *_, state) in enumerate(best_paths)
        }
        backpointers.append({state: entry for *_, entry, state in best_paths})

    def final_cost_and_rank(state: State) -> tuple[int, int]:
        return (
            best[state][0]
            + role_grammar.accept(role_grammar.parse((), costs, state), costs).cost,
            best[state][1],
        )

    states = [min(best, key=final_cost_and_rank)]
    for entry_by_exit in reversed(backpointers):
        states.append(entry_by_exit[states[-1]])
    states = states[:0:-1]
    return pa.table(
        {
            "name": summaries["name"],
            "entry": states,
            "exit": pa.array([*states[1:], None], pa.int64()),
        }
    )


def _compute_block_edits(
    blocks: pa.Array, entries: pa.Array, exits: pa.Array, costs: Costs
) -> pa.Array:
    # Cache the result, since most conversations match one of a few short role and fault patterns.
    @lru_cache(maxsize=4096)
    def compute_row_edits(
        tokens: tuple[Token, ...], entry_state: State | None, exit_state: State | None
    ) -> list[list]:
        parses = role_grammar.parse(tokens, costs, entry_state or State.START)
        rows: list[list] = [[]]
        for edit in (
            role_grammar.accept(parses, costs)
            if exit_state is None
            else parses[exit_state]
        ).edits():
            rows[-1].append(edit)
            if edit.action != INSERT and len(rows) < len(tokens):
                rows.append([])
        return rows

    return pa.array(
        map(
            compute_row_edits,
            _iter_block_tokens(blocks),
            entries.to_pylist(),
            exits.to_pylist(),
        ),
        _EDITS_TYPE,
    )


def _iter_block_tokens(blocks: pa.Array) -> Iterator[tuple[Token, ...]]:
    return (tuple(Token(**token) for token in block.as_py()) for block in blocks)


def _build_report_batches(batches: Batches, schema: pa.Schema) -> Batches:
    rows = (
        row
        for batch in batches
        for start in range(0, len(batch), 256)
        for row in batch[start:][:256].to_pylist()
    )
    conversations = groupby(rows, itemgetter("conv_id"))
    return to_record_batches(
        ((conv_id, *_build_report(steps)) for conv_id, steps in conversations), schema
    )


def _build_report(steps: Iterable[dict]) -> tuple:
    counts, audit, digest = Counter(), [], sha256()
    prev_turn = None
    prev_initial = None
    separator = ""
    for step in filter(itemgetter("edit"), steps):
        audit.append(step["edit"])
        counts["cost"] += step["cost"]
        counts[step["fault"]] += 1
        if step["edit"] != DELETE:
            digest.update(
                f"{separator}{step['repaired_role']}:{step['text'] or ''}".encode()
            )
            separator = "\n"
        if step["edit"] != INSERT:
            initial = (step["role"] or "")[:1]
            counts["illegal"] += (
                prev_initial is not None
                and prev_initial + initial not in VALID_ROLE_TRANSITIONS
            )
            counts["gaps"] += (
                0 if prev_turn is None else max(step["turn"] - prev_turn - 1, 0)
            )
            prev_turn, prev_initial = step["turn"], initial
    return (
        *(counts[name] for name in _COUNT_COLUMNS),
        "".join(audit),
        digest.hexdigest(),
    )


def _null_to_empty(name: str) -> Column:
    return F.coalesce(name, F.lit("")).alias(name.removeprefix("row."))
