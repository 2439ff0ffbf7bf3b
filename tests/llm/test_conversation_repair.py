"""Tests that conversation repairs have minimum cost for any block size. All turns are synthetic."""

import random
import re
from itertools import product

import pytest

from corpora import has_conflicting_columns, with_conflicting_columns
from plain_repairs import reference_reports
from tripflow.llm import queries
from tripflow.llm.conversation_repair import (
    plan_repairs,
    build_repair_report,
    apply_repairs,
)
from tripflow.llm.role_grammar import Costs, Token, accept, parse
from tripflow.queries.inputs import read
from tripflow.sources.literals import create_small_dataframe

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def collect_reports(result) -> dict:
    return {row[0]: row[1:] for row in result.collect()}


def find_min_cost_repair(tokens: list[Token], costs: Costs) -> tuple[int, str]:
    best = accept(parse(tokens, costs), costs)
    return best.cost, "".join(edit.action for edit in best.edits())


def test_cost_and_audit_match_reference_for_all_short_conversations():
    text_templates = {None: "Turn {}.", "truncated": "Turn {}", "blank": ""}
    token_kinds = [Token(*kind) for kind in product("suax", (None, "truncated"))] + [
        Token("u", "blank")
    ]
    for tokens in (
        tokens for length in range(5) for tokens in product(token_kinds, repeat=length)
    ):
        rows = [
            (1, turn, initial, text_templates[fault].format(turn))
            for turn, (initial, fault) in enumerate(tokens)
        ]
        assert (
            find_min_cost_repair(tokens, Costs())
            == reference_reports(rows, {1})[1][5:7]
        ), tokens


def test_parser_stacks_stay_bounded_for_long_conversation():
    stack_tops = parse([Token(initial, None) for initial in "ua" * 5000], Costs())
    assert (
        len(stack_tops) <= 4
        and len({id(top.stack.below) for top in stack_tops.values()}) <= 3
    )
    assert accept(stack_tops, Costs()).cost == 0


@pytest.mark.parametrize("block_rows", [1, 3, 1024])
def test_repair_handles_edge_cases_for_any_block_size(spark, block_rows):
    rng = random.Random(0)
    texts = [
        "Yes.",
        "No!",
        "Why? \n",
        "cut of",
        "cut. of\t",
        "",
        " \x0b",
        None,
        "\xa0",
        "Fin. ",
        "é😀.",
    ]
    roles = ["user", "assistant"] * 4 + [
        "system",
        "system",
        "admin",
        "User",
        "ua",
        "",
        None,
    ]
    rows = [
        (
            conv_id,
            rng.choice([turn, turn, turn, turn // 2, 2 * turn, None]),
            rng.choice(roles),
            text,
        )
        for conv_id in [None, *range(60)]
        for turn in range(45 if conv_id == 0 else rng.randint(1, 9))
        for text in [rng.choice([f"Turn {turn}.", f"Turn {turn}.", rng.choice(texts)])]
    ]
    rows += [
        *[(70, 0, "user", "Twice.")] * 2,
        (70, 1, "assistant", "long " * 200_000 + "."),
        (71, None, None, None),
    ]
    turns = with_conflicting_columns(
        create_small_dataframe(spark, rows, TURN_SCHEMA)
    ).repartition(3)
    plan = plan_repairs(turns, block_rows=block_rows)
    report = build_repair_report(
        plan,
        expected=create_small_dataframe(spark, [(70,), (99,), (99,)], "conv_id long"),
    )
    assert collect_reports(report) == reference_reports(
        rows, {row[0] for row in rows} | {99}
    )
    assert has_conflicting_columns(plan.filter("edit != 'I'"))


def test_apply_repairs_handles_every_edit_type(spark):
    initials = "sua" + "ua" * 6 + "u" + "ua" * 7 + "uu"
    role_names = {"s": "system", "u": "user", "a": "assistant"}
    rows = [
        ("chat", turn, role_names[initial], f"Turn {turn}.")
        for turn, initial in enumerate(initials)
    ]
    extra_rows = [("chat", 99, "user", " "), ("alone", 0, "user", "Hello?")]
    turns = create_small_dataframe(
        spark, rows + extra_rows, "conv_id string, turn long, role string, text string"
    )
    plan = plan_repairs(
        turns, Costs(rerole=3, delete=9, insert=4), block_rows=8
    ).cache()
    actual = {
        row.conv_id: (row.cost, row.audit)
        for row in build_repair_report(plan).collect()
    }
    assert actual == {
        "chat": (16, "K" * 16 + "I" + "K" * 15 + "RD"),
        "alone": (4, "KI"),
    }
    prompt, inserted_reply, *chat_turns = sorted(apply_repairs(plan).collect())
    assert (prompt, inserted_reply) == (
        ("alone", 0, "user", "Hello?"),
        ("alone", 1, "assistant", ""),
    )
    assert [row.turn for row in chat_turns] == list(range(len(rows) + 1))
    assert re.fullmatch("s(ua)+", "".join(row.role[0] for row in chat_turns))
    assert [row.text for row in chat_turns] == [
        *(row[3] for row in rows[:16]),
        "",
        *(row[3] for row in rows[16:]),
    ]


def test_repair_query_matches_reference_on_generated_conversations(spark, medium_data):
    rows = read(spark, medium_data, "conversations").collect()
    report = queries.conversation_repairs(spark, medium_data)
    assert collect_reports(report) == reference_reports(
        rows, {row.conv_id for row in rows}
    )


def test_rejects_zero_insertion_cost(spark):
    with pytest.raises(ValueError, match="insertion"):
        plan_repairs(create_small_dataframe(spark, [], TURN_SCHEMA), Costs(insert=0))
