"""Reference implementation of the conversation repair report, using uniform-cost search with ties broken by audit."""

import re
from hashlib import sha256
from heapq import heappop, heappush
from itertools import pairwise

_WHITESPACE = " \t\n\x0b\x0c\r"


def reference_reports(rows: list[tuple], conv_ids: set) -> dict:
    """Return the expected report for each conversation id, given (conv_id, turn, role, text) rows."""
    normalised_rows = [
        (conv_id, turn, role or "", text or "") for conv_id, turn, role, text in rows
    ]
    sorted_rows = sorted(
        normalised_rows,
        key=lambda row: (row[1] is not None, row[1] or 0, row[2], row[3]),
    )
    return {
        conv_id: _build_report([row[1:] for row in sorted_rows if row[0] == conv_id])
        for conv_id in conv_ids
    }


def _build_report(rows: list[tuple]) -> tuple:
    messages = [row[1:] for row in rows]
    turns = {turn for turn, _, _ in rows} - {None}
    faults = [
        _detect_fault(role, text, messages[:index])
        for index, (role, text) in enumerate(messages)
    ]
    illegal_transitions = sum(
        (a[:1], b[:1]) not in map(tuple, ("su", "ua", "au"))
        for (a, _), (b, _) in pairwise(messages)
    )
    cost, audit, repaired = _find_min_cost_repair(messages, faults)
    digest = sha256(
        "\n".join(f"{role}:{text}" for role, text in repaired).encode()
    ).hexdigest()
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return (
        gaps,
        *map(faults.count, ("blank", "duplicate", "truncated")),
        illegal_transitions,
        cost,
        audit,
        digest,
    )


def _detect_fault(role: str, text: str, previous_messages: list[tuple]) -> str | None:
    if not text.strip(_WHITESPACE):
        return "blank"
    if (role, text) in previous_messages:
        return "duplicate"
    return None if text.strip(_WHITESPACE)[-1] in ".!?" else "truncated"


def _find_min_cost_repair(messages: list[tuple], faults: list) -> tuple:
    frontier, visited = [(0, "", 0, ())], set()
    while True:
        cost, audit, position, repaired = heappop(frontier)
        initials = "".join(role[:1] or "?" for role, _ in repaired)
        if (position, initials) in visited or not re.fullmatch("s?(ua)*u?", initials):
            continue
        visited.add((position, initials))
        if position == len(messages) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, repaired
        edits = [(5, "I", ((role, ""),)) for role in ("user", "assistant")]
        if position < len(messages):
            edits.append((2, "D", ()))
            if faults[position] in (None, "truncated"):
                penalty = 5 * (faults[position] == "truncated")
                edits.append((penalty, "K", (messages[position],)))
                edits += [
                    (1 + penalty, "R", ((role, messages[position][1]),))
                    for role in ("user", "assistant")
                ]
        for edit_cost, action, added in edits:
            heappush(
                frontier,
                (
                    cost + edit_cost,
                    audit + action,
                    position + (action != "I"),
                    repaired + added,
                ),
            )
