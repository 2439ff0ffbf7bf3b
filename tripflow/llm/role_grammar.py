"""Find the minimum-cost repair of a role sequence using generalised LR (GLR) parsing with weighted edits.

    conversation -> empty | dialogue
    dialogue     -> exchange | s exchange | dialogue exchange
    exchange     -> u a

Each candidate edit of a row forks the parser, and the forks share nodes in a graph-structured stack. In this
grammar only the top state determines what may follow, so forks with the same top state are merged, keeping the
lowest cost and then the lexicographically smallest audit string. At most four forks are therefore active, and
parsing takes linear time. See Tomita, "Efficient Parsing for Natural Language", 1986.
"""

from collections.abc import Iterable, Iterator
from enum import IntEnum
from typing import NamedTuple

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
BLANK = "blank"
DUPLICATE = "duplicate"
TRUNCATED = "truncated"
# Initials of the roles that can be assigned to an existing row or inserted.
SPEAKER_INITIALS = "ua"


class Costs(NamedTuple):
    """The cost of each edit, plus the penalty for retaining a truncated row. Keeping a row is otherwise free."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class State(IntEnum):
    """States of the grammar's LR(0) automaton. Only the first four stay on top of the stack; the rest reduce immediately."""

    (
        START,
        AFTER_SYSTEM,
        AFTER_USER,
        DIALOGUE,
        AFTER_REPLY,
        FIRST_EXCHANGE,
        OPENED_EXCHANGE,
        NEXT_EXCHANGE,
    ) = range(8)


# The shift/goto table, followed by the nonterminal and production length for each reducing state.
TRANSITIONS = {
    State.START: {
        "s": State.AFTER_SYSTEM,
        "u": State.AFTER_USER,
        "exchange": State.FIRST_EXCHANGE,
        "dialogue": State.DIALOGUE,
    },
    State.AFTER_SYSTEM: {"u": State.AFTER_USER, "exchange": State.OPENED_EXCHANGE},
    State.AFTER_USER: {"a": State.AFTER_REPLY},
    State.DIALOGUE: {"u": State.AFTER_USER, "exchange": State.NEXT_EXCHANGE},
}
_REDUCTIONS = {
    State.AFTER_REPLY: ("exchange", 2),
    State.FIRST_EXCHANGE: ("dialogue", 1),
    State.OPENED_EXCHANGE: ("dialogue", 2),
    State.NEXT_EXCHANGE: ("dialogue", 2),
}
_ACCEPTING_STATES = (State.START, State.DIALOGUE)


class Token(NamedTuple):
    """The parser input for one row: its role initial and its fault, if any."""

    initial: str
    fault: str | None


class Edit(NamedTuple):
    """A single edit: its action code in the audit string, the resulting role initial (if any) and its cost."""

    action: str
    initial: str
    cost: int


class _Node(NamedTuple):
    state: State
    below: "_Node | None"


class ParserFork(NamedTuple):
    """One fork of the parser. `rank` orders the forks by audit string, excluding the latest actions in `fresh`.

    Audit strings that end on the same row are never prefixes of each other, so appending actions preserves their
    order and comparisons never need the full history.
    """

    cost: int
    rank: int
    fresh: str
    stack: _Node
    trail: tuple | None

    def edits(self) -> list[Edit]:
        """Return the edits applied by this fork, in order."""
        history, trail = [], self.trail
        while trail:
            trail, edit = trail
            history.append(edit)
        return history[::-1]


def parse(
    tokens: Iterable[Token], costs: Costs, start_state: State = State.START
) -> dict[State, ParserFork]:
    """Parse the tokens from `start_state` and return the best fork per reachable state, without trailing insertions."""
    root = _Node(State.START, None)
    active_forks = {
        start_state: ParserFork(
            0,
            0,
            "",
            root if start_state == State.START else _Node(start_state, root),
            None,
        )
    }
    for token in tokens:
        edits = list(_candidate_edits(token, costs))
        next_forks = _merged(
            _apply_edit(fork, edit)
            for fork in _with_insertions(active_forks, costs).values()
            for edit in edits
        )
        sorted_forks = sorted(
            next_forks.values(), key=lambda fork: (fork.rank, fork.fresh)
        )
        active_forks = {
            fork.stack.state: fork._replace(rank=rank, fresh="")
            for rank, fork in enumerate(sorted_forks)
        }
    return active_forks


def accept(forks: dict[State, ParserFork], costs: Costs) -> ParserFork:
    """Return the best fork that reaches an accepting state, inserting trailing turns if needed."""
    return min(
        (
            fork
            for state, fork in _with_insertions(forks, costs).items()
            if state in _ACCEPTING_STATES
        ),
        key=_fork_sort_key,
    )


def _candidate_edits(token: Token, costs: Costs) -> Iterator[Edit]:
    yield Edit(DELETE, "", costs.delete)
    if token.fault not in (BLANK, DUPLICATE):
        penalty = costs.truncated if token.fault == TRUNCATED else 0
        yield Edit(KEEP, token.initial, penalty)
        yield from (
            Edit(REROLE, initial, costs.rerole + penalty)
            for initial in SPEAKER_INITIALS
            if initial != token.initial
        )


def _with_insertions(
    forks: dict[State, ParserFork], costs: Costs
) -> dict[State, ParserFork]:
    """Extend the forks with up to two insertions. A third would only return to the state reached by the first."""
    for _ in range(2):
        new_forks = (
            _apply_edit(fork, Edit(INSERT, initial, costs.insert))
            for fork in forks.values()
            for initial in SPEAKER_INITIALS
        )
        forks = _merged([*forks.values(), *new_forks])
    return forks


def _apply_edit(top: ParserFork, edit: Edit) -> ParserFork | None:
    stack = (
        top.stack if edit.action == DELETE else _shift_reduce(top.stack, edit.initial)
    )
    return stack and ParserFork(
        top.cost + edit.cost,
        top.rank,
        top.fresh + edit.action,
        stack,
        (top.trail, edit),
    )


def _shift_reduce(stack: _Node, symbol: str) -> _Node | None:
    """Shift a symbol and apply all resulting reductions. Return the new stack, or None if the symbol is invalid here."""
    state = TRANSITIONS[stack.state].get(symbol)
    if state not in _REDUCTIONS:
        return None if state is None else _Node(state, stack)
    nonterminal, length = _REDUCTIONS[state]
    for _ in range(length - 1):
        stack = stack.below
    return _shift_reduce(stack, nonterminal)


def _merged(forks: Iterable[ParserFork | None]) -> dict[State, ParserFork]:
    return {
        fork.stack.state: fork
        for fork in sorted(filter(None, forks), key=_fork_sort_key, reverse=True)
    }


def _fork_sort_key(top: ParserFork) -> tuple[int, int, str]:
    return top.cost, top.rank, top.fresh
