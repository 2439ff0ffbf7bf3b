"""Suffix automata for greedy longest-match parsing against an exemplar, vectorized over thousands of texts.

An automaton is stored as a double array: the transitions of all states are interleaved in one table, with a
unique offset per state. This takes about 14 bytes per exemplar byte, regardless of the alphabet. See Aoe, "An
Efficient Digital Search Algorithm by Using a Double-Array Structure", 1989. Texts must not contain bytes 0 or 1.
"""

from array import array
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Chunk size and warm-up length in bytes. Each chunk is preceded by a warm-up over the end of the previous chunk.
_STRETCH, _RUN_UP = 512, 64
_PADDING, _FREE_SLOT = 0, 1


@dataclass(frozen=True)
class Stretches:
    """Texts chunked for parsing: one column of bytes per chunk, plus each text's first column and padding length."""

    columns: np.ndarray
    firsts: np.ndarray
    padding: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> "Stretches":
        """Split one or more texts into chunks, with at least one byte of padding between texts."""
        padded = [
            text + bytes([_PADDING]) * (_STRETCH - len(text) % _STRETCH)
            for text in texts
        ]
        stream = np.frombuffer(
            b"".join([bytes([_PADDING]) * _RUN_UP, *padded]), np.uint8
        )
        columns = np.ascontiguousarray(
            sliding_window_view(stream, _RUN_UP + _STRETCH)[::_STRETCH].T
        )
        sizes = np.array([len(text) for text in padded])
        return cls(
            columns,
            (sizes.cumsum() - sizes) // _STRETCH,
            sizes - [len(text) for text in texts],
        )


@dataclass(frozen=True)
class Automaton:
    """A suffix automaton stored as a double array.

    A state is an offset into `slots`. State 0 has no transitions and means that no phrase is in progress.

    If the match can be extended, `slots[state + byte]` is `256 * next_state + byte`. Otherwise the byte starts
    a new phrase in state `restarts[byte]`. A byte that is not in the exemplar forms a single-byte phrase.
    """

    slots: np.ndarray
    restarts: np.ndarray

    def phrases(self, chunks: Stretches) -> np.ndarray:
        """Count the phrases in each text, with exactly the same result as a sequential parse.

        Greedy parses from different positions converge quickly, so the warm-up almost always reaches the end
        state of the previous chunk. If it does not, the chunk is reparsed from that state.
        """
        num_chunks = chunks.columns.shape[1]
        start_states, _ = self._advance(
            np.zeros(num_chunks, self.slots.dtype), chunks.columns[:_RUN_UP]
        )
        end_states, phrase_counts = self._advance(
            start_states, chunks.columns[_RUN_UP:]
        )
        for chunk in (np.flatnonzero(start_states[1:] != end_states[:-1]) + 1).tolist():
            while chunk < num_chunks and start_states[chunk] != end_states[chunk - 1]:
                start_states[chunk] = end_states[chunk - 1]
                end_states[chunk], phrase_counts[chunk] = self._walk(
                    int(start_states[chunk]), chunks.columns[_RUN_UP:, chunk]
                )
                chunk += 1
        return (
            np.add.reduceat(phrase_counts, chunks.firsts, dtype=np.int64)
            - chunks.padding
        )

    def _advance(
        self, states: np.ndarray, columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        phrase_counts = np.zeros(len(states), np.int16)
        for symbols in columns:
            transitions = self.slots.take(states + symbols, mode="wrap")
            is_mismatch = transitions.astype(np.uint8) != symbols
            # Branchless arithmetic is several times faster than `np.where` on such an irregular mask.
            states = transitions >> 8
            states += (self.restarts.take(symbols, mode="wrap") - states) * is_mismatch
            phrase_counts += is_mismatch
        return states, phrase_counts

    def _walk(self, state: int, symbols: np.ndarray) -> tuple[int, int]:
        get_slot = self.slots.item
        get_restart_state = self.restarts.item
        phrase_count = 0
        for symbol in symbols.tolist():
            state, label = divmod(get_slot(state + symbol), 256)
            if label != symbol:
                state = get_restart_state(symbol)
                phrase_count = phrase_count + 1
        return state, phrase_count


def build_automaton(exemplar: bytes) -> Automaton:
    """Build the double-array automaton for a non-empty exemplar."""
    degrees, symbols, targets = suffix_automaton(exemplar)
    offsets = _assign_state_offsets(degrees, symbols)
    table_size = int(offsets.max()) + 256
    slots = np.full(
        table_size, _FREE_SLOT, np.int32 if table_size < 1 << 23 else np.int64
    )
    slots[offsets.repeat(degrees) + symbols] = 256 * offsets[targets] + symbols
    restarts = np.zeros(256, slots.dtype)
    restarts[symbols[: degrees[0]]] = offsets[targets[: degrees[0]]]
    return Automaton(slots, restarts)


def suffix_automaton(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build the minimal suffix automaton of `text`, whose paths from state 0 are exactly its substrings.

    Returns each state's out-degree, and the transition symbols and targets ordered by state. During construction,
    a state's transitions occupy a contiguous slice of two flat arrays and are copied to the end when one is added.
    """
    symbols, targets = bytearray(), array("i")
    starts = array("i", [0])
    ends = array("i", [0])
    suffix_links = array("i", [-1])
    lengths = array("i", [0])

    def add_state(length: int, suffix_link: int) -> int:
        for values, value in (
            (starts, 0),
            (ends, 0),
            (suffix_links, suffix_link),
            (lengths, length),
        ):
            values.append(value)
        return len(suffix_links) - 1

    def copy_transitions(source: int, state: int) -> None:
        source_slice, starts[state] = slice(starts[source], ends[source]), len(symbols)
        symbols.extend(symbols[source_slice])
        targets.extend(targets[source_slice])
        ends[state] = len(symbols)

    last = 0
    for symbol in text:
        state, last = last, add_state(lengths[last] + 1, 0)
        while (
            state >= 0
            and (transition := symbols.find(symbol, starts[state], ends[state])) < 0
        ):
            copy_transitions(state, state)
            symbols.append(symbol)
            targets.append(last)
            ends[state] += 1
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = targets[transition]
        if lengths[target] > lengths[state] + 1:
            suffix_links[target] = suffix_links[last] = clone = add_state(
                lengths[state] + 1, suffix_links[target]
            )
            copy_transitions(target, clone)
            while (
                state >= 0
                and targets[
                    transition := symbols.find(symbol, starts[state], ends[state])
                ]
                == target
            ):
                targets[transition], state = clone, suffix_links[state]

    degrees = np.subtract(ends, starts)
    transitions = (starts - (degrees.cumsum() - degrees)).repeat(degrees) + np.arange(
        degrees.sum()
    )
    return degrees, np.asarray(symbols)[transitions], np.asarray(targets)[transitions]


def _assign_state_offsets(degrees: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Assign each state a unique positive offset such that no two transitions share a slot.

    States probe random offsets in batches, highest out-degree first. The table grows when few probes succeed.
    """
    rng = np.random.default_rng(0)
    transition_starts = degrees.cumsum() - degrees
    offsets = np.zeros(len(degrees), np.int64)
    table_size = 4 * len(symbols) // 3 + 256
    # Even indices track slots and odd indices track offsets, so both are reserved in the same way.
    is_taken = np.zeros(2 * (table_size + 256), bool)
    for degree in np.unique(degrees)[::-1]:
        pending = np.flatnonzero(degrees == degree)
        while pending.size:
            candidates = rng.integers(1, table_size, len(pending))[:, None]
            required_indices = np.hstack(
                [
                    2 * candidates + 1,
                    2
                    * (
                        candidates
                        + symbols[transition_starts[pending, None] + np.arange(degree)]
                    ),
                ]
            )
            available = np.flatnonzero(~is_taken[required_indices].any(axis=1))
            is_first = np.zeros((len(available), degree + 1), bool)
            is_first.flat[
                np.unique(required_indices[available], return_index=True)[1]
            ] = True
            placed = available[is_first.all(axis=1)]
            offsets[pending[placed]], is_taken[required_indices[placed]] = (
                candidates[placed, 0],
                True,
            )
            if 20 * len(placed) < len(pending):
                table_size += len(pending) * degree // 8 + 1
                is_taken = np.pad(is_taken, (0, 2 * (table_size + 256) - len(is_taken)))
            pending = np.delete(pending, placed)
    return offsets
