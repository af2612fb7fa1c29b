"""One deterministic byte automaton for many rules.

Each rule's regular expression becomes a nondeterministic automaton; subset construction
joins them into one deterministic automaton, and merging equivalent states keeps its
transition array small. One pass over the bytes of a text then tells which rules match.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np

ANY = (1 << 256) - 1
_REPEAT = re.compile(r"\{(\d+)(?:(,)(\d*))?\}")


class _Nfa:
    """States with edges on sets of bytes (bit masks) and empty edges."""

    def __init__(self) -> None:
        self.edges: list[list[tuple[int, int]]] = []
        self.empty: list[list[int]] = []

    def state(self) -> int:
        self.edges.append([])
        self.empty.append([])
        return len(self.edges) - 1

    def closure(self, states) -> frozenset[int]:
        seen, todo = set(states), list(states)
        while todo:
            for target in self.empty[todo.pop()]:
                if target not in seen:
                    seen.add(target)
                    todo.append(target)
        return frozenset(seen)


class _Reader:
    """Reads an ASCII pattern: literals, ``\\xHH``, classes, groups, ``|``, ``?``, ``*``, ``+``, ``{m,n}``."""

    def __init__(self, pattern: str, nfa: _Nfa, ignore_case: bool) -> None:
        self.text, self.at, self.nfa, self.ignore_case = pattern, 0, nfa, ignore_case

    def peek(self) -> str:
        return self.text[self.at : self.at + 1]

    def alternatives(self, start: int) -> int:
        """Add the pattern's states behind ``start``; returns the state where it has matched."""
        end = self.nfa.state()
        while True:
            branch = self.nfa.state()
            self.nfa.empty[start].append(branch)
            while self.peek() not in ("", "|", ")"):
                branch = self.repeated(branch)
            self.nfa.empty[branch].append(end)
            if self.peek() != "|":
                return end
            self.at += 1

    def repeated(self, start: int) -> int:
        begin = self.at
        end = self.item(start)
        after = self.at
        least, most = 1, 1
        if self.peek() and self.peek() in "?*+":
            least, most = {"?": (0, 1), "*": (0, None), "+": (1, None)}[self.peek()]
            after += 1
        elif found := _REPEAT.match(self.text, self.at):
            least = int(found[1])
            most = least if not found[2] else int(found[3]) if found[3] else None
            after = found.end()
        if (least, most) == (1, 1):
            return end

        def again(state: int) -> int:
            self.at = begin
            return self.item(state)

        if least:
            state = end
        else:  # the copy read above leads nowhere, and the text may go on without one
            state = self.nfa.state()
            self.nfa.empty[start].append(state)
        for _ in range(least - 1):
            state = again(state)
        if most is None:
            loop = self.nfa.state()
            self.nfa.empty[state].append(loop)
            self.nfa.empty[again(loop)].append(loop)
            state = loop
        else:
            done = self.nfa.state()
            self.nfa.empty[state].append(done)
            for _ in range(most - least):
                state = again(state)
                self.nfa.empty[state].append(done)
            state = done
        self.at = after
        return state

    def item(self, start: int) -> int:
        sign = self.peek()
        self.at += 1
        if sign == "(":
            if self.text.startswith("?:", self.at):
                self.at += 2
            end = self.alternatives(start)
            self.at += 1
            return end
        end = self.nfa.state()
        self.nfa.edges[start].append((self.one_of() if sign == "[" else self.byte(sign), end))
        return end

    def byte(self, sign: str) -> int:
        if sign == "\\":
            return self.cased(1 << self.escaped())
        return self.cased(1 << ord(sign)) if sign != "." else ANY & ~(1 << 10)

    def escaped(self) -> int:
        sign = self.peek()
        self.at += 1
        if sign == "x":
            self.at += 2
            return int(self.text[self.at - 2 : self.at], 16)
        return ord({"n": "\n", "t": "\t", "r": "\r"}.get(sign, sign))

    def one_of(self) -> int:
        negated = self.peek() == "^"
        self.at += negated
        members = 0
        while (sign := self.peek()) != "]":
            self.at += 1
            low = high = self.escaped() if sign == "\\" else ord(sign)
            if self.peek() == "-" and self.text[self.at + 1] != "]":
                self.at += 1
                sign = self.peek()
                self.at += 1
                high = self.escaped() if sign == "\\" else ord(sign)
            members |= (1 << (high + 1)) - (1 << low)
        self.at += 1
        members = self.cased(members)
        return ANY & ~members if negated else members

    def cased(self, members: int) -> int:
        if self.ignore_case:
            letters = ((1 << 26) - 1) << 65
            members |= (members & letters) << 32 | (members & (letters << 32)) >> 32
        return members


@dataclass(frozen=True)
class Automaton:
    """``moves[state, byte]`` is the next state; ``found[state]`` has a bit for each rule matched.

    States that complete a rule come last, from ``first_match`` on; state 0 begins.
    """

    moves: np.ndarray
    found: np.ndarray
    first_match: int

    def scanner(self):
        """A function from bytes to the bit mask of the rules that match somewhere in them."""
        # States stand for the place of their row, so that each byte costs one look-up.
        places = [256 * state for state in range(len(self.moves))]
        table = [places[state] for state in self.moves.ravel().tolist()]
        first, masks = 256 * self.first_match, self.found.tolist()

        def scan(data: bytes) -> int:
            state = matched = 0
            for byte in data:
                state = table[state + byte]
                if state >= first:
                    matched |= masks[state >> 8]
            return matched

        return scan


def compile_rules(patterns: list[tuple[str, bool]]) -> Automaton:
    """Join ``(pattern, ignore_case)`` rules into one automaton that finds them anywhere in a text."""
    nfa = _Nfa()
    start = nfa.state()
    ends = []
    for pattern, ignore_case in patterns:
        reader = _Reader(pattern, nfa, ignore_case)
        ends.append(reader.alternatives(start))
        if reader.at != len(pattern):
            raise ValueError(f"unbalanced pattern: {pattern}")
    moves, found = _subsets(nfa, start, ends)
    return _minimal(moves, found)


def _subsets(nfa: _Nfa, start: int, ends: list[int]) -> tuple[np.ndarray, np.ndarray]:
    # Bytes that no rule tells apart share a class.
    masks = sorted({mask for edges in nfa.edges for mask, _ in edges})
    signatures = [tuple(mask >> byte & 1 for mask in masks) for byte in range(256)]
    kinds = sorted(set(signatures))
    kind_of = np.array([kinds.index(s) for s in signatures])
    samples = [signatures.index(kind) for kind in kinds]

    closures = [nfa.closure([state]) for state in range(len(nfa.edges))]
    begin = closures[start]
    numbers, order, rows = {begin: 0}, [begin], []
    for subset in order:  # grows while it is read
        edges = [edge for state in subset for edge in nfa.edges[state]]
        row = []
        for byte in samples:
            target = frozenset().union(begin, *(closures[to] for mask, to in edges if mask >> byte & 1))
            if target not in numbers:
                numbers[target] = len(order)
                order.append(target)
            row.append(numbers[target])
        rows.append(row)
    found = np.array([sum(1 << rule for rule, end in enumerate(ends) if end in subset) for subset in order], dtype=np.int64)
    return np.array(rows)[:, kind_of], found


def _minimal(moves: np.ndarray, found: np.ndarray) -> Automaton:
    """Merge states that no continuation tells apart, by refining classes until they hold."""
    classes = np.unique(found, return_inverse=True)[1]
    while True:
        _, refined = np.unique(np.column_stack([classes, classes[moves]]), axis=0, return_inverse=True)
        refined = refined.reshape(-1)
        if refined.max() == classes.max():
            break
        classes = refined
    sample = np.unique(classes, return_index=True)[1]
    # The start comes first and states that complete a rule last.
    order = sorted(range(len(sample)), key=lambda c: (found[sample[c]] != 0, c != classes[0], c))
    place = np.empty(len(order), dtype=np.int32)
    place[order] = np.arange(len(order))
    picked = sample[order]
    return Automaton(place[classes[moves[picked]]], found[picked], int((found[picked] == 0).sum()))
