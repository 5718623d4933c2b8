"""One minimal automaton for many token rules, run over bytes in lockstep.

A rule is a choice of literal words followed by runs of characters. The rules
are joined into one nondeterministic automaton that may begin anywhere, made
deterministic by subset construction, and minimised. Its transition table then
scans a buffer for all rules at once: the buffer is cut into lanes that advance
together, one byte of every lane per step.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np

LANE = 2048

#: Characters of a last run that the automaton counts. Counting further would
#: multiply its states; longer minimum lengths are checked on what it finds.
COUNTED = 10


@dataclass(frozen=True)
class Run:
    """``least`` to ``most`` (None: any number) characters of a class such as
    ``A-Z0-9``, written as between the brackets of a regular expression."""

    characters: str
    least: int = 1
    most: int | None = None

    @property
    def pattern(self) -> str:
        most = "" if self.most is None else self.most
        return f"[{self.characters}]{{{self.least},{most}}}"


@dataclass(frozen=True)
class Rule:
    """A kind of token: one of ``words``, then ``runs``. Matches whose last run
    is shorter than ``shortest`` are dropped after matching."""

    kind: str
    words: tuple[str, ...]
    runs: tuple[Run, ...]
    shortest: int = 1
    any_case: bool = False

    def expression(self) -> re.Pattern[str]:
        """The rule as a regular expression; its last run is group 1."""
        words = "|".join(map(re.escape, self.words))
        words = f"(?i:{words})" if self.any_case else f"(?:{words})"
        *runs, last = (run.pattern for run in self.runs)
        return re.compile(words + "".join(runs) + f"({last})", re.ASCII)


def _members(characters: str) -> frozenset[int]:
    found = re.compile(f"[{characters}]".encode())
    return frozenset(b for b in range(256) if found.match(bytes([b])))


class _Graph:
    """States with byte-set arcs; ``skips`` are arcs that read nothing."""

    def __init__(self) -> None:
        self.arcs: list[list[tuple[frozenset[int], int]]] = [[]]
        self.skips: list[list[int]] = [[]]
        self.ends: set[int] = set()

    def state(self) -> int:
        self.arcs.append([])
        self.skips.append([])
        return len(self.arcs) - 1

    def step(self, at: int, members: frozenset[int]) -> int:
        new = self.state()
        self.arcs[at].append((members, new))
        return new

    def add(self, rule: Rule) -> None:
        joined = self.state()
        for word in rule.words:
            at = 0
            for letter in word:
                either = letter.lower() + letter.upper() if rule.any_case else letter
                at = self.step(at, frozenset(either.encode()))
            self.skips[at].append(joined)
        at = joined
        for i, run in enumerate(rule.runs):
            members = _members(run.characters)
            last = i == len(rule.runs) - 1
            least = run.least
            if last:
                least = max(least, min(rule.shortest, COUNTED))
            for _ in range(least):
                at = self.step(at, members)
            if last:
                break
            if run.most is None:
                loop = self.state()
                self.skips[at].append(loop)
                self.arcs[loop].append((members, loop))
                at = loop
            else:
                for _ in range(run.most - least):
                    new = self.step(at, members)
                    self.skips[at].append(new)
                    at = new
        self.ends.add(at)

    def reach(self, states: set[int]) -> frozenset[int]:
        waiting, seen = list(states), set(states)
        while waiting:
            for new in self.skips[waiting.pop()]:
                if new not in seen:
                    seen.add(new)
                    waiting.append(new)
        return frozenset(seen)


class Automaton:
    """The joint minimal automaton of some rules.

    ``table[state + symbol]`` is the next state, where ``symbols`` gives the
    symbol of a byte and states are multiples of the number of symbols; state 0
    is the start, and states from ``accepting`` on end a match of some rule.
    """

    def __init__(self, rules: tuple[Rule, ...]):
        graph = _Graph()
        for rule in rules:
            graph.add(rule)
        groups: dict[tuple[int, ...], int] = {}
        arc_sets = list({members for arcs in graph.arcs for members, _ in arcs})
        symbols = np.empty(256, np.int32)
        for byte in range(256):
            key = tuple(i for i, members in enumerate(arc_sets) if byte in members)
            symbols[byte] = groups.setdefault(key, len(groups))
        samples = [int(np.argmax(symbols == s)) for s in range(len(groups))]
        table, accepts = self._determinise(graph, samples)
        self._minimise(table, accepts)
        self.symbols = symbols

    @staticmethod
    def _determinise(graph: _Graph, samples: list[int]) -> tuple[np.ndarray, np.ndarray]:
        begin = graph.reach({0})
        numbers, rows, waiting = {begin: 0}, [], [begin]
        for subset in waiting:
            arcs = [arc for state in subset for arc in graph.arcs[state]]
            row = []
            for byte in samples:
                after = graph.reach({0, *(new for members, new in arcs if byte in members)})
                if after not in numbers:
                    numbers[after] = len(numbers)
                    waiting.append(after)
                row.append(numbers[after])
            rows.append(row)
        accepts = np.array([bool(graph.ends & subset) for subset in waiting])
        return np.array(rows), accepts

    def _minimise(self, table: np.ndarray, accepts: np.ndarray) -> None:
        block, count = accepts.astype(np.int64), 0
        while count != (count := block.max() + 1):
            signature = np.column_stack([block, block[table]])
            block = np.unique(signature, axis=0, return_inverse=True)[1].reshape(-1)
        first = np.unique(block, return_index=True)[1]
        # The start comes first and accepting states last.
        order = np.argsort(accepts[first] * 2 + (first != 0), kind="stable")
        rank = np.argsort(order)
        width = table.shape[1]
        self.table = (rank[block[table[first[order]]]] * width).astype(np.int32).ravel()
        self.accepting = int((~accepts[first]).sum()) * width

    def find(self, data: np.ndarray) -> np.ndarray:
        """Positions of bytes at which some match has become long enough, in no
        particular order; at least one for every match in ``data``.

        A lane that ends inside a possible match reads on until the match is
        found or given up, so matches across lanes are found too.
        """
        if not len(data):
            return np.empty(0, np.int64)
        lanes = -(-len(data) // LANE)
        symbols = np.full(lanes * LANE, self.symbols[0], np.int32)
        symbols[: len(data)] = self.symbols[data]
        columns = np.ascontiguousarray(symbols.reshape(lanes, LANE).T)
        state, hits = np.zeros(lanes, np.int32), []
        for i in range(LANE):
            state = self.table[state + columns[i]]
            if state.max() >= self.accepting:
                hits.append(np.flatnonzero(state >= self.accepting) * LANE + i)
        lane = np.flatnonzero(state)
        state, at = state[lane], (lane + 1) * LANE
        while len(at):
            inside = (state > 0) & (state < self.accepting) & (at < len(data))
            state, at = state[inside], at[inside]
            state = self.table[state + symbols[at]]
            hits.append(at[state >= self.accepting])
            at = at + 1
        return np.concatenate(hits) if hits else np.empty(0, np.int64)
