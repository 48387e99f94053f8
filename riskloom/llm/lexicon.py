"""Fuzzy lexicon matching using Levenshtein automata intersected with a trie of the terms."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from riskloom.llm.kernels import to_code_points

NO_TERM = UNEXPLORED = -1
DEAD, START = 0, 1
MAX_STATES = 200_000


class Term(NamedTuple):
    """A lexicon entry that matches a whole word, or a word prefix if ``is_stem``, within ``max_edits`` edits.

    A weight of 0 allowlists a word: an exact match prevents it from being treated as a misspelling of another term.
    """

    text: str
    weight: float = 1.0
    max_edits: int = 0
    is_stem: bool = False


def default_max_edits(word: str) -> int:
    """Return the default edit distance limit: 0 for up to four characters, 1 for up to eight, otherwise 2."""
    return (len(word) > 4) + (len(word) > 8)


@dataclass
class _TrieNode:
    children: dict[int, int] = field(default_factory=dict)
    terms: list[int] = field(default_factory=list)
    max_edits: int = 0
    # Index of the absorbing node that consumes the rest of a word once a stem has matched.
    ending: int | None = None


class FuzzyMatcher:
    """A deterministic finite automaton (DFA) whose states are sets of (trie node, edit count) pairs.

    States are built lazily and cached in a transition table. Matching is vectorized over the whole vocabulary, one
    character position at a time.
    """

    def __init__(self, terms: Sequence[Term]):
        self.terms = terms
        self._alphabet = np.array(
            sorted({0, *(ord(char) for term in terms for char in term.text)})
        )
        self._longest = max(
            (len(term.text) + term.max_edits for term in terms), default=0
        )
        self._nodes = [_TrieNode()]
        for term_id, term in enumerate(terms):
            self._insert(term_id, term)
        self._forget_states()

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the closest term (or ``NO_TERM``) and the edit distance for each word.

        Ties are broken by preferring whole words over stems, then by higher weight.
        """
        if len(self._states) > MAX_STATES:
            self._forget_states()
        code_points, offsets = to_code_points(words)
        states = np.full(len(words), START)
        lengths = np.diff(offsets)
        active = np.arange(len(words))
        # One character past the longest term, every word has been rejected or has matched a stem, so it is safe to stop.
        for depth in range(self._longest + 1):
            active = active[(lengths[active] > depth) & (states[active] != DEAD)]
            symbols = self._letters(code_points[offsets[active] + depth])
            current_states = states[active]
            is_unexplored = self._table[current_states, symbols] == UNEXPLORED
            for source, symbol in set(
                zip(
                    current_states[is_unexplored].tolist(),
                    symbols[is_unexplored].tolist(),
                )
            ):
                target = self._step(source, symbol)
                self._table[source, symbol] = target
            states[active] = self._table[current_states, symbols]
        return self._accepted[states, 0], self._accepted[states, 1]

    def _letters(self, code_points: np.ndarray) -> np.ndarray:
        """Map code points to alphabet indices. Code points that appear in no term map to 0."""
        indices = np.searchsorted(self._alphabet, code_points) % len(self._alphabet)
        return np.where(self._alphabet[indices] == code_points, indices, 0)

    def _insert(self, term_id: int, term: Term) -> None:
        path = [self._nodes[0]]
        for symbol in self._letters(
            np.array([ord(char) for char in term.text], int)
        ).tolist():
            if symbol not in path[-1].children:
                path[-1].children[symbol] = len(self._nodes)
                self._nodes.append(_TrieNode())
            path.append(self._nodes[path[-1].children[symbol]])
        path[-1].terms.append(term_id)
        if term.is_stem:
            path[-1].ending = len(self._nodes)
            self._nodes.append(_TrieNode(terms=[term_id], ending=len(self._nodes)))
            path.append(self._nodes[-1])
        for node in path:
            node.max_edits = max(node.max_edits, term.max_edits)

    def _forget_states(self) -> None:
        self._states, self._numbers = [], {}
        self._table = np.full((2, len(self._alphabet)), UNEXPLORED, np.int32)
        self._accepted = np.zeros((2, 2), np.int32)
        self._state_of([])
        self._state_of([(0, 0)])

    def _step(self, state: int, symbol: int) -> int:
        frontier = []
        for node_id, edits in self._states[state]:
            node = self._nodes[node_id]
            frontier.append((node_id, edits + 1))
            frontier += [
                (child, edits + (expected != symbol))
                for expected, child in node.children.items()
            ]
            if node.ending is not None:
                frontier.append((node.ending, edits))
        return self._state_of(frontier)

    def _state_of(self, frontier: list[tuple[int, int]]) -> int:
        """Get or create the state id for the epsilon closure of ``frontier`` (deletions of term characters)."""
        min_edits = {}
        while frontier:
            node_id, edits = frontier.pop()
            node = self._nodes[node_id]
            if edits < min_edits.get(node_id, node.max_edits + 1):
                min_edits[node_id] = edits
                frontier += [
                    (child, edits + 1)
                    for child in node.children.values()
                    if edits < node.max_edits
                ]
        positions = tuple(sorted(min_edits.items()))
        if positions not in self._numbers:
            if len(self._states) == len(self._table):
                self._table = np.vstack(
                    [self._table, np.full_like(self._table, UNEXPLORED)]
                )
                self._accepted = np.vstack([self._accepted, self._accepted])
            self._accepted[len(self._states)] = self._nearest_term(positions)
            self._numbers[positions] = len(self._states)
            self._states.append(positions)
        return self._numbers[positions]

    def _nearest_term(self, positions: Sequence[tuple[int, int]]) -> tuple[int, int]:
        candidates = [
            (edits, term.is_stem, -term.weight, term_id)
            for node_id, edits in positions
            for term_id in self._nodes[node_id].terms
            if edits <= (term := self.terms[term_id]).max_edits
        ]
        edits, *_, term_id = min(candidates, default=(0, NO_TERM))
        return term_id, edits


@lru_cache(maxsize=4)
def matcher(terms: tuple[Term, ...]) -> FuzzyMatcher:
    """Return a matcher for the lexicon, cached per process so that its states are reused across tasks."""
    return FuzzyMatcher(terms)
