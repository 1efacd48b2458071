"""Relative Lempel-Ziv parsing of words against an indexed reference (Kuruppu et al., 2010)."""

from __future__ import annotations

from collections.abc import Hashable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

_ROOT = 0


class Factor(NamedTuple):
    """A span of words that occurs in the reference, and the automaton state reached by matching it.

    A word missing from the reference forms a single-word factor with the root state.
    """

    start: int
    end: int
    state: int


class Reference:
    """A block of passages, indexed incrementally by a suffix automaton."""

    def __init__(self):
        self._next: list[dict] = [{}]
        self._shorter = [-1]
        self._longest = [0]
        self._last = _ROOT

    def add(self, words: Sequence[Hashable]) -> None:
        """Add a passage to the index. Matches never cross passage boundaries."""
        transitions = self._next
        suffix_links = self._shorter
        max_lengths = self._longest
        for word in (*words, None):
            state, new_state = self._last, len(transitions)
            transitions.append({})
            suffix_links.append(_ROOT)
            max_lengths.append(max_lengths[state] + 1)
            self._last = new_state
            while state >= 0 and word not in transitions[state]:
                transitions[state][word] = new_state
                state = suffix_links[state]
            if state < 0:
                continue
            next_state = transitions[state][word]
            if max_lengths[next_state] == max_lengths[state] + 1:
                suffix_links[new_state] = next_state
                continue
            clone = len(transitions)
            transitions.append(transitions[next_state].copy())
            suffix_links.append(suffix_links[next_state])
            max_lengths.append(max_lengths[state] + 1)
            suffix_links[next_state] = suffix_links[new_state] = clone
            while state >= 0 and transitions[state].get(word) == next_state:
                transitions[state][word] = clone
                state = suffix_links[state]

    def factors(self, words: Sequence[Hashable]) -> Iterator[Factor]:
        """Yield greedy factors, each the longest match starting where the previous one ended."""
        start = 0
        while start < len(words):
            state, end = _ROOT, start
            while end < len(words) and (
                next_state := self._next[state].get(words[end])
            ):
                state, end = next_state, end + 1
            end = max(end, start + 1)
            yield Factor(start, end, state)
            start = end

    def duplicate_spans(
        self, words: Sequence[Hashable], window_words: int
    ) -> Iterator[tuple[int, int]]:
        """Yield spans covering exactly the windows of ``window_words`` words found in the block.

        A matching window lies within one long factor or crosses a factor boundary. It cannot span
        three factors, since the greedy parse would have extended the middle one.
        """
        factors = list(self.factors(words))
        for start, end, state in factors:
            if state and end - start >= window_words:
                yield start, end
        for left, right in pairwise(factors):
            if left.state and right.state and right.end - left.start >= window_words:
                yield from self._across(words, left, right, window_words)

    def _across(
        self, words: Sequence[Hashable], left: Factor, right: Factor, window_words: int
    ) -> Iterator[tuple[int, int]]:
        """Yield duplicate spans that cross the boundary between two adjacent factors.

        On a mismatch, follow suffix links to drop leading words. Stop once none of ``left`` remains.
        """
        state, start = left.state, left.start
        for end in range(right.start, min(right.end, right.start + window_words - 1)):
            while words[end] not in self._next[state]:
                state = self._shorter[state]
                start = end - self._longest[state]
            if start >= right.start:
                return
            state = self._next[state][words[end]]
            if end + 1 - start >= window_words:
                yield start, end + 1
