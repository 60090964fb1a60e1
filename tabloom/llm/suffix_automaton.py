"""A word-level suffix automaton (Blumer et al. 1985) that tracks the first occurrence of each substring."""

from __future__ import annotations

from collections.abc import Iterator, Sequence


class SuffixAutomaton:
    """An index of all substrings of a set of passages.

    Passages must be added in ascending order of origin, which can be any tuple used as a sort key.
    """

    def __init__(self) -> None:
        self._moves: list[dict] = [{}]
        self._links = [-1]
        self._lengths = [0]
        self._origins: list[tuple] = [()]
        self._last = 0

    def add(self, words: Sequence[bytes], origin: tuple) -> None:
        transitions = self._moves
        links = self._links
        lengths = self._lengths
        origins = self._origins
        last = self._last
        # None is a sentinel that never occurs in a passage, so matches cannot cross passage boundaries.
        for word in (*words, None):
            state, last = last, len(transitions)
            transitions.append({})
            links.append(0)
            lengths.append(lengths[state] + 1)
            origins.append(origin)
            while (
                state >= 0
                and (target := transitions[state].setdefault(word, last)) == last
            ):
                state = links[state]
            if state < 0:
                continue
            if lengths[target] == lengths[state] + 1:
                links[last] = target
                continue
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            links.append(links[target])
            lengths.append(lengths[state] + 1)
            origins.append(origins[target])
            links[target] = links[last] = clone
            while state >= 0 and transitions[state][word] == target:
                transitions[state][word] = clone
                state = links[state]
        self._last = last

    def matching_statistics(self, words: Sequence[bytes]) -> Iterator[tuple[int, int]]:
        """Yield the length and state of the longest indexed substring ending at each word."""
        transitions = self._moves
        links = self._links
        lengths = self._lengths
        state = length = 0
        for word in words:
            while (target := transitions[state].get(word)) is None and state:
                state = links[state]
                length = lengths[state]
            if target is not None:
                state, length = target, length + 1
            yield length, state

    def earlier_spans(
        self, words: Sequence[bytes], origin: tuple, min_words: int
    ) -> list[list[int]]:
        """Return the maximal ``[start, end]`` spans in which every ``min_words`` window occurs before ``origin``."""
        links = self._links
        lengths = self._lengths
        spans = []
        for end, (length, state) in enumerate(self.matching_statistics(words), 1):
            if length < min_words:
                continue
            # Follow suffix links, since the last ``min_words`` words may occur earlier than the full match does.
            while lengths[links[state]] >= min_words:
                state = links[state]
            if self._origins[state] >= origin:
                continue
            if spans and spans[-1][1] == end - 1:
                spans[-1][1] = end
            else:
                spans.append([end - min_words, end])
        return spans
