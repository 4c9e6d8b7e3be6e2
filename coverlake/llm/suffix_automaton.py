"""A generalised suffix automaton (Blumer et al., 1985) over the words of benchmark items.

Each state represents a class of substrings with the same end positions: its longest substring and
every suffix of it that is longer than the longest substring of the state's suffix link.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator, Sequence

from coverlake.session import register_module_by_value

register_module_by_value(__name__)

ROOT = 0


class SuffixAutomaton:
    """Recognises every substring of the input sequences, in space linear in their total length.

    Attributes:
        moves: the transitions of each state, mapping a symbol to the next state.
        link: the suffix link of each state, pointing to the state of its longest suffix that has
            more end positions.
        length: the length of each state's longest substring.
        ends: for each sequence, the state whose longest substring is that entire sequence.
    """

    def __init__(self, sequences: Iterable[Sequence[Hashable]]):
        self.moves: list[dict[Hashable, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.ends = []
        for sequence in sequences:
            state = ROOT
            for symbol in sequence:
                state = self._append(state, symbol)
            self.ends.append(state)

    def matches(self, symbols: Iterable[Hashable]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each symbol."""
        transitions = self.moves
        link = self.link
        length = self.length
        state, match_length = ROOT, 0
        for symbol in symbols:
            while state != ROOT and symbol not in transitions[state]:
                state = link[state]
                match_length = length[state]
            if symbol in transitions[state]:
                state = transitions[state][symbol]
                match_length = match_length + 1
            yield state, match_length

    def nearest_marked(self, marked: Iterable[int]) -> list[int]:
        """Return each state's nearest marked suffix-link ancestor (itself included), or the root."""
        marked = set(marked)
        nearest = [ROOT] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            nearest[state] = state if state in marked else nearest[self.link[state]]
        return nearest

    def _append(self, state: int, symbol: Hashable) -> int:
        if symbol in self.moves[state]:
            return self._exact_successor(state, symbol)
        new_state = self._add_state({}, ROOT, self.length[state] + 1)
        while state >= 0 and symbol not in self.moves[state]:
            self.moves[state][symbol] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._exact_successor(state, symbol)
        return new_state

    def _exact_successor(self, state: int, symbol: Hashable) -> int:
        """Return the successor one symbol longer than ``state``, cloning a longer one if needed."""
        target = self.moves[state][symbol]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._add_state(
            dict(self.moves[target]), self.link[target], self.length[state] + 1
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(symbol) == target:
            self.moves[state][symbol] = clone
            state = self.link[state]
        return clone

    def _add_state(
        self, transitions: dict[Hashable, int], link: int, length: int
    ) -> int:
        self.moves.append(transitions)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1
