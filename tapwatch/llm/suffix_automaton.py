"""Generalised suffix automaton that recognises every substring (contiguous tokens) of a set of sequences."""

from collections.abc import Hashable, Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Suffix automaton whose states group substrings with the same end positions. State 0 is the empty string.

    ``lengths`` holds the length of each state's longest substring, and ``links`` holds its suffix link.
    ``prefix_states`` holds, for each sequence, the state reached after each of its tokens.
    """

    def __init__(self, sequences: Iterable[Sequence[Hashable]]):
        self.moves: list[dict] = [{}]
        self.lengths = [0]
        self.links = [-1]
        self.prefix_states = []
        for sequence_id, sequence in enumerate(sequences):
            # A unique start sentinel keeps this sequence's prefixes distinct from those of other sequences.
            states = [self._extend(0, ("start", sequence_id))]
            for token in sequence:
                states.append(self._extend(states[-1], token))
            self.prefix_states.append(states[1:])

    def _add_state(self, length: int, link: int, transitions: dict) -> int:
        self.moves.append(transitions)
        self.lengths.append(length)
        self.links.append(link)
        return len(self.moves) - 1

    def _extend(self, state: int, token: Hashable) -> int:
        new_state = self._add_state(self.lengths[state] + 1, 0, {})
        while state >= 0 and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.links[state]
        if state < 0:
            return new_state
        target = self.links[new_state] = self.moves[state][token]
        if self.lengths[target] > self.lengths[state] + 1:
            clone = self._add_state(
                self.lengths[state] + 1, self.links[target], dict(self.moves[target])
            )
            self.links[target] = self.links[new_state] = clone
            while state >= 0 and self.moves[state].get(token) == target:
                self.moves[state][token] = clone
                state = self.links[state]
        return new_state

    def suffix_state(self, state: int, length: int) -> int:
        """Follow suffix links from ``state`` to the state for its last ``length`` tokens. Requires ``length >= 1``."""
        while self.lengths[self.links[state]] >= length:
            state = self.links[state]
        return state

    def matching_statistics(
        self, tokens: Iterable[Hashable], min_length: int = 1
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(end, length, state)`` for the longest match ending at each token, if at least ``min_length`` long."""
        transitions = self.moves
        links = self.links
        lengths = self.lengths
        vocabulary, state, length = transitions[0], 0, 0
        for end, token in enumerate(tokens, 1):
            if token not in vocabulary:
                state = length = 0
                continue
            while token not in transitions[state]:
                state = links[state]
                length = lengths[state]
            state = transitions[state][token]
            length += 1
            if length >= min_length:
                yield end, length, state
