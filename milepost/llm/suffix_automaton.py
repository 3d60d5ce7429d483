"""A generalised suffix automaton: the minimal automaton that accepts every substring of several token sequences."""

from collections.abc import Hashable, Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Each state represents the substrings with the same end positions (Blumer et al., 1985). Its *suffix link* points
    to the state of their longest suffix that also ends at other positions. State 0 is the empty string.
    """

    def __init__(self, sequences: Sequence[Sequence[Hashable]]):
        self._moves: list[dict[Hashable, int]] = [{}]
        self._links, self._lengths = [-1], [0]
        for sequence in sequences:
            state = 0
            for token in sequence:
                state = self._extend(state, token)

        self._ends: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        for sequence_id, sequence in enumerate(sequences):
            for end, (state, _) in enumerate(
                self.matching_statistics(sequence), start=1
            ):
                while state > 0:
                    self._ends[state].append((sequence_id, end))
                    state = self._links[state]

    def matching_statistics(
        self, tokens: Iterable[Hashable]
    ) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest indexed substring ending at each token."""
        state = length = 0
        for token in tokens:
            while state and token not in self._moves[state]:
                state = self._links[state]
                length = self._lengths[state]
            if token in self._moves[state]:
                state = self._moves[state][token]
                length = length + 1
            yield state, length

    def maximal_matches(
        self, tokens: Iterable[Hashable], min_length: int
    ) -> list[tuple[int, int, int, int]]:
        """Return all common substrings of at least ``min_length`` tokens that cannot be extended in either direction,
        as tuples of (sequence index, start in ``tokens``, start in the sequence, length).
        """
        match_lengths = {}
        for stop, (state, length) in enumerate(
            self.matching_statistics(tokens), start=1
        ):
            if length < min_length:
                continue
            # Follow suffix links, since a shorter match with another sequence may also end here.
            longest_by_end = {}
            while length >= min_length:
                longest_by_end = (
                    dict.fromkeys(self._ends[state], length) | longest_by_end
                )
                state = self._links[state]
                length = self._lengths[state]
            for (sequence_id, end), length in longest_by_end.items():
                match_lengths[sequence_id, stop - length, end - length] = length
        return [(*match_key, length) for match_key, length in match_lengths.items()]

    def _extend(self, last_state: int, token: Hashable) -> int:
        if token in self._moves[last_state]:
            return self._split(last_state, token)
        new_state = self._add(self._lengths[last_state] + 1, 0, {})
        state = last_state
        while state >= 0 and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._links[state]
        if state >= 0:
            self._links[new_state] = self._split(state, token)
        return new_state

    def _split(self, state: int, token: Hashable) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``token``, cloning a state if needed."""
        target = self._moves[state][token]
        if self._lengths[target] == self._lengths[state] + 1:
            return target
        clone = self._add(
            self._lengths[state] + 1, self._links[target], dict(self._moves[target])
        )
        self._links[target] = clone
        while state >= 0 and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._links[state]
        return clone

    def _add(
        self, length: int, suffix_link: int, transitions: dict[Hashable, int]
    ) -> int:
        self._lengths.append(length)
        self._links.append(suffix_link)
        self._moves.append(transitions)
        return len(self._moves) - 1
