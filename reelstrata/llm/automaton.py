"""A generalised suffix automaton that accepts exactly the word-level substrings of its input sequences."""

from collections.abc import Hashable, Iterable, Iterator

ROOT = 0


class SuffixAutomaton:
    """A suffix automaton built incrementally (Blumer et al., 1985), with at most two states per word.

    Each state represents the substrings that share a set of end positions. The longest has `length[state]` words, and
    the suffix link `link[state]` points to the state of their longest suffix with a larger set of end positions.
    """

    def __init__(self, sequences: Iterable[Iterable[Hashable]]) -> None:
        self._moves: list[dict] = [{}]
        self.link, self.length = [-1], [0]
        for sequence in sequences:
            state = ROOT
            for word in sequence:
                state = self._extend(state, word)

    def stream(self, words: Iterable[Hashable]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each word, across all indexed sequences."""
        state = match_length = ROOT
        for word in words:
            while state != ROOT and word not in self._moves[state]:
                state = self.link[state]
                match_length = self.length[state]
            if word in self._moves[state]:
                state = self._moves[state][word]
                match_length = match_length + 1
            yield state, match_length

    def windows(self, sequence: Iterable[Hashable], window_size: int) -> Iterator[int]:
        """Yield the state of each sliding window of `window_size` words. The sequence must already be indexed."""
        state = ROOT
        for prefix_length, word in enumerate(sequence, 1):
            state = self._moves[state][word]
            while self.length[self.link[state]] >= window_size:
                state = self.link[state]
            if prefix_length >= window_size:
                yield state

    def _extend(self, state: int, word: Hashable) -> int:
        if word in self._moves[state]:
            return self._one_longer(state, word)
        new_state = self._add_state(self.length[state] + 1, ROOT, {})
        while state >= 0 and word not in self._moves[state]:
            self._moves[state][word] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._one_longer(state, word)
        return new_state

    def _one_longer(self, state: int, word: Hashable) -> int:
        """Return the state whose longest substring is that of `state` plus `word`, cloning the target if needed."""
        target = self._moves[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._add_state(
            self.length[state] + 1, self.link[target], dict(self._moves[target])
        )
        self.link[target] = clone
        while state >= 0 and self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self.link[state]
        return clone

    def _add_state(self, length: int, suffix_link: int, transitions: dict) -> int:
        self.length.append(length)
        self.link.append(suffix_link)
        self._moves.append(transitions)
        return len(self._moves) - 1
