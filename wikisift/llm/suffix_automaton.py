"""A word-level generalised suffix automaton over multiple items.

See Blumer et al., "Complete inverted files for efficient text retrieval and analysis" (1987). The
automaton has at most two states per word and recognises every n-gram of every item, so a single
pass over a text finds the longest match ending at each word.
"""

import re
from collections.abc import Iterable, Iterator, Sequence

_ROOT = 0


class SuffixAutomaton:
    """Matches item windows: n-grams of ``window`` words, or the entire item if it is shorter."""

    def __init__(
        self, items: Iterable[tuple[str | None, Sequence[bytes]]], window: int
    ):
        self.window = window
        items = [(name, words) for name, words in items if words]
        self._moves: list[dict[bytes, int]] = [{}]
        self._links, self._lengths = [-1], [0]
        for _, words in items:
            state = _ROOT
            for word in words:
                state = self._extend(state, word)

        # Accepting state -> window length -> names of the items containing that window.
        self._windows: dict[int, dict[int, set]] = {}
        for name, words in items:
            self._mark_windows(name, words, min(window, len(words)))
        # Nearest accepting state on each state's suffix-link chain, including the state itself.
        self._nearest = [_ROOT] * len(self._moves)
        for state in sorted(range(1, len(self._moves)), key=self._lengths.__getitem__):
            self._nearest[state] = (
                state if state in self._windows else self._nearest[self._links[state]]
            )
        self._long_run = re.compile(
            b"\x01{%d,}" % min([window, *(len(words) for _, words in items)])
        )

    def _new_state(
        self, transitions: dict[bytes, int], suffix_link: int, length: int
    ) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._lengths.append(length)
        return len(self._moves) - 1

    def _extend(self, last: int, word: bytes) -> int:
        if word in self._moves[last]:
            return self._exact_successor(last, word)
        new_state = self._new_state({}, _ROOT, self._lengths[last] + 1)
        while last >= 0 and word not in self._moves[last]:
            self._moves[last][word] = new_state
            last = self._links[last]
        if last >= 0:
            self._links[new_state] = self._exact_successor(last, word)
        return new_state

    def _exact_successor(self, state: int, word: bytes) -> int:
        """Return the state whose longest match is that of ``state`` plus ``word``, cloning if needed."""
        target = self._moves[state][word]
        if self._lengths[target] == self._lengths[state] + 1:
            return target
        clone = self._new_state(
            dict(self._moves[target]), self._links[target], self._lengths[state] + 1
        )
        self._links[target] = clone
        while state >= 0 and self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._links[state]
        return clone

    def _mark_windows(
        self, name: str | None, words: Sequence[bytes], length: int
    ) -> None:
        state = _ROOT
        for end, word in enumerate(words, 1):
            state = self._moves[state][word]
            while self._lengths[self._links[state]] >= length:
                state = self._links[state]
            if end >= length:
                self._windows.setdefault(state, {}).setdefault(length, set()).add(name)

    def occurrences(
        self, words: Sequence[bytes]
    ) -> Iterator[tuple[int, int, int, set]]:
        """Yield ``(start, end, match_length, items)`` for each window in ``words``, ordered by ``end``.

        ``match_length`` is the length of the longest match against any item that ends at ``end``.
        """
        transitions = self._moves
        suffix_links = self._links
        lengths = self._lengths
        nearest = self._nearest
        # Out-of-vocabulary words reset to the root, so skip in-vocabulary spans too short for a window.
        for span in self._long_run.finditer(
            bytes(map(transitions[_ROOT].__contains__, words))
        ):
            state, match_length = _ROOT, 0
            for end, word in enumerate(
                words[span.start() : span.end()], span.start() + 1
            ):
                while word not in transitions[state]:
                    state = suffix_links[state]
                    match_length = lengths[state]
                state = transitions[state][word]
                match_length += 1
                suffix = nearest[state]
                while suffix != _ROOT:
                    for length, items in self._windows[suffix].items():
                        if length <= match_length:
                            yield end - length, end, match_length, items
                    suffix = nearest[suffix_links[suffix]]
