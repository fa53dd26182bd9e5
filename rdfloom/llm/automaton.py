"""A suffix automaton over several word sequences, for what each shares with the others."""

from __future__ import annotations

from collections.abc import Sequence

_NOBODY, _SEVERAL = -1, -2


class SharedSuffixAutomaton:
    """Recognises every run of words in ``texts`` and knows which runs lie in more than one text.

    ``repeated[i]`` says that text i stands for several equal ones, so that all of it is shared.
    """

    def __init__(self, texts: Sequence[Sequence[int]], repeated: Sequence[bool]):
        self.texts = texts
        self.step: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends = []  # for each text, the state after each word
        for text in texts:
            state, states = 0, []
            for word in text:
                state = self._extend(state, word)
                states.append(state)
            self.ends.append(states)
        self.owner = [_NOBODY] * len(self.link)
        for number, text in enumerate(texts):
            state = 0
            me = _SEVERAL if repeated[number] else number
            for place, word in enumerate(text):
                # A state that a later text split keeps its longest runs; walking finds the right one.
                state = self.step[state][word]
                self.ends[number][place] = above = state
                while above > 0 and self.owner[above] not in (me, _SEVERAL):
                    self.owner[above] = me if self.owner[above] == _NOBODY else _SEVERAL
                    above = self.link[above]

    def _add(self, step: dict[int, int], link: int, length: int) -> int:
        self.step.append(step)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """A state for the runs of ``target`` that are no longer than those of ``state`` plus a word."""
        copy = self._add(dict(self.step[target]), self.link[target], self.length[state] + 1)
        self.link[target] = copy
        while state >= 0 and self.step[state].get(word) == target:
            self.step[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.step[last]:
            target = self.step[last][word]
            return target if self.length[target] == self.length[last] + 1 else self._split(last, word, target)
        new, state = self._add({}, 0, self.length[last] + 1), last
        while state >= 0 and word not in self.step[state]:
            self.step[state][word] = new
            state = self.link[state]
        if state >= 0:
            target = self.step[state][word]
            fits = self.length[target] == self.length[state] + 1
            self.link[new] = target if fits else self._split(state, word, target)
        return new

    def shared(self, number: int) -> list[int]:
        """For each word of a text, the length of the longest run ending there that another text holds."""
        out = []
        for place, state in enumerate(self.ends[number]):
            longest = place + 1
            while state > 0 and self.owner[state] != _SEVERAL:
                state = self.link[state]
                longest = self.length[state]
            out.append(min(longest, self.length[state]))
        return out


def spans(lengths: Sequence[int], least: int) -> list[tuple[int, int]]:
    """Maximal stretches covered by shared runs of at least ``least`` words."""
    out: list[tuple[int, int]] = []
    for place, length in enumerate(lengths):
        if length >= least:
            start = place + 1 - length
            while out and start <= out[-1][1]:
                start = min(start, out.pop()[0])
            out.append((start, place + 1))
    return out
