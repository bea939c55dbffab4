"""The last token of every prefix of a word, for vocabularies built by merges.

Of all vocabulary entries that end where a prefix ends, exactly one is the last
token of that prefix: the one that no merge joins with the last token of what
lies before it.  So one pass over the entries that an automaton finds in a word
fills a table from which the tokens of every prefix can be read.
"""

from __future__ import annotations

import math


class MergeTable:
    """Fills tables of last tokens; remembers at most ``most`` pairs of neighbours.

    ``entries`` gives each vocabulary entry's id and ``rank`` each id's place in
    the order of merges.
    """

    def __init__(self, entries: dict[str, int], rank: dict[int, float], most: int = 300_000):
        import ahocorasick

        self.most, self.rank = most, dict(rank)
        self.text = {i: text for text, i in entries.items()}
        self.length = {i: len(text) for text, i in entries.items()}
        self.joined = {text: rank[i] for text, i in entries.items()}
        #: The two tokens that a token is merged from; characters aren't merged.
        self.halves: dict[int, tuple[int, int]] = {}
        self.apart: dict[tuple[int, int], bool] = {}
        self.automaton = ahocorasick.Automaton()
        for text, i in sorted(entries.items(), key=lambda e: (len(e[0]) > 1, rank[e[1]], len(e[0]))):
            if len(text) == 1:
                self.rank[i] = -math.inf
            else:
                splits = ((entries.get(text[:n]), entries.get(text[n:])) for n in range(1, len(text)))
                known = ((a, b) for a, b in splits if a is not None and b is not None and self._whole(a) and self._whole(b))
                halves = next((h for h in known if self._stay_apart(*h, rank[i])), None)
                if not halves:  # no merges lead to this entry
                    continue
                self.halves[i] = halves
            self.automaton.add_word(text, (len(text), i))
        self.automaton.make_automaton()

    def _whole(self, token: int) -> bool:
        return token in self.halves or self.length[token] == 1

    def _stay_apart(self, left: int, right: int, until: float = math.inf) -> bool:
        """Whether no merge of a rank below ``until`` joins parts of two neighbours before both are complete.

        Their merges are undone, the latest first.  Parts that then face each
        other would have merged if that came before the merge just undone.
        """
        rank, halves, text, joined = self.rank, self.halves, self.text, self.joined
        while True:
            if joined.get(text[left] + text[right], math.inf) < until:
                return False
            if left not in halves and right not in halves:
                return True
            if rank[left] > rank[right]:
                until, left = rank[left], halves[left][1]
            else:  # of equal merges, the one further left comes first
                until, right = math.nextafter(rank[right], math.inf), halves[right][0]

    def last_tokens(self, word: str) -> list[int | None]:
        """The last token of each prefix from the first character on; null where a character is in no entry."""
        last: list[int | None] = [None] * len(word)
        apart = self.apart
        for end, (length, token) in self.automaton.iter(word):
            if last[end] is None:
                before = last[end - length] if end >= length else None
                if before is not None:
                    pair = (before, token)
                    fits = apart.get(pair)
                    if fits is None:
                        if len(apart) >= self.most:
                            apart.clear()
                        fits = apart[pair] = self._stay_apart(before, token)
                    if not fits:
                        continue
                last[end] = token
        return last


class Kept(dict):
    """Results of ``compute`` by text, of short ones and at most ``most``."""

    def __init__(self, compute, most: int):
        self.compute, self.most = compute, most

    def __missing__(self, text: str):
        found = self.compute(text)
        if len(text) < 64:
            if len(self) >= self.most:
                self.clear()
            self[text] = found
        return found
