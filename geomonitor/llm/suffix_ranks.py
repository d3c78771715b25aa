"""An FM-index over a vocabulary that finds the words one edit away from others.

The words are laid end to end, each read backwards and followed by a delimiter, and all suffixes
are ranked. The suffixes that begin with the same letters are one interval of ranks, and two
binary searches narrow it to those with one letter more in front. As words lie backwards, a letter
more in front is the next letter of the word: patterns grow to the right. An index over mirrored
words lets them grow to the left, so the two together are searched in both directions.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_EMPTY = np.empty(0, np.int64)


def code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All code points of ``words`` end to end, and where each word starts (one more for the end)."""
    values = words.to_pylist()
    letters = np.frombuffer("".join(values).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    return letters, np.concatenate([[0], np.cumsum([len(v) for v in values], dtype=np.int64)])


@dataclass
class _States:
    """Searches under way: the query, and the ranks of the suffixes that match it so far."""

    query: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def __getitem__(self, chosen: np.ndarray) -> _States:
        return _States(self.query[chosen], self.low[chosen], self.high[chosen])

    @staticmethod
    def together(*some: _States) -> _States:
        return _States(*(np.concatenate([getattr(s, name) for s in some]) for name in ("query", "low", "high")))


class WordIndex:
    """Suffix ranks of ``words``, which must be distinct and not empty."""

    def __init__(self, words: pa.Array):
        letters, starts = code_points(words)
        lengths = np.diff(starts)
        self.alphabet, codes = np.unique(letters, return_inverse=True)
        # Text: every word backwards, then its delimiter (0). Letters count from 1.
        n_words, size = len(lengths), len(letters) + len(lengths)
        ends = starts[1:] + np.arange(n_words)
        word = np.repeat(np.arange(n_words), lengths + 1)
        text = np.zeros(size, np.int64)
        inside = np.ones(size, bool)
        inside[ends] = False
        place = np.flatnonzero(inside)
        text[place] = codes[starts[word[place]] + ends[word[place]] - 1 - place] + 1
        # Delimiters are ordered by their word; doubling then orders all suffixes.
        rank = np.where(inside, text + n_words - 1, word)
        reach = 1
        while reach <= lengths.max(initial=0):
            following = rank[np.minimum(np.arange(size) + reach, ends[word])]
            _, rank = np.unique(rank * (size + n_words + len(self.alphabet)) + following, return_inverse=True)
            reach *= 2
        order = np.empty(size, np.int64)
        order[rank] = np.arange(size)
        self.size = size
        self.word = word[order]
        self.before = text[order - 1]
        # Sorted by the letter before each suffix, then by rank: the place in this list of
        # (letter, rank) is the rank that the longer suffix has.
        self.steps = np.sort(self.before * (size + 1) + np.arange(size))
        self.delimiters = n_words

    def encode(self, letters: np.ndarray) -> np.ndarray:
        """Codes of code points; those that no word has get one that matches nothing."""
        at = np.searchsorted(self.alphabet, letters)
        known = self.alphabet[np.minimum(at, len(self.alphabet) - 1)] == letters
        return np.where(known, at + 1, len(self.alphabet) + 1)

    def longer(self, states: _States, codes: np.ndarray) -> _States:
        """The states after one letter more; those without a match are left out."""
        base = codes * (self.size + 1)
        found = _States(states.query, np.searchsorted(self.steps, base + states.low), np.searchsorted(self.steps, base + states.high))
        return found[found.low < found.high]

    def branches(self, states: _States) -> tuple[_States, np.ndarray]:
        """The states after every letter that can follow, and that letter."""
        single = states.high - states.low == 1
        alone, states = states[single], states[~single]
        only = self.before[alone.low]
        alone, only = alone[only > 0], only[only > 0]
        letters = np.arange(1, len(self.alphabet) + 1) * (self.size + 1)
        low = np.searchsorted(self.steps, letters[:, None] + states.low)
        high = np.searchsorted(self.steps, letters[:, None] + states.high)
        letter, at = np.nonzero(low < high)
        several = _States(states.query[at], low[letter, at], high[letter, at])
        return _States.together(self.longer(alone, only), several), np.concatenate([only, letter + 1])

    def complete(self, states: _States) -> tuple[np.ndarray, np.ndarray]:
        """Queries and the indexed words that the states have read to their ends."""
        low, high = np.searchsorted(self.steps, states.low), np.searchsorted(self.steps, states.high)
        return states.query[low < high], self.word[self.steps[low[low < high]]]

    def one_edit_away(self, words: pa.Array, mirrored: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of places in ``words`` and in the index whose words differ by one edit.

        The first half of each word is matched exactly, the rest with one letter inserted, deleted
        or replaced. With ``mirrored``, words and index hold words read backwards, and the half
        matched exactly is the second one; pairs that also agree in the first half are left out.
        So the two searches together give each pair once.
        """
        letters, starts = code_points(words)
        codes, lengths = np.append(self.encode(letters), 0), np.diff(starts)
        exact_until = lengths - lengths // 2 if mirrored else lengths // 2
        everything = np.arange(len(lengths))
        clean = _States(everything, np.zeros(len(lengths), np.int64), np.full(len(lengths), self.delimiters))
        edited = _States(_EMPTY, _EMPTY, _EMPTY)
        found = [(_EMPTY, _EMPTY)]
        for at in range(int(lengths.max(initial=-1)) + 1):
            if not len(clean.query) and not len(edited.query):
                break
            # Of the equal places for an edit in a run of one letter, the one furthest right counts.
            letter = lambda query, k=at: codes[starts[query] + k]
            open_ = clean[exact_until[clean.query] <= at]
            branch, added = self.branches(open_)
            more = lengths[branch.query] > at
            if mirrored:
                inserted = (exact_until[branch.query] < at) & (added != letter(branch.query, at - 1))
            else:
                inserted = ~more | (added != letter(branch.query))
            edited = _States.together(edited, branch[inserted])
            done = lengths[edited.query] == at
            found.append(self.complete(edited[done]))
            edited = edited[~done]
            replaced = branch[more & (added != letter(branch.query))]
            open_ = open_[lengths[open_.query] > at]
            if mirrored:
                deleted = open_[letter(open_.query) != letter(open_.query, at - 1)]
            else:
                last = lengths[open_.query] == at + 1
                deleted = open_[last | (letter(open_.query) != codes[starts[open_.query] + at + 1])]
            edited = _States.together(self.longer(edited, letter(edited.query)), replaced, deleted)
            clean = clean[lengths[clean.query] > at]
            clean = self.longer(clean, letter(clean.query))
        return tuple(np.concatenate(part) for part in zip(*found))
