"""A compressed full-text index of a sequence of numbers, searched backwards.

The index holds, for the sorted suffixes of a text, the number before each one.
Those that precede suffixes starting with a phrase tell where the suffixes
starting with one more number in front are, so a phrase is found from its end to
its beginning, at a cost that does not depend on the length of the text.  The
numbers are kept as a wavelet tree, one row of bits for each binary digit.
"""

from __future__ import annotations

import numpy as np

# Every so many numbers of the text, the position of the suffix is kept.
SAMPLED = 32


class Bits:
    """A row of bits that tells how many ones stand before a place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.pad(packed, (0, 8 + -len(packed) % 8)).view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(np.int64)

    def ones(self, at: np.ndarray) -> np.ndarray:
        low = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[at >> 6] + np.bitwise_count(self.words[at >> 6] & low)


def _starts(changes: np.ndarray) -> np.ndarray:
    """For each place, where the run of equal keys that it belongs to begins."""
    return np.maximum.accumulate(np.where(changes, np.arange(len(changes)), 0))


def suffix_order(text: np.ndarray) -> np.ndarray:
    """The positions of ``text`` sorted by what follows up to the next 0, equal ones by position.

    ``text`` ends with 0.  The suffixes are sorted by as many numbers as fit one
    key first; those still equal are sorted by the place of what follows them,
    which doubles the length compared each time.
    """
    digits = int(text.max(initial=1)).bit_length()
    width = 62 // digits
    key, going = np.zeros(len(text), np.int64), np.ones(len(text), bool)
    for i in range(width):
        ahead = np.concatenate([text[i:], np.zeros(min(i, len(text)), text.dtype)])[: len(text)]
        going &= ahead > 0
        key = key << digits | np.where(going, ahead, 0)
    order = np.argsort(key, kind="stable")
    changes = np.diff(key[order], prepend=-1) != 0
    # A suffix that has met its 0 is in its final place.
    done = ~going[order]
    place = np.empty(len(text), np.int64)
    place[order] = np.where(done, np.arange(len(text)), _starts(changes))
    open_ = np.flatnonzero(~done & ~(changes & np.append(changes[1:], True)))
    while len(open_):
        some = order[open_]
        key = place[some] * len(text) + place[some + width]
        by = np.argsort(key, kind="stable")
        order[open_] = some = some[by]
        changes = np.diff(key[by], prepend=-1) != 0
        place[some] = open_[_starts(changes)]
        open_ = open_[~(changes & np.append(changes[1:], True))]
        width *= 2
    return order


class PhraseIndex:
    """Finds phrases in a text of numbers from 0 on, where 0 ends a stretch and is in no phrase; the text ends with 0."""

    def __init__(self, text: np.ndarray):
        order = suffix_order(text)
        before = text[order - 1]
        self.size, self.digits = len(text), int(text.max(initial=1)).bit_length()
        # Nothing is followed back over a 0, so the first position of each stretch is kept as well.
        kept = (order % SAMPLED == 0) | (before == 0)
        self.kept, self.positions = Bits(kept), order[kept]
        self.levels = []
        row = before
        for digit in reversed(range(self.digits)):
            one = (row >> digit & 1).astype(bool)
            self.levels.append((digit, Bits(one), len(row) - int(one.sum())))
            row = np.concatenate([row[~one], row[one]])
        numbers = np.arange(1 << self.digits)
        first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(numbers)))[:-1]])
        self.shift = first - self._down(numbers, np.zeros(len(numbers), np.int64))

    def _down(self, number: np.ndarray, at: np.ndarray) -> np.ndarray:
        for digit, bits, zeros in self.levels:
            ones = bits.ones(at)
            at = np.where(number >> digit & 1, zeros + ones, at - ones)
        return at

    def _back(self, at: np.ndarray) -> np.ndarray:
        """The suffix that begins one number earlier, for each suffix."""
        number = np.zeros(len(at), np.int64)
        for digit, bits, zeros in self.levels:
            ones, one = bits.ones(at), bits[at]
            at = np.where(one, zeros + ones, at - ones)
            number |= one << digit
        return at + self.shift[number]

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each occurrence of a phrase: its number and where in the text it begins.

        Phrases are rows of numbers, filled up with 0 in front; all need a number.
        """
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        for number in phrases.T[::-1]:
            on = np.flatnonzero((number > 0) & (number < 1 << self.digits) & (low < high))
            high[(number >= 1 << self.digits)] = 0
            shift = self.shift[number[on]]
            low[on], high[on] = self._down(number[on], low[on]) + shift, self._down(number[on], high[on]) + shift
        n = np.maximum(high - low, 0)
        phrase = np.repeat(np.arange(len(phrases)), n)
        row = low[phrase] + np.arange(len(phrase)) - (np.cumsum(n) - n)[phrase]
        at, open_, steps = np.empty(len(row), np.int64), np.arange(len(row)), 0
        while len(open_):
            known = self.kept[row[open_]] == 1
            found = open_[known]
            at[found] = self.positions[self.kept.ones(row[found])] + steps
            open_ = open_[~known]
            row[open_] = self._back(row[open_])
            steps += 1
        return phrase, at
