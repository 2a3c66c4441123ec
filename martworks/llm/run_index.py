"""A run-length Burrows-Wheeler index over short passages, and the longest matches of other text in it.

The transform of repetitive text has few runs of equal letters. The index
keeps those runs, one text position for each end of a run, and the first
owner of every string of a given length. Passages stream through it from
their last byte to their first; each step follows the run that holds the
next byte or, where there is none, jumps to the nearest run that does.
"""

from __future__ import annotations

import numpy as np

#: So many letters of nine bits fit into one number.
_PACKED = 7


def joined(data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Passages (bytes one after the other) as numbers from 1, each followed by a 0, and where each starts."""
    starts = np.cumsum(lengths + 1) - (lengths + 1)
    text = np.zeros(int(lengths.sum()) + len(lengths), np.int64)
    inside = np.ones(len(text), bool)
    inside[starts + lengths] = False
    text[inside] = data.astype(np.int64) + 1
    return text, starts


def _shifted(values: np.ndarray, by: int, left: np.ndarray) -> np.ndarray:
    """The value ``by`` places later; 0 where fewer are ``left`` in the passage."""
    return np.where(left >= by, np.roll(values, -by), 0)


def _ranked(keys: np.ndarray) -> np.ndarray:
    """The rank of each key from 1, equal for equal keys."""
    order = np.argsort(keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(np.concatenate([[1], np.diff(keys[order]) != 0]))
    return ranks


class RunIndex:
    """The index of ``text`` (see ``joined``), whose byte i belongs to ``owners[i]``.

    ``first_owner`` tells the least owner of every string of ``length`` bytes.
    """

    def __init__(self, text: np.ndarray, owners: np.ndarray, length: int):
        ends = np.flatnonzero(text == 0)
        left = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(len(text))
        keys = np.zeros(len(text), np.int64)
        for i in range(_PACKED):
            keys = keys * 512 + _shifted(text, i, left)
        ranks, depth = _ranked(keys), _PACKED
        while depth <= max(left.max(), length):
            if depth <= length < 2 * depth:
                alike = ranks * (len(text) + 1) + _shifted(ranks, length - depth, left)
            ranks = _ranked(ranks * (len(text) + 1) + _shifted(ranks, depth, left))
            depth *= 2
        order = np.argsort(ranks, kind="stable")
        letters = text[order - 1]
        self.text, self.length = text, length
        self.run_starts = np.flatnonzero(np.concatenate([[True], letters[1:] != letters[:-1]]))
        self.run_letters = letters[self.run_starts]
        self.run_sizes = np.diff(np.append(self.run_starts, len(text)))
        self.first_samples, self.last_samples = order[self.run_starts], order[self.run_starts + self.run_sizes - 1]
        self.by_letter = np.argsort(self.run_letters, kind="stable")
        sizes = self.run_sizes[self.by_letter]
        self.targets = np.empty_like(sizes)
        self.targets[self.by_letter] = np.cumsum(sizes) - sizes
        self.class_starts = np.flatnonzero(np.concatenate([[True], np.diff(alike[order]) != 0]))
        self.class_owners = np.minimum.reduceat(owners[order], self.class_starts)

    def _common(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many bytes, up to ``most``, the suffixes at ``a`` and ``b`` share."""
        shared, going = np.zeros(len(a), np.int64), np.flatnonzero(most > 0)
        while len(going):
            x, y = a[going] + shared[going], b[going] + shared[going]
            fits = (x < len(self.text)) & (y < len(self.text))
            going, x, y = going[fits], x[fits], y[fits]
            going = going[self.text[x] == self.text[y]]
            shared[going] += 1
            going = going[shared[going] < most[going]]
        return shared

    def first_owner(self, text: np.ndarray, starts: np.ndarray, lengths: np.ndarray, most: int) -> np.ndarray:
        """For the first ``most`` bytes of each passage the least owner of the string that starts there, or -1.

        The matching statistic of a byte is the length of the longest string
        from there on that the index holds; all passages advance together.
        """
        found = np.full((len(starts), most), -1, np.int64)
        at_rank, matched = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        at_text = np.full(len(starts), self.first_samples[0])
        runs = len(self.run_starts)
        places = self.run_letters[self.by_letter] * runs + self.by_letter
        for step in range(1, int(lengths.max(initial=0)) + 1):
            live = np.flatnonzero(lengths >= step)
            letter = text[starts[live] + lengths[live] - step]
            rank, here, size = at_rank[live], at_text[live], matched[live]
            run = np.searchsorted(self.run_starts, rank, "right") - 1
            following = self.targets[run] + rank - self.run_starts[run]
            lost = np.flatnonzero(self.run_letters[run] != letter)
            if len(lost):
                spot = np.searchsorted(places, letter[lost] * runs + run[lost])
                best, old = np.full(len(lost), -1, np.int64), here[lost]
                for side, samples in ((spot - 1, self.last_samples), (spot, self.first_samples)):
                    near = self.by_letter[np.clip(side, 0, runs - 1)]
                    usable = (side >= 0) & (side < runs) & (self.run_letters[near] == letter[lost])
                    shared = np.where(usable, self._common(old, samples[near], size[lost] * usable), -1)
                    better = shared > best
                    chosen, target = lost[better], near[better]
                    end = self.run_sizes[target] - 1 if samples is self.last_samples else 0
                    following[chosen], here[chosen] = self.targets[target] + end, samples[target]
                    best[better] = shared[better]
                size[lost] = best
                absent = lost[best < 0]
                following[absent], here[absent] = 0, self.first_samples[0] + 1
            at_rank[live], at_text[live], matched[live] = following, here - 1, size + 1
            offset = lengths[live] - step
            long = (matched[live] >= self.length) & (offset < most)
            kind = np.searchsorted(self.class_starts, at_rank[live][long], "right") - 1
            found[live[long], offset[long]] = self.class_owners[kind]
        return found
