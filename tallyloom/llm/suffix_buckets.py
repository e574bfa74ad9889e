"""Depth-limited suffix sorting by bucket-pointer refinement (Schürmann and Stoye 2007)."""

import numpy as np

from tallyloom.llm.words import flag_run_starts

# A 7-byte prefix leaves the sign bit of the 64-bit sort key free, so shorter suffixes can get unique negative keys.
_FIRST_GRAM = 7


class SuffixBuckets:
    """The suffixes of a batch of byte strings, sorted into buckets by their first ``depth`` bytes.

    ``suffixes`` is the suffix array, and ``pointers[i]`` is the slot where the bucket containing suffix ``i`` starts.
    Suffixes do not cross string boundaries, and each suffix shorter than ``depth`` gets its own bucket.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, depth: int):
        size = len(data)
        prefix_len = min(_FIRST_GRAM, depth)
        self.depth = depth
        self.suffixes = np.arange(size)
        self.pointers = np.zeros(size, np.int64)
        self._room = np.repeat(offsets[1:], np.diff(offsets)) - self.suffixes

        prefixes = np.zeros(size, np.int64)
        padded = np.pad(data, (0, prefix_len))
        for shift in range(prefix_len):
            prefixes = prefixes << 8 | padded[shift : shift + size]
        keys = np.where(self._room >= prefix_len, prefixes, ~self.suffixes)
        self._shared = self._refine(self._split(np.arange(size), keys), prefix_len)

    def repeated(self) -> np.ndarray:
        """Return the start offsets of all ``depth``-byte substrings that occur more than once."""
        return self.suffixes[self._shared]

    def _split(self, slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Sort the suffixes in ``slots`` into one bucket per key and return the slots of non-singleton buckets."""
        order = np.argsort(keys)
        members = self.suffixes[slots[order]]
        is_start = flag_run_starts(keys[order])
        self.suffixes[slots] = members
        self.pointers[members] = np.maximum.accumulate(slots * is_start)
        return slots[~(is_start & np.roll(is_start, -1))]

    def _refine(self, slots: np.ndarray, prefix_len: int) -> np.ndarray:
        """Split buckets that share ``prefix_len`` bytes by the bucket pointer of the suffix at a later offset.

        The previous level has already updated those pointers, so each level can double the sorted depth without
        reading the data again (prefix doubling).
        """
        if prefix_len == self.depth or not len(slots):
            return slots
        size = len(self.suffixes)
        members = self.suffixes[slots]
        offset = min(prefix_len, self.depth - prefix_len)
        next_rank = size + self.pointers.take(members + offset, mode="clip")
        keys = self.pointers[members] * 2 * size + np.where(
            self._room[members] >= prefix_len + offset, next_rank, members
        )
        return self._refine(self._split(slots, keys), prefix_len + offset)
