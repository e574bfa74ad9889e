"""Signature trees over sets of 64-bit tokens, with dual-tree traversal to find pairs that meet a Jaccard threshold."""

from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

_BITS_PER_TOKEN = 16


class Node(NamedTuple):
    """A summary of the sets with indices from ``first`` (inclusive) to ``stop`` (exclusive).

    ``bitmap`` has a bit set for every token in any of the sets. Tokens can collide on a bit, and ``hidden`` is the
    maximum collision count (tokens minus set bits) of any one set. Set sizes range from ``smallest`` to ``largest``.
    """

    bitmap: int
    hidden: int
    smallest: int
    largest: int
    first: int
    stop: int
    children: tuple = ()


def greatest_overlap(a: Node, b: Node) -> int:
    """Return an upper bound on the intersection size of any set under ``a`` and any set under ``b``."""
    return min(
        (a.bitmap & b.bitmap).bit_count() + min(a.hidden, b.hidden),
        a.largest,
        b.largest,
    )


class SignatureTrees:
    """Signature trees over ranges of sets. Pruning works best when similar or similarly sized sets are adjacent."""

    def __init__(self, sets: Sequence[np.ndarray], threshold: Fraction):
        self.sets = sets
        self.numerator, self.denominator = threshold.as_integer_ratio()
        self.width = _BITS_PER_TOKEN * (sum(map(len, sets)) // len(sets) + 1)

    def tree(self, first: int, stop: int) -> Node:
        """Build a balanced tree over ``sets[first:stop]`` and return its root."""
        if stop - first == 1:
            tokens = self.sets[first]
            bits = np.zeros(self.width, bool)
            bits[tokens % self.width] = True
            bitmap = int.from_bytes(np.packbits(bits).tobytes())
            return Node(
                bitmap,
                len(tokens) - bitmap.bit_count(),
                len(tokens),
                len(tokens),
                first,
                stop,
            )
        a = self.tree(first, (first + stop) // 2)
        b = self.tree((first + stop) // 2, stop)
        size_bounds = min(a.smallest, b.smallest), max(a.largest, b.largest)
        return Node(
            a.bitmap | b.bitmap,
            max(a.hidden, b.hidden),
            *size_bounds,
            first,
            stop,
            (a, b),
        )

    def _suffices(self, overlap: int, a: Node, b: Node) -> bool:
        return overlap * self.denominator >= self.numerator * (
            a.smallest + b.smallest - overlap
        )

    def links(
        self, a: Node, b: Node, skip: Callable[[Node, Node], bool] | None = None
    ) -> Iterator[tuple[int, int]]:
        """Yield the index pairs of all similar sets across two trees, or within one tree if ``a`` is ``b``.

        A node pair is pruned when its overlap bound cannot meet the threshold even for its smallest sets, or when
        ``skip`` returns True. The remaining leaf pairs are verified by exact set intersection.
        """
        stack = [(a, b)]
        while stack:
            a, b = stack.pop()
            if a is b:
                if a.children:
                    left, right = a.children
                    stack += [(left, right), (right, right), (left, left)]
            elif (skip and skip(a, b)) or not self._suffices(
                greatest_overlap(a, b), a, b
            ):
                continue
            elif a.stop - a.first > b.stop - b.first:
                stack += [(child, b) for child in a.children]
            elif b.children:
                stack += [(a, child) for child in b.children]
            elif self._suffices(
                len(
                    np.intersect1d(
                        self.sets[a.first], self.sets[b.first], assume_unique=True
                    )
                ),
                a,
                b,
            ):
                yield a.first, b.first

    def spanning_links(
        self, a: Node, b: Node, classes: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield a spanning forest of ``links``, given each set's current connected component label in ``classes``.

        Node pairs whose sets are all in the same component are skipped, so a cluster of near-duplicates costs about
        one comparison per member.
        """
        classes, label_cache = classes.copy(), {}

        def get_common_label(node: Node) -> int | None:
            if (span := (node.first, node.stop)) not in label_cache:
                labels = classes[node.first : node.stop]
                label_cache[span] = (
                    int(labels[0])
                    if len(labels) == 1 or (labels == labels[0]).all()
                    else None
                )
            return label_cache[span]

        def is_connected(a: Node, b: Node) -> bool:
            return (
                label := get_common_label(a)
            ) is not None and label == get_common_label(b)

        for left, right in self.links(a, b, is_connected):
            classes[classes == classes[right]] = classes[left]
            label_cache.clear()
            yield left, right
