"""Prefix filtering with multiple global token orderings, for set similarity joins within a task.

Two sets with a Jaccard similarity of at least *t* share a token among the first
``n - ceil(t * n) + 1`` of each, under *any* token ordering. Each additional ordering therefore
prunes more candidates without false negatives (Rong et al., "Efficient and Scalable Processing of
String Similarity Join", 2013).
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from answerlake.llm.texts import find, mix_hash64

_HASH_RING_SIZE = 1 << 57


@dataclass(frozen=True)
class PrefixFilters:
    """Prefix filters for ``n_orders`` token orderings, each sorting rarer tokens first.

    Ties within a frequency tier are broken on a hash ring, with a different offset per ordering.
    The prefixes then overlap little, so one token shared by chance is unlikely to pass all filters.

    ``frequent`` holds the sorted tokens known to repeat, and ``tiers`` the logarithms of their
    counts, from 1 to 63. Any other token is in tier 0.
    """

    frequent: np.ndarray
    tiers: np.ndarray
    n_orders: int
    threshold: Fraction

    def prefixes(self, tokens: np.ndarray, n_extra: int = 0) -> Iterator[np.ndarray]:
        """Yield a sorted, non-empty set's prefix per ordering, extended by ``n_extra`` tokens."""
        matches, positions = find(self.frequent, tokens)
        tiers = np.zeros(len(tokens), np.int64)
        tiers[matches] = self.tiers[positions] * _HASH_RING_SIZE
        hashes = mix_hash64(tokens) >> 7
        prefix_len = (
            len(tokens) - _ceil_fraction(len(tokens), self.threshold) + 1 + n_extra
        )
        for order in range(self.n_orders):
            keys = tiers | (hashes + order * _HASH_RING_SIZE // self.n_orders) & (
                _HASH_RING_SIZE - 1
            )
            prefix_idx = (
                keys <= np.partition(keys, prefix_len - 1)[prefix_len - 1]
            ).nonzero()[0]
            yield tokens[prefix_idx[keys[prefix_idx].argsort(kind="stable")]]

    def tolerant_prefix(
        self, tokens: np.ndarray, tolerance: Fraction
    ) -> tuple[np.ndarray, int]:
        """Return the first ordering's extended prefix and how many arbitrary tokens it may skip.

        Each extra token increases the guaranteed overlap between similar sets by one. The prefix
        is extended by the total that this set and its largest possible match may skip, so they
        still share a token. This adds at most ``tolerance`` of the tokens outside the base prefix.
        """
        if not len(tokens):
            return tokens, 0
        skip_budget = len(tokens) * self.threshold * tolerance / 2
        max_other_skips = int(skip_budget)
        max_skips = int(skip_budget * self.threshold)
        return next(self.prefixes(tokens, max_skips + max_other_skips)), max_skips

    def candidates(self, sets: Sequence[np.ndarray]) -> Iterator[int]:
        """Given sets in ascending size order, yield bitmasks of earlier sets passing all filters."""
        sizes = [len(tokens) for tokens in sets]
        inverted_indexes: list[dict[int, int]] = [{} for _ in range(self.n_orders)]
        # All later sets are at least as large, so indexing a shorter prefix is sufficient.
        index_threshold = 2 * self.threshold / (1 + self.threshold)
        for set_idx, tokens in enumerate(sets):
            bit = 1 << set_idx
            candidate_mask = bit - (
                1 << bisect_left(sizes, _ceil_fraction(len(tokens), self.threshold))
            )
            n_indexed = len(tokens) - _ceil_fraction(len(tokens), index_threshold) + 1
            for index, prefix in zip(inverted_indexes, self.prefixes(tokens)):
                prefix, overlap_mask = prefix.tolist(), 0
                for token in index.keys() & prefix:
                    overlap_mask |= index[token]
                candidate_mask &= overlap_mask
                for token in prefix[:n_indexed]:
                    index[token] = index[token] | bit if token in index else bit
            yield candidate_mask

    def links(
        self, sets: Sequence[np.ndarray], component_ids: Sequence[int] | None = None
    ) -> Iterator[tuple[int, int, float]]:
        """Verify the candidates and yield the indices and Jaccard similarity of each matching pair.

        If ``component_ids`` labels the known connected components, only edges that merge two
        components are searched for. A cluster of *n* near-duplicates then takes about *n*
        comparisons.
        """
        components = _UnionFind(component_ids or range(len(sets)))
        for set_idx, candidate_mask in enumerate(self.candidates(sets)):
            while candidate_mask := candidate_mask & ~components.mask(set_idx):
                other_idx = (candidate_mask & -candidate_mask).bit_length() - 1
                candidate_mask &= candidate_mask - 1
                intersection_size = len(find(sets[set_idx], sets[other_idx])[1])
                union_size = (
                    len(sets[set_idx]) + len(sets[other_idx]) - intersection_size
                )
                if intersection_size >= _ceil_fraction(union_size, self.threshold):
                    yield other_idx, set_idx, intersection_size / union_size
                    if component_ids:
                        components.join(set_idx, other_idx)


class _UnionFind:
    """Union-find in which each root stores its members as a bitmask."""

    def __init__(self, labels: Sequence[int]):
        roots: dict[int, int] = {}
        self._parents = [
            roots.setdefault(label, node) for node, label in enumerate(labels)
        ]
        self._masks = [0] * len(labels)
        for node, parent in enumerate(self._parents):
            self._masks[parent] |= 1 << node

    def mask(self, node: int) -> int:
        return self._masks[self._root(node)]

    def join(self, first: int, second: int) -> None:
        first = self._root(first)
        second = self._root(second)
        self._parents[first] = second
        self._masks[second] |= self._masks[first]

    def _root(self, node: int) -> int:
        while (parent := self._parents[node]) != node:
            self._parents[node] = self._parents[parent]
            node = parent
        return node


def _ceil_fraction(size: int, fraction: Fraction) -> int:
    """Return ``ceil(fraction * size)`` without rounding errors."""
    return -(-size * fraction.numerator // fraction.denominator)
