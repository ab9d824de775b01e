"""Exact Jaccard similarity self-join within one tile of sets, using set-relation skipping.

Implements the method from Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set
Similarity Join" (2017).

- Index-level skipping. Each token's posting list is partitioned into blocks by set size, and each
  block is sorted by token position. A block scan stops at the first entry that fails the position
  filter.
- Answer-level skipping. Once a set's overlaps are known, those of a similar set are derived
  incrementally from the few tokens in which the two differ, without probing or verification.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np

ProbeResult = tuple[int, np.ndarray, np.ndarray]


def _concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate the half-open integer ranges ``[start, stop)`` into one array."""
    counts = np.maximum(stops - starts, 0)
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


class Tile:
    """An inverted index over sets sorted by ascending size, with ids starting at 0.

    Each set is given as its full size and its tokens in a global order, rarest first. Tokens that
    are unique to one set would sort first and may be omitted.
    """

    def __init__(
        self, sizes: np.ndarray, tokens: Sequence[np.ndarray], threshold: Fraction
    ):
        self._sizes = sizes.astype(np.int64)
        self._part, self._whole = threshold.as_integer_ratio()
        lengths = np.array([len(set_tokens) for set_tokens in tokens])
        self._starts = np.append(0, np.cumsum(lengths))
        vocabulary, self._tokens = np.unique(
            np.concatenate(tokens), return_inverse=True
        )
        self._marked = np.zeros(len(vocabulary), bool)
        set_ids = np.repeat(np.arange(len(sizes)), lengths)
        self._holders = set_ids[np.argsort(self._tokens)]
        self._holder_starts = np.append(0, np.cumsum(np.bincount(self._tokens)))
        self._index_prefixes(set_ids)

    def answers(self) -> Iterator[ProbeResult]:
        """Yield each set's id, the lower ids of the sets it matches, and its overlaps with them."""
        processed = np.zeros(len(self._sizes), bool)
        for set_id in range(len(self._sizes) - 1, 0, -1):
            if processed[set_id]:
                continue
            candidates = self._probe(set_id)
            result = self._linked(set_id, candidates, self._verify(set_id, candidates))
            yield result
            pending_ids = result[1][~processed[result[1]]]
            if len(pending_ids) > 1:
                overlaps = self._count_holders(self._own(set_id))
                for pending_id in pending_ids.tolist():
                    yield self._derive(pending_id, set_id, overlaps)
                processed[pending_ids] = True

    def _own(self, set_id: int) -> np.ndarray:
        return self._tokens[self._starts[set_id] : self._starts[set_id + 1]]

    def _needed(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap for sets of these sizes to meet the Jaccard threshold."""
        return -(-self._part * (size + other_size) // (self._part + self._whole))

    def _linked(
        self, set_id: int, candidates: np.ndarray, overlaps: np.ndarray
    ) -> ProbeResult:
        is_match = overlaps >= self._needed(
            self._sizes[set_id], self._sizes[candidates]
        )
        return set_id, candidates[is_match], overlaps[is_match]

    def _index_prefixes(self, set_ids: np.ndarray) -> None:
        """Index each set by its prefix: tokens it could share first with an equal or larger set."""
        self._radix = int(self._sizes[-1]) + 1
        sizes = self._sizes[set_ids]
        suffix_lengths = self._starts[set_ids + 1] - np.arange(len(set_ids))
        prefix_idx = np.flatnonzero(suffix_lengths >= self._needed(sizes, sizes))
        self._block_keys, blocks = np.unique(
            self._tokens[prefix_idx] * self._radix + sizes[prefix_idx],
            return_inverse=True,
        )
        keys = blocks * self._radix + (sizes - suffix_lengths)[prefix_idx]
        order = np.argsort(keys)
        self._entry_keys, self._entry_sets = keys[order], set_ids[prefix_idx][order]

    def _probe(self, set_id: int) -> np.ndarray:
        """Return the lower set ids that pass the prefix, size and position filters."""
        size = self._sizes[set_id]
        tokens = self._own(set_id)
        min_size = -(-self._part * size // self._whole)
        suffix_lengths = np.arange(len(tokens), min_size - 1, -1)
        max_sizes = np.minimum(
            suffix_lengths * (self._part + self._whole) // self._part - size, size
        )
        prefix_keys = tokens[: len(suffix_lengths)] * self._radix
        blocks = _concat_ranges(
            np.searchsorted(self._block_keys, prefix_keys + min_size),
            np.searchsorted(self._block_keys, prefix_keys + max_sizes, "right"),
        )
        block_sizes = self._block_keys[blocks] % self._radix
        max_positions = block_sizes - self._needed(size, block_sizes)
        entries = _concat_ranges(
            np.searchsorted(self._entry_keys, blocks * self._radix),
            np.searchsorted(
                self._entry_keys, blocks * self._radix + max_positions, "right"
            ),
        )
        return np.flatnonzero(np.bincount(self._entry_sets[entries])[:set_id])

    def _verify(self, set_id: int, candidates: np.ndarray) -> np.ndarray:
        starts = self._starts[candidates]
        stops = self._starts[candidates + 1]
        is_shared = self._held_by(set_id, self._tokens[_concat_ranges(starts, stops)])
        return np.diff(np.cumsum(is_shared)[np.cumsum(stops - starts) - 1], prepend=0)

    def _derive(
        self, set_id: int, base_id: int, base_overlaps: np.ndarray
    ) -> ProbeResult:
        tokens = self._own(set_id)
        base_tokens = self._own(base_id)
        added = self._count_holders(tokens[~self._held_by(base_id, tokens)])
        removed = self._count_holders(base_tokens[~self._held_by(set_id, base_tokens)])
        return self._linked(
            set_id, np.arange(set_id), (base_overlaps + added - removed)[:set_id]
        )

    def _held_by(self, set_id: int, tokens: np.ndarray) -> np.ndarray:
        self._marked[self._own(set_id)] = True
        is_member = self._marked[tokens]
        self._marked[self._own(set_id)] = False
        return is_member

    def _count_holders(self, tokens: np.ndarray) -> np.ndarray:
        """Count how many of the given tokens each set contains."""
        entries = _concat_ranges(
            self._holder_starts[tokens], self._holder_starts[tokens + 1]
        )
        return np.bincount(self._holders[entries], minlength=len(self._sizes))
