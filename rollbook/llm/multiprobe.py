"""Multi-probe LSH (Lv et al., 2007) over p-stable projections (Datar et al., 2004).

Each table quantizes several Gaussian projections into equal-width slots, and a bucket combines one
slot per projection. A neighbor outside the query's bucket has most likely crossed the nearest slot
boundaries, so adjacent buckets are probed in order of the sum of squared distances to the
boundaries crossed.
"""

import heapq
from dataclasses import dataclass
from functools import cache

import numpy as np

from rollbook.llm.words import odd_weights

# Number of candidate perturbations each query ranks, as a multiple of the number it probes.
_SHORTLIST_FACTOR = 3


@dataclass(frozen=True)
class HashTables:
    """``tables`` LSH tables of ``hashes`` projections; queries check ``probes`` buckets per table."""

    dimensions: int
    tables: int
    hashes: int
    width: float
    probes: int
    seed: int = 0

    def buckets(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Return the bucket key of each vector."""
        return self._key(np.floor(self._project(vectors, table)), table)

    def probe_order(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Return each vector's probe sequence: its own bucket, then perturbed ones, likeliest first."""
        projected = self._project(vectors, table)
        slots = np.floor(projected)
        # Each step shifts one projection down or up by one slot.
        distances = np.hstack([projected - slots, 1 - (projected - slots)])
        steps = np.concatenate([-self._strides(), self._strides()])
        boundary_order = np.argsort(distances, axis=1, kind="stable")
        perturbations = _perturbations(self.hashes, _SHORTLIST_FACTOR * self.probes)
        costs = (
            np.take_along_axis(distances, boundary_order, axis=1) ** 2 @ perturbations.T
        )
        probe_indices = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
        key_offsets = np.take_along_axis(
            steps[boundary_order] @ perturbations.T, probe_indices, axis=1
        )
        return self._key(slots, table)[:, None] + key_offsets

    def _project(self, vectors: np.ndarray, table: int) -> np.ndarray:
        rng = np.random.default_rng([self.seed, table])
        directions = rng.standard_normal((self.dimensions, self.hashes))
        return vectors @ directions / self.width + rng.random(self.hashes)

    def _strides(self) -> np.ndarray:
        return odd_weights(self.hashes).view(np.int64)

    def _key(self, slots: np.ndarray, table: int) -> np.ndarray:
        return slots.astype(np.int64) @ self._strides() + table


@cache
def _perturbations(hashes: int, count: int) -> np.ndarray:
    """Return the ``count`` perturbation sets with the lowest expected cost, the empty set first.

    Column j represents the step across the j-th nearest boundary. The opposite step is the j-th
    column from the end, and no set contains both.
    """
    ranks = np.arange(1, hashes + 1)
    squared_distances = ranks * (ranks + 1) / (4 * (hashes + 1) * (hashes + 2))
    expected_costs = np.concatenate(
        [squared_distances, (1 - ranks / (hashes + 1) + squared_distances)[::-1]]
    ).tolist()
    heap: list[tuple[float, tuple[int, ...]]] = [(0.0, ())]
    selected = []
    while heap and len(selected) < count:
        cost, steps = heapq.heappop(heap)
        selected.append(np.bincount(steps, minlength=2 * hashes))
        for step in range(max(steps, default=-1) + 1, 2 * hashes):
            if 2 * hashes - 1 - step not in steps:
                heapq.heappush(heap, (cost + expected_costs[step], (*steps, step)))
    return np.array(selected)
