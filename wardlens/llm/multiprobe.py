"""Multi-probe p-stable LSH for maximum inner product search (MIPS).

Each hash quantizes a Gaussian projection into a slot index (Datar et al., 2004), and a bucket is a
tuple of hashes. A query also probes the buckets across its nearest slot boundaries, in descending
order of success probability (Lv et al., "Multi-probe LSH", 2007).

The hashes are locality-sensitive for Euclidean distance. To reduce MIPS to nearest neighbour
search, vectors are scaled into the unit ball and augmented with one coordinate that places them on
the unit sphere. That coordinate is 0 for queries.
"""

import heapq
from dataclasses import dataclass, replace

import numpy as np

_MAX_HASHES = 24
# Slot width as a multiple of the 90th percentile distance from queries to their true neighbours.
_WIDTH_FACTOR = 2.5
_MIN_WIDTH = 1e-3


def perturbations(num_hashes: int, num_probes: int) -> np.ndarray:
    """Return the ``num_probes`` most likely perturbation sets as binary rows, the empty set first.

    Columns are slot boundaries ranked by distance from the query, so columns ``j`` and
    ``2 * num_hashes - 1 - j`` belong to the same slot. A set's probability of finding a neighbour
    is estimated from the expected squared distances to its boundaries.
    """
    ranks = np.arange(1, num_hashes + 1)
    near_costs = ranks * (ranks + 1) / (4 * (num_hashes + 1) * (num_hashes + 2))
    costs = np.concatenate(
        [near_costs, (1 - ranks / (num_hashes + 1) + near_costs)[::-1]]
    )
    masks, heap = [], [(0.0, ())]
    while heap and len(masks) < num_probes:
        _, boundaries = heapq.heappop(heap)
        if not any(len(costs) - 1 - boundary in boundaries for boundary in boundaries):
            masks.append(np.isin(np.arange(len(costs)), boundaries))
        next_boundary = boundaries[-1] + 1 if boundaries else 0
        if next_boundary < len(costs):
            for successor in {
                (*boundaries[:-1], next_boundary),
                (*boundaries, next_boundary),
            }:
                heapq.heappush(heap, (costs[list(successor)].sum(), successor))
    return np.array(masks, np.int64)


def _augment_vectors(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    scaled = vectors / max_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def _augment_queries(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.column_stack([unit_vectors, np.zeros(len(unit_vectors))])


@dataclass(frozen=True)
class HashFamily:
    """Hash functions for all LSH tables. A bucket key is a random linear combination of hashes."""

    max_norm: float
    # Per table and hash: the projection divided by the slot width, its offset and key coefficient.
    directions: np.ndarray
    shifts: np.ndarray
    factors: np.ndarray
    table_keys: np.ndarray
    probes: int

    @property
    def dimensions(self) -> int:
        return self.directions.shape[2] - 1

    @property
    def hashes(self) -> int:
        return self.shifts.shape[1]

    def _slots(self, augmented: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bucket key and each hash's fractional slot offset, per vector and table."""
        slots, offsets = np.divmod(
            np.tensordot(augmented, self.directions, (1, 2)) + self.shifts, 1
        )
        return (slots.astype(np.int64) * self.factors).sum(
            axis=2
        ) + self.table_keys, offsets

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket key of each indexed vector in each table."""
        return self._slots(_augment_vectors(vectors, self.max_norm))[0]

    def probed_buckets(self, queries: np.ndarray) -> np.ndarray:
        """Return the bucket keys that each query probes in each table, most likely first."""
        keys, offsets = self._slots(_augment_queries(queries))
        boundary_order = np.argsort(
            np.concatenate([offsets, 1 - offsets], axis=2), axis=2
        )
        key_deltas = np.concatenate([-self.factors, self.factors], axis=1)[None]
        masks = perturbations(self.hashes, self.probes)
        return (
            keys[:, :, None]
            + np.take_along_axis(key_deltas, boundary_order, axis=2) @ masks.T
        )

    def with_hashes(self, num_hashes: int) -> "HashFamily":
        """Return a copy with only the first ``num_hashes`` per table, giving larger buckets."""
        # With no hashes each table is a single bucket, so additional tables are redundant.
        tables = slice(None if num_hashes else 1)
        return replace(
            self,
            directions=self.directions[tables, :num_hashes],
            shifts=self.shifts[tables, :num_hashes],
            factors=self.factors[tables, :num_hashes],
            table_keys=self.table_keys[tables],
        )

    def recall_by_probes(
        self, queries: np.ndarray, neighbours: np.ndarray
    ) -> np.ndarray:
        """Return the fraction of the given pairs that collide within 1, 2, ... probes per table."""
        collisions = (
            self.probed_buckets(queries) == self.buckets(neighbours)[:, :, None]
        )
        return np.logical_or.accumulate(collisions.any(axis=1), axis=1).mean(axis=0)


@dataclass(frozen=True)
class IndexSettings:
    """Index size and target recall. Tuning uses a sample of ``sample_queries`` queries."""

    tables: int = 12
    max_probes: int = 16
    recall: float = 0.96
    sample_queries: int = 200
    seed: int = 42


def tune_family(
    queries: np.ndarray,
    neighbours: np.ndarray,
    max_norm: float,
    settings: IndexSettings,
) -> HashFamily:
    """Return the family that meets the target recall with the most hashes, then the fewest probes.

    Row ``i`` of ``neighbours`` is a true neighbour of row ``i`` of ``queries``. If no hash count
    meets the target, all vectors share one bucket and the search is exhaustive.
    """
    distances = np.linalg.norm(
        _augment_queries(queries) - _augment_vectors(neighbours, max_norm), axis=1
    )
    width = max(_WIDTH_FACTOR * np.quantile(distances, 0.9), _MIN_WIDTH)
    rng = np.random.default_rng(settings.seed)
    shape = (settings.tables, _MAX_HASHES)
    full_family = HashFamily(
        max_norm,
        directions=rng.normal(size=(*shape, queries.shape[1] + 1)) / width,
        shifts=rng.random(shape),
        factors=rng.integers(2**63, size=shape),
        table_keys=rng.integers(2**63, size=settings.tables),
        probes=settings.max_probes,
    )
    best = full_family.with_hashes(0)
    for num_hashes in range(1, _MAX_HASHES + 1):
        family = full_family.with_hashes(num_hashes)
        feasible = np.flatnonzero(
            family.recall_by_probes(queries, neighbours) >= settings.recall
        )
        if not len(feasible):
            break
        best = replace(family, probes=int(feasible[0]) + 1)
    return best
