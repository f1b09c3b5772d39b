"""Locality-sensitive hash tables from 2-stable projections, with query-directed probing.

See Datar et al., "Locality-Sensitive Hashing Scheme Based on p-Stable Distributions" (2004), and Lv et al.,
"Multi-Probe LSH" (2007). On unit vectors, Euclidean and cosine distance rank neighbours identically.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

# Width of a quantization slot, in units of the projections' standard deviation.
_SLOT_WIDTH = 3.0


@dataclass(frozen=True)
class HashTables:
    """LSH tables whose buckets are tuples of `n_hashes` slots. With no hashes, each table has a single bucket."""

    dimension: int
    n_tables: int = 1
    n_hashes: int = 0
    n_probes: int = 1
    seed: int = 0

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the 64-bit bucket key of each unit vector in each table."""
        keys = [
            np.floor(projections).astype(np.int64) @ multipliers + offset
            for projections, multipliers, offset in self._projections(unit_vectors)
        ]
        return np.stack(keys, axis=1)

    def probes(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return, per unit vector and table, the `n_probes` buckets most likely to hold its neighbours, best first.

        The probability that a neighbour is in an adjacent slot falls with the squared distance to that slot, so
        buckets are ranked by the sum of squared distances. Pruning to the top `n_probes` after each hash is exact.
        """
        table_probes = []
        for projections, multipliers, offset in self._projections(unit_vectors):
            keys = (np.floor(projections).astype(np.int64) @ multipliers + offset)[
                :, None
            ]
            costs = np.zeros(keys.shape)
            for multiplier, lower_distance in zip(
                multipliers, (projections % 1).T[:, :, None]
            ):
                keys = np.hstack([keys, keys - multiplier, keys + multiplier])
                costs = np.hstack(
                    [
                        costs,
                        costs + lower_distance**2,
                        costs + (1 - lower_distance) ** 2,
                    ]
                )
                top_indices = np.argsort(costs, axis=1, kind="stable")[
                    :, : self.n_probes
                ]
                keys = np.take_along_axis(keys, top_indices, 1)
                costs = np.take_along_axis(costs, top_indices, 1)
            table_probes.append(keys)
        return np.stack(table_probes, axis=1)

    def tuned(
        self, queries: np.ndarray, neighbours: np.ndarray, target_recall: float
    ) -> "HashTables":
        """Return a copy with the fewest probes that reach `target_recall` on the given query-neighbour pairs.

        If `n_probes` probes are not enough, buckets are widened by dropping hashes, so the target is always met.
        """
        hits = (self.probes(queries) == self.buckets(neighbours)[:, :, None]).any(
            axis=1
        )
        meets_target = np.logical_or.accumulate(hits, axis=1).sum(
            axis=0
        ) >= target_recall * len(queries)
        if meets_target.any():
            return replace(self, n_probes=int(meets_target.argmax()) + 1)
        return replace(self, n_hashes=self.n_hashes - 1).tuned(
            queries, neighbours, target_recall
        )

    def _projections(
        self, unit_vectors: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.int64]]:
        """Yield each table's projections (in slot widths), per-hash key multipliers and key offset."""
        for table_index in range(self.n_tables):
            rng = np.random.default_rng([self.seed, table_index])
            directions = rng.standard_normal((self.dimension, self.n_hashes))
            offset, *multipliers = rng.integers(-(2**63), 2**63, self.n_hashes + 1)
            yield unit_vectors @ directions / _SLOT_WIDTH + rng.random(
                self.n_hashes
            ), np.array(multipliers, np.int64), offset
