"""PartEnum signatures (Arasu, Ganti and Kaushik, 2006): similar sets are guaranteed to share one.

Within a size band, sets whose Jaccard similarity meets the threshold have a bounded Hamming
distance. The feature domain is hashed into groups, and each group into `parts` partitions. With
enough groups, at least one contains at most `omitted` differing features. Each way of omitting that
many partitions from a group yields a signature, so the two sets share at least one.

We use a third more groups than this bound requires, which allows prefix filtering. Each set keeps
only its most selective signatures under a global ordering, just enough that the allowed differences
cannot change them all. Two similar sets therefore both keep their first common signature. This
prunes empty and boilerplate-only signatures, which unrelated sets would share.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations

import numpy as np

from tripstrata.llm.arrays import GOLDEN_GAMMA, Ragged, lengths_to_offsets, mix64

SPARE_GROUPS = Fraction(4, 3)


@dataclass(frozen=True)
class PartEnum:
    threshold: Fraction
    parts: int = 3
    omitted: int = 1

    def signatures(
        self, sets: Ragged, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and signatures for sorted sets of hashes. Empty sets produce none.

        `weights` gives each feature's selectivity; equal features must have equal weights. Band
        `b` covers sizes up to `2 ** b`. A pair is matched in the band of its larger set, so each
        set also gets signatures for the bands of any larger sets it could be similar to.
        """
        sizes = sets.lengths
        max_match_sizes = sizes * self.threshold.denominator // self.threshold.numerator
        first_bands = _size_band(sizes)
        last_bands = np.where(sizes > 0, _size_band(max_match_sizes), -1)
        results = [(np.empty(0, np.int64), np.empty(0, np.uint64))]
        for band in range(last_bands.max(initial=-1) + 1):
            rows = np.flatnonzero((first_bands <= band) & (band <= last_bands))
            if len(rows):
                combined_sizes = sizes[rows] + np.minimum(
                    max_match_sizes[rows], 2**band
                )
                weights_in_band = sets.with_values(weights).take(rows).values
                set_idx, signatures = self._sign(
                    sets.take(rows), weights_in_band, band, combined_sizes
                )
                results.append((rows[set_idx], signatures))
        rows, signatures = map(np.concatenate, zip(*results))
        return rows, signatures

    def max_differences(self, combined_size: int | np.ndarray) -> int | np.ndarray:
        """Return the maximum Hamming distance between two similar sets of this combined size."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return combined_size * (denominator - numerator) // (denominator + numerator)

    def _sign(
        self, sets: Ragged, weights: np.ndarray, band: int, combined_sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        min_groups = Fraction(self.max_differences(2 * 2**band) + 1, self.omitted + 1)
        n_groups = math.ceil(SPARE_GROUPS * min_groups)
        n_partitions = n_groups * self.parts
        # Partition on the high bits so that a sorted set is also ordered by partition.
        partition = ((sets.values >> 32) * n_partitions >> 32).astype(np.int64)
        buckets = sets.owners * n_partitions + partition
        bucket_offsets = lengths_to_offsets(
            np.bincount(buckets, minlength=len(sets) * n_partitions)
        )
        subset_hashes, selectivity = (
            self._subset_sums(
                Ragged(values, bucket_offsets).sums().reshape(len(sets), n_groups, -1)
            )
            for values in (sets.values, weights)
        )
        subset_ids = np.arange(subset_hashes[0].size).reshape(subset_hashes[0].shape)
        priority = selectivity * subset_ids.size + subset_ids

        # One difference can change a group's top signature; changing all takes `omitted` more.
        candidate_cutoffs = np.hstack(
            [priority.max(axis=1), *[priority.min(axis=1)] * self.omitted]
        )
        cutoff = np.sort(candidate_cutoffs)[
            np.arange(len(sets)), -1 - self.max_differences(combined_sizes)
        ]
        in_prefix = priority >= cutoff[:, None, None]
        salts = mix64(GOLDEN_GAMMA * (subset_ids * 64 + band + 1).astype(np.uint64))
        return (
            np.repeat(np.arange(len(sets)), in_prefix.sum(axis=(1, 2))),
            (subset_hashes + salts)[in_prefix],
        )

    def _subset_sums(self, partition_sums: np.ndarray) -> np.ndarray:
        """Aggregate sums indexed by (set, group, partition) into sums by (set, subset, group)."""
        subsets = combinations(range(self.parts), self.parts - self.omitted)
        return np.stack(
            [sum(partition_sums[..., part] for part in subset) for subset in subsets], 1
        )


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(np.maximum(sizes, 1) - 1)[1]
