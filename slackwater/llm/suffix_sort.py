"""Suffix array construction by mergesort, comparing suffixes with polynomial hashes.

Prefix hashes test substring equality in constant time, so a binary search finds the longest common
prefix (LCP) of two suffixes, and hence their order, in logarithmic time. A hash collision can make
a comparison wrong, so the final order is verified against the raw bytes and the sort is retried
with another base on failure. Every step is vectorized over all pending comparisons.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from slackwater.llm.arrays import run_start_mask, concat_ranges, find_runs

MERSENNE_PRIME = 2**31 - 1
MAX_ATTEMPTS = 50


class PrefixHashes:
    """Polynomial hashes of every prefix of a byte string."""

    def __init__(self, data: np.ndarray, base: int, modulus: int):
        self.data, self.modulus = data, modulus
        self.powers = np.ones(1, np.int64)
        while (num_powers := len(self.powers)) < len(data):
            next_powers = (
                self.powers[: len(data) - num_powers]
                * pow(base, num_powers, modulus)
                % modulus
            )
            self.powers = np.concatenate([self.powers, next_powers])
        self.sums = np.concatenate(
            [[0], np.cumsum(data * self.powers % modulus) % modulus]
        )

    def agree(
        self, left: np.ndarray, right: np.ndarray, length: np.ndarray
    ) -> np.ndarray:
        """Return whether the ``length`` bytes at ``left`` and at ``right`` have the same hash."""
        left_hash = (self.sums[left + length] - self.sums[left]) * self.powers[right]
        right_hash = (self.sums[right + length] - self.sums[right]) * self.powers[left]
        return (left_hash - right_hash) % self.modulus == 0

    def extension(
        self, left: np.ndarray, right: np.ndarray, depth: np.ndarray
    ) -> np.ndarray:
        """Return the LCP length of the suffixes at ``left`` and ``right``, capped at ``depth``."""
        lcp = depth.copy()
        mismatch_idx = np.flatnonzero(~self.agree(left, right, depth))
        left = left[mismatch_idx]
        right = right[mismatch_idx]
        low = np.zeros_like(mismatch_idx)
        high = depth[mismatch_idx]
        while (high - low > 1).any():
            middle = (low + high) >> 1
            is_equal = self.agree(left, right, middle)
            low = np.where(is_equal, middle, low)
            high = np.where(is_equal, high, middle)
        lcp[mismatch_idx] = low
        return lcp

    def in_order(
        self, left: np.ndarray, right: np.ndarray, depth: np.ndarray
    ) -> np.ndarray:
        """Return whether suffix ``left`` <= suffix ``right``, comparing up to ``depth`` bytes."""
        compare_offset = np.minimum(self.extension(left, right, depth), depth - 1)
        return self.data[left + compare_offset] <= self.data[right + compare_offset]


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    depths: np.ndarray,
    buckets: np.ndarray,
    modulus: int = MERSENNE_PRIME,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of ``data`` at ``starts`` by bucket, then by their first ``depths`` bytes.

    The depth must be constant within a bucket. Returns the suffix array, as indexes into
    ``starts``, and the LCP length of each entry with its predecessor in the same bucket.
    """
    bucket_order = np.argsort(buckets)
    is_bucket_start = run_start_mask(buckets[bucket_order])
    depths = depths[bucket_order].astype(np.int64)
    for base in np.random.default_rng(0).integers(2, modulus - 1, MAX_ATTEMPTS):
        hashes = PrefixHashes(data, int(base), modulus)
        order = bucket_order[
            _mergesort(hashes, starts[bucket_order], depths, is_bucket_start)
        ]
        lcp = _compute_verified_lcp(data, starts[order], depths, is_bucket_start)
        if lcp is not None:
            return order, lcp
    raise ValueError(
        f"hashes modulo {modulus} collide too often to sort these suffixes"
    )


def _mergesort(
    hashes: PrefixHashes, starts: np.ndarray, depths: np.ndarray, opens: np.ndarray
) -> np.ndarray:
    """Sort each bucket with a bottom-up mergesort. ``opens`` marks each bucket's first entry."""
    order = np.arange(len(starts))
    bucket_starts, bucket_sizes = find_runs(opens)
    width = 1
    while (unsorted := bucket_sizes > width).any():
        bucket_starts = bucket_starts[unsorted]
        bucket_sizes = bucket_sizes[unsorted]
        merge_counts = (bucket_sizes + width - 1) // (2 * width)
        left = np.repeat(bucket_starts, merge_counts) + 2 * width * concat_ranges(
            0, merge_counts
        )
        right = left + width
        end = np.minimum(
            right + width, np.repeat(bucket_starts + bucket_sizes, merge_counts)
        )
        suffixes = starts[order]
        needs_merge = ~hashes.in_order(
            suffixes[right - 1], suffixes[right], depths[right]
        )
        left = left[needs_merge]
        right = right[needs_merge]
        end = end[needs_merge]

        # Binary search the left run for each right-run suffix. Left-run suffixes fill the gaps.
        right_idx = concat_ranges(right, end - right)
        low = np.repeat(left, end - right)
        high = np.repeat(right, end - right)
        run_offsets = right_idx - high
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) >> 1
            probe_idx = right_idx[active]
            is_after = hashes.in_order(
                suffixes[middle], suffixes[probe_idx], depths[probe_idx]
            )
            low[active[is_after]], high[active[~is_after]] = (
                middle[is_after] + 1,
                middle[~is_after],
            )
        # Target positions must stay unique even after a hash collision.
        target_idx = np.maximum.accumulate(low) + run_offsets
        is_free = np.zeros(len(order), bool)
        is_free[concat_ranges(left, end - left)] = True
        is_free[target_idx] = False
        order[target_idx], order[is_free] = (
            order[right_idx],
            order[concat_ranges(left, right - left)],
        )
        width *= 2
    return order


def _compute_verified_lcp(
    data: np.ndarray, starts: np.ndarray, depths: np.ndarray, opens: np.ndarray
) -> np.ndarray | None:
    """Compute the LCP array from the raw bytes, or return None if any suffix is out of order."""
    max_depth = int(depths.max(initial=1))
    windows = sliding_window_view(np.pad(data, (0, max_depth + 1)), max_depth + 1)
    successor_idx = np.flatnonzero(~opens)
    prev_starts = starts[successor_idx - 1]
    curr_starts = starts[successor_idx]
    depth = depths[successor_idx]
    is_mismatch = windows[prev_starts] != windows[curr_starts]
    is_mismatch[np.arange(len(successor_idx)), depth] = True
    lcp = np.zeros(len(starts), np.int64)
    lcp[successor_idx] = is_mismatch.argmax(axis=1)
    compare_offset = np.minimum(lcp[successor_idx], depth - 1)
    return (
        lcp
        if (
            data[prev_starts + compare_offset] <= data[curr_starts + compare_offset]
        ).all()
        else None
    )
