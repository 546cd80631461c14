"""Split texts into fragments that can be suffix-sorted independently of their documents.

A *window* is any substring of the minimum duplicate length. Its *anchor* (minimizer) is the
smallest hash among its substrings of half that length, so identical windows have the same anchor.
A *fragment* is a run of consecutive windows that share an anchor; it stores the bytes they cover.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from slackwater.llm.arrays import run_start_mask, concat_ranges, find_runs
from slackwater.llm.suffix_sort import sort_suffixes

GOLDEN_RATIO = 0x9E3779B97F4A7C15
CACHED_BYTES = 1 << 15

# A match decision for the ``windows`` starting at ``origin`` in a block of documents. They are
# duplicates if ``twin`` is REPEAT; otherwise they inherit the result of the identical windows at
# offset ``twin`` in the same document.
MATCH_DECISION_DTYPE = np.dtype(
    [("block", "i4"), ("origin", "i4"), ("twin", "i4"), ("windows", "i2")]
)
REPEAT = -1


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix 64-bit hashes so that every output bit depends on every input bit."""
    for _ in range(2):
        hashes = (hashes ^ (hashes >> 32)) * GOLDEN_RATIO
    return hashes ^ (hashes >> 32)


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding window from one element to ``width``."""
    current_width = 1
    while current_width < width:
        yield (step := min(current_width, width - current_width))
        current_width += step


def _locate_windows(fragments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's fragment index and its offset within that fragment."""
    counts = fragments["windows"]
    return np.repeat(np.arange(len(fragments)), counts), concat_ranges(0, counts)


@dataclass(frozen=True)
class FragmentOps:
    """Fragment operations for windows of ``length`` bytes."""

    length: int

    @property
    def max_windows(self) -> int:
        """The maximum number of windows that can contain the same anchor occurrence."""
        return self.length - self.length // 2 + 1

    @property
    def width(self) -> int:
        """The maximum fragment length in bytes."""
        return self.length + self.max_windows - 1

    @property
    def dtype(self) -> np.dtype:
        """The fragment dtype. Fragments that may contain identical windows share a ``key``."""
        location_fields = [
            ("doc_id", "i8"),
            ("block", "i4"),
            ("origin", "i4"),
            ("windows", "i2"),
        ]
        return np.dtype(
            [
                *location_fields,
                ("crowded", "?"),
                ("key", "u8"),
                ("text", "u1", self.width),
            ]
        )

    def locate(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the origin, window count and anchor of each fragment in the concatenated texts."""
        text_ends = np.maximum(offsets[1:] - self.length + 1, offsets[:-1])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[text_ends] = True
        total_windows = max(len(data) - self.length + 1, 0)
        origins = [np.zeros(0, np.int64)]
        anchors = [np.zeros(0, np.uint64)]
        for start in range(0, total_windows, CACHED_BYTES):
            overlap = min(start, 1)
            min_hashes = self._anchors(
                data[start - overlap : start + CACHED_BYTES + self.length - 1]
            )
            is_run_start = run_start_mask(min_hashes)[overlap:]
            min_hashes = min_hashes[overlap:]
            splits = np.flatnonzero(
                is_run_start | is_boundary[start : start + len(is_run_start)]
            )
            origins.append(start + splits)
            anchors.append(min_hashes[splits])
        origins = np.concatenate(origins)
        anchors = np.concatenate(anchors)
        windows = np.diff(origins, append=total_windows)
        is_within_text = (
            origins < text_ends[np.searchsorted(offsets, origins, "right") - 1]
        )

        # Anchors recur in periodic text, so runs longer than max_windows must be split.
        num_fragments = -(-windows // self.max_windows) * is_within_text
        shifts = concat_ranges(0, num_fragments) * self.max_windows
        windows = np.minimum(
            np.repeat(windows, num_fragments) - shifts, self.max_windows
        )
        return (
            np.repeat(origins, num_fragments) + shifts,
            windows,
            np.repeat(anchors, num_fragments),
        )

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        hashes = data.astype(np.uint64)
        factor = GOLDEN_RATIO
        for step in _doubling_steps(self.length // 2):
            hashes = hashes[:-step] * factor + hashes[step:]
            factor = factor * factor % 2**64
        for step in _doubling_steps(self.max_windows):
            hashes = np.minimum(hashes[:-step], hashes[step:])
        return hashes

    def cut(
        self, data: np.ndarray, origins: np.ndarray, windows: np.ndarray
    ) -> np.ndarray:
        """Extract the fragments at ``origins``, zero-padding their bytes to a fixed width."""
        fragments = np.zeros(len(origins), self.dtype)
        fragments["origin"], fragments["windows"] = origins, windows
        text = sliding_window_view(np.pad(data, (0, self.width)), self.width)[origins]
        text *= np.tri(self.width, dtype=np.uint8)[windows + self.length - 2]
        fragments["text"] = text
        return fragments

    def split(self, fragments: np.ndarray) -> np.ndarray:
        """Split the fragments into one fragment per window."""
        parent, shift = _locate_windows(fragments)
        exploded = fragments.take(parent)
        exploded["origin"] += shift
        exploded["windows"] = 1
        windows = sliding_window_view(fragments["text"], self.length, axis=1)
        exploded["text"][:, : self.length] = windows[parent, shift]
        exploded["text"][:, self.length :] = 0
        return exploded

    def content_hashes(self, fragments: np.ndarray) -> np.ndarray:
        """Return a hash of each fragment's bytes."""
        weights = mix_hashes(np.arange(1, self.width + 1, dtype=np.uint64))
        return np.einsum("ij,j->i", fragments["text"], weights)

    def sift(self, fragments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate fragments, returning first occurrences and match decisions for the rest."""
        indices = np.arange(len(fragments))
        duplicates, decisions = self._find_copies(
            fragments, indices, 0 * indices, fragments["windows"]
        )
        return fragments.take(np.delete(indices, duplicates)), decisions

    def rule_on_windows(self, fragments: np.ndarray) -> np.ndarray:
        """Suffix-sort all windows and return match decisions for occurrences after the first."""
        parent, shift = _locate_windows(fragments)
        return self._find_copies(fragments, parent, shift, np.ones_like(shift))[1]

    def _find_copies(
        self,
        fragments: np.ndarray,
        parent: np.ndarray,
        shift: np.ndarray,
        windows: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of suffixes that duplicate an earlier one, and their match decisions.

        A suffix starts ``shift`` bytes into its ``parent`` fragment and is compared over the bytes
        its ``windows`` cover. Duplicates are adjacent suffix array entries whose common prefix
        spans that whole length.
        """
        text = fragments["text"]
        # As usual in suffix sorting, bucket by the first two bytes before any comparison.
        bucket = fragments["key"][parent].astype(np.int64) << 16 | windows
        bucket = (bucket << 8 | text[parent, shift]) << 8 | text[parent, shift + 1]
        _, bucket_idx, counts = np.unique(
            bucket, return_inverse=True, return_counts=True
        )
        candidates = np.flatnonzero(counts[bucket_idx] > 1)
        rows, row_idx = np.unique(parent[candidates], return_inverse=True)
        starts = row_idx * self.width + shift[candidates]
        depths = windows[candidates] + self.length - 1
        order, lcp = sort_suffixes(
            text[rows].ravel(), starts, depths, bucket[candidates]
        )

        doc_id = fragments["doc_id"][parent]
        origin = fragments["origin"][parent] + shift
        is_run_start = lcp < depths[order]
        members = candidates[order]
        members = members[np.lexsort([doc_id[members], np.cumsum(is_run_start)])]
        run_starts, counts = find_runs(is_run_start)
        duplicates = members[~is_run_start]
        originals = np.repeat(members[run_starts], counts - 1)
        decisions = np.zeros(len(duplicates), MATCH_DECISION_DTYPE)
        decisions["block"] = fragments["block"][parent[duplicates]]
        decisions["origin"], decisions["windows"] = (
            origin[duplicates],
            windows[duplicates],
        )
        decisions["twin"] = np.where(
            doc_id[duplicates] > doc_id[originals], REPEAT, origin[originals]
        )
        return duplicates, decisions

    def covered(
        self, decisions: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and ends of the maximal duplicate byte ranges within each text."""
        is_duplicate = np.zeros(offsets[-1], bool)
        is_resolved = decisions["twin"] == REPEAT
        resolved = decisions.compress(is_resolved)
        unresolved = decisions.compress(~is_resolved)
        is_duplicate[concat_ranges(resolved["origin"], resolved["windows"])] = True
        pending = concat_ranges(unresolved["origin"], unresolved["windows"])
        sources = concat_ranges(unresolved["twin"], unresolved["windows"])
        while (source_is_duplicate := is_duplicate[sources]).any():
            is_duplicate[pending[source_is_duplicate]] = True
            pending = pending[~source_is_duplicate]
            sources = sources[~source_is_duplicate]

        boundaries = np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
        starts = boundaries[::2]
        ends = boundaries[1::2] + self.length - 1
        is_run_start = run_start_mask(np.searchsorted(offsets, starts, "right"))
        is_run_start[1:] |= starts[1:] > ends[:-1]
        run_starts, run_lengths = find_runs(is_run_start)
        return starts[run_starts], ends[run_starts + run_lengths - 1]
