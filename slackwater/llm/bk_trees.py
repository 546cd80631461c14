"""BK-trees over 64-bit fingerprints, with construction and search vectorized per level."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from slackwater.llm.arrays import lengths_to_offsets, concat_ranges

BITS = 64
MAX_FRONTIER = 1 << 16


@dataclass(frozen=True)
class Forest:
    """A forest with one BK-tree per distinct value of ``fingerprint & mask``.

    A node's children are keyed by their Hamming distance to it. ``nodes`` stores the fingerprints
    in breadth-first order, roots first. Bit ``d - 1`` of a node's ``edges`` is set if it has a
    child at distance ``d``. Child indexes are derived from these bitmaps, so no pointers are stored.
    """

    mask: np.uint64
    nodes: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, fingerprints: np.ndarray, mask: np.uint64) -> "Forest":
        """Build a forest from the distinct values in ``fingerprints``."""
        pending = np.unique(fingerprints)
        nodes = np.zeros_like(pending)
        edges = np.zeros_like(pending)
        slots, num_nodes = pending & mask, 0
        while len(pending):
            # The first fingerprint in each slot becomes a node; the rest go into its subtree.
            unique_slots, first_idx, inverse_idx = np.unique(
                slots, return_index=True, return_inverse=True
            )
            if num_nodes:
                np.bitwise_or.at(
                    edges,
                    unique_slots // BITS,
                    1 << (unique_slots % BITS).astype(np.uint64),
                )
            nodes[num_nodes : num_nodes + len(first_idx)] = pending[first_idx]
            pending = np.delete(pending, first_idx)
            parents = num_nodes + np.delete(inverse_idx, first_idx)
            slots = parents * BITS + np.bitwise_count(pending ^ nodes[parents]) - 1
            num_nodes += len(first_idx)
        return cls(mask, nodes, edges)

    def search(
        self, probes: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of matching (probe, node) indexes.

        A match has equal masked bits and a Hamming distance of at most ``radius``. By the triangle
        inequality, a probe at distance ``d`` from a node only needs to follow that node's edges
        from ``d - radius`` to ``d + radius``.
        """
        child_offsets = lengths_to_offsets(np.bitwise_count(self.edges))
        num_roots = len(self.nodes) - child_offsets[-1]
        below_range_masks = _edge_masks_below(np.arange(BITS + 1) - radius - 1)
        in_range_masks = (
            _edge_masks_below(np.arange(BITS + 1) + radius) & ~below_range_masks
        )

        root_keys = self.nodes[:num_roots] & self.mask
        probe_keys = probes & self.mask
        candidate_idx = np.flatnonzero(np.isin(probe_keys, root_keys))
        stack = [(candidate_idx, np.searchsorted(root_keys, probe_keys[candidate_idx]))]
        while stack:
            probe_idx, node_idx = stack.pop()
            distance = np.bitwise_count(probes[probe_idx] ^ self.nodes[node_idx])
            edges = self.edges[node_idx]
            yield probe_idx[distance <= radius], node_idx[distance <= radius]
            child_starts = (
                num_roots
                + child_offsets[node_idx]
                + np.bitwise_count(edges & below_range_masks[distance])
            )
            child_counts = np.bitwise_count(edges & in_range_masks[distance])
            probe_idx = np.repeat(probe_idx, child_counts)
            node_idx = concat_ranges(child_starts, child_counts)
            for start in range(0, len(node_idx), MAX_FRONTIER):
                end = start + MAX_FRONTIER
                stack.append((probe_idx[start:end], node_idx[start:end]))


def _edge_masks_below(distances: np.ndarray) -> np.ndarray:
    return np.array([(1 << int(d)) - 1 for d in np.clip(distances, 0, BITS)], np.uint64)
