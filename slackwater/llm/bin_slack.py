"""Bin packing with the minimum bin slack heuristic, using a bitset subset-sum solver."""

from bisect import bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

# A token span of a document: (document index, start offset, token count).
Piece = tuple[int, int, int]


def solve_subset_sum(
    length_counts: Iterable[tuple[int, int]], capacity: int
) -> Counter[int]:
    """Return the multiset of lengths with the largest sum that does not exceed ``capacity``.

    ``length_counts`` yields (length, count) pairs, and earlier lengths are preferred. Bit ``s`` of
    the bitset is set if the sum ``s`` is reachable. Each count is split into chunks of 1, 2, 4 and
    so on (binary splitting), which can form any smaller count. The bitset is saved before each
    chunk for backtracking.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length, count in length_counts:
        count = min(count, capacity // length)
        chunk_size = 1
        while count and not reachable >> capacity:
            chunk_size = min(chunk_size, count)
            history.append((reachable, length, chunk_size))
            reachable |= (reachable << length * chunk_size) & capacity_mask
            count = count - chunk_size
            chunk_size = 2 * chunk_size
        if reachable >> capacity:
            break

    selected = Counter()
    total = reachable.bit_length() - 1
    for prev_reachable, length, chunk_size in reversed(history):
        if not prev_reachable >> total & 1:
            selected[length] += chunk_size
            total -= length * chunk_size
    return selected


class _PiecePool:
    """Pieces that have not been packed yet, indexed by length."""

    def __init__(self, pieces: Iterable[Piece]):
        self.lengths: list[int] = []
        self._pieces: dict[int, list[Piece]] = defaultdict(list)
        for piece in pieces:
            self.put(piece)

    def put(self, piece: Piece) -> None:
        length = piece[2]
        if not self._pieces[length]:
            insort(self.lengths, length)
        self._pieces[length].append(piece)

    def take(self, length: int) -> Piece:
        if len(self._pieces[length]) == 1:
            del self.lengths[bisect_right(self.lengths, length) - 1]
        return self._pieces[length].pop()

    def fitting(self, max_length: int) -> Iterator[tuple[int, int]]:
        """Yield (length, count) pairs for lengths up to ``max_length``, longest first."""
        for length in reversed(self.lengths[: bisect_right(self.lengths, max_length)]):
            yield length, len(self._pieces[length])


def pack_windows(
    pieces: Iterable[Piece], capacity: int, max_slack: int
) -> Iterator[list[Piece]]:
    """Pack pieces of 1 to ``capacity`` tokens into context windows, one window at a time.

    Each window starts with the longest remaining piece, which is the hardest to place, and is
    filled with the multiset of lengths that minimizes slack. If the slack still exceeds
    ``max_slack``, the longest remaining piece is split to fill the window.
    """
    pool = _PiecePool(pieces)
    while pool.lengths:
        slack = capacity - pool.lengths[-1]
        window = [pool.take(pool.lengths[-1])]
        for length in solve_subset_sum(pool.fitting(slack), slack).elements():
            window.append(pool.take(length))
            slack -= length
        if slack > max_slack and pool.lengths:
            doc_idx, start, length = pool.take(pool.lengths[-1])
            window.append((doc_idx, start, slack))
            pool.put((doc_idx, start + slack, length - slack))
        yield window
