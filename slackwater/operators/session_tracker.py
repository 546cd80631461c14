"""The per-key state machine for triggered sessions, which processes arrivals sequentially."""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Callable, Sequence
from heapq import heappop, heappush
from itertools import count
from operator import attrgetter

from slackwater.functions.event_time import NO_WATERMARK
from slackwater.operators.triggers import EARLY, LATE, ON_TIME

# The columns that precede the measures in a stored or emitted session. ``markers`` holds the
# pending markers; ``standing`` lists the emissions that have not been superseded yet.
SESSION_SCHEMA = (
    "start_ms bigint, end_ms bigint, n bigint, n_emissions bigint, "
    "markers array<struct<due_ms bigint, n bigint>>, "
    "standing array<struct<start_ms bigint, end_ms bigint, n bigint>>"
)
# The columns that ``MembershipTracker`` appends after the measures.
MEMBERSHIP_SCHEMA = "final_end_ms bigint, final_start_ms bigint, expired_ms bigint, passed_over array<bigint>"

_START = attrgetter("start")
_END = attrgetter("end")


class Session:
    """A session, or an arrival to be merged into one. The fields follow ``SESSION_SCHEMA``."""

    __slots__ = ("start", "end", "n", "n_emissions", "markers", "standing", "values")

    def __init__(self, start, end, n, n_emissions, markers, standing, *values):
        self.start = start
        self.end = end
        self.n = n
        self.n_emissions = n_emissions
        self.markers = markers
        self.standing = standing
        self.values = values

    def absorb(self, other: "Session", combiners: Sequence[Callable]) -> None:
        """Merge the records, pending markers and past emissions of ``other`` into this session."""
        if other.start < self.start:
            self.start = other.start
        if other.end > self.end:
            self.end = other.end
        self.n += other.n
        self.n_emissions += other.n_emissions
        self.standing += other.standing
        for marker in other.markers:
            heappush(self.markers, marker)
        if combiners:
            self.values = [
                (
                    right
                    if left is None
                    else left if right is None else combine(left, right)
                )
                for combine, left, right in zip(combiners, self.values, other.values)
            ]

    def fields(self, with_markers: bool = True) -> tuple:
        """Return a snapshot of the fields and measures."""
        scalars = self.start, self.end, self.n, self.n_emissions
        return (
            *scalars,
            self.markers[:] if with_markers else [],
            self.standing[:],
            *self.values,
        )


class SessionTracker:
    """Track one key's sessions that are open, or closed but retained for late records.

    Emissions are appended to ``emissions`` as ``(reason, due_ms, seq, *session fields)``. Callers
    need not report every watermark advance: a session emits at most once between two records, and
    ``due_ms`` identifies the watermark that triggered the emission.
    """

    def __init__(self, lateness_ms: int = 0, combiners: Sequence[Callable] = ()):
        self.lateness_ms = lateness_ms
        self.combiners = combiners
        self.watermark = NO_WATERMARK
        self.sessions: list[Session] = []
        self.emissions: list[tuple] = []
        # Sessions starting at or before this time may have a marker that is due before their start.
        self._marked_up_to = NO_WATERMARK

    def advance(self, watermark: int) -> None:
        """Advance the watermark, emit the results that are due and evict expired sessions."""
        prev_watermark = self.watermark
        sessions = self.sessions
        if watermark <= prev_watermark:
            return
        self.watermark = watermark
        max_start = max(watermark, self._marked_up_to)
        if not sessions or sessions[0].start > max_start:
            return
        first_open = bisect_right(sessions, prev_watermark + 1, key=_END)
        for session in sessions[
            first_open : bisect_right(sessions, max_start, key=_START)
        ]:
            reason = ON_TIME
            due_ms = session.end - 1
            markers = session.markers
            if markers:
                reason = EARLY
                due_ms = max(markers[0][0], prev_watermark + 1)
                while markers and markers[0][0] <= watermark:
                    heappop(markers)
            if due_ms <= watermark:
                self._emit(session, reason, due_ms, None)
        del sessions[
            : bisect_right(sessions, watermark + 1 - self.lateness_ms, key=_END)
        ]

    def add(self, arrival: Session, seq: int | None = None) -> bool:
        """Merge ``arrival`` with overlapping or adjacent sessions; return False if dropped."""
        sessions = self.sessions
        if arrival.markers and arrival.markers[0][0] < arrival.start:
            self._marked_up_to = max(self._marked_up_to, arrival.start)
        index = bisect_left(sessions, arrival.start, key=_END)
        if index < len(sessions) and sessions[index].start <= arrival.end:
            sessions[index].absorb(arrival, self.combiners)
        elif arrival.end - 1 + self.lateness_ms > self.watermark:
            sessions.insert(index, arrival)
        else:
            return False
        session = sessions[index]
        while session is not sessions[-1] and sessions[index + 1].start <= session.end:
            session.absorb(sessions.pop(index + 1), self.combiners)
        if session.end - 1 <= self.watermark:
            session.markers = []
            self._emit(session, LATE, self.watermark, seq)
        return True

    def report_unexpired(self, event: str) -> None:
        """Finish tracking by emitting ``event`` for each remaining session, markers included."""
        for session in self.sessions:
            self._report(session, (event, None, None, *session.fields()))

    def _emit(
        self, session: Session, reason: str, due_ms: int, seq: int | None
    ) -> None:
        snapshot = [(session.start, session.end, session.n)]
        if session.standing != snapshot:
            session.n_emissions += 1
            self._report(
                session, (reason, due_ms, seq, *session.fields(with_markers=False))
            )
            session.standing = snapshot

    def _report(self, session: Session, event: tuple) -> None:
        self.emissions.append(event)


class MembershipTracker(SessionTracker):
    """A tracker that also reports each event's final session and how to find its members.

    Events are buffered until that session expires, and identify it by ``final_end_ms``, which is
    unique within a key. Only the first event populates the rest of ``MEMBERSHIP_SCHEMA``: the start
    and which records within the bounds to exclude. These are the records of expired sessions, which
    all end by ``expired_ms``, and the rare ones in ``passed_over``, which were dropped before the
    session was extended back to their event time.
    """

    def __init__(self, lateness_ms: int = 0, combiners: Sequence[Callable] = ()):
        super().__init__(lateness_ms, combiners)
        self._expired_ms = NO_WATERMARK
        # For each dropped record: (event time, minimum session end needed to accept it, seq).
        self._dropped: list[tuple[int, int, int]] = []
        # A heap of unexpired sessions' events, ordered by reported start and then insertion order.
        self._waiting: list[tuple[int, int, tuple]] = []
        self._turns = count()

    def advance(self, watermark: int) -> None:
        if watermark <= self.watermark:
            return
        n_expiring = bisect_right(
            self.sessions, watermark + 1 - self.lateness_ms, key=_END
        )
        expiring = self.sessions[:n_expiring]
        super().advance(watermark)
        if expiring:
            self._settle(expiring)
            self._expired_ms = expiring[-1].end
            self._dropped = [
                record for record in self._dropped if record[1] > self._expired_ms
            ]

    def add(self, arrival: Session, seq: int | None = None) -> bool:
        is_accepted = super().add(arrival, seq)
        if not is_accepted:
            insort(
                self._dropped,
                (arrival.start, self.watermark + 2 - self.lateness_ms, seq),
            )
        return is_accepted

    def report_unexpired(self, event: str) -> None:
        super().report_unexpired(event)
        self._settle(self.sessions)

    def _report(self, session: Session, event: tuple) -> None:
        heappush(self._waiting, (session.start, next(self._turns), event))

    def _settle(self, sessions: Sequence[Session]) -> None:
        """Flush the buffered events of the earliest ``sessions``, which are now final."""
        pending_events = self._waiting
        dropped = self._dropped
        for session in sessions:
            excluded = dropped[bisect_left(dropped, (session.start,)) :]
            membership = (
                session.start,
                self._expired_ms,
                [record[2] for record in excluded],
            )
            while pending_events and pending_events[0][0] <= session.end:
                self.emissions.append(
                    (*heappop(pending_events)[2], session.end, *membership)
                )
                membership = None, None, None
