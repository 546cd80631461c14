"""A simple, element-at-a-time reference implementation of the windowing semantics."""

import math
import statistics
from collections import defaultdict
from dataclasses import dataclass, field
from types import SimpleNamespace

from tests.datasets import Element

MAX_BIGINT = 2**63 - 1


@dataclass(eq=False)
class Pane:
    rec_key: object
    start_ms: int
    end_ms: int
    records: list = field(default_factory=list)
    pending: list = field(default_factory=list)
    emissions: list = field(default_factory=list)

    @property
    def n(self):
        return len(self.records)

    @property
    def n_emitted(self):
        return sum(emission.n_new for emission in self.emissions)


class FeedSimulator:
    """Simulates session windows with a given ``gap``, or fixed windows of a given ``size``."""

    def __init__(
        self, elements, *, gap=None, size=None, slide=None, early=False, lateness=0
    ):
        self.gap = gap
        self.size = size
        self.slide = slide or size
        self.early, self.lateness = early, lateness
        self.watermark = -math.inf
        self.retained = defaultdict(list)
        self.emissions = []
        self.closed = []
        self.dropped = []
        self.met = {}
        for element in elements:
            if element.ts_ms is not None and element.kind == "watermark":
                self.rise(element.ts_ms, element.seq)
            elif element.ts_ms is not None and element.kind == "record":
                self.arrive(element)

    def end(self):
        self.rise(math.inf, None)
        return self

    def arrive(self, record):
        self.met[record.seq] = self.watermark
        panes = self.retained[record.rec_key]
        for start, end, panes_to_merge in self.targets(record.ts_ms, panes):
            if end - 1 + self.lateness <= self.watermark:
                self.dropped.append(record)
                continue
            pane = Pane(record.rec_key, start, end, [record])
            for existing in panes_to_merge:
                panes.remove(existing)
                pane.records += existing.records
                pane.pending += existing.pending
                pane.emissions += existing.emissions
            panes.append(pane)
            if end - 1 <= self.watermark:
                self.emit(pane, "late", record.seq)
            elif self.early and record.is_last and (self.gap or record.ts_ms < end - 1):
                pane.pending.append(record.ts_ms)

    def targets(self, ts_ms, panes):
        if self.gap:
            overlapping = [
                p for p in panes if p.start_ms <= ts_ms + self.gap and ts_ms <= p.end_ms
            ]
            start = min([ts_ms] + [pane.start_ms for pane in overlapping])
            end = max([ts_ms + self.gap] + [pane.end_ms for pane in overlapping])
            return [(start, min(end, MAX_BIGINT), overlapping)]
        starts = range(ts_ms - ts_ms % self.slide, ts_ms - self.size, -self.slide)
        return [
            (s, s + self.size, [p for p in panes if p.start_ms == s]) for s in starts
        ]

    def rise(self, watermark, seq):
        if watermark <= self.watermark:
            return
        self.watermark = watermark
        panes, self.retained = self.open_panes(), defaultdict(list)
        for pane in panes:
            pane.was_delivered = pane.n_emitted == pane.n
            if any(ts_ms <= watermark for ts_ms in pane.pending):
                pane.pending = [ts_ms for ts_ms in pane.pending if ts_ms > watermark]
                self.emit(pane, "early", seq)
            elif pane.end_ms - 1 <= watermark:
                self.emit(pane, "on_time", seq)
            is_retained = pane.end_ms - 1 + self.lateness > watermark
            (self.retained[pane.rec_key] if is_retained else self.closed).append(pane)

    def open_panes(self):
        return [pane for panes in self.retained.values() for pane in panes]

    def emit(self, pane, reason, seq):
        if pane.n == pane.n_emitted:
            return
        emission = SimpleNamespace(
            rec_key=pane.rec_key,
            start_ms=pane.start_ms,
            end_ms=pane.end_ms,
            n=pane.n,
            n_new=pane.n - pane.n_emitted,
            reason=reason,
            emit_seq=seq,
            watermark_ms=None if self.watermark == math.inf else self.watermark,
            records=sorted(pane.records, key=lambda record: (record.ts_ms, record.seq)),
            replaces=[previous for previous in pane.emissions if previous.stands],
            stands=True,
        )
        for previous in emission.replaces:
            previous.stands = False
        pane.emissions.append(emission)
        self.emissions.append(emission)


def select_fields(items, names):
    """Return a tuple of the named attributes for each item."""
    return [tuple(getattr(item, name) for name in names) for item in items]


def filter_usable_readings(readings):
    non_null = [r for r in readings if r.time_ms is not None and r.temp_f is not None]
    return [reading for reading in non_null if math.isfinite(reading.temp_f)]


def mean_celsius(temps_f):
    return (statistics.fmean(temps_f) - 32) * 0.556


def without_keys(elements):
    return [element._replace(rec_key=None) for element in elements]


def watermark(seq, ts_ms):
    return Element(seq, "watermark", None, None, ts_ms, None)


def records_by_key(elements):
    """Group records by key, sorted by event time and then arrival order."""
    records = [e for e in elements if e.kind == "record" and e.ts_ms is not None]
    grouped = defaultdict(list)
    for record in sorted(records, key=lambda record: (record.ts_ms, record.seq)):
        grouped[record.rec_key].append(record)
    return grouped


def complete_sessions(elements, gap):
    """Sessionize all records, ignoring watermarks."""
    sessions = []
    for key, records in records_by_key(elements).items():
        for index, record in enumerate(records):
            if index == 0 or record.ts_ms > sessions[-1].end_ms:
                sessions.append(Pane(key, record.ts_ms, record.ts_ms))
            sessions[-1].records.append(record)
            sessions[-1].end_ms = record.ts_ms + gap
    return sessions


def format_windows(windows, prefix="", infix=" : ", separator=", "):
    """Format windows to match the output of the listing jobs."""

    def format_record(record):
        flag = ",last=true" if record.is_last else ""
        return f"MyRecord({record.rec_value or ''},{record.ts_ms}{flag})"

    def format_line(window):
        bounds = f"TimeWindow{{start={window.start_ms}, end={window.end_ms}}}"
        return (
            prefix + bounds + infix + separator.join(map(format_record, window.records))
        )

    return [
        (window.start_ms, window.end_ms, window.n, format_line(window))
        for window in windows
    ]
