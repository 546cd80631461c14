"""Test datasets and helpers for comparing results."""

import inspect
import math
import random
import re
from collections import namedtuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

LONG, TEXT = pa.int64(), pa.string()
SCHEMAS = {
    "room_readings": dict(
        seq=LONG, gateway_id=LONG, location=TEXT, temp_f="double", time_ms=LONG
    ),
    "gateway_watermarks": dict(seq=LONG, gateway_id=LONG, watermark_ms=LONG),
    "arrival_log": dict(
        seq=LONG, kind=TEXT, rec_key=LONG, rec_value=TEXT, ts_ms=LONG, is_last="bool"
    ),
    "reading_lines": dict(line_id=LONG, file_name=TEXT, raw_text=TEXT),
    "feed_messages": dict(seq=LONG, raw_text=TEXT),
    "events": dict(
        event_id=LONG, ts="timestamp[us]", user_id=LONG, event_type=TEXT, value="double"
    ),
}

Element = namedtuple("Element", list(SCHEMAS["arrival_log"]))


def parametrize_queries(*queries):
    """Parametrize a test over the jobs or reports whose ``result`` it checks."""
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


def build_arrow_table(name, rows):
    schema = pa.schema(SCHEMAS[name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


class Dataset:
    """A folder of raw tables, readable by Spark, DuckDB and plain Python."""

    def __init__(self, folder, deliveries=None):
        self.path = str(folder)
        self.deliveries = deliveries

    @classmethod
    def write(cls, folder, deliveries=None, **tables):
        for name in SCHEMAS:
            pq.write_table(
                build_arrow_table(name, tables.get(name, [])),
                f"{folder}/{name}.parquet",
            )
        return cls(folder, deliveries)

    def run(self, spark, query):
        """Run a job or report, passing this dataset's micro-batch count to streaming jobs."""
        if self.deliveries and "deliveries" in inspect.signature(query).parameters:
            return query(spark, self.path, deliveries=self.deliveries).toArrow()
        return query(spark, self.path).toArrow()

    def rows(self, name):
        """Return a table's rows sorted by first column, with timestamps as epoch microseconds."""
        table = pq.read_table(
            f"{self.path}/{name}.parquet", columns=list(SCHEMAS[name])
        )
        return sorted(collect_rows(table), key=lambda row: row[0])

    def sql(self, statement):
        with duckdb.connect() as conn:
            for name in SCHEMAS:
                conn.execute(f"CREATE VIEW {name} AS FROM '{self.path}/{name}.parquet'")
            return conn.sql(statement).to_arrow_table()


def collect_rows(result):
    """Collect a DataFrame or Arrow table as named tuples, with timestamps as epoch microseconds."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    row = namedtuple("Row", table.column_names, rename=True)
    columns = (
        c.cast(LONG) if pa.types.is_timestamp(c.type) else c for c in table.columns
    )
    return [row(*values) for values in zip(*(column.to_pylist() for column in columns))]


def assert_same_rows(actual, expected):
    """Assert that two results are equal, ignoring row order and allowing a float tolerance."""
    if isinstance(expected, pa.Table):
        assert actual.schema.names == expected.schema.names
    actual, expected = (
        sorted(
            map(tuple, rows if isinstance(rows, list) else collect_rows(rows)),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_is_same, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _is_same(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def parse_log_script(text):
    """Parse a compact arrival log notation into elements.

    ``a1`` is record a at 1 ms, ``c6*`` is a record with ``is_last`` set, and ``W5`` is a watermark.
    """
    elements = []
    for seq, token in enumerate(text.split()):
        value, time, marker = re.fullmatch(r"(\w)(-?\d+)(\*?)", token).groups()
        if value == "W":
            elements.append(Element(seq, "watermark", None, None, int(time), None))
        else:
            elements.append(Element(seq, "record", 1, value, int(time), bool(marker)))
    return elements


def random_log(rng, size, starts=(-150,)):
    """Generate bursts of out-of-order records with watermarks that repeat, regress or run ahead."""
    elements, seq = [], -500
    for now_ms in starts:
        for _ in range(size // len(starts)):
            seq += rng.choice([1, 1, 2, 1000])
            now_ms += rng.choice([0, 0, 0, 1, 1, 1, 2, 2, 9])
            if rng.random() < 0.2:
                time = rng.choice(
                    [None, *(now_ms - lag for lag in (-3, 0, 1, 2, 4, 6, 9, 30))]
                )
                elements.append(Element(seq, "watermark", None, None, time, None))
                continue
            delay = rng.choice(
                [-8, 0, 0, 0, 0, 1, 2, 3, 5, 8, *rng.sample(range(45), 2)]
            )
            elements.append(
                Element(
                    seq,
                    rng.choice(["record"] * 30 + ["Record", "ping"]),
                    rng.choice([7, 7, 7, 7, 1, 2**62 + 1, None]),
                    rng.choice(["a", "b", "z", "", " ", ",", "%s", "é", "🚩", None]),
                    None if rng.random() < 0.02 else now_ms - delay,
                    rng.choice([True, False, False, False, None]),
                )
            )
    return elements


def generate_edge_case_tables(seed):
    """All rows here are made up for the tests, the corrupted lines and messages included."""
    rng = random.Random(seed)
    readings, watermarks = _generate_sensor_feed(rng)
    tables = {
        "room_readings": readings,
        "gateway_watermarks": watermarks,
        # The bursts span the epoch, both kinds of time bucket boundary and an hour boundary.
        "arrival_log": random_log(rng, 1600, starts=(-300, 1_000, 9_700, 3_599_700)),
        "reading_lines": [
            (line_id, f"logger-{line_id % 3}.csv", text)
            for line_id, text in enumerate(
                [*EDGE_CASE_LINES, *_generate_logger_lines(readings)]
            )
        ],
        "feed_messages": list(enumerate(EDGE_CASE_MESSAGES)),
        "events": _generate_user_events(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _generate_sensor_feed(rng):
    rooms = ["hall"] * 5 + ["Hall", "hall ", "", None, "café", "café", "￮", "🌡"]
    edge_temps = [None, math.nan, math.inf, -math.inf, -196.6, 185.0, 90.0, 0.0, -0.0]
    readings = []
    watermarks = []
    seq = -100
    now_ms = -70_000
    for _ in range(1500):
        seq += rng.choice([1, 2, 500])
        now_ms += rng.choice([0, 0, 1, 499, 500, 500]) + rng.choice(
            [0] * 250 + [5_000, 66_000]
        )
        gateway = rng.choice([1, 1, 1, 2, 3, 9])
        has_stalled = gateway == 3 and 100_000 < now_ms < 300_000
        if rng.random() < 0.15 and gateway != 9 and not has_stalled:
            watermark_ms = now_ms // 1000 * 1000 - rng.choice(
                [1, 1, 1001, 3000, 20_000]
            )
            watermarks.append((seq, gateway, rng.choice([watermark_ms] * 9 + [None])))
        delay = rng.choice([0] * 12 + [1_000, 3_000, 9_000, 30_000, 33_000, 90_000])
        time = (
            rng.choice([now_ms, now_ms // 1000 * 1000, now_ms // 1000 * 1000 - 1])
            - delay
        )
        temp = (
            rng.choice(edge_temps)
            if rng.random() < 0.1
            else float(rng.choice([70, 75, 75, 87, 89]))
        )
        reading = (
            gateway,
            rng.choice(rooms),
            temp,
            None if rng.random() < 0.02 else time,
        )
        readings += [(seq, *reading)] * rng.choice([1] * 9 + [3])
        if rng.random() < 0.05:
            seq += 1
            readings.append((seq, *rng.choice(readings)[1:]))
    return readings, watermarks


def _generate_logger_lines(readings):
    return [
        f"{location},{temp},{time}" for _, _, location, temp, time in readings[:300]
    ]


def _generate_user_events(rng):
    hour = 3_600_000_000
    events = []
    for user in [1, 2, 3, None]:
        now_us = -50 * hour
        for _ in range(80):
            now_us += rng.choice(
                [0, hour, hour, 2 * hour, 6 * hour, 6 * hour, 7 * hour]
            )
            ts = now_us + rng.choice([0, 0, 0, -1, 999, 1000, hour // 2])
            event_type = rng.choice(["view", "click", "purchase", "Purchase", None])
            value = rng.choice([1.5, 20.25, math.nan, math.inf, None])
            events += [(rng.randrange(200), ts, user, event_type, value)] * rng.choice(
                [1, 1, 1, 2]
            )
    return events


EDGE_CASE_LINES = [
    None,
    "",
    ",,",
    "location,temp,time",
    " location ,\ttemp,time\r",
    "Location,temp,time",
    "hall,70",
    "hall,70,5,1000",
    "hall,70,1000,",
    '"a,b",70,1000',
    " \t,70,1000",
    " ,70,1000",
    "ha\nll,70,1000",
    *(
        f"hall,{temp},1000"
        for temp in ("", "70.", ".5", "7e1", "70f", "NaN", "٧٠", "70\n", "- 1")
    ),
    *(f"hall,{temp},1000" for temp in ("+70.50", "-0", "007", "9" * 400)),
    *(
        f"hall,70,{time}"
        for time in ("", "1.0", "1e3", "10L", "1000\n", "2025-05-15", 2**63)
    ),
    *(
        f"hall,70,{time}"
        for time in ("+5", "-3001", "0" * 30 + "7", 10**18, 2**63 - 1, -(10**18))
    ),
]

EDGE_CASE_MESSAGES = [
    None,
    "",
    " ",
    "null",
    "12",
    '"record"',
    "{}",
    '{"kind":"record"',
    '[{"kind":"watermark","timestamp":1}]',
    "{'kind':'watermark','timestamp':1}",
    '{"kind":"watermark","timestamp":1,}',
    '{"Kind":"watermark","timestamp":1}',
    '{"kind":"watermark","Timestamp":1}',
    ' \t\r\n{"timestamp" : -0, "k\\u0069nd":"w\\u0061termark", "key":"x", "more":[{}]}\n',
    *(
        '{"kind":"watermark","timestamp":1}' + suffix
        for suffix in ("", " x", "}", "]", ",1]", "{}")
    ),
    *(
        f'{{"kind":{kind},"timestamp":1}}'
        for kind in ('"RECORD"', '"record "', '["record"]', 0)
    ),
    *(
        f'{{"kind":"record","timestamp":{time}}}'
        for time in (
            '"1"',
            "1.0",
            "1e3",
            "01",
            "NaN",
            "true",
            "null",
            2**63,
            2**63 - 1,
            -(2**63),
        )
    ),
    *(
        f'{{"kind":"record","timestamp":5,{fields}}}'
        for fields in (
            '"key":3,"value":"a","last":true',
            '"key":null,"value":null,"last":null',
            '"key":"3"',
            '"key":3.0',
            '"key":true',
            f'"key":{"9" * 60}',
            f'"key":{"9" * 1500}',
            f'"value":"{"7" * 1500}","size":1.{"3" * 1500}',
            '"value":7',
            '"value":{"a":1}',
            '"value":""',
            '"value":"null"',
            '"value":"\\"\\n\\u00e9\\ud83d\\udea9 é"',
            '"value":"a\tb"',
            '"value":"\\x"',
            '"last":"true"',
            '"last":1',
        )
    ),
]
