"""Test windowing semantics on small feeds with hand-computed expected results."""

import pytest
from pyspark.sql.functions import array_join, col

from slackwater.functions.event_time import MAX_TIMESTAMP_MS, NO_WATERMARK
from slackwater.functions.measures import in_order, members
from slackwater.operators.triggered_sessions import TriggeredSessions
from slackwater.operators.triggered_windows import TriggeredWindows
from slackwater.operators.triggers import Trigger
from slackwater.operators.watermarks import SourceWatermarkPolicy
from slackwater.operators.windows import sliding, tumbling
from tests.datasets import build_arrow_table, assert_same_rows, parse_log_script

# Each case is (session gap or fixed window spec, allowed lateness, feed, expected emissions).
# Each emission is (watermark, start, end, members, reason, n_new).
CASES = {
    "a record bridges two sessions": (
        3,
        0,
        "a1 c7 b4 W10",
        [(10, 1, 10, "abc", "on_time", 3)],
    ),
    "a watermark prevents the bridge": (
        3,
        0,
        "a1 c7 W5 b4 W10",
        [(5, 1, 4, "a", "on_time", 1), (10, 4, 10, "bc", "on_time", 2)],
    ),
    "one millisecond more than the gap parts sessions": (
        3,
        0,
        "a1 b5 W20",
        [(20, 1, 4, "a", "on_time", 1), (20, 5, 8, "b", "on_time", 1)],
    ),
    "a late record on its own is dropped": (3, 0, "W10 a1 W20", []),
    "an open session saves a late record": (
        5,
        0,
        "p10 q14 r18 W20 s12 W30",
        [(30, 10, 23, "psqr", "on_time", 4)],
    ),
    "a saved record saves later ones, but not earlier ones": (
        5,
        0,
        "r18 W20 x8 q13 p8",
        [(None, 8, 23, "pqr", "on_time", 3)],
    ),
    "a closed session never reopens": (
        5,
        0,
        "p10 W14 q12 W30",
        [(14, 10, 15, "p", "on_time", 1), (30, 12, 17, "q", "on_time", 1)],
    ),
    "sessions report early and again only if they grew": (
        5,
        0,
        "a2 b4 c6* g14 h16 i18* d8 e10 f12* W12 W18 W22 j30 l34* k32 W34 m35 W42",
        [
            (12, 2, 23, "abcdefghi", "early", 9),
            (34, 30, 39, "jkl", "early", 3),
            (42, 30, 40, "jklm", "on_time", 1),
        ],
    ),
    "a marker behind the watermark waits for the next rise": (
        5,
        0,
        "a10 W12 b11* W12 W9 W13 W30",
        [(13, 10, 16, "ab", "early", 2)],
    ),
    "one rise past marker and end emits once": (
        5,
        0,
        "a1* W20",
        [(20, 1, 6, "a", "early", 1)],
    ),
    "a merge keeps count of what was emitted": (
        5,
        0,
        "a1* b9 W2 c5 W20",
        [(2, 1, 6, "a", "early", 1), (20, 1, 14, "acb", "on_time", 2)],
    ),
    "a late record merges closed sessions": (
        3,
        20,
        "a1 c7 W10 b4 W29 d5",
        [
            (10, 1, 4, "a", "on_time", 1),
            (10, 7, 10, "c", "on_time", 1),
            (10, 1, 10, "abc", "late", 1),
        ],
    ),
    "a watermark at the end of time closes sessions for good": (
        5,
        0,
        f"W{NO_WATERMARK} a-1* W{MAX_TIMESTAMP_MS} b2*",
        [(MAX_TIMESTAMP_MS, -1, 4, "a", "early", 1)],
    ),
    "a watermark at the end of time closes windows for good": (
        tumbling(10),
        5,
        f"W{NO_WATERMARK} a1 W{MAX_TIMESTAMP_MS} b2*",
        [(MAX_TIMESTAMP_MS, 0, 10, "a", "on_time", 1)],
    ),
    "lateness is judged per sliding window": (
        sliding(10, 5),
        0,
        "W5 b7 a4 W10 c12 W15 W20",
        [
            (10, 0, 10, "ab", "on_time", 2),
            (15, 5, 15, "bc", "on_time", 2),
            (20, 10, 20, "c", "on_time", 1),
        ],
    ),
    "a window closes at its last instant": (
        tumbling(10),
        0,
        "z-1 a1 W8 W9",
        [(8, -10, 0, "z", "on_time", 1), (9, 0, 10, "a", "on_time", 1)],
    ),
    "a closed window takes records until its lateness runs out": (
        tumbling(10),
        5,
        "a1 W9 b2 W14 c3",
        [(9, 0, 10, "a", "on_time", 1), (9, 0, 10, "ab", "late", 1)],
    ),
    "a marker on the last instant is not early": (
        tumbling(10),
        0,
        "a2* W3 b9* W9",
        [(3, 0, 10, "a", "early", 1), (9, 0, 10, "ab", "on_time", 1)],
    ),
}


@pytest.mark.parametrize("shape, lateness, feed, expected", CASES.values(), ids=CASES)
def test_window_emissions_match_expected(spark, shape, lateness, feed, expected):
    operator_cls = TriggeredSessions if isinstance(shape, int) else TriggeredWindows
    measures = {"members": members("ts_ms", "rec_value")}
    operator = operator_cls(
        shape, measures=measures, trigger=Trigger(col("is_last"), lateness)
    )
    log_df = spark.createDataFrame(
        build_arrow_table("arrival_log", parse_log_script(feed))
    ).coalesce(1)
    values = array_join(in_order("members", "rec_value"), "")
    emissions = operator.backfill(log_df, SourceWatermarkPolicy())
    assert_same_rows(
        emissions.select(
            "watermark_ms", "start_ms", "end_ms", values, "reason", "n_new"
        ),
        expected,
    )


@pytest.mark.parametrize(
    "build",
    [
        lambda: tumbling(0),
        lambda: sliding(10, -5),
        lambda: TriggeredSessions(0),
        lambda: Trigger(lateness_ms=-1),
    ],
)
def test_invalid_parameters_are_rejected(build):
    with pytest.raises(ValueError):
        build()
