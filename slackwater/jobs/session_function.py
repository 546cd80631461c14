"""Apply a window function to a session's records on every early and final emission."""

from collections.abc import Iterator, Sequence
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from slackwater.defaults import NUM_MICRO_BATCHES, KEY_GAP_MS
from slackwater.jobs.cli import JobParser, launch_job
from slackwater.operators.triggered_sessions import TriggeredSessions
from slackwater.operators.triggers import Trigger
from slackwater.operators.watermarks import SourceWatermarkPolicy
from slackwater.operators.window_functions import WindowFunction
from slackwater.plans.window_calculations import PACING, pacing
from slackwater.sources.tables import ARRIVAL_LOG
from slackwater.streaming.job import StreamJob
from slackwater.streaming.run import JobRun
from slackwater.streaming.triggered import TriggeredStream


def steps(window: tuple, records: Iterator[tuple]) -> Iterator[tuple]:
    """Yield an emission's ``pacing`` metrics, with a null maximum step for a single record."""
    for max_step_ms, n_reversed in pacing(window, records):
        yield max_step_ms if window.n > 1 else None, n_reversed


STEPS_WINDOW_FUNCTION = WindowFunction(
    steps, "max_step_ms bigint, n_reversed bigint", PACING.reads
)


def build(
    function: WindowFunction = STEPS_WINDOW_FUNCTION,
    keys: Sequence[str] = ("rec_key",),
    gap_ms: int = KEY_GAP_MS,
    marker: str | None = "is_last",
) -> StreamJob:
    """Build a job that appends the zero or more rows ``function`` yields for each emission.

    ``marker`` is a SQL predicate; a matching record triggers an early emission. Without it, a
    session emits only when it closes.
    """

    def format_output(emissions: DataFrame) -> DataFrame:
        results = function.over_emissions(emissions, keys)
        session_cols = [*keys, "start_ms", "end_ms", "n"]
        result_cols = results.drop(*session_cols, "reason", "watermark_ms").columns
        return results.select(*session_cols, *result_cols, "watermark_ms")

    def build_writer(run: JobRun) -> DataStreamWriter:
        trigger = Trigger(marker=expr(marker) if marker else None)
        sessions = TriggeredSessions(gap_ms, keys, function.collected(), trigger)
        return TriggeredStream(
            run, sessions, SourceWatermarkPolicy(), format_output
        ).writer(run.stream())

    return StreamJob(ARRIVAL_LOG, build_writer)


def early_session_function_job(
    spark: SparkSession, data_dir: str, deliveries: int = NUM_MICRO_BATCHES
) -> DataFrame:
    """Replay the stored log, restarting after each micro-batch, and return the job's output.

    Returns:
        One row per emission: ``rec_key``, ``start_ms``, ``end_ms``, ``n``, ``max_step_ms`` (largest
        gap between consecutive records), ``n_reversed`` (consecutive pairs that arrived out of
        order) and ``watermark_ms`` (the triggering watermark, null at end of input).
    """
    return build().replay(spark, data_dir, deliveries=deliveries, restart=True)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job from the command line."""
    parser = JobParser(__doc__)
    parser.add_argument(
        "--function",
        type=resolve_name,
        default=STEPS_WINDOW_FUNCTION,
        help="a WindowFunction, as module:name",
    )
    parser.add_argument(
        "--keys", nargs="*", default=["rec_key"], help="the key columns, if any"
    )
    parser.add_duration("gap", KEY_GAP_MS, "the pause that ends a session")
    parser.add_argument(
        "--marker", default="is_last", help="SQL condition; empty for no markers"
    )
    args = parser.parse(argv)
    launch_job(build(args.function, args.keys, args.gap_ms, args.marker), args)


if __name__ == "__main__":
    main()
