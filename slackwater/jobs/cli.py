"""Command-line interface shared by all streaming jobs."""

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from slackwater.defaults import NUM_MICRO_BATCHES
from slackwater.functions.event_time import duration_ms
from slackwater.session import build_session
from slackwater.sinks.folders import Folder
from slackwater.streaming.job import StreamJob
from slackwater.streaming.run import JobRun

MODES = {
    "replay": "stream a stored table to its end",
    "follow": "process files as they land, until stopped",
    "drain": "process what has landed and stop, leaving windows open",
    "finish": "process what has landed and close every window",
}


class JobParser(ArgumentParser):
    """Parser for the common path and run mode options; each job adds its own arguments."""

    def __init__(self, description: str, *, validates: bool = False):
        super().__init__(description=description)
        self.add_argument(
            "--input", required=True, help="a Parquet file or a folder of them"
        )
        self.add_argument(
            "--output", help="folder for the results; by default they are printed"
        )
        self.add_argument(
            "--mode",
            choices=MODES,
            default="replay",
            help="; ".join(f"{mode}: {help_text}" for mode, help_text in MODES.items()),
        )
        self.add_argument(
            "--checkpoint", help="folder to resume from; a replay needs none"
        )
        self.add_argument(
            "--deliveries",
            type=int,
            default=NUM_MICRO_BATCHES,
            help="parts of a replay",
        )
        self.add_argument(
            "--max-batch-bytes",
            type=int,
            help="bound on a micro-batch, outside of replays",
        )
        self.set_defaults(quarantine=None)
        if validates:
            self.add_argument(
                "--quarantine", required=True, help="folder for rejected input"
            )

    def add_duration(self, name: str, default_ms: int | None, help_text: str) -> None:
        """Add a ``--<name>`` duration option (e.g. ``3 seconds``, ``5ms``) stored as ``<name>_ms``."""
        self.add_argument(
            f"--{name}",
            dest=f"{name}_ms",
            type=duration_ms,
            default=default_ms,
            metavar="DURATION",
            help=(
                help_text
                if default_ms is None
                else f"{help_text} (default {default_ms}ms)"
            ),
        )

    def parse(self, argv: Sequence[str] | None) -> Namespace:
        """Parse and validate ``argv``, falling back to ``sys.argv`` if it is None."""
        args = self.parse_args(argv)
        if args.mode != "replay" and not args.checkpoint:
            self.error(f"--mode {args.mode} needs --checkpoint")
        return args


def launch_job(job: StreamJob, args: Namespace) -> None:
    """Run ``job`` with the arguments parsed by a ``JobParser``."""
    spark = build_session(f"slackwater {job.table.name}")
    source, checkpoint, output, quarantine = (
        Folder(spark, path) if path else None
        for path in (args.input, args.checkpoint, args.output, args.quarantine)
    )
    if args.mode == "replay":
        job.replay_into(source, output, quarantine, deliveries=args.deliveries)
        return
    schema = job.table.schema
    max_bytes = args.max_batch_bytes
    run = JobRun(
        source, schema, checkpoint, output, quarantine, max_batch_bytes=max_bytes
    )
    if args.mode == "follow":
        job.follow(run).awaitTermination()
    else:
        job.drain(run, finish=args.mode == "finish")
