"""Load a batch of raw rows into a stored result table. The load is idempotent."""

from argparse import ArgumentParser
from collections.abc import Sequence

from slackwater.plans.stored_tables import (
    KEY_BUCKETS,
    RoomRollupTable,
    RoomWindowTable,
    SessionTable,
)
from slackwater.session import build_session
from slackwater.sinks.folders import Folder
from slackwater.sources.tables import ARRIVAL_LOG, ROOM_READINGS


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job from the command line."""
    parser = ArgumentParser(description=__doc__)
    parser.add_argument("kind", choices=["room-windows", "room-rollups", "sessions"])
    parser.add_argument(
        "--input", required=True, help="the load, as a Parquet file or folder"
    )
    parser.add_argument("--table", required=True, help="the table's folder")
    parser.add_argument(
        "--buckets",
        type=int,
        default=KEY_BUCKETS,
        help="how many buckets of keys a new table of windows or sessions has",
    )
    args = parser.parse_args(argv)

    spark = build_session(f"slackwater load {args.kind}")
    source_table = ARRIVAL_LOG if args.kind == "sessions" else ROOM_READINGS
    batch_df = spark.read.schema(source_table.schema).parquet(args.input)
    folder = Folder(spark, args.table)
    if args.kind == "room-windows":
        RoomWindowTable(folder, args.buckets).upsert(batch_df)
    elif args.kind == "room-rollups":
        RoomRollupTable(folder).backfill(batch_df)
    else:
        SessionTable(folder, buckets=args.buckets).merge(batch_df)


if __name__ == "__main__":
    main()
