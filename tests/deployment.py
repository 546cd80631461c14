"""Test harness that runs a streaming job in a temporary folder on manually added input files."""

import pyarrow.parquet as pq

from slackwater.sinks.append import FolderSink
from slackwater.sinks.folders import Folder
from slackwater.streaming.run import JobRun
from tests.datasets import build_arrow_table, collect_rows


class Deployment:
    def __init__(self, spark, job, folder):
        self.job = job
        self.folder = folder
        self.n_files = 0
        inbox, checkpoint, output, quarantine = (
            Folder(spark, folder / name)
            for name in ("inbox", "checkpoint", "output", "quarantine")
        )
        self.run = JobRun(
            inbox.create(), job.table.schema, checkpoint, output, quarantine
        )

    def land(self, rows, table=None):
        """Add a Parquet file to the inbox atomically by writing to a temp path and renaming."""
        self.n_files += 1
        temp_path = self.folder / "inbox" / "_draft"
        pq.write_table(build_arrow_table(table or self.job.table.name, rows), temp_path)
        temp_path.rename(temp_path.with_name(f"{self.n_files}.parquet"))

    def deliver(self, rows, finish=False, table=None):
        """Write an input file, process all available input, and return the cumulative output."""
        self.land(rows, table)
        self.job.drain(self.run, finish)
        return self.output()

    def output(self):
        return collect_rows(FolderSink(self.run.output).read())
