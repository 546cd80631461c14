"""Ingestion jobs that validate raw text and split it into a typed table and a quarantine table."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from slackwater.operators.reuse import cached
from slackwater.sinks.append import FolderSink
from slackwater.sinks.folders import Folder, create_scratch_folder
from slackwater.sources.tables import Table
from slackwater.streaming.job import StreamJob
from slackwater.streaming.run import JobRun


def set_aside(run: JobRun, parsed: DataFrame, batch_id: int) -> DataFrame:
    """Quarantine invalid rows with their raw columns and status, and return the valid rows."""
    raw_cols = StructType.fromDDL(run.schema).names
    run.quarantine_sink(
        parsed.filter(col("status") != "ok").select(*raw_cols, "status"), batch_id
    )
    return parsed.filter(col("status") == "ok")


def ingest_job(
    table: Table,
    parse: Callable[[DataFrame], DataFrame],
    id_col: str,
    typed_cols: Sequence[str],
) -> StreamJob:
    """Build a job that appends ``id_col`` and ``typed_cols`` for rows that ``parse`` accepts."""

    def build_writer(run: JobRun) -> DataStreamWriter:
        def write_batch(batch: DataFrame, batch_id: int) -> None:
            with cached(batch):
                run.sink(
                    set_aside(run, batch, batch_id).select(id_col, *typed_cols),
                    batch_id,
                )

        return run.each_batch(parse(run.stream()), write_batch)

    return StreamJob(table, build_writer, order=None)


def replay_ingest(job: StreamJob, spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay an ingestion job and return its valid and quarantined rows, each with a ``status``."""
    results_dir = create_scratch_folder(spark, "results")
    output = results_dir / "output"
    quarantine = results_dir / "quarantine"
    job.replay_into(Folder(spark, job.table.path(data_dir)), output, quarantine)
    valid_df = FolderSink(output).read().withColumn("status", lit("ok"))
    return valid_df.unionByName(FolderSink(quarantine).read(), allowMissingColumns=True)
