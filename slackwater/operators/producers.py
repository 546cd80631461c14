"""Per-producer watermarks and the global watermark derived from them."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode, isnull, lead, sequence

from slackwater.functions.event_time import NO_WATERMARK
from slackwater.functions.measures import maximum
from slackwater.operators.ordered import RangePartitioner, with_running_aggregates
from slackwater.operators.reuse import collect_if_small, register_cleanup
from slackwater.operators.scan import scan_groups
from slackwater.operators.watermarks import (
    WatermarkHistory,
    WatermarkPolicy,
    build_watermark_history,
)
from slackwater.sources.feeds import is_watermark, timed_records

# About 10 MB, matching Spark's broadcast join threshold. Larger inputs fall back to a shuffle.
MAX_BROADCAST_DECLARATIONS = 300_000


@dataclass(frozen=True)
class MinProducerWatermark(WatermarkPolicy):
    """Use the minimum of the watermarks declared by ``awaited`` producers in an arrival log."""

    producer: str
    awaited: int

    def records(self, feed: DataFrame) -> DataFrame:
        return timed_records(feed)

    def history(self, feed: DataFrame, since: int = NO_WATERMARK) -> WatermarkHistory:
        declarations_df = feed.where(is_watermark()).withColumnRenamed(
            "ts_ms", "watermark_ms"
        )
        watermarks_df = compute_min_producer_watermark(
            declarations_df, self.producer, awaited=self.awaited
        )
        return build_watermark_history(watermarks_df, feed, since)

    def carried(self, feed: DataFrame) -> DataFrame:
        by_producer = feed.where(is_watermark()).groupBy("kind", self.producer)
        return by_producer.agg(F.max("seq").alias("seq"), F.max("ts_ms").alias("ts_ms"))


def with_producer_watermark(
    records: DataFrame, declarations_df: DataFrame, producer_col: str
) -> DataFrame:
    """Add ``met_ms``: the highest watermark declared so far by each record's producer, or null.

    ``producer_col`` must be a non-null integer column. A small set of declarations is broadcast
    and binary-searched without shuffling the records; a large one is unioned and sorted with them.
    """
    valid_df = declarations_df.select(producer_col, "seq", "watermark_ms").dropna()
    arrow_table = collect_if_small(valid_df, MAX_BROADCAST_DECLARATIONS)
    if arrow_table is None:
        combined_df = records.unionByName(valid_df, allowMissingColumns=True)
        aggregates = {"met_ms": maximum("watermark_ms")}
        watermarked_df = with_running_aggregates(
            combined_df,
            "seq",
            aggregates,
            [producer_col],
            ranges=RangePartitioner(records, "seq"),
        )
        return watermarked_df.where(isnull("watermark_ms")).drop("watermark_ms")

    pdf = arrow_table.to_pandas().sort_values([producer_col, "seq"])
    producer_ids = pdf[producer_col].to_numpy()
    seqs = np.unique(pdf["seq"])
    stride = len(seqs) + 1
    lookup_keys = np.searchsorted(
        producer_ids, producer_ids
    ) * stride + np.searchsorted(seqs, pdf["seq"])
    watermarks = pdf.groupby(producer_col)["watermark_ms"].cummax().to_numpy()
    broadcast_lookup = records.sparkSession.sparkContext.broadcast(
        (producer_ids, seqs, lookup_keys, watermarks)
    )
    register_cleanup(broadcast_lookup.destroy)

    @arrow_udf("bigint")
    def lookup_watermark(producer_id: pa.Array, seq: pa.Array) -> pa.Array:
        producer_ids, seqs, lookup_keys, watermarks = broadcast_lookup.value
        start, end = (
            np.searchsorted(producer_ids, producer_id, side)
            for side in ("left", "right")
        )
        indices = (
            np.searchsorted(lookup_keys, start * stride + np.searchsorted(seqs, seq))
            - 1
        )
        return pa.array(watermarks).take(
            pa.array(indices, mask=(indices < start) | (indices >= end))
        )

    return records.withColumn("met_ms", lookup_watermark(producer_col, "seq"))


def compute_min_producer_watermark(
    declarations_df: DataFrame,
    producer_col: str,
    max_lag_ms: int | None = None,
    awaited: int | None = None,
) -> DataFrame:
    """Return the updates (``seq``, ``watermark_ms``) of the minimum watermark across producers.

    A producer's watermark is the highest it has declared so far. Declarations are range-partitioned
    by arrival order and scanned in parallel, with each range seeded with its starting watermarks.

    Args:
        declarations_df: One row per declaration, with ``seq``, ``watermark_ms`` and the producer.
        producer_col: The column that identifies the producer.
        max_lag_ms: If unset, no watermark is emitted until every producer has declared one. If set,
            producers that have not declared one yet or lag the fastest by more are ignored.
        awaited: The expected number of producers, if some may be missing from ``declarations_df``.
    """
    if awaited is None:
        awaited = (
            declarations_df.select(producer_col).distinct().count()
            if max_lag_ms is None
            else 1
        )

    def track_min_watermark(_: tuple, declarations: Iterator[tuple]) -> Iterator[tuple]:
        watermarks, min_heap, max_watermark = {}, [], None
        for index, (seq, producer_id, watermark) in enumerate(declarations):
            if producer_id in watermarks and watermark <= watermarks[producer_id]:
                continue
            watermarks[producer_id] = watermark
            max_watermark = (
                watermark if max_watermark is None else max(max_watermark, watermark)
            )
            heapq.heappush(min_heap, (watermark, index, producer_id))
            while True:
                min_watermark, _, producer_id = min_heap[0]
                if min_watermark == watermarks[producer_id] and (
                    max_lag_ms is None or max_watermark - min_watermark <= max_lag_ms
                ):
                    break
                heapq.heappop(min_heap)
            if seq is not None and len(watermarks) >= awaited:
                yield seq, min_watermark

    valid_df = declarations_df.select("seq", producer_col, "watermark_ms").dropna(
        subset="watermark_ms"
    )
    partitioner = RangePartitioner(valid_df, "seq")
    ranged_df = partitioner.number(valid_df, "seq", "_range")
    return scan_groups(
        ranged_df.unionByName(
            _range_start_watermarks(ranged_df, producer_col, len(partitioner.cuts)),
            allowMissingColumns=True,
        ),
        keys=["_range"],
        order=["seq"],
        columns=["seq", producer_col, "watermark_ms"],
        scan=track_min_watermark,
        schema="seq bigint, watermark_ms bigint",
    ).drop("_range")


def _range_start_watermarks(
    ranged_df: DataFrame, producer_col: str, last_range: int
) -> DataFrame:
    """Return each producer's starting watermark per range. With no ``seq``, these sort first."""
    range_window = Window.partitionBy(producer_col).orderBy("_range")
    watermarks_df = (
        ranged_df.groupBy(producer_col, "_range")
        .agg(F.max("watermark_ms").alias("watermark_ms"))
        .select(
            producer_col,
            F.max("watermark_ms").over(range_window).alias("watermark_ms"),
            (col("_range") + 1).alias("_from"),
            lead("_range", default=last_range).over(range_window).alias("_to"),
        )
    )
    return watermarks_df.where(col("_from") <= col("_to")).select(
        producer_col, "watermark_ms", explode(sequence("_from", "_to")).alias("_range")
    )
