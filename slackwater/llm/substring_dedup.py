"""Remove substrings that occur in an earlier document, using a partitioned suffix array.

Documents are partitioned into blocks of bounded size and split into fragments (see ``fragments``).
Equal windows share an anchor, so the suffix array splits into one independent part per anchor.

1. Each block counts its anchors. Only fragments whose anchor occurs at least twice overall proceed.
2. Each block sorts and deduplicates these fragments, then shuffles them to their anchor's bucket.
3. Each bucket sorts the fragments it receives, then every suffix within the distinct fragments.
   Fragments of a hot anchor are partitioned by content instead of going to a single bucket.
4. Still unmatched windows of hot anchors are shuffled by their own content and compared again.
5. Every sort sends match decisions back to the blocks, which remove the duplicated byte ranges.

Each stage forwards only the earliest of equal strings, so a passage found in a third of all
documents reaches a task once per block rather than once per occurrence.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, pmod, xxhash64

from slackwater.llm.arrays import (
    binary_array,
    list_array,
    lengths_to_offsets,
    run_start_mask,
    text_bytes,
)
from slackwater.llm.documents import select_texts
from slackwater.llm.fragments import MATCH_DECISION_DTYPE, FragmentOps, mix_hashes
from slackwater.llm.parcels import SHUFFLE_BLOCK_SCHEMA, ShuffleBlockCodec
from slackwater.session import get_shuffle_partitions

RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"
MAX_DOC_ID = 2**63 - 1
MIN_BYTES_PER_TASK = 1 << 19
FRAGMENTS_PER_SORT = 1 << 14
MAX_COUNT = 2**16 - 1

ANCHOR_COUNTS = ShuffleBlockCodec("counts", np.dtype([("tag", "u4"), ("count", "u2")]))
SHARED_ANCHORS = ShuffleBlockCodec(
    "shared", np.dtype([("tag", "u4"), ("crowded", "?")])
)
MATCH_DECISIONS = ShuffleBlockCodec("rulings", MATCH_DECISION_DTYPE)


def remove_repeated_substrings(
    docs: DataFrame, min_length: int = 50, block_bytes: int = 8 << 20, crowd: int = 2048
) -> DataFrame:
    """Remove every substring of ``min_length`` bytes that also occurs under a smaller ``doc_id``.

    Texts are read as UTF-8 bytes. Matches never cross documents, may overlap, and are evaluated
    against the original input. A task holds about ``block_bytes`` of text at a time. An anchor with
    at least ``crowd`` occurrences is treated as a hot key and distributed across several tasks.

    Returns one row per input row with ``doc_id``, ``n_bytes``, the maximal ``removed`` byte ranges,
    and the ``kept`` bytes, which are binary because a range boundary can split a character. Other
    input columns are ignored.

    Null text is treated as empty, and texts shorter than ``min_length`` are unchanged. A long text
    is searched in full by one task. Null ids sort last. Rows with the same id, including duplicate
    rows, share a task and are not deduplicated against each other. Empty input returns no rows.
    """
    if not 2 <= min_length <= 10_000:
        raise ValueError("min_length must lie between 2 and 10,000 bytes")
    total_bytes = (
        select_texts(docs).select(F.sum(octet_length("text") + 8)).first()[0] or 1
    )
    min_task_bytes = min(block_bytes, MIN_BYTES_PER_TASK)
    num_tasks = min(
        get_shuffle_partitions(docs.sparkSession),
        math.ceil(total_bytes / min_task_bytes),
    )
    num_blocks = num_tasks * math.ceil(total_bytes / block_bytes / num_tasks)
    stages = _DedupStages(FragmentOps(min_length), num_blocks, min(crowd, MAX_COUNT))

    def group_by_partition(df: DataFrame) -> GroupedData:
        return df.repartitionById(num_tasks, "address").groupBy("address")

    def group_docs_by_block() -> GroupedData:
        # Spark reuses this shuffle for all three passes over the documents.
        block_id = pmod(
            xxhash64(coalesce("doc_id", lit(MAX_DOC_ID))), lit(stages.parts)
        )
        return group_by_partition(
            select_texts(docs).withColumn("address", block_id.cast("int"))
        )

    def apply_to_buckets(stage: Callable, messages_df: DataFrame) -> DataFrame:
        return group_by_partition(messages_df).applyInArrow(
            lambda messages: stage(messages), SHUFFLE_BLOCK_SCHEMA
        )

    def apply_to_blocks(
        stage: Callable, messages_df: DataFrame, schema: str
    ) -> DataFrame:
        cogrouped = group_docs_by_block().cogroup(group_by_partition(messages_df))
        return cogrouped.applyInArrow(
            lambda block, messages: stage(block, messages), schema
        )

    anchor_counts = group_docs_by_block().applyInArrow(
        lambda block: stages.count_anchors(block), SHUFFLE_BLOCK_SCHEMA
    )
    shared_anchors = apply_to_buckets(stages.find_shared, anchor_counts)
    fragments = apply_to_blocks(stages.sort_block, shared_anchors, SHUFFLE_BLOCK_SCHEMA)
    bucket_results = apply_to_buckets(stages.sort_bucket, fragments)
    decisions = apply_to_buckets(stages.sort_crowds, bucket_results)
    return apply_to_blocks(stages.remove_repeats, decisions, RESULT_SCHEMA)


@dataclass(frozen=True)
class _DedupStages:
    """Per-block and per-bucket deduplication stages, for ``parts`` blocks and ``parts`` buckets."""

    fragments: FragmentOps
    parts: int
    crowd: int

    def count_anchors(self, block: pa.Table) -> pa.Table:
        _, data, offsets = _flatten_block(block)
        _, _, anchors = self.fragments.locate(data, offsets)
        keys, counts = np.unique(self._keys(anchors), return_counts=True)
        records = np.zeros(len(keys), ANCHOR_COUNTS.dtype)
        records["tag"], records["count"] = keys, np.minimum(counts, MAX_COUNT)
        return ANCHOR_COUNTS.pack(records, keys >> 32, _get_partition_id(block))

    def find_shared(self, messages: pa.Table) -> pa.Table:
        counts = ANCHOR_COUNTS.unpack(messages)
        _, anchor_idx = np.unique(counts["tag"], return_inverse=True)
        totals = np.bincount(anchor_idx, counts["count"])[anchor_idx]
        is_shared = totals > 1
        records = np.zeros(is_shared.sum(), SHARED_ANCHORS.dtype)
        records["tag"], records["crowded"] = (
            counts["tag"][is_shared],
            totals[is_shared] >= self.crowd,
        )
        return SHARED_ANCHORS.pack(
            records,
            ANCHOR_COUNTS.senders(messages)[is_shared],
            _get_partition_id(messages),
        )

    def sort_block(self, block: pa.Table, messages: pa.Table) -> pa.Table:
        doc_ids, data, offsets = _flatten_block(block)
        filled_ids = doc_ids.fill_null(MAX_DOC_ID).to_numpy()
        block_id = _get_partition_id(block)
        positions, windows, anchors = self.fragments.locate(data, offsets)
        keys = self._keys(anchors)
        shared_anchors = SHARED_ANCHORS.unpack(messages)
        shared_keys = (
            SHARED_ANCHORS.senders(messages).astype(np.uint64) << 32
            | shared_anchors["tag"]
        )
        candidate_idx = np.flatnonzero(np.isin(keys, shared_keys))
        is_hot = np.isin(keys, shared_keys[shared_anchors["crowded"]])

        fragment_batches, decision_batches = [], []
        for batch in _batch_indexes_by_key(keys[candidate_idx]):
            idx = candidate_idx[batch]
            fragments = self.fragments.cut(data, positions[idx], windows[idx])
            fragments["doc_id"] = filled_ids[
                np.searchsorted(offsets, positions[idx], "right") - 1
            ]
            fragments["block"], fragments["key"], fragments["crowded"] = (
                block_id,
                keys[idx],
                is_hot[idx],
            )
            distinct, duplicate_decisions = self.fragments.sift(fragments)
            fragment_batches.append(self._spread_crowds(distinct))
            decision_batches.append(duplicate_decisions)
        return self._post(fragment_batches, decision_batches, block_id)

    def sort_bucket(self, messages: pa.Table) -> pa.Table:
        fragment_batches, decision_batches = [], []
        for batch in self._received(messages):
            distinct, duplicate_decisions = self.fragments.sift(batch)
            _, anchor_idx = np.unique(distinct["key"], return_inverse=True)
            candidates = distinct.compress(np.bincount(anchor_idx)[anchor_idx] > 1)
            hot_windows = self.fragments.split(distinct.compress(distinct["crowded"]))
            unmatched, hot_decisions = self.fragments.sift(
                self._spread_crowds(hot_windows)
            )
            fragment_batches.append(unmatched)
            decision_batches += [
                duplicate_decisions,
                self.fragments.rule_on_windows(candidates),
                hot_decisions,
            ]
        return pa.concat_tables(
            [
                self._post(
                    fragment_batches, decision_batches, _get_partition_id(messages)
                ),
                MATCH_DECISIONS.among(messages),
            ]
        )

    def sort_crowds(self, messages: pa.Table) -> pa.Table:
        decision_batches = [
            self.fragments.sift(windows)[1] for windows in self._received(messages)
        ]
        return pa.concat_tables(
            [
                self._post([], decision_batches, _get_partition_id(messages)),
                MATCH_DECISIONS.among(messages),
            ]
        )

    def remove_repeats(self, block: pa.Table, messages: pa.Table) -> pa.Table:
        doc_ids, data, offsets = _flatten_block(block)
        starts, ends = self.fragments.covered(MATCH_DECISIONS.unpack(messages), offsets)
        span_offsets = np.searchsorted(starts, offsets)
        text_start = np.repeat(offsets[:-1], np.diff(span_offsets))
        spans = pa.record_batch(
            {"start": starts - text_start, "end": ends - text_start}
        )
        run_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
        )
        kept_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
        return pa.table(
            {
                "doc_id": doc_ids,
                "n_bytes": np.diff(offsets),
                "removed": list_array(spans.to_struct_array(), span_offsets),
                "kept": binary_array(
                    kept_bytes,
                    offsets - lengths_to_offsets(ends - starts)[span_offsets],
                ),
            }
        )

    @property
    def _parcels(self) -> ShuffleBlockCodec:
        return ShuffleBlockCodec("fragments", self.fragments.dtype)

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        """Build keys with the bucket id in the upper 32 bits and a per-bucket tag in the lower."""
        return mix_hashes(hashes) % np.uint64(self.parts << 32)

    def _spread_crowds(self, fragments: np.ndarray) -> np.ndarray:
        """Rekey the fragments of hot anchors by content hash to avoid skew."""
        is_hot = fragments["crowded"]
        hashes = self.fragments.content_hashes(fragments.compress(is_hot))
        fragments["key"][is_hot] = self._keys(hashes)
        return fragments

    def _received(self, messages: pa.Table) -> Iterator[np.ndarray]:
        fragments = self._parcels.unpack(messages)
        return (
            fragments.take(batch) for batch in _batch_indexes_by_key(fragments["key"])
        )

    def _post(
        self,
        fragment_batches: list[np.ndarray],
        decision_batches: list[np.ndarray],
        source_id: int,
    ) -> pa.Table:
        """Pack shuffle messages that route fragments to buckets and match decisions to blocks."""
        fragments = np.frombuffer(b"".join(fragment_batches), self.fragments.dtype)
        decisions = np.concatenate(decision_batches)
        return pa.concat_tables(
            [
                self._parcels.pack(fragments, fragments["key"] >> 32, source_id),
                MATCH_DECISIONS.pack(decisions, decisions["block"], source_id),
            ]
        )


def _get_partition_id(group: pa.Table) -> int:
    return group["address"][0].as_py()


def _flatten_block(block: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a block's ids, bytes and offsets, ordered consistently across passes and retries."""
    sorted_block = block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return sorted_block["doc_id"].combine_chunks(), *text_bytes(
        sorted_block["text"].combine_chunks()
    )


def _batch_indexes_by_key(keys: np.ndarray) -> list[np.ndarray]:
    """Split indexes into batches of about ``FRAGMENTS_PER_SORT``, keeping equal keys together."""
    order = np.argsort(keys)
    starts = np.flatnonzero(run_start_mask(keys[order]))
    return np.split(order, starts[run_start_mask(starts // FRAGMENTS_PER_SORT)][1:])
