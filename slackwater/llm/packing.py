"""Tokenise documents and pack them into training sequences, without a shuffle.

Each partition is packed independently, in size-limited pools. A pool of a few thousand documents
has an exact fit for nearly every window, so packing the whole corpus at once would gain nothing.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from slackwater.llm.arrays import binary_array, lengths_to_offsets, slice_text_batches
from slackwater.llm.bin_slack import Piece, pack_windows
from slackwater.llm.byte_bpe import ByteBpe, read_byte_bpe
from slackwater.llm.documents import select_texts

PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)
TOKEN_DTYPE = np.dtype("<u4")
SEQUENCES_PER_PARTITION = 1 << 32


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 1024,
    eos_id: int = 0,
    max_slack: int = 4,
    pool_bytes: int = 8 << 20,
) -> DataFrame:
    """Pack each document's token ids, followed by ``eos_id``, into sequences of up to ``capacity``.

    A long document fills whole sequences, and its remainder is packed by minimum bin slack. A
    remainder is split further only to avoid padding a sequence by more than ``max_slack`` tokens.

    Returns one row per piece: ``doc_id``, the piece's ``start`` and ``length`` within the
    document's ``doc_tokens``, its ``sequence_id`` and ``offset`` in that sequence, and its ``ids``
    as little-endian uint32. Other input columns are ignored. Sequence ids are not contiguous.
    Splits and sequences depend on the input partitioning; a document's token ids do not.

    Null or empty text encodes to just ``eos_id``, and long text is not truncated. Rows with null
    or duplicate ids are packed like any other. Empty input returns no rows.
    """
    if capacity < 1 or max_slack < 0:
        raise ValueError("capacity must be positive and max_slack must not be negative")
    broadcast_bpe = docs.sparkSession.sparkContext.broadcast(
        read_byte_bpe(tokenizer_path)
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteBpe(broadcast_bpe.value)
        num_sequences = 0
        for pool in slice_text_batches(batches, pool_bytes):
            token_ids, offsets = tokenizer.encode(pool["text"])
            token_ids = np.insert(token_ids, offsets[1:], eos_id).astype(TOKEN_DTYPE)
            token_counts = np.diff(offsets) + 1
            windows = list(_plan_windows(token_counts.tolist(), capacity, max_slack))
            first_id = (
                pool["partition"][0].as_py() * SEQUENCES_PER_PARTITION + num_sequences
            )
            yield _build_piece_batch(
                pool["doc_id"], token_ids, token_counts, windows, first_id
            )
            num_sequences += len(windows)

    # Sort for determinism, so a retried task produces the same sequences with the same ids.
    texts = select_texts(docs).sortWithinPartitions("doc_id", "text")
    return texts.withColumn("partition", spark_partition_id()).mapInArrow(
        pack_partition, PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: ordered ``doc_ids`` and piece ``lengths``, and padded ``ids``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "doc_id", "length", "ids"))).alias(
            "pieces"
        ),
        F.sum("length").alias("tokens"),
    )
    padded_length = (
        when(bit_count("tokens") == 1, col("tokens")).otherwise(capacity).cast("int")
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    return sequences.select(
        "sequence_id",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
        rpad(
            token_ids,
            padded_length * TOKEN_DTYPE.itemsize,
            lit(np.array(pad_id, TOKEN_DTYPE).tobytes()),
        ).alias("ids"),
    )


def _plan_windows(
    token_counts: list[int], capacity: int, max_slack: int
) -> Iterator[list[Piece]]:
    remainders = []
    for doc_index, num_tokens in enumerate(token_counts):
        remainder_start = num_tokens - num_tokens % capacity
        yield from (
            [(doc_index, start, capacity)]
            for start in range(0, remainder_start, capacity)
        )
        if num_tokens > remainder_start:
            remainders.append(
                (doc_index, remainder_start, num_tokens - remainder_start)
            )
    yield from pack_windows(remainders, capacity, max_slack)


def _build_piece_batch(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    token_counts: np.ndarray,
    windows: list[list[Piece]],
    first_sequence_id: int,
) -> pa.RecordBatch:
    doc_index, start, length = np.array(
        [piece for window in windows for piece in window]
    ).T
    piece_counts = [len(window) for window in windows]
    window_index = np.repeat(np.arange(len(windows)), piece_counts)
    packed_offsets = lengths_to_offsets(length)[:-1]
    offset = (
        packed_offsets - packed_offsets[lengths_to_offsets(piece_counts)[window_index]]
    )
    # In document order, the pieces cover ``token_ids`` with no gaps or overlaps.
    order = np.lexsort([start, doc_index])
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index[order]),
            "start": start[order],
            "length": length[order],
            "doc_tokens": token_counts[doc_index[order]],
            "sequence_id": first_sequence_id + window_index[order],
            "offset": offset[order],
            "ids": binary_array(
                token_ids, lengths_to_offsets(length[order]) * TOKEN_DTYPE.itemsize
            ),
        }
    )
