"""Batch small records into one block per sender and destination, to shuffle fewer rows."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from slackwater.llm.arrays import lengths_to_offsets, run_start_mask, find_runs

SHUFFLE_BLOCK_SCHEMA = (
    "address int, sender int, kind string, count int, numbers binary, texts binary"
)
MIN_COMPRESSED_BYTES = 256


@dataclass(frozen=True)
class ShuffleBlockCodec:
    """Serialises and deserialises one kind of fixed-width record. Kinds can share a shuffle.

    A record has numeric fields, optionally followed by a ``text`` field. The numeric fields are
    byte-transposed and stored separately from the text, so both compress much better.
    """

    kind: str
    dtype: np.dtype

    def pack(self, records: np.ndarray, addresses: np.ndarray, sender: int) -> pa.Table:
        """Serialise records into one ``SHUFFLE_BLOCK_SCHEMA`` row per destination address."""
        order = np.argsort(addresses, kind="stable")
        starts, counts = find_runs(run_start_mask(addresses[order]))
        numbers, texts = self._parts(records.take(order))
        block_slices = list(map(slice, starts, starts + counts))
        codec = pa.Codec("zstd")

        def serialise(array: np.ndarray) -> bytes:
            raw = array.tobytes()
            return (
                codec.compress(raw, asbytes=True)
                if len(raw) >= MIN_COMPRESSED_BYTES
                else raw
            )

        return pa.table(
            {
                "address": pa.array(addresses[order[starts]], pa.int32()),
                "sender": np.full(len(starts), sender, np.int32),
                "kind": pa.repeat(self.kind, len(starts)),
                "count": pa.array(counts, pa.int32()),
                "numbers": pa.array(
                    [serialise(numbers[rows].T) for rows in block_slices], pa.binary()
                ),
                "texts": pa.array(
                    [serialise(texts[rows]) for rows in block_slices], pa.binary()
                ),
            }
        )

    def among(self, blocks: pa.Table) -> pa.Table:
        """Filter to the blocks of this kind, without deserialising them."""
        return blocks.filter(pc.equal(blocks["kind"], self.kind))

    def unpack(self, blocks: pa.Table) -> np.ndarray:
        """Deserialise the records in the blocks of this kind."""
        matching_blocks = self.among(blocks)
        codec = pa.Codec("zstd")
        offsets = lengths_to_offsets(matching_blocks["count"].to_numpy())
        records = np.empty(offsets[-1], self.dtype)
        numbers, texts = self._parts(records)

        def deserialise_into(target: np.ndarray, payload: bytes) -> None:
            if target.size >= MIN_COMPRESSED_BYTES:
                payload = codec.decompress(payload, target.size)
            target[:] = np.frombuffer(payload, np.uint8).reshape(target.shape)

        payloads = zip(
            matching_blocks["numbers"].to_numpy(), matching_blocks["texts"].to_numpy()
        )
        for rows, (numeric_payload, text_payload) in zip(
            map(slice, offsets, offsets[1:]), payloads
        ):
            deserialise_into(numbers[rows].T, numeric_payload)
            deserialise_into(texts[rows], text_payload)
        return records

    def senders(self, blocks: pa.Table) -> np.ndarray:
        """Return the sender of each record, in the same order as ``unpack``."""
        matching_blocks = self.among(blocks)
        return np.repeat(
            matching_blocks["sender"].to_numpy(), matching_blocks["count"].to_numpy()
        )

    def _parts(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return byte views of the numeric fields and the text field, with one row per record."""
        record_bytes = records.view(np.uint8).reshape(len(records), self.dtype.itemsize)
        _, text_start = self.dtype.fields.get("text", (None, self.dtype.itemsize))
        return record_bytes[:, :text_start], record_bytes[:, text_start:]
