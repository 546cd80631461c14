"""SentencePiece encoding by Viterbi search, and the corresponding decoding.

An Aho-Corasick automaton over the pieces scans each word once. At each position, its output links
give every piece that ends there, and each match can improve the best score up to that position.

This is unigram-model segmentation. A BPE model stores merge ranks, which are not additive, so the
ranks are converted to log-probabilities using Zipf's law. The result decodes to the same text, but
may differ from the segmentation that the BPE merges would produce.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import inf, log

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col
from sentencepiece import SentencePieceProcessor

from slackwater.llm.arrays import (
    binary_array,
    list_array,
    lengths_to_offsets,
    slice_batch,
    text_bytes,
    slice_text_batches,
)
from slackwater.llm.documents import select_texts
from slackwater.llm.words import Encoded, encode_by_word

WORD_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
SPACE = 0x20
# SentencePiece's text for an unknown piece, and its penalty relative to the lowest piece score.
UNKNOWN_TEXT = " \N{DOUBLE QUESTION MARK} "
UNKNOWN_PENALTY = 10.0
TEXT_BYTES_PER_SLICE = 8 << 20
IDS_PER_SLICE = 1 << 20


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary, with word boundary markers replaced by spaces.

    ``surfaces`` maps each id to its bytes, ``scores`` maps each normal piece's id to its score,
    and ``byte_ids`` holds the byte fallback ids for out-of-vocabulary characters.
    """

    surfaces: list[bytes]
    scores: dict[int, float]
    byte_ids: list[int]
    prefix: str

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a lossless model, which must have byte fallback and must not normalise its input."""
        processor = SentencePieceProcessor(model_file=path)
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        probe = "\N{LATIN SMALL LIGATURE FI}  A"
        if (
            not all(map(processor.is_byte, byte_ids))
            or processor.decode(processor.encode(probe)) != probe
        ):
            raise ValueError(f"{path} normalises text or lacks byte fallback")
        surfaces, scores = [], {}
        for piece_id in range(processor.get_piece_size()):
            if processor.is_byte(piece_id):
                surfaces.append(bytes([byte_ids.index(piece_id)]))
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(
                    UNKNOWN_TEXT.encode() if processor.is_unknown(piece_id) else b""
                )
            else:
                surfaces.append(
                    processor.id_to_piece(piece_id).replace(WORD_MARK, " ").encode()
                )
                if not processor.is_unused(piece_id):
                    scores[piece_id] = processor.get_score(piece_id)
        if any(b" " in surfaces[piece_id].lstrip(b" ") for piece_id in scores):
            raise ValueError(f"{path} has pieces that span several words")
        if all(score.is_integer() for score in scores.values()):
            harmonic_sum = sum(1 / (piece_id + 1) for piece_id in scores)
            scores = {
                piece_id: -log((piece_id + 1) * harmonic_sum) for piece_id in scores
            }
        has_dummy_prefix = processor.encode("a", out_type=str)[0].startswith(WORD_MARK)
        return cls(surfaces, scores, byte_ids, " " if has_dummy_prefix else "")


class Segmenter:
    """Segments text into the pieces with the highest total score."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._unknown = min(model.scores.values()) - UNKNOWN_PENALTY
        self._automaton = ahocorasick.Automaton()
        for piece_id, score in model.scores.items():
            surface = model.surfaces[piece_id].decode()
            self._automaton.add_word(surface, (len(surface), score, piece_id))
        self._automaton.make_automaton()

    def segment(self, word: str) -> list[int]:
        """Return the highest-scoring piece ids for ``word``. Ties favour the longer last piece."""
        # Entry i covers the prefix ending at character i; the last entry is the empty prefix.
        best_scores, backpointers, position = (
            [-inf] * len(word) + [0.0],
            [None] * len(word),
            -1,
        )
        for end, match in self._automaton.iter(word):
            while position < end:
                position += 1
                best_scores[position] = best_scores[position - 1] + self._unknown
            path_score = best_scores[end - match[0]] + match[1]
            if path_score > best_scores[end]:
                best_scores[end], backpointers[end] = path_score, match

        ids, position = [], len(word) - 1
        while position >= 0:
            if match := backpointers[position]:
                ids.append(match[2])
                position -= match[0]
            else:
                ids += [
                    self._model.byte_ids[byte]
                    for byte in reversed(word[position].encode())
                ]
                position -= 1
        return ids[::-1]

    def encode(self, texts: pa.Array) -> Encoded:
        """Encode non-null texts word by word, since no piece crosses a word boundary."""
        prefixed = pc.binary_replace_slice(texts, 0, 0, self._model.prefix)
        data, offsets = text_bytes(pc.if_else(pc.equal(texts, ""), texts, prefixed))
        is_word_start = data == SPACE
        is_word_start[1:] &= data[:-1] != SPACE
        return encode_by_word(data, offsets, is_word_start, self._encode_words)

    def _encode_words(self, words: pa.Array) -> Encoded:
        ids, offsets = [], [0]
        for word in words.cast(pa.string()).to_numpy(zero_copy_only=False):
            ids += self.segment(word)
            offsets.append(len(ids))
        return np.array(ids, np.int32), np.array(offsets)


def encode_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Return ``doc_id`` and the text's piece ``ids`` for each row. Other columns are ignored.

    Null or empty text has no ids, and long text is not truncated. Null and duplicate document ids
    pass through, and empty input returns no rows. A literal word boundary marker is encoded with
    byte fallback, so ``decode_pieces`` restores every text exactly.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = Segmenter(PieceModel(**broadcast_model.value))
        for batch in slice_text_batches(batches, TEXT_BYTES_PER_SLICE):
            ids = list_array(*segmenter.encode(batch["text"]))
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    return select_texts(docs).mapInArrow(
        encode_partition, "doc_id bigint, ids array<int>"
    )


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the decoded ``text`` for each row. Other columns are ignored.

    A null list is treated as empty. Control pieces produce no text. Invalid UTF-8 and null or
    out-of-vocabulary ids decode to U+FFFD.
    """
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(vars(model))

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = PieceModel(**broadcast_model.value)
        surfaces = pa.array(
            [*vocabulary.surfaces, "\N{REPLACEMENT CHARACTER}".encode()]
        )
        for batch in batches:
            for chunk in slice_batch(
                batch, batch["ids"].value_lengths().to_numpy(), IDS_PER_SLICE
            ):
                yield chunk.append_column(
                    "text", _decode_id_lists(chunk["ids"], surfaces, vocabulary.prefix)
                )

    ids = coalesce(col("ids").cast("array<int>"), array())
    ids_df = encoded.select(col("doc_id").cast("bigint"), ids.alias("ids"))
    return ids_df.mapInArrow(
        decode_partition, "doc_id bigint, ids array<int>, text string"
    )


def _decode_id_lists(id_lists: pa.Array, surfaces: pa.Array, prefix: str) -> pa.Array:
    """Concatenate the surface forms of each id list. Invalid ids map to the last surface form."""
    ids = id_lists.flatten().fill_null(-1).to_numpy().view(np.uint32)
    data, offsets = text_bytes(surfaces.take(np.minimum(ids, len(surfaces) - 1)))
    concatenated = binary_array(
        data, offsets[lengths_to_offsets(id_lists.value_lengths().to_numpy())]
    )
    texts = [
        text.decode(errors="replace").removeprefix(prefix)
        for text in concatenated.to_pylist()
    ]
    return pa.array(texts, pa.string())
