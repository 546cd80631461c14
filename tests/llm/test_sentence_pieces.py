import random
from collections import Counter
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from slackwater.llm.reports import PIECE_MODEL_FILE, resolve_tokenizer_path
from slackwater.llm.sentence_pieces import (
    PieceModel,
    Segmenter,
    decode_pieces,
    encode_pieces,
)
from tests.llm.corpus import documents, edge_case_rows, prose


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(resolve_tokenizer_path(PIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def segmenter(model):
    return Segmenter(model)


@pytest.fixture(scope="module")
def scores(model):
    return {
        model.surfaces[piece_id].decode(): score
        for piece_id, score in model.scores.items()
    }


@settings(deadline=None)
@given(st.text("ethinsé .", min_size=1, max_size=25))
def test_segmentation_has_maximum_score(model, segmenter, scores, text):
    @cache
    def best_score(suffix):
        prefixes = (
            suffix[:end] for end in range(1, len(suffix) + 1) if suffix[:end] in scores
        )
        return max(
            (scores[prefix] + best_score(suffix[len(prefix) :]) for prefix in prefixes),
            default=0,
        )

    ids, _ = segmenter.encode(pa.array([text]))
    assert sum(model.scores[piece_id] for piece_id in ids) == pytest.approx(
        best_score(" " + text)
    )


def test_unigram_encoding_matches_sentencepiece(model, tmp_path):
    proto = ModelProto.FromString(
        Path(resolve_tokenizer_path(PIECE_MODEL_FILE)).read_bytes()
    )
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece_id, score in model.scores.items():
        proto.pieces[piece_id].score = score
    path = tmp_path / "unigram.model"
    path.write_bytes(proto.SerializeToString())
    encoder = Segmenter(PieceModel.load(str(path)))
    reference = SentencePieceProcessor(str(path))
    rng = random.Random(10)
    for text in [prose(rng, 8) for _ in range(100)] + ["  a\U0001f9ff\nb  c "]:
        ids = encoder.encode(pa.array([text]))[0].tolist()
        expected = reference.encode(text)
        # Compare sorted ids because reordered pieces tie on score, e.g. "ni|nini" and "nini|ni".
        assert sorted(ids) == sorted(expected) and reference.decode(ids) == text


def test_edge_case_rows_round_trip(spark, model):
    encoded_df = encode_pieces(
        documents(spark, edge_case_rows(), extra=("ids",)), model
    )
    decoded = decode_pieces(
        encoded_df.withColumn("text", encoded_df.doc_id), model
    ).collect()
    expected = Counter((doc_id, text or "") for doc_id, text in edge_case_rows())
    assert Counter((row.doc_id, row.text) for row in decoded) == expected
    reference = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(PIECE_MODEL_FILE)
    )
    assert all(reference.decode(row.ids) == row.text for row in decoded)


def test_invalid_ids_decode_to_replacement_characters(spark, model):
    rows = [(1, None), (2, [1, 2]), (3, [None, -5, 10**6]), (4, [model.byte_ids[0xFF]])]
    decoded_df = decode_pieces(
        spark.createDataFrame(rows, "doc_id bigint, ids array<int>"), model
    )
    assert [row.text for row in sorted(decoded_df.collect())] == ["", "", "�" * 3, "�"]


def test_empty_input_returns_no_rows(spark, model):
    assert decode_pieces(encode_pieces(documents(spark, []), model), model).count() == 0
