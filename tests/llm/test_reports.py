"""Validate reports on the sample tables against SQL, brute-force results or held-out labels."""

import hashlib
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from slackwater.llm import reports, reports_sql
from tests.datasets import assert_same_rows, collect_rows
from tests.llm import test_pii, test_secret_scan, test_simhash, test_substring_dedup


@pytest.fixture(scope="module")
def texts(sample):
    return dict(
        collect_rows(pq.read_table(f"{sample.path}/documents.parquet").select([0, 1]))
    )


def sha256(content):
    return hashlib.sha256(content).hexdigest()


@pytest.mark.parametrize(
    "report, table, statement",
    [
        (reports.exact_copies, "documents", reports_sql.EXACT_DUPLICATES),
        (reports.nearest_vectors, "embeddings", reports_sql.NEAREST_VECTORS),
    ],
    ids=["exact_copies", "nearest_vectors"],
)
def test_report_matches_reference_sql(spark, sample, report, table, statement):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{sample.path}/{table}.parquet'"
        )
        assert_same_rows(
            report(spark, sample.path), connection.sql(statement).to_arrow_table()
        )


def test_repeated_passages_match_brute_force(spark, sample, texts):
    expected = [
        (doc_id, size, size - len(deduped), len(spans), sha256(deduped))
        for doc_id, size, spans, deduped in test_substring_dedup.brute_force(
            texts.items(), 50
        )
    ]
    assert_same_rows(reports.repeated_passages(spark, sample.path), expected)


def test_near_duplicates_match_brute_force(spark, sample, texts):
    fingerprints = {
        doc_id: test_simhash.fingerprint(text) for doc_id, text in texts.items()
    }
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    component_ids = test_simhash.brute_force_components(fingerprints, edges)
    expected = [
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert_same_rows(reports.near_copies(spark, sample.path), expected)


def test_packed_pieces_match_reference_tokenizer(spark, sample, texts):
    tokenizer = Tokenizer.from_file(
        reports.resolve_tokenizer_path(reports.BYTE_BPE_FILE)
    )
    ids_by_doc = {
        doc_id: tokenizer.encode(text or "").ids + [0] for doc_id, text in texts.items()
    }
    sequence_lengths = Counter()
    for piece in collect_rows(reports.packed_pieces(spark, sample.path)):
        token_ids = np.array(ids_by_doc[piece.doc_id], "<u4")
        assert piece.ids_crc32 == zlib.crc32(token_ids[piece.start :][: piece.length])
        assert (
            piece.doc_tokens == len(token_ids) and piece.offset + piece.length <= 1024
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        sequence_lengths.total()
        == sum(map(len, ids_by_doc.values()))
        > 0.99 * 1024 * len(sequence_lengths)
    )


def test_quality_scores_predict_held_out_labels(spark, sample, texts):
    labels = dict(
        collect_rows(pq.read_table(f"{sample.path}/labels.parquet").select([0, 1]))
    )
    scored = collect_rows(reports.quality_scores(spark, sample.path))
    assert sorted(row.doc_id for row in scored) == sorted(texts)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored
    )
    eval_rows = [
        row for row in scored if row.held_out and labels.get(row.doc_id) is not None
    ]
    assert np.mean([row.predicted == labels[row.doc_id] for row in eval_rows]) >= 0.9


@pytest.mark.parametrize(
    "report, by_rule, kinds",
    [
        (reports.leaked_secrets, test_secret_scan.by_rule, ["assign", "access", "hex"]),
        (reports.personal_data, test_pii.by_rule, ["email", "ip", "card", "phone"]),
    ],
    ids=["leaked_secrets", "personal_data"],
)
def test_span_reports_match_rules_without_python_udfs_or_shuffles(
    spark, sample, texts, capsys, report, by_rule, kinds
):
    result_df = report(spark, sample.path)
    result_df.explain()
    assert not re.search("Exchange|Python|Arrow|Pandas", capsys.readouterr().out)
    assert result_df.columns == [
        "doc_id",
        *(f"n_{kind}" for kind in kinds),
        "base_sha256",
        "spans",
    ]
    for doc_id, *counts, digest, reported_spans in collect_rows(result_df):
        spans = sorted(
            by_rule(texts[doc_id] or ""), key=lambda span: kinds.index(span[0])
        )
        if report is reports.leaked_secrets:
            spans.sort(key=lambda span: span[1])
        labels = ["{}:{}:{}".format(*span) for span in spans]
        assert counts == [sum(span[0] == kind for span in spans) for kind in kinds]
        assert digest == sha256(",".join(labels).encode())
        assert [
            label for label in reported_spans.split(",") if label in labels
        ] == labels


def test_piece_round_trip(spark, sample, texts):
    decoded_df = reports.piece_round_trip(spark, sample.path).select(
        "doc_id", "decoded_sha256"
    )
    expected = [
        (doc_id, sha256((text or "").encode())) for doc_id, text in texts.items()
    ]
    assert_same_rows(decoded_df, expected)
