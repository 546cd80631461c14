import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from slackwater.llm.reports import BYTE_BPE_FILE, resolve_tokenizer_path
from tests.llm.corpus import documents, junk, edge_case_rows, prose

RNG = random.Random(22)
CLEAN_DOCS = {doc_id: prose(RNG, 150) for doc_id in range(100, 160)}
JUNK_DOCS = {doc_id: junk(RNG, 150) for doc_id in range(200, 240)}
# The email address is synthetic.
PII_TEXT = prose(RNG, 80) + " Write to kim@example.org today."
DUPLICATE_DOCS = {
    300: CLEAN_DOCS[100].replace(" ", "", 1),
    301: CLEAN_DOCS[101].lower(),
    302: PII_TEXT,
}
EXTRA_COLUMNS = ("n_chars", "score", "row_key", "spans", "ids", "a.b")


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    texts = CLEAN_DOCS | JUNK_DOCS | DUPLICATE_DOCS
    labels = {
        "doc_id": [*CLEAN_DOCS, *JUNK_DOCS],
        "quality": np.int32([1] * len(CLEAN_DOCS) + [0] * len(JUNK_DOCS)),
    }
    pq.write_table(pa.table(labels), folder / "labels.parquet")
    docs = pa.table({"doc_id": list(texts), "text": list(texts.values())})
    pq.write_table(docs, folder / "documents.parquet")
    return str(folder)


def test_sequences_contain_each_clean_document_once_with_pii_redacted(spark, tables):
    ids_by_doc = defaultdict(list)
    for piece in sorted(corpus_pipeline.run(spark, tables).collect()):
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_BPE_FILE))
    decoded = {doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in ids_by_doc.items()}
    assert decoded == CLEAN_DOCS | {302: PII_TEXT.replace("kim@example.org", "[EMAIL]")}


@pytest.mark.parametrize(
    "name, copies_of_repeated_row, null_texts",
    [("quality", 2, 0), ("exact_dedup", 1, 0), ("near_dedup", 1, 1), ("pii", 2, 2)],
)
def test_stage_handles_edge_case_rows_and_preserves_columns(
    spark, tables, name, copies_of_repeated_row, null_texts
):
    docs_df = documents(spark, edge_case_rows(), extra=EXTRA_COLUMNS)
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, tables)
    assert result_df.columns == docs_df.columns
    rows = [tuple(row[:2]) for row in result_df.collect()]
    assert set(rows) <= set(edge_case_rows()) and 8 in dict(rows)
    assert sum(doc_id == 4 for doc_id, _ in rows) == copies_of_repeated_row
    assert sum(text is None for _, text in rows) == null_texts


def test_packing_handles_edge_case_rows(spark, tables):
    pieces_df = corpus_pipeline.pack(
        spark, documents(spark, edge_case_rows(), extra=EXTRA_COLUMNS), tables
    )
    assert pieces_df.filter("start = 0").count() == len(edge_case_rows())


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(pa.table({"doc_id": pa.array([], pa.int64())}), tmp_path / name)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
