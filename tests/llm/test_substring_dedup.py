import os
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slackwater.llm import suffix_sort
from slackwater.llm.substring_dedup import remove_repeated_substrings
from slackwater.llm.suffix_sort import sort_suffixes
from tests.llm.corpus import documents, id_sort_key, edge_case_rows, prose


def brute_force(rows, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_keys = {}
    for doc_id, text in sorted(texts, key=lambda row: id_sort_key(row[0])):
        for start in range(len(text) - length + 1):
            first_doc_keys.setdefault(text[start : start + length], id_sort_key(doc_id))
    for doc_id, text in texts:
        mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if first_doc_keys[text[start : start + length]] < id_sort_key(doc_id):
                mask[start : start + length] = b"\1" * length
        runs = [
            list(run)
            for is_dup, run in groupby(range(len(text)), mask.__getitem__)
            if is_dup
        ]
        spans = tuple((run[0], run[-1] + 1) for run in runs)
        yield doc_id, len(text), spans, bytes(
            b for b, is_dup in zip(text, mask) if not is_dup
        )


def assert_matches_brute_force(spark, rows, length, **options):
    docs = documents(spark, rows, extra=("address", "kept", "removed"))
    result = remove_repeated_substrings(docs, length, **options).collect()
    actual = [
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.removed)), bytes(r.kept))
        for r in result
    ]
    assert Counter(actual) == Counter(brute_force(rows, length))


def assert_suffixes_sorted(text, depth, n_buckets, **options):
    starts = np.arange(max(len(text) - depth + 1, 0))
    data = np.frombuffer(text, np.uint8)
    depths = np.full(len(starts), depth)
    order, lcp_array = sort_suffixes(
        data, starts, depths, starts % n_buckets, **options
    )
    suffixes = [(start % n_buckets, text[start : start + depth]) for start in order]
    assert sorted(order) == list(starts) and suffixes == sorted(suffixes)
    for prev, curr, lcp in zip(suffixes, suffixes[1:], lcp_array[1:]):
        assert lcp == (prev[0] == curr[0]) * len(
            os.path.commonprefix([prev[1], curr[1]])
        )


@settings(deadline=None)
@given(st.text("ab\0", max_size=120), st.integers(1, 12), st.integers(1, 3))
def test_sort_suffixes_returns_sorted_order_and_lcp_array(text, depth, n_buckets):
    assert_suffixes_sorted(text.encode(), depth, n_buckets)


def test_sort_suffixes_retries_on_hash_collision(monkeypatch):
    attempts, mergesort = [], suffix_sort._mergesort
    monkeypatch.setattr(
        suffix_sort, "_mergesort", lambda *a: attempts.append(1) or mergesort(*a)
    )
    rng = random.Random(3)
    for _ in range(20):
        assert_suffixes_sorted(bytes(rng.choices(b"abc", k=60)), 8, 1, modulus=251)
    assert len(attempts) > 20


def test_edge_case_rows_match_brute_force(spark):
    assert_matches_brute_force(spark, edge_case_rows(), 50)


def test_handles_repeated_passages_overlaps_and_document_boundaries(spark):
    rng = random.Random(4)
    texts = [prose(rng, 120) for _ in range(40)]
    for i in range(150):
        source = rng.choice(texts)
        start = rng.randrange(300)
        excerpt = source[start : start + rng.choice([45, 49, 50, 51, 75, 200])]
        texts.append(
            prose(rng, i % 9) + excerpt + rng.choice(texts)[: rng.randrange(120)]
        )
    texts += [
        texts[0][-30:] + texts[1][:30],
        "ab" * 4000,
        "x" + "ab" * 30,
        "a" * 70_000,
        "a" * 50,
    ]
    rng.shuffle(texts)
    assert_matches_brute_force(spark, list(enumerate(texts)), 50, block_bytes=20_000)


@pytest.mark.parametrize("length", [2, 9, 14])
def test_finds_all_matches_with_skewed_anchors(spark, length):
    rng = random.Random(length)
    texts = [
        "".join(rng.choices("ab", [3, 1], k=rng.randrange(90))) for _ in range(900)
    ]
    rows = [(i // 2, text) for i, text in enumerate(texts)]
    assert_matches_brute_force(spark, rows, length, block_bytes=6000, crowd=255)


def test_documents_are_shuffled_once(spark, tmp_path):
    documents(spark, edge_case_rows()).write.parquet(str(tmp_path / "docs"))
    result = remove_repeated_substrings(spark.read.parquet(str(tmp_path / "docs")))
    result.collect()
    final_plan = (
        result._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    )
    assert final_plan.count("FileScan") == 1


def test_empty_input_returns_no_rows(spark):
    assert_matches_brute_force(spark, [], 50)
