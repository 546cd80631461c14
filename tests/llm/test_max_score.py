import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from slackwater.llm import max_score
from slackwater.llm.max_score import MaxScore, quantise, top_k_search

SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force(queries, candidates, k):
    for query_id, query in queries:
        others = (
            (vec_id, vector) for vec_id, vector in candidates if vec_id != query_id
        )
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), i) for i, vector in others
        )
        for rank, (negated_score, vec_id) in enumerate(ranked[:k], 1):
            yield query_id, rank, vec_id, -negated_score


def search(spark, queries, candidates, k, **options):
    input_dfs = (
        spark.createDataFrame(rows, SCHEMA).withColumns(
            {"shard": lit(0), "score": lit("x")}
        )
        for rows in (queries, candidates)
    )
    return sorted(top_k_search(*input_dfs, k, **options).collect())


@pytest.mark.parametrize(
    "values", [range(-30, 30), [-1, 0, 1], [0] * 12 + [1, 9], [-(10**6), 3, 10**6]]
)
def test_results_match_brute_force(spark, values):
    rng = random.Random(15)
    rows = [(vec_id, rng.choices(values, k=12)) for vec_id in range(-100, 500)]
    actual = search(spark, rows[::10], rows, 7, shard_size=200, block_size=25)
    assert actual == list(brute_force(rows[::10], rows, 7))


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [1, 2]),
        (2, []),
        (3, [0, 0, 0]),
        (4, [-5]),
        (5, [1] * 3000),
        (6, [0, 2**50]),
    ]
    rows = valid_rows + [(None, [1]), (7, None), (8, [1, None]), (1, [1, 2]), (4, [9])]
    assert search(spark, rows, rows, 20) == list(
        brute_force(valid_rows, valid_rows, 20)
    )


@pytest.mark.parametrize("large", [127, 128, 1447, 4097, 2**25 + 1, 2**29 + 1])
def test_large_ids_and_scores_do_not_lose_precision(spark, large):
    rng = random.Random(large)
    vectors = [
        rng.choices([large, -large], k=3) + [rng.randint(-2, 2)] for _ in range(150)
    ]
    rows = list(enumerate(vectors, 2**62))
    assert search(spark, rows[::10], rows, 5) == list(brute_force(rows[::10], rows, 5))


def test_handles_small_and_empty_shards_caused_by_long_vectors(spark, monkeypatch):
    monkeypatch.setattr(max_score, "MAX_PACK_COMPONENTS", 2)
    rows = [(vec_id, [vec_id % 3, 1, -vec_id]) for vec_id in range(12)]
    assert search(spark, rows, rows, 4) == list(brute_force(rows, rows, 4))


def test_prunes_most_postings_of_low_weight_terms():
    rng = np.random.default_rng(16)
    postings = rng.integers(0, 10, (20, 20_000))
    weights = np.array([[100, 100] + [1] * 18])
    searcher = MaxScore(np.array([-1]), weights, k=5, floor=-1)
    searcher.search(np.arange(20_000), postings)
    assert list(searcher.hits[2]) == sorted((weights @ postings)[0], reverse=True)[:5]
    assert searcher.postings_read < postings.size / 5


def test_quantise_rounds_down_and_rejects_non_finite_values(spark):
    vectors = [[0.5, -0.001], [math.nan], [-math.inf], [1.0, None], None]
    vectors_df = spark.createDataFrame(
        [(vector,) for vector in vectors], "vector array<float>"
    )
    actual = [
        row[0] for row in vectors_df.select(quantise(col("vector"), 64)).collect()
    ]
    assert actual == [[32, -1], None, None, None, None]


def test_empty_input_returns_no_rows(spark):
    assert search(spark, [], [(1, [1])], 3) == search(spark, [(1, [1])], [], 3) == []
