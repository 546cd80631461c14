"""Exact top-k inner product search using the MaxScore algorithm over shards.

A vector's dimensions are its terms and its components are their impacts. Candidates are partitioned
into shards and queries into blocks, both of bounded size, and each is packed once into a single
compact row. Each block searches each shard, and only the top ``k`` per query and shard are merged.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
)

from slackwater.llm.arrays import run_start_mask, concat_ranges, find_runs
from slackwater.operators.reuse import checkpoint_to_storage
from slackwater.session import get_shuffle_partitions

HIT_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
PACK_SCHEMA = "pack int, ids binary, dtype string, components binary"
# Shards and blocks hold fewer vectors at high dimensions, which keeps task memory bounded.
MAX_PACK_COMPONENTS = 1 << 22
QUERY_BATCH_SIZE = 256
MAX_SEGMENT = 4096
# A random-access probe costs far more than a sequential posting read. Non-essential terms may
# therefore add at most 1 / THRESHOLD_PARTS of the threshold, which leaves few candidates to probe.
THRESHOLD_PARTS = 8


def quantise(vector: Column, scale: int) -> Column:
    """Apply ``floor(scale * x)`` to each component; return null if any is null or non-finite."""
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    all_finite = forall(scaled, lambda x: F.abs(x) < math.inf)
    return when(all_finite, transform(scaled, lambda x: F.floor(x)))


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shard_size: int = 16_384,
    block_size: int = 1024,
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product, or all if there are fewer.

    Both inputs have ``vec_id`` and an integer ``vector``; other columns are ignored. The result has
    ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. Ties go to the smaller id, and a
    query never matches its own id.

    Rows with a null id, vector or component are dropped. Shorter or empty vectors are zero-padded.
    Rows are deduplicated by id, keeping the smallest vector. If either input is empty, so is the
    result. Scores are exact; a reported score that overflows 64 bits raises an error.
    """
    if min(k, shard_size, block_size) < 1:
        raise ValueError("k, shard_size and block_size must be positive")
    blocks = _build_packs(queries, block_size)
    shards = _build_packs(candidates, shard_size)
    query_groups = _replicate_to_grid(blocks.rows, "block", "shard", shards.count)
    candidate_groups = _replicate_to_grid(shards.rows, "shard", "block", blocks.count)
    hits = query_groups.cogroup(candidate_groups).applyInArrow(
        lambda block, shard: _search_cell(block, shard, k), HIT_SCHEMA
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = hits.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k)


class MaxScore:
    """Search one shard for a batch of queries, in ascending order of candidate id.

    A query's threshold is its k-th best score so far. Its terms are sorted by their score upper
    bounds. The lowest terms, whose combined bound is far below the threshold, are non-essential:
    they never generate candidates, and are probed only while a candidate can still reach the top k.
    """

    def __init__(self, query_ids: np.ndarray, weights: np.ndarray, k: int, floor: int):
        self.query_ids = query_ids
        self.weights = weights
        self.k = k
        self.threshold = np.full(len(weights), floor, weights.dtype)
        # The current top-k hits, as arrays of query index, candidate id and score.
        self.hits = (
            np.zeros(0, np.int64),
            np.zeros(0, np.int64),
            np.zeros(0, weights.dtype),
        )
        self.postings_read = 0

    def search(self, ids: np.ndarray, postings: np.ndarray) -> None:
        """Scan ``postings[term, candidate]`` in segments that grow as thresholds stabilise."""
        start = 0
        while start < len(ids):
            end = start + min(max(start, 2 * self.k), MAX_SEGMENT)
            self._search_segment(
                ids[start:end], np.ascontiguousarray(postings[:, start:end])
            )
            start = end

    def _search_segment(self, ids: np.ndarray, postings: np.ndarray) -> None:
        weights = self.weights
        bounds = np.maximum(
            weights * postings.max(axis=1), weights * postings.min(axis=1)
        ).clip(0)
        term_order = np.argsort(bounds, axis=1)
        # Column n is the cumulative upper bound of a query's n lowest-bound terms.
        cum_bounds = np.zeros((len(weights), len(postings) + 1), weights.dtype)
        cum_bounds[:, 1:] = np.take_along_axis(bounds, term_order, axis=1).cumsum(
            axis=1
        )
        pivot = (cum_bounds[:, 1:] <= self.threshold[:, None] // THRESHOLD_PARTS).sum(
            axis=1
        )
        is_essential = np.argsort(term_order, axis=1) >= pivot[:, None]

        # All queries share a single pass over the postings that are essential to any of them.
        essential_terms = np.flatnonzero(is_essential.any(axis=0))
        partial = (weights * is_essential)[:, essential_terms] @ postings[
            essential_terms
        ]
        self.postings_read += len(essential_terms) * len(ids)

        cutoffs = self.threshold[:, None] - cum_bounds
        query, pos = np.nonzero(
            partial > np.take_along_axis(cutoffs, pivot[:, None], axis=1)
        )
        score = partial[query, pos]
        remaining = pivot[query]
        hits = [self.hits]
        while len(query):
            done = remaining == 0
            hits.append((query[done], ids[pos[done]], score[done]))
            query = query[~done]
            pos = pos[~done]
            score = score[~done]
            remaining = remaining[~done]
            remaining -= 1
            term = term_order[query, remaining]
            score = score + weights[query, term] * postings[term, pos]
            self.postings_read += len(term)
            keep = np.flatnonzero(score > cutoffs[query, remaining])
            query = query[keep]
            pos = pos[keep]
            score = score[keep]
            remaining = remaining[keep]
        self._keep_best(*map(np.concatenate, zip(*hits)))

    def _keep_best(
        self, query: np.ndarray, vec_id: np.ndarray, score: np.ndarray
    ) -> None:
        order = np.lexsort([vec_id, -score, query])
        order = order[vec_id[order] != self.query_ids[query[order]]]
        rank = concat_ranges(1, find_runs(run_start_mask(query[order]))[1])
        kth = order[rank == self.k]
        top_k = order[rank <= self.k]
        self.threshold[query[kth]] = score[kth]
        self.hits = (query[top_k], vec_id[top_k], score[top_k])


class _Packs(NamedTuple):
    """Rows of ``PACK_SCHEMA`` with pack ids in ``[0, count)``. Empty packs have no row."""

    rows: DataFrame
    count: int


def _build_packs(df: DataFrame, size: int) -> _Packs:
    """Hash-partition the valid vectors by id into packs of about ``size`` vectors."""
    typed = df.select(col("vec_id").cast("bigint"), col("vector").cast("array<bigint>"))
    valid = typed.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    vectors = checkpoint_to_storage(
        valid.groupBy("vec_id").agg(F.min("vector").alias("vector")), "vectors"
    )
    num_vectors, num_terms = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    size = min(size, math.ceil(MAX_PACK_COMPONENTS / (num_terms or 1)))
    num_packs = max(1, math.ceil(num_vectors / size))
    bucketed = vectors.withColumn("pack", pmod(F.hash("vec_id"), lit(num_packs)))
    return _Packs(
        bucketed.groupBy("pack").applyInArrow(_pack_vectors, PACK_SCHEMA), num_packs
    )


def _replicate_to_grid(
    packs: DataFrame, axis: str, other_axis: str, replicas: int
) -> GroupedData:
    """Place each pack on ``axis`` by its pack id and replicate it along ``other_axis``."""
    replica_ids = explode(sequence(lit(0), lit(replicas - 1)))
    cells = packs.withColumnRenamed("pack", axis).withColumn(other_axis, replica_ids)
    # Fix the partition count: coalescing partitions by byte size would ignore the search cost.
    repartitioned = cells.repartition(
        get_shuffle_partitions(packs.sparkSession), "block", "shard"
    )
    return repartitioned.groupBy("block", "shard")


def _pack_vectors(vectors: pa.Table) -> pa.Table:
    """Pack vectors into one row of sorted ids and term-major components in the narrowest dtype."""
    vectors = vectors.sort_by("vec_id")
    matrix = _to_padded_matrix(vectors["vector"])
    dtype = np.min_scalar_type(-min(_max_magnitude(matrix) + 1, 2**63))
    return pa.table(
        {
            "pack": vectors["pack"][:1],
            "ids": [vectors["vec_id"].to_numpy().tobytes()],
            "dtype": [dtype.str],
            "components": [matrix.T.astype(dtype).tobytes()],
        }
    )


def _unpack_vectors(packed: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a pack's ids and its components as a ``[term, vector]`` matrix."""
    (pack,) = packed.to_pylist()
    ids = np.frombuffer(pack["ids"], np.int64)
    return ids, np.frombuffer(pack["components"], pack["dtype"]).reshape(-1, len(ids))


def _search_cell(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    results = [np.zeros((3, 0), np.int64)]
    if len(block) and len(shard):
        (query_ids, weights), (ids, postings) = _unpack_vectors(block), _unpack_vectors(
            shard
        )
        dims = min(len(weights), len(postings))
        # Every score and every partial sum lies strictly between -limit and limit.
        limit = (
            dims * _max_magnitude(weights[:dims]) * _max_magnitude(postings[:dims]) + 1
        )
        dtype = _select_exact_dtype(2 * limit)
        weights = weights[:dims].T.astype(dtype, "C")
        postings = postings[:dims].astype(dtype)
        for start in range(0, len(query_ids), QUERY_BATCH_SIZE):
            batch = slice(start, start + QUERY_BATCH_SIZE)
            searcher = MaxScore(query_ids[batch], weights[batch], k, floor=-limit)
            searcher.search(ids, postings)
            query, vec_id, score = searcher.hits
            results.append(
                np.array([searcher.query_ids[query], vec_id, score.astype(np.int64)])
            )
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


def _select_exact_dtype(limit: int) -> type:
    """Return the fastest dtype that represents every integer up to ``limit`` exactly."""
    exact_bits = {np.float32: 24, np.float64: 53, np.int64: 63}
    return next(
        (dtype for dtype, bits in exact_bits.items() if limit < 2**bits), object
    )


def _to_padded_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert the vectors to a zero-padded matrix with one row per vector."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _max_magnitude(values: np.ndarray) -> int:
    return max(int(values.max(initial=1)), -int(values.min(initial=0)))
