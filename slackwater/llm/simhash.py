"""Near-duplicate detection using SimHash fingerprints and sharded BK-trees.

If 64 bits are split into ``b`` blocks, two fingerprints within Hamming distance ``r`` match on at
least ``b - r`` of them. Each choice of ``b - r`` blocks defines a mask, and the masked bits hash a
fingerprint to a bucket (``cell``) that holds all its neighbours under that mask. Each bucket is
split into shards of bounded size, and each shard builds a forest of BK-trees and queries it
locally. If a bucket has several shards, their forests are also broadcast to the other shards, or
shuffled if they are too large to broadcast.
"""

import math
from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    length,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from slackwater.llm.bk_trees import BITS, Forest
from slackwater.llm.components import EDGE_SCHEMA, UnionFind, connected_components
from slackwater.llm.documents import filter_by_row_keys, row_key, select_texts
from slackwater.llm.skew import salted_lookup
from slackwater.operators.reuse import checkpoint_to_storage

SHINGLE_SEED = 42
SHINGLES_PER_BATCH = 1 << 15
FINGERPRINTS_PER_TREE = 256
MAX_BROADCAST_BYTES = 32 << 20
SEARCH_COLUMNS = ("mask", "nodes", "edges", "probes")
FOREST_SCHEMA = (
    "mask bigint, cell bigint, shard int, shards int, nodes binary, edges binary"
)


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of a text: the bits set in over half of its word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = zip(
        *(islice(words, skip, None) for skip in range(min(shingle_words, len(words))))
    )
    hashes = (
        xxhash.xxh64_digest(b" ".join(shingle), SHINGLE_SEED) for shingle in shingles
    )
    bit_votes = np.zeros(BITS, np.int64)
    while digests := b"".join(islice(hashes, SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, BITS)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(bits)
    return int.from_bytes(np.packbits(bit_votes > 0), "big", signed=True)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_size: int = 50_000,
) -> DataFrame:
    """Cluster documents by transitively linking fingerprints at most ``max_distance`` bits apart.

    Returns one row per input row with ``doc_id``, the 64-bit ``fingerprint``, and ``component_id``,
    the smallest id in the cluster. Other input columns are ignored.

    Null and empty texts have fingerprint zero and are matched like any other. Long texts are not
    truncated. Duplicate rows are preserved, and ``component_id`` is null only if every id in the
    cluster is null. Empty input returns no rows.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    members = checkpoint_to_storage(
        _assign_groups(fingerprints, max_distance, shard_size), "near-copies"
    )
    component_ids = members.groupBy("group").agg(
        F.min("row_key.doc_id").alias("component_id")
    )
    labeled = salted_lookup(members, component_ids, ["group"], spread_by="row_key")
    return labeled.select("row_key.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_size: int = 50_000,
) -> DataFrame:
    """Keep one full row with the smallest id from each ``find_near_duplicates`` cluster."""
    members = _assign_groups(
        _compute_fingerprints(docs, shingle_words), max_distance, shard_size
    )
    return filter_by_row_keys(
        docs, members.groupBy("group").agg(F.min("row_key").alias("row_key"))
    )


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Return edges that connect ``fingerprint`` values within Hamming distance ``max_distance``.

    Each search reduces its matches to star graphs, which preserves the connected components
    without emitting every pair in a dense cluster.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must lie between 0 and {BITS - 1}")
    distinct = checkpoint_to_storage(
        fingerprints.select("fingerprint").distinct(), "distinct-fingerprints"
    )
    count = distinct.count()
    # Buckets average half a shard, so only skewed buckets need multiple shards.
    num_buckets = max(1, math.ceil(2 * count / shard_size))
    masks = array(
        *(lit(mask).cast("bigint") for mask in block_masks(max_distance, count))
    )
    masked = distinct.select("fingerprint", explode(masks).alias("mask"))
    bucket_key = col("fingerprint").bitwiseAND(col("mask"))
    bucketed = masked.withColumn("cell", pmod(xxhash64(bucket_key), lit(num_buckets)))
    shard_counts = bucketed.groupBy("mask", "cell").agg(
        ceil(F.count("*") / shard_size).cast("int").alias("shards")
    )
    sharded = salted_lookup(
        bucketed, shard_counts, ["mask", "cell"], spread_by="fingerprint"
    ).withColumn("shard", pmod(F.hash("fingerprint"), col("shards")))
    shard_forests = sharded.groupBy("mask", "cell", "shard").applyInArrow(
        _build_forest, FOREST_SCHEMA
    )
    forests = checkpoint_to_storage(shard_forests, "bk-trees")
    local_searches = forests.withColumn("probes", col("nodes"))
    searches = local_searches.select(*SEARCH_COLUMNS).union(
        _pair_shards(forests).select(*SEARCH_COLUMNS)
    )
    return searches.mapInArrow(
        lambda batches: _search_forests(batches, max_distance), EDGE_SCHEMA
    )


def block_masks(max_distance: int, count: int) -> list[int]:
    """Return signed bitmasks such that fingerprints within ``max_distance`` match on at least one.

    Larger fingerprint counts use more and wider masks to keep the trees small.
    """
    target_bits = math.log2(max(count / FINGERPRINTS_PER_TREE, 1))
    matching_blocks = next(
        (n for n in (1, 2) if BITS * n / (max_distance + n) >= target_bits), 3
    )
    num_blocks = min(max_distance + matching_blocks, BITS)
    block_bits = [
        sum(1 << bit for bit in range(block, BITS, num_blocks))
        for block in range(num_blocks)
    ]
    masks = [
        sum(subset) for subset in combinations(block_bits, num_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @arrow_udf("bigint")
    def fingerprint(texts: pa.Array) -> pa.Array:
        fingerprints = [
            simhash(text.as_py(), shingle_words)
            for text in texts.cast(pa.large_binary())
        ]
        return pa.array(fingerprints, pa.int64())

    df = (
        select_texts(docs)
        .select(row_key(), fingerprint("text"))
        .toDF("row_key", "fingerprint")
    )
    return checkpoint_to_storage(df, "fingerprints")


def _assign_groups(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Add a ``group`` column with the smallest fingerprint in each row's connected component."""
    components = connected_components(
        find_hamming_edges(fingerprints, max_distance, shard_size)
    )
    components = components.withColumnRenamed("node", "fingerprint")
    joined = salted_lookup(
        fingerprints, components, ["fingerprint"], spread_by="row_key", how="left"
    )
    return joined.select(
        "row_key", "fingerprint", coalesce("parent", "fingerprint").alias("group")
    )


def _pair_shards(forests: DataFrame) -> DataFrame:
    """Join each forest to the ``probes`` of every later shard in its bucket.

    Hamming distance is symmetric, so each pair of shards is searched in only one direction.
    """
    build_side = forests.filter(col("shard") + 1 < col("shards"))
    probe_side = forests.filter(col("shard") > 0).select(
        "mask", "cell", col("shard").alias("prober"), col("nodes").alias("probes")
    )
    build_bytes = (
        build_side.agg(F.sum(length("nodes") + length("edges"))).first()[0] or 0
    )
    if build_bytes <= MAX_BROADCAST_BYTES:
        return probe_side.join(broadcast(build_side), ["mask", "cell"]).filter(
            "shard < prober"
        )
    build_side = build_side.withColumn(
        "prober", explode(sequence(col("shard") + 1, col("shards") - 1))
    )
    probe_side = probe_side.withColumn(
        "shard", explode(sequence(lit(0), col("prober") - 1))
    )
    return build_side.join(
        probe_side.hint("merge"), ["mask", "cell", "shard", "prober"]
    )


def _build_forest(shard: pa.Table) -> pa.Table:
    mask = np.uint64(shard["mask"][0].as_py() % 2**BITS)
    forest = Forest.build(shard["fingerprint"].to_numpy().view(np.uint64), mask)
    row = shard.select(["mask", "cell", "shard", "shards"]).slice(0, 1)
    row = row.append_column("nodes", pa.array([forest.nodes.tobytes()]))
    return row.append_column("edges", pa.array([forest.edges.tobytes()]))


def _search_forests(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_struct_array():
            nodes, edges, probes = (
                np.frombuffer(row[name].as_py(), np.uint64)
                for name in ("nodes", "edges", "probes")
            )
            forest = Forest(np.uint64(row["mask"].as_py() % 2**BITS), nodes, edges)
            union_find = UnionFind(np.concatenate([probes, nodes]).view(np.int64))
            for probe_idx, node_idx in forest.search(probes, radius):
                union_find.unite(probe_idx, len(probes) + node_idx)
            yield union_find.links()
