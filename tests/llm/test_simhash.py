import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from slackwater.llm import simhash
from slackwater.llm.bk_trees import Forest
from slackwater.llm.components import EDGE_SCHEMA, connected_components
from slackwater.llm.simhash import (
    block_masks,
    drop_near_duplicates,
    find_hamming_edges,
    find_near_duplicates,
)
from tests.llm.corpus import documents, id_sort_key, edge_case_rows, prose

CONFLICTING_COLUMNS = ("fingerprint", "group", "row_key", "component_id")


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return {node: min(members) for node, members in components.items()}


def brute_force_hamming_pairs(values, max_distance):
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def generate_clustered_fingerprints(seed, count):
    """Generate clusters of similar fingerprints by randomly flipping bits of earlier values."""
    rng = random.Random(seed)
    fingerprints = [rng.getrandbits(64) for _ in range(count // 20)] + [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return np.array(fingerprints, np.uint64)


def near_copies():
    rng = random.Random(5)
    rows = edge_case_rows() + [(20, "ONE Two"), (21, "one\ttwo"), (22, "É")]
    for _ in range(8):
        words = prose(rng, 400).split(" ")
        for _ in range(6):
            words[rng.randrange(len(words))] = "edited"
            rows.append((1000 - len(rows), " ".join(words)))
    fingerprints = [fingerprint(text) for _, text in rows]
    component_ids = brute_force_components(
        set(fingerprints), brute_force_hamming_pairs(set(fingerprints), 3)
    )
    canonical_ids = {}
    for (doc_id, _), value in sorted(
        zip(rows, fingerprints), key=lambda pair: id_sort_key(pair[0][0])
    ):
        canonical_ids.setdefault(component_ids[value], doc_id)
    return (
        rows,
        [
            (row[0], value, canonical_ids[component_ids[value]])
            for row, value in zip(rows, fingerprints)
        ],
        canonical_ids,
    )


def test_duplicate_groups_match_brute_force(spark):
    rows, expected, canonical_ids = near_copies()
    result = find_near_duplicates(
        documents(spark, rows, extra=CONFLICTING_COLUMNS)
    ).collect()
    assert Counter(
        (i, value % 2**64, canonical_id) for i, value, canonical_id in result
    ) == Counter(expected)
    assert len(canonical_ids) < len({value for _, value, _ in expected})


def test_deduplication_keeps_one_complete_row_per_group(spark):
    rows, _, canonical_ids = near_copies()
    deduped_df = drop_near_duplicates(documents(spark, rows, extra=CONFLICTING_COLUMNS))
    assert deduped_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        canonical_ids.values()
    )


def test_deduplication_shuffles_text_column_once(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    docs_df = session.range(50).selectExpr("id AS doc_id", "string(id % 7) AS text")
    drop_near_duplicates(docs_df).explain("formatted")
    assert (
        len(
            re.findall(r"\) Exchange\nInput .*(?:text|first)#", capsys.readouterr().out)
        )
        == 1
    )


@pytest.mark.parametrize("radius", [0, 3, 9, 64])
def test_bk_tree_radius_search_matches_brute_force(radius):
    forest = Forest.build(generate_clustered_fingerprints(6, 300), np.uint64(0))
    queries = generate_clustered_fingerprints(6, 400)
    actual = [pair for batch in forest.search(queries, radius) for pair in zip(*batch)]
    within_radius = np.bitwise_count(queries[:, None] ^ forest.nodes) <= radius
    assert sorted(actual) == list(zip(*np.nonzero(within_radius)))


@pytest.mark.parametrize("count", [10, 10**9, 10**12])
def test_fingerprints_within_max_distance_match_on_a_block_mask(count):
    masks = block_masks(3, count)
    for bits in combinations(range(64), 3):
        assert any(not mask & sum(1 << bit for bit in bits) for mask in masks)


@pytest.mark.parametrize("max_broadcast", [0, 1 << 20])
def test_oversized_buckets_preserve_connected_components(
    spark, monkeypatch, max_broadcast
):
    monkeypatch.setattr(simhash, "MAX_BROADCAST_BYTES", max_broadcast)
    fingerprints = set(generate_clustered_fingerprints(7, 700).view(np.int64).tolist())
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    components_df = connected_components(
        find_hamming_edges(fingerprints_df, max_distance=3, shard_size=8)
    )
    expected = brute_force_components(
        fingerprints, brute_force_hamming_pairs(fingerprints, 3)
    )
    assert dict(components_df.collect()) == {
        node: root for node, root in expected.items() if node != root
    }


def test_components_converge_when_graph_is_split_across_tasks(spark):
    path = random.Random(8).sample(range(-50, 50), 40)
    edges = [
        *zip(path, path[1:]),
        *((leaf, 500) for leaf in range(100, 130)),
        (900, 900),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, EDGE_SCHEMA), links_per_task=5
    )
    expected = brute_force_components({node for edge in edges for node in edge}, edges)
    assert sorted(components_df.collect()) == sorted(
        (a, b) for a, b in expected.items() if a != b
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0
