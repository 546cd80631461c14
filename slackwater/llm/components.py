"""Connected components using alternating large-star and small-star iterations.

The algorithm is from Kiveris et al., *Connected Components in MapReduce and Beyond* (2014). Before
each iteration, every task also contracts its local subgraph, which eliminates most iterations.
An edge is a row ``(node, parent)`` of two 64-bit integers.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, stack, when

from slackwater.llm.skew import salted_lookup
from slackwater.operators.reuse import register_cleanup
from slackwater.sinks.folders import create_scratch_folder

EDGE_SCHEMA = "node bigint, parent bigint"


class UnionFind:
    """Disjoint sets over the distinct values of an array, each rooted at its smallest member."""

    def __init__(self, values: np.ndarray):
        self.nodes, self._node_of = np.unique(values, return_inverse=True)
        self._root = np.arange(len(self.nodes))

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing the values at each pair of indices."""
        left = self._node_of[left]
        right = self._node_of[right]
        while (roots_differ := self._root[left] != self._root[right]).any():
            left = self._root[left[roots_differ]]
            right = self._root[right[roots_differ]]
            np.minimum.at(self._root, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self._root[self._root]) != self._root).any():
                self._root = grandparents

    def links(self) -> pa.RecordBatch:
        """Return an edge from every non-root value to the root of its set."""
        parents = self.nodes[self._root]
        has_parent = parents != self.nodes
        return pa.record_batch(
            {"node": self.nodes[has_parent], "parent": parents[has_parent]}
        )


def connected_components(edges: DataFrame, links_per_task: int = 500_000) -> DataFrame:
    """Map each node to the smallest node in its component. That root node has no row of its own.

    Every iteration is written to shared storage, so a lost executor costs at most that iteration.
    """
    spark = edges.sparkSession
    folder = create_scratch_folder(spark, "components")
    folder.write(edges.select("node", "parent"))
    edges = spark.read.schema(EDGE_SCHEMA).parquet(folder.path)
    num_tasks = max(1, math.ceil(edges.count() / links_per_task))
    while True:
        previous_folder = folder
        folder = create_scratch_folder(spark, "components")
        coalesced = edges.coalesce(num_tasks)
        folder.write(
            coalesced.mapInArrow(
                lambda batches: _contract_edges(batches, links_per_task), EDGE_SCHEMA
            )
        )
        previous_folder.discard()
        edges = spark.read.schema(EDGE_SCHEMA).parquet(folder.path)
        if _is_star_forest(edges):
            register_cleanup(folder.discard)
            return edges
        edges = _small_star(_large_star(edges))


def _contract_edges(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.RecordBatch]:
    """Contract each chunk of about ``chunk_size`` edges into stars, preserving connectivity."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= chunk_size:
            yield _to_star_edges(buffer)
            buffer = []
    if buffer:
        yield _to_star_edges(buffer)


def _to_star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    edges = pa.Table.from_batches(batches)
    union_find = UnionFind(
        np.concatenate([edges["node"].to_numpy(), edges["parent"].to_numpy()])
    )
    union_find.unite(np.arange(len(edges)), np.arange(len(edges), 2 * len(edges)))
    return union_find.links()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(stack(lit(2), "node", lit(True), "parent", lit(False)))
    violates_star = bool_or("has_parent") & (count("*") > 1)
    nodes = (
        endpoints.toDF("node", "has_parent")
        .groupBy("node")
        .agg(violates_star.alias("tangled"))
    )
    return nodes.filter("tangled").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_parents = (
        edges.groupBy("node")
        .agg(F.min("parent").alias("lowest"))
        .toDF("parent", "lowest")
    )
    joined = salted_lookup(edges, min_parents, ["parent"], spread_by="node", how="left")
    return joined.select(
        "node", coalesce("lowest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("lowest"))
    joined = salted_lookup(edges, min_parents, ["node"], spread_by="parent")
    node = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    return joined.select(node.alias("node"), col("lowest").alias("parent")).distinct()
