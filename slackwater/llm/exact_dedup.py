"""Exact deduplication using a tree aggregation that avoids skew from large duplicate groups.

Duplicates are aggregated per input partition, then per salt (shared by several partitions), and
finally across salts. Every level groups by both the digest and the full content, so a hash
collision never merges different texts. With ``p`` shuffle partitions there are about ``sqrt(p)``
salts, and a task receives about that many rows per group, regardless of the group's size. All
processing runs in the JVM.
"""

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    replace,
    sha2,
    spark_partition_id,
    struct,
    xxhash64,
)

from slackwater.llm.documents import filter_by_row_keys, row_key, select_texts
from slackwater.llm.skew import salted_lookup
from slackwater.operators.reuse import checkpoint_to_storage
from slackwater.session import get_shuffle_partitions

ASCII_WHITESPACE = "\t\n\v\f\r "

TextFunction = Callable[[Column], Column]


def without_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace from the text."""
    return reduce(lambda acc, char: replace(acc, lit(char)), ASCII_WHITESPACE, text)


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of the text's UTF-8 bytes as lowercase hex."""
    return sha2(text, 256)


def find_exact_duplicates(
    docs: DataFrame,
    normalise: TextFunction = without_whitespace,
    digest: TextFunction = sha256,
) -> DataFrame:
    """Assign each row to a duplicate group whose texts are identical after ``normalise``.

    Each group keeps the row with the most code points in its original text. Ties go to the smallest
    id, with nulls last. Other input columns are ignored. The result has one row per input row, with
    ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the normalised text's ``digest``.

    Null text is treated as empty, and empty texts form a regular group. Texts are compared in full,
    regardless of length. Identical rows each count towards the group size and get the same result.
    Empty input returns no rows.
    """
    hashed = _normalise_and_hash(docs, normalise, digest)
    join_keys = ["digest"]
    groups = checkpoint_to_storage(
        _group_by_content(hashed).drop("content"), "copy-groups"
    )
    if groups.groupBy("digest").count().filter("count > 1").isEmpty():
        members = checkpoint_to_storage(hashed.select("digest", "row_key"), "digests")
    else:
        # Hash collision: different texts share a digest, so the join must also match on content.
        join_keys = ["digest", "content"]
        groups = _group_by_content(hashed)
        members = hashed
    return salted_lookup(members, groups, join_keys, spread_by="row_key").select(
        "row_key.doc_id",
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (col("row_key") == col("keeper")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame, normalise: TextFunction = without_whitespace
) -> DataFrame:
    """Return one copy of each row that ``find_exact_duplicates`` keeps, with all its columns."""
    groups = _group_by_content(_normalise_and_hash(docs, normalise, xxhash64))
    return filter_by_row_keys(docs, groups.select(col("keeper").alias("row_key")))


def _normalise_and_hash(
    docs: DataFrame, normalise: TextFunction, digest: TextFunction
) -> DataFrame:
    normalised = select_texts(docs).select(
        row_key().alias("row_key"),
        (-length("text")).alias("shortness"),
        normalise(col("text")).alias("content"),
    )
    return normalised.withColumn("digest", digest(col("content")))


def _group_by_content(hashed: DataFrame) -> DataFrame:
    """Return one row per distinct content, with its ``group_size`` and ``keeper`` row key."""
    num_salts = math.isqrt(get_shuffle_partitions(hashed.sparkSession)) + 1
    # Each partition has a single salt, so Spark's partial aggregation removes all local duplicates.
    salted = hashed.withColumn("salt", spark_partition_id() % num_salts)
    partial_groups = salted.groupBy("digest", "salt", "content").agg(
        F.min(struct("shortness", "row_key")).alias("winner"),
        count("*").alias("copies"),
    )
    return partial_groups.groupBy("digest", "content").agg(
        F.min("winner")["row_key"].alias("keeper"), F.sum("copies").alias("group_size")
    )
