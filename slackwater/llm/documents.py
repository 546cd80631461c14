"""Shared helpers for document operators. A document has a ``doc_id`` and a ``text``."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct, xxhash64


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text``, to avoid column name collisions."""
    return docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))


def row_key() -> Column:
    """Build a key that distinguishes rows with duplicate or null ids. Sorts by id, nulls last."""
    return struct(
        col("doc_id").isNull().alias("anonymous"),
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def filter_by_row_keys(docs: DataFrame, row_keys: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all its columns, for each ``row_key`` in ``row_keys``."""
    # A string key needs no cast in the join, which can then reuse the deduplication shuffle.
    key_col = f"key_{uuid.uuid4().hex}"
    deduplicated = docs.withColumn(key_col, row_key().cast("string")).dropDuplicates(
        [key_col]
    )
    join_keys = row_keys.select(col("row_key").cast("string").alias(key_col))
    return deduplicated.join(join_keys, key_col, "left_semi").drop(key_col)


def sample_training_documents(
    docs: DataFrame, eligible: DataFrame, max_documents: int
) -> DataFrame:
    """Sample up to ``max_documents`` rows of ``eligible`` and join their text on ``doc_id``.

    Rows are selected by a hash of the id, so the sample is independent of the table's layout.
    ``eligible`` must have fixed-width columns, so that the row limit bounds the broadcast size.
    """
    candidates = eligible.join(docs.select("doc_id"), "doc_id", "left_semi").distinct()
    sampled = candidates.orderBy(xxhash64("doc_id"), *eligible.columns).limit(
        max_documents
    )
    joined = select_texts(docs).join(broadcast(sampled), "doc_id")
    return joined.groupBy(*eligible.columns).agg(F.max("text").alias("text"))
