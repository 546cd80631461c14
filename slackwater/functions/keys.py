"""Null-safe join keys."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import struct, xxhash64


def null_safe_join_key(columns: Sequence[str]) -> dict[str, Column]:
    """Return null-safe key columns to add to both sides and join on instead of ``columns``.

    Struct comparison treats null fields as equal, and the leading hash makes sorting cheap.
    """
    return {"_join_hash": xxhash64(*columns), "_join_key": struct(*columns)}
