"""Salted join for skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from slackwater.session import get_shuffle_partitions


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key; ``how`` is ``inner`` or ``left``.

    Rows are salted by hashing the ``spread_by`` column, with as many salts as shuffle partitions.
    Each lookup row is replicated only for the salts its key uses, so rare keys add no overhead.
    ``df`` is scanned twice and should be cheap to read.
    """
    salt = pmod(xxhash64(spread_by), lit(get_shuffle_partitions(df.sparkSession)))
    salted_df = df.withColumn("_salt", salt)
    replicated_df = (
        salted_df.select(*keys, "_salt").distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")
