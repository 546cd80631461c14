"""Deterministic pseudo-random column expressions for generating training examples."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, size, split, xxhash64


def random_int(seed: Column, salt: Column | str, upper_bound: Column | int) -> Column:
    """Return an integer in ``[0, upper_bound)``. Each salt gives an independent draw per seed."""
    return pmod(xxhash64(seed, lit(salt)), lit(upper_bound))


def random_choice(seed: Column, salt: Column | str, options: Column) -> Column:
    """Return a pseudo-random element of a non-empty array."""
    return options[random_int(seed, salt, size(options)).cast("int")]


def strings(values: Sequence[str]) -> Column:
    """Build a constant array of single-line strings whose expression stays small at any length."""
    return split(lit("\n".join(values)), "\n")
