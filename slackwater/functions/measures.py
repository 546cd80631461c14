"""Mergeable aggregates.

Window aggregates are merged from partial results: splits of a hot key, earlier micro-batches and
stored rows. A measure therefore defines a per-record input and how to merge partial results. A mean
is a ``total`` divided by the record count ``n``, which every window operator tracks.
"""

import operator
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    flatten,
    lit,
    sort_array,
    struct,
    when,
)


@dataclass(frozen=True, eq=False)
class Measure:
    """A mergeable aggregate. Null inputs are ignored.

    Attributes:
        value: The per-record input expression.
        aggregate: The Spark aggregate function that merges inputs or partial results.
        combine: The equivalent merge for two non-null Python values; it may mutate the first.
        is_list: Whether the inputs are arrays that the aggregate collects.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Any, Any], Any]
    is_list: bool = False

    def merge(self, partials: Column, window_spec: WindowSpec | None = None) -> Column:
        """Merge partial results within a group, or over ``window_spec`` if given."""
        merged = self.aggregate(partials)
        if window_spec is not None:
            merged = merged.over(window_spec)
        return flatten(merged) if self.is_list else merged


Measures = Mapping[str, Measure]


def total(value: Column | str) -> Measure:
    """Return a measure that sums ``value``."""
    return Measure(_to_column(value), F.sum, operator.add)


def count_where(condition: Column) -> Measure:
    """Return a measure that counts the records where ``condition`` is true."""
    return total(when(condition, 1).otherwise(0).cast("bigint"))


def minimum(value: Column | str) -> Measure:
    """Return a measure for the minimum of ``value``."""
    return Measure(_to_column(value), F.min, min)


def maximum(value: Column | str) -> Measure:
    """Return a measure for the maximum of ``value``."""
    return Measure(_to_column(value), F.max, max)


def members(*fields: Column | str) -> Measure:
    """Collect one struct of ``fields`` per record into an unordered array; see ``in_order``."""
    return Measure(array(struct(*fields)), collect_list, operator.iadd, is_list=True)


def in_order(structs: Column | str, field: str) -> Column:
    """Sort a ``members`` array by its fields (left to right, nulls first) and extract ``field``."""
    return sort_array(structs)[field]


def with_count(measures: Measures | None) -> dict[str, Measure]:
    """Return ``measures`` with the record count ``n`` prepended."""
    return {"n": total(lit(1).cast("bigint")), **(measures or {})}


def supports_partial_aggregation(measures: Measures) -> bool:
    """Return whether map-side aggregation can reduce shuffle size; it cannot for list measures."""
    return not any(measure.is_list for measure in measures.values())


def measure_input_columns(measures: Measures) -> list[Column]:
    """Return the per-record input column for each measure."""
    return [measure.value.alias(name) for name, measure in measures.items()]


def measured(measures: Measures) -> list[Column]:
    """Return aggregate expressions that compute the measures from input records."""
    return [
        measure.merge(measure.value).alias(name) for name, measure in measures.items()
    ]


def merge_measures(
    measures: Measures, window_spec: WindowSpec | None = None
) -> list[Column]:
    """Return expressions that merge partial results from columns named after the measures."""
    return [
        measure.merge(col(name), window_spec).alias(name)
        for name, measure in measures.items()
    ]


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
