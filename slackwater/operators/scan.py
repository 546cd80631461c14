"""Apply sequential Python logic to many sorted groups."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slackwater.session import get_shuffle_partitions

# Maximum rows per output batch. Batches of large rows shrink to approach the byte target.
ROWS_PER_BATCH = 1_000
BYTES_PER_BATCH = 16 * 2**20

ScanFunction = Callable[[tuple, Iterator[tuple]], Iterable[tuple]]

_KEY = itemgetter(0)
_ROW = itemgetter(1)


def scan_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    scan: ScanFunction,
    schema: StructType | str,
    *,
    is_spread: bool = False,
) -> DataFrame:
    """Call ``scan(key, rows)`` on each group and return its ``keys`` with every tuple it yields.

    Spark shuffles and sorts the rows, which then stream through ``scan`` as tuples of ``columns``.
    Unlike ``applyInPandas``, this never holds a group in memory and has negligible overhead per
    group, which matters when most groups have only a few rows. Structs are passed as tuples.
    Set ``is_spread`` to skip the shuffle if ``repartition_by_keys`` already co-located the groups.
    """
    scan_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    output_schema = StructType(
        df.select(*keys).schema.fields + scan_schema.fields
    ).toNullable()
    arrow_schema = to_arrow_schema(output_schema)
    n_keys = len(keys)

    def to_keyed_rows(batch: pa.RecordBatch) -> Iterator[tuple[tuple, tuple]]:
        values = [to_values(column) for column in batch.columns]
        return zip(zip(*values[:n_keys]), zip(*values[n_keys:]))

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(chain.from_iterable(map(to_keyed_rows, batches)), key=_KEY)
        output_rows = (
            (*key, *row) for key, group in groups for row in scan(key, map(_ROW, group))
        )
        batch_size = ROWS_PER_BATCH
        while chunk := list(islice(output_rows, batch_size)):
            arrays = list(map(pa.array, zip(*chunk), arrow_schema.types))
            batch = pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
            batch_size = min(
                ROWS_PER_BATCH, 1 + len(chunk) * BYTES_PER_BATCH // batch.nbytes
            )
            yield batch

    partitioned_df = df if is_spread else repartition_by_keys(df, keys)
    sorted_df = partitioned_df.sortWithinPartitions(*keys, *order).select(
        *keys, *columns
    )
    return sorted_df.mapInArrow(scan_partition, output_schema)


def repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition to a fixed count, since coalescing by size would ignore the Python CPU cost."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def to_values(array: pa.Array) -> list:
    """Convert an Arrow array to Python values, several times faster than ``to_pylist``."""
    if array.null_count == len(array):
        return [None] * len(array)
    if array.null_count:
        non_nulls = iter(to_values(array.drop_null()))
        return [
            next(non_nulls) if is_valid else None
            for is_valid in to_values(array.is_valid())
        ]
    if pa.types.is_struct(array.type):
        return list(zip(*map(to_values, array.flatten())))
    if pa.types.is_list(array.type):
        items = to_values(array.flatten())
        offsets = (array.offsets.to_numpy() - array.offsets[0].as_py()).tolist()
        return [items[start:end] for start, end in zip(offsets, offsets[1:])]
    primitive_checks = (
        pa.types.is_integer,
        pa.types.is_floating,
        pa.types.is_boolean,
        pa.types.is_string,
    )
    if any(is_type(array.type) for is_type in primitive_checks):
        return array.to_numpy(zero_copy_only=False).tolist()
    return array.to_pylist()
