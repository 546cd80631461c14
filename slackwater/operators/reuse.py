"""Helpers for reusing intermediate results, all of which tolerate executor loss."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame

from slackwater.sinks.folders import create_scratch_folder

_CLEANUP_STACK: ContextVar[ExitStack | None] = ContextVar("releases", default=None)


@contextmanager
def releasing() -> Iterator[None]:
    """Clean up the staged data and broadcast variables created in the block when it exits."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_CLEANUP_STACK.reset, _CLEANUP_STACK.set(cleanup_stack))
        yield


def register_cleanup(callback: Callable[[], object]) -> None:
    """Run ``callback`` when the enclosing ``releasing`` block exits, if there is one."""
    if (cleanup_stack := _CLEANUP_STACK.get()) is not None:
        cleanup_stack.callback(callback)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for a block. Lineage is kept, so a lost executor only costs recomputation."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def checkpoint_to_storage(rows: DataFrame, purpose: str) -> DataFrame:
    """Truncate the lineage of ``rows`` by writing them to shared storage and reading them back."""
    folder = create_scratch_folder(rows.sparkSession, purpose)
    register_cleanup(folder.discard)
    folder.write(rows)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def collect_if_small(rows: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``rows`` as an Arrow table, or return None if there are more than ``max_rows``.

    This is the size check before a broadcast. Callers pass fixed-width columns only, so the row
    limit also bounds the size in bytes, and they fall back to a distributed plan on None.
    """
    table = rows.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows else None
