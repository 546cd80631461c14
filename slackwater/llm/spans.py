"""Column expressions that find, merge and replace text spans.

All operations are per row and need no shuffle. No step is quadratic in the number of spans or
rescans the text for each span. Offsets are in code points, and end offsets are exclusive.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_prepend,
    call_function,
    concat,
    element_at,
    greatest,
    left,
    length,
    lit,
    log2,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
)

CONTEXT_CHARACTERS = 32
CHUNK_CHARACTERS = 512


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` uses it, even inside an array function."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def cumulative_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute an inclusive prefix scan of an array in a logarithmic number of passes."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x))
        )

    def scan(array: Column) -> Column:
        last_level = log2(greatest(size(array), lit(1))).cast("int")
        return aggregate(sequence(lit(0), last_level), array, scan_step)

    return let(values, scan)


def find_matches(text: Column, pattern: str, prefilter: Column | None = None) -> Column:
    """Find the leftmost non-overlapping regex matches, with the unmatched context around each.

    A match has ``start``, ``end``, ``value``, ``before`` and ``after``. The pattern must not match
    an empty string. The search is skipped where the cheaper ``prefilter`` condition is false.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        lengths = transform(values, lambda value, i: length(gaps[i]) + length(value))
        return transform(
            cumulative_scan(lengths, lambda acc, x: acc + x),
            lambda end, i: struct(
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                right(gaps[i], lit(CONTEXT_CHARACTERS)).alias("before"),
                left(gaps[i + 1], lit(CONTEXT_CHARACTERS)).alias("after"),
            ),
        )

    search_text = text if prefilter is None else when(prefilter, text).otherwise("")
    return let(
        regexp_extract_all(search_text, lit(pattern), lit(0)),
        lambda values: when(
            size(values) > 0,
            let(split(text, pattern), lambda gaps: build_matches(values, gaps)),
        ).otherwise(F.array()),
    )


def span(kind: Column | str, match: Column, score: Column | None = None) -> Column:
    """Build a span of ``kind``, ``start``, ``end`` and ``score`` (null for rule-based matches)."""
    return struct(
        lit(kind).alias("kind"),
        match["start"].alias("start"),
        match["end"].alias("end"),
        lit(score).cast("double").alias("score"),
    )


def matches_to_spans(
    kind: str, matches: Column, is_valid: Callable[[Column], Column] | None = None
) -> Column:
    """Convert matches to unscored spans, keeping only values that pass ``is_valid`` if given."""
    if is_valid is not None:
        matches = F.filter(matches, lambda match: is_valid(match["value"]))
    return transform(matches, lambda match: span(kind, match))


def sort_array_by(
    items: Column, key_fn: Callable[[Column], Sequence[Column]]
) -> Column:
    """Sort an array by the keys that ``key_fn`` returns for each item."""
    keyed = transform(items, lambda item: struct(*key_fn(item), item.alias("item")))
    return sort_array(keyed)["item"]


def sort_and_prune_spans(spans: Column) -> Column:
    """Sort spans by start offset and drop scored spans that are fully contained in another."""

    def prune(sorted_spans: Column, max_ends: Column) -> Column:
        return F.filter(
            sorted_spans, lambda s, i: s["score"].isNull() | (s["end"] > max_ends[i])
        )

    sorted_spans = sort_array_by(spans, lambda s: [s["start"], -s["end"], -s["score"]])
    return let(
        sorted_spans,
        lambda bound: let(
            _cumulative_max_end(bound), lambda max_ends: prune(bound, max_ends)
        ),
    )


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a ``[KIND]`` placeholder. ``spans`` must be sorted by start offset.

    Overlapping spans are merged into one placeholder that uses the first span's kind.
    """

    def rewrite(spans: Column, max_ends: Column, chunks: Column) -> Column:
        def build_segment(s: Column, i: Column) -> Column:
            placeholder = concat(lit("["), upper(s["kind"]), lit("]"))
            segment = concat(
                _substring_from_chunks(chunks, max_ends[i], s["start"]), placeholder
            )
            return when(s["start"] >= max_ends[i], segment)

        suffix = substr(text, element_at(max_ends, -1) + 1)
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    chunked = regexp_extract_all(text, lit(f"(?s).{{1,{CHUNK_CHARACTERS}}}+"), lit(0))
    return let(
        spans,
        lambda bound: when(size(bound) == 0, text).otherwise(
            let(
                _cumulative_max_end(bound),
                lambda max_ends: let(
                    chunked, lambda chunks: rewrite(bound, max_ends, chunks)
                ),
            )
        ),
    )


def _cumulative_max_end(spans: Column) -> Column:
    """Return an array whose element ``i`` is the maximum end offset of the first ``i`` spans."""
    return cumulative_scan(array_prepend(spans["end"], 0), greatest)


def _substring_from_chunks(chunks: Column, start: Column, end: Column) -> Column:
    """Extract a substring from chunked text, avoiding a scan from the start of the text."""
    first, last = (
        (position / CHUNK_CHARACTERS).cast("int") for position in (start, end)
    )
    chunk_text = array_join(F.slice(chunks, first + 1, last - first + 1), "")
    return substr(chunk_text, start % CHUNK_CHARACTERS + 1, end - start)
