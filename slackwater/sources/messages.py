"""Validation of the JSON messages that carry a feed's records and watermarks."""

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    is_variant_null,
    isnull,
    lit,
    octet_length,
    parse_json,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    variant_get,
    when,
    xxhash64,
)

from slackwater.sources.oversized_json import parse_top_level_fields

KINDS = ("record", "watermark")

# Message fields and their expected types.
FIELD_TYPES = {
    "kind": "STRING",
    "timestamp": "BIGINT",
    "key": "BIGINT",
    "value": "STRING",
    "last": "BOOLEAN",
}

# Text up to this size cannot exceed Spark's parser limits on depth, number length or name length.
ALWAYS_PARSEABLE_BYTES = 1000


def parse_feed_messages(messages: DataFrame) -> DataFrame:
    """Parse messages, adding ``status`` and, for ``ok`` rows, the arrival log columns.

    Other statuses identify the first failed check: ``malformed`` (not exactly one JSON object),
    ``bad_kind``, ``bad_timestamp`` or ``bad_field``. Types are strict: ``"12"`` and ``12.0`` are
    not integers. A record's ``key``, ``value`` and ``last`` may be missing or null.
    """
    parsed = _with_json_document(messages)
    typed = parsed.withColumns(
        {f"_{name}": _get_typed_field(name) for name in FIELD_TYPES}
    )
    is_record = col("_kind") == "record"
    has_bad_field = (
        _has_type_mismatch("key")
        | _has_type_mismatch("value")
        | _has_type_mismatch("last")
    )
    status = (
        when(col("_document").isNull(), "malformed")
        .when(~coalesce(col("_kind").isin(*KINDS), lit(False)), "bad_kind")
        .when(col("_timestamp").isNull(), "bad_timestamp")
        .when(is_record & has_bad_field, "bad_field")
        .otherwise("ok")
    )
    is_ok = col("status") == "ok"
    return typed.withColumn("status", status).select(
        *messages.columns,
        "status",
        when(is_ok, col("_kind")).alias("kind"),
        when(is_ok & is_record, col("_key")).alias("rec_key"),
        when(is_ok & is_record, coalesce("_reread.value", "_value")).alias("rec_value"),
        when(is_ok, col("_timestamp")).alias("ts_ms"),
        when(is_ok & is_record, coalesce("_last", lit(False))).alias("is_last"),
    )


def _with_json_document(messages: DataFrame) -> DataFrame:
    """Add the variant column ``_document``, null unless the text is exactly one JSON object.

    Long messages that Spark rejects fall back to a Python parser that keeps only known fields. A
    string ``value`` may itself be too long for Spark, so it is returned separately in ``_reread``.
    """

    @arrow_udf("members string, value string")
    def parse_fallback(texts: pa.Array) -> pa.Array:
        results = pa.array(
            [_reread(text) for text in texts.drop_null().to_pylist()],
            pa.struct({"members": pa.string(), "value": pa.string()}),
        )
        is_not_null = texts.is_valid().to_numpy(zero_copy_only=False)
        return results.take(pa.array(is_not_null.cumsum() - 1, mask=~is_not_null))

    text = col("raw_text")
    needs_fallback = isnull("_first") & (octet_length(text) > ALWAYS_PARSEABLE_BYTES)
    parsed = _with_json_object(messages, text, "_first")
    reparsed = parsed.withColumn("_reread", parse_fallback(when(needs_fallback, text)))
    return reparsed.withColumn(
        "_document", coalesce("_first", parse_json("_reread.members"))
    )


def _reread(text: str) -> dict | None:
    fields = parse_top_level_fields(text, FIELD_TYPES)
    value = None
    if fields is None:
        return None
    if isinstance(fields.get("value"), str):
        value = fields["value"].encode(errors="replace")
    for name, field_value in fields.items():
        if isinstance(field_value, str) and field_value not in KINDS:
            fields[name] = ""
    return {"members": json.dumps(fields), "value": value}


def _with_json_object(df: DataFrame, text: Column, output_col: str) -> DataFrame:
    """Parse ``text`` into a variant column, null unless Spark reads it as exactly one object.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped
    in an array with its own hash as a sentinel. The sentinel is the second element only if the text
    was exactly one value.
    """
    sentinel = xxhash64(text)
    wrapped = try_parse_json(concat(lit("["), text, lit(","), sentinel, lit("]")))
    is_object = (try_variant_get("_sealed", "$[1]", "bigint") == sentinel) & text.rlike(
        r"\A\s*\{"
    )
    document = when(is_object, variant_get("_sealed", "$[0]", "variant"))
    return df.withColumn("_sealed", wrapped).withColumn(output_col, document)


def _get_field(name: str) -> Column:
    return variant_get("_document", f"$.{name}", "variant")


def _get_typed_field(name: str) -> Column:
    data_type = FIELD_TYPES[name]
    has_expected_type = schema_of_variant(_get_field(name)) == data_type
    return when(has_expected_type, _get_field(name).try_cast(data_type))


def _has_type_mismatch(name: str) -> Column:
    has_value = _get_field(name).isNotNull() & ~is_variant_null(_get_field(name))
    return has_value & col(f"_{name}").isNull()
