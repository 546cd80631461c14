"""Detect secrets, using rules for known credential formats and a randomness model for other keys.

The scan is a single projection in the JVM, without a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, length, regexp_extract, transform

from slackwater.llm.documents import select_texts
from slackwater.llm.markov import RandomnessModel
from slackwater.llm.spans import (
    find_matches,
    sort_and_prune_spans,
    matches_to_spans,
    span,
)

# Known formats: an assignment to a credential-like name, a cloud access key id, a long hex string.
ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_CHARACTERS = 8
ACCESS_KEY = "AKIA[A-Z0-9]{12,}+"
HEX_STRING = "[0-9a-f]{32,}+"

TOKEN = "[A-Za-z0-9+/_-]{16,}+"
RULE_KINDS = ("assign", "access", "hex")
KINDS = (*RULE_KINDS, "random")


def find_secret_spans(
    text: Column, model: RandomnessModel, min_log_ratio: float = 10.0
) -> Column:
    """Return the spans of the secrets in a non-null text, in text order.

    Matches of the known formats are always included and may overlap. Any other token of 16 or more
    characters is scored by its log-likelihood ratio, and reported as ``random`` if the score is at
    least ``min_log_ratio``.
    """
    assignments = matches_to_spans(
        "assign",
        find_matches(text, ASSIGNMENT, text.contains("=") | text.contains(":")),
        lambda value: length(regexp_extract(value, ASSIGNMENT, 2))
        >= MIN_ASSIGNED_CHARACTERS,
    )
    access_keys = matches_to_spans(
        "access", find_matches(text, ACCESS_KEY, text.contains("AKIA"))
    )
    hex_strings = matches_to_spans("hex", find_matches(text, HEX_STRING))
    scored_tokens = transform(
        find_matches(text, TOKEN),
        lambda match: span("random", match, model.log_ratio(match["value"])),
    )
    random_tokens = F.filter(
        scored_tokens, lambda token: token["score"] >= min_log_ratio
    )
    return sort_and_prune_spans(
        concat(assignments, access_keys, hex_strings, random_tokens)
    )


def find_secrets(
    docs: DataFrame, model: RandomnessModel, min_log_ratio: float = 10.0
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` from ``find_secret_spans`` for each input row.

    Other columns are ignored. Null or empty text has no spans, and long text is not truncated.
    Null and duplicate ids pass through, and empty input returns no rows.
    """
    spans = find_secret_spans(col("text"), model, min_log_ratio)
    return select_texts(docs).select("doc_id", spans.alias("spans"))
