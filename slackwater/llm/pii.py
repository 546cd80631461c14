"""Detect and redact PII, using rules for unambiguous formats and boosted trees for the rest.

High-recall patterns generate overlapping candidates. The trees score each by format and context,
and a threshold per kind, calibrated on held-out examples, selects those to redact. The trees are
compiled to column expressions, so the scan is a single projection in the JVM, without a shuffle.
"""

import uuid
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    create_map,
    desc,
    exists,
    expr,
    inline,
    lit,
    pmod,
    xxhash64,
    zip_with,
)

from slackwater.llm.boosting import BoostedTrees, calibrated_threshold
from slackwater.llm.documents import text_or_empty, select_texts
from slackwater.llm.pii_candidates import (
    KINDS,
    generate_candidates,
    find_rule_based_spans,
)
from slackwater.llm.spans import sort_and_prune_spans, replace_spans, span

CALIBRATION_FOLDS = 4


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees and, for each PII kind, the minimum margin needed to select a candidate."""

    trees: BoostedTrees
    thresholds: dict[str, float]


def fit_pii_model(
    annotated: DataFrame, min_probability: float = 0.8, max_patterns: int = 50_000
) -> PiiModel:
    """Train on ``text`` and ground-truth ``spans(kind, start, end)``, such as synthetic examples.

    A candidate is positive if it lies within a ground-truth span of the same kind. Candidates are
    counted by feature vector, and only the ``max_patterns`` most frequent of these fixed-width rows
    are collected to the driver. A quarter of the texts is held out to calibrate the thresholds at
    which a candidate is correct with ``min_probability``. A model trained without any candidates
    selects none.
    """
    if not 0 < min_probability < 1:
        raise ValueError("min_probability must lie strictly between 0 and 1")
    is_held_out = pmod(xxhash64("text"), lit(CALIBRATION_FOLDS)) == 0
    candidates = annotated.select(
        "spans",
        is_held_out.alias("held_out"),
        inline(generate_candidates(text_or_empty())),
    )
    is_positive = exists(
        "spans",
        lambda true_span: (true_span["kind"] == col("kind"))
        & (true_span["start"] <= col("start"))
        & (true_span["end"] >= col("end")),
    )
    pattern_counts = candidates.groupBy("held_out", "kind", "features").agg(
        count_if(is_positive).alias("positives"), count("*").alias("total")
    )
    rows = (
        pattern_counts.orderBy(desc("total"), "features", "held_out")
        .limit(max_patterns)
        .collect()
    )
    if not rows:
        return PiiModel(BoostedTrees([0.0]), dict.fromkeys(KINDS, np.inf))

    holdout_mask, kinds, features, positives, totals = map(np.array, zip(*rows))
    trees = BoostedTrees.fit(
        features[~holdout_mask], positives[~holdout_mask], totals[~holdout_mask]
    )
    margins, thresholds = trees.margins(features), {}
    for kind in KINDS:
        mask = holdout_mask & (kinds == kind)
        thresholds[kind] = calibrated_threshold(
            margins[mask], positives[mask], totals[mask], min_probability
        )
    return PiiModel(trees, thresholds)


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans(kind, start, end, score)`` of each row, in text order.

    Rule-based spans are always kept and have a null score; other spans are scored by their margin.
    Other columns are ignored. Null or empty text has no spans, and long text is not truncated. Null
    and duplicate ids pass through, and empty input returns no rows.
    """
    return _with_spans(select_texts(docs), model, "spans").select("doc_id", "spans")


def redact_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Replace ``find_pii`` spans with ``[KIND]``, preserving all rows, columns and null texts."""
    spans_col = f"spans_{uuid.uuid4().hex}"
    docs_with_spans = _with_spans(docs, model, spans_col)
    return docs_with_spans.withColumn(
        "text", replace_spans(col("text"), col(spans_col))
    ).drop(spans_col)


def _with_spans(docs: DataFrame, model: PiiModel, output_col: str) -> DataFrame:
    docs_with_candidates = docs.withColumn(
        output_col, generate_candidates(text_or_empty())
    )
    margins = expr(
        f"transform({output_col}.features, features -> {model.trees.sql('features')})"
    )
    scored = zip_with(
        output_col,
        margins,
        lambda candidate, margin: span(candidate["kind"], candidate, margin),
    )
    thresholds = create_map(
        *(lit(item) for pair in model.thresholds.items() for item in pair)
    )
    selected = F.filter(
        scored, lambda candidate: candidate["score"] >= thresholds[candidate["kind"]]
    )
    spans = concat(find_rule_based_spans(text_or_empty()), selected)
    return docs_with_candidates.withColumn(output_col, sort_and_prune_spans(spans))
