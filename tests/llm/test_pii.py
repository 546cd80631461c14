"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr

from slackwater.llm.boosting import BoostedTrees, calibrated_threshold
from slackwater.llm.pii import find_pii, fit_pii_model, redact_pii
from slackwater.llm.pii_examples import generate_examples
from tests.llm.corpus import documents, edge_case_rows

TEXT_FRAGMENTS = [
    "a",
    "_",
    "@",
    "b.c",
    ".",
    "1.",
    "0255.",
    "256",
    "7",
    " ",
    "-",
    "+4",
    "(5)",
    "\U0001f600",
]
TEXT_FRAGMENTS += ["4111 1111 1111 1111", "1.2.3.4", "x@y.z"]
REDACTIONS = {
    "é write to ann@example.org, or 10.0.0.1!": "é write to [EMAIL], or [IP]!",
    "reach joe [at] example [dot] com today": "reach [EMAIL] today",
    "Call (202) 555-0143 or 202-555-0188.": "Call [PHONE] or [PHONE].",
    "Phone: 2025550143": "Phone: [PHONE]",
    "paid with 3782 822463 10005 then": "paid with [CARD] then",
    "from 2001:db8::8a2e:370:7334 again": "from [IP] again",
    "then 4111111111111111 84.229.25.121 too": "then [CARD] [IP] too",
    "on +1 (202) 555-0143 84.229.25.121 too": "on [PHONE] [IP] too",
    "SSN 078-05-1120": "SSN [SSN]",
    "overlapping 1.2.3.4@example.org here": "overlapping [EMAIL] here",
}
NON_PII_TEXTS = [
    "Invoice: 2025550143",
    "born 1987-03-21 at 10:42:07",
    "the war (1914-1918) ended",
    "pi is 3.14159265",
    "number 4111111111111112 fails its check",
    "ISBN 978-3-161-48410-0",
    "details at example.com",
]


def luhn(number):
    digits = [int(digit) for digit in reversed(re.findall("[0-9]", number))]
    checksum = sum(
        sum(divmod(digit * (1 + index % 2), 10)) for index, digit in enumerate(digits)
    )
    return 16 <= len(digits) <= 19 and checksum % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(float, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", luhn),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= sum(map(str.isdigit, value)) <= 15,
    ),
}


def by_rule(text):
    spans = []
    for kind, (pattern, is_valid) in RULES.items():
        spans += [
            (kind, *match.span())
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        ]
    return tuple(sorted(spans))


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii_model(generate_examples(spark))


def test_rule_based_spans_match_reference_regexes(spark, model):
    rng = random.Random(20)
    texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=30)) for _ in range(600)]
    texts += [
        "1 " * 50_000,
        "a@b" + ".c" * 50_000,
        "é x@y.z " * 10_000,
        "9" * 3000 + ".1.1.1",
    ]
    rows = edge_case_rows() + list(enumerate(texts, 100))
    result = find_pii(
        documents(spark, rows, extra=("spans", "features")), model
    ).collect()
    actual = [
        (i, tuple(sorted(s[:3] for s in spans if s.score is None)))
        for i, spans in result
    ]
    assert Counter(actual) == Counter(
        (doc_id, by_rule(text or "")) for doc_id, text in rows
    )


def test_redacts_pii_and_preserves_other_text(spark, model):
    long_line = "\U0001f600" * 700 + " x@y.z\n"
    redactions = REDACTIONS | {
        long_line * 40: long_line.replace("x@y.z", "[EMAIL]") * 40
    }
    rows = edge_case_rows() + list(enumerate([*redactions, *NON_PII_TEXTS], 100))
    docs_df = documents(spark, rows, extra=("spans", "features", "kind"))
    redacted_df = redact_pii(docs_df, model)
    assert redacted_df.columns == docs_df.columns
    expected = Counter((doc_id, redactions.get(text, text)) for doc_id, text in rows)
    assert Counter(row[:2] for row in redacted_df.collect()) == expected


def test_boosted_trees_learn_feature_interaction_and_sql_margins_match(spark):
    features = np.random.default_rng(21).integers(0, 6, (300, 3))
    labels = (features[:, 0] > 1) ^ (features[:, 1] > 3)
    trees = BoostedTrees.fit(features[:200], labels[:200], np.ones(200))
    assert ((trees.margins(features) > 0) == labels).all()
    features_df = spark.createDataFrame(
        [(row,) for row in features.tolist()], "x array<int>"
    )
    sql_margins = [row[0] for row in features_df.select(expr(trees.sql("x"))).collect()]
    assert sql_margins == pytest.approx(trees.margins(features))


def test_threshold_is_calibrated_to_target_probability():
    margins = np.array([-2.0, 0, 2, 4])
    positives = np.array([0, 6, 9, 10])
    assert calibrated_threshold(margins, positives, np.full(4, 10), 0.5) == -1
    assert calibrated_threshold(margins, positives, np.full(4, 10), 0.95) == 3


def test_empty_input_returns_no_rows_and_untrained_model_uses_rules_only(spark):
    untrained_model = fit_pii_model(generate_examples(spark, 0))
    assert find_pii(documents(spark, []), untrained_model).collect() == []
    redacted_df = redact_pii(
        documents(spark, [(1, "x@y.z (202) 555-0143")]), untrained_model
    )
    assert redacted_df.first().text == "[EMAIL] (202) 555-0143"
