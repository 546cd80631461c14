"""Tests for secret scanning. All credentials are synthetic."""

import random
import re
from collections import Counter
from string import ascii_letters, digits

import pytest

from slackwater.llm.markov import bootstrap_samples, fit_randomness_model
from slackwater.llm.secret_scan import find_secrets
from tests.llm.corpus import documents, edge_case_rows, prose

ASSIGNMENT_PATTERN = r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
TEXT_FRAGMENTS = ["Token", "api_key", "ſecret", "=", ": ", '"', " ", "\U0001f600"]
TEXT_FRAGMENTS += ["AKIA", "Q7X2ZZ", "0fa3" * 4]
IDENTIFIERS = [
    "AbstractSingletonProxyFactoryBean",
    "getElementsByTagName",
    "MAXIMUM_RETRY_ATTEMPTS",
    "src/main/resources/templates",
    "internationalization",
    "quarterly_report_2021",
    "4929184490630827",
]


def by_rule(text):
    spans = [
        ("assign", *m.span())
        for m in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(m[2]) >= 8
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32
    ]
    return tuple(sorted(spans))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(17)
    rows = edge_case_rows() + [(100 + n, prose(rng, 100)) for n in range(200)]
    return fit_randomness_model(
        bootstrap_samples(documents(spark, rows, extra=("id", "words")))
    )


def test_rule_based_spans_match_reference_regexes(spark, model):
    rng = random.Random(18)
    texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=40)) for _ in range(400)]
    rows = edge_case_rows() + list(
        enumerate([*texts, "a" * 200_000, "é token=abcdefgh " * 20_000], 100)
    )
    result = find_secrets(documents(spark, rows, extra=("spans",)), model).collect()
    actual = [
        (i, tuple(sorted(s[:3] for s in spans if s.score is None)))
        for i, spans in result
    ]
    assert Counter(actual) == Counter(
        (doc_id, by_rule(text or "")) for doc_id, text in rows
    )


def test_detects_unseen_keys_without_false_positives(spark, model):
    rng = random.Random(19)
    keys = ["".join(rng.choices(ascii_letters + digits, k=24)) for _ in range(200)]
    non_secrets = IDENTIFIERS + [
        prose(rng, 200).replace(" the ", "") for _ in range(100)
    ]
    rows = list(enumerate([f"é {key} end" for key in keys] + non_secrets))
    spans_by_doc = dict(find_secrets(documents(spark, rows), model).collect())
    assert (
        sum([s[:3] for s in spans_by_doc[n]] == [("random", 2, 26)] for n in range(200))
        >= 198
    )
    assert [text for n, text in rows[200:] if spans_by_doc[n]] == []


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    untrained_model = fit_randomness_model(bootstrap_samples(docs_df, generated=0))
    assert (
        not any(untrained_model.log_ratios)
        and find_secrets(docs_df, untrained_model).collect() == []
    )
