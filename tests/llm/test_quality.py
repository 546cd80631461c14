import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from slackwater.llm.crf import ChainCrf
from slackwater.llm.quality import drop_low_quality, fit_quality_model, score_quality
from tests.llm.corpus import documents, junk, edge_case_rows, prose

LABEL_SCHEMA = "doc_id bigint, quality int"


def generate_labelled_docs(seed, count):
    rng = random.Random(seed)
    return [
        (n, (prose if n % 4 else junk)(rng, rng.randrange(20, 300)))
        for n in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, int(n % 4 > 0)) for n in range(240)] + [
        (None, 1),
        (3, None),
        (999, 0),
        (1, 1),
    ]
    docs_df = documents(
        spark,
        generate_labelled_docs(11, 240) + edge_case_rows()[:3],
        extra=("quality", "features"),
    )
    return fit_quality_model(
        docs_df, spark.createDataFrame(labels, LABEL_SCHEMA), max_passages=200
    )


def test_crf_marginals_and_gradient_match_brute_force():
    rng = np.random.default_rng(12)
    features = rng.normal(size=(9, 2))
    offsets = np.array([0, 5, 6, 9])
    labels = rng.integers(0, 2, 9)
    parameters = rng.normal(size=7)

    def build_crf(params):
        return ChainCrf(params[:2], params[2], params[3:].reshape(2, 2))

    crf = build_crf(parameters)
    marginals = []
    likelihood = 1
    for start, end in pairwise(offsets):
        paths = np.array(list(product([0, 1], repeat=end - start)))
        emission_scores = paths @ (features[start:end] @ crf.weights + crf.bias)
        potentials = np.exp(
            emission_scores + crf.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        marginals += list(potentials @ paths / potentials.sum())
        likelihood *= (
            potentials[(paths == labels[start:end]).all(axis=1)].item()
            / potentials.sum()
        )
    loss, gradient = crf.loss(features, offsets, labels)
    perturbed_crfs = map(build_crf, parameters + np.eye(7) / 1e6)
    perturbed_losses = [
        perturbed.loss(features, offsets, labels)[0] for perturbed in perturbed_crfs
    ]
    assert crf.marginals(features, offsets) == pytest.approx(marginals)
    assert loss == pytest.approx(-np.log(likelihood))
    assert gradient == pytest.approx(
        (np.array(perturbed_losses) - loss) * 1e6, abs=1e-4
    )


def test_classifies_held_out_documents(spark, model):
    scored = score_quality(
        documents(spark, generate_labelled_docs(13, 200)), model
    ).collect()
    assert (
        np.mean([(row.score >= 0.3) == (row.doc_id % 4 > 0) for row in scored]) >= 0.98
    )


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    rng = random.Random(14)
    clean_lines = [prose(rng, 60).replace("\n", " ") for _ in range(4)]
    lines = clean_lines + [line.replace(" ", " | ") for line in clean_lines]
    row = score_quality(documents(spark, [(1, "\n".join(lines))]), model).first()
    assert min(row.line_scores[:3]) > 0.5 > max(row.line_scores[5:])
    weights = [len(line.replace(" ", "")) for line in lines]
    assert row.score == pytest.approx(np.average(row.line_scores, weights=weights))


def test_handles_edge_case_rows(spark, model):
    docs_df = documents(spark, edge_case_rows(), extra=("score", "judged"))
    scored = score_quality(docs_df, model).collect()
    assert Counter(row.doc_id for row in scored) == Counter(
        doc_id for doc_id, _ in edge_case_rows()
    )
    assert all(0 <= row.score <= 1 for row in scored)
    assert [row.score for row in scored if row.doc_id in (1, 2, 3)] == [0, 0, 0]
    filtered_df = drop_low_quality(docs_df, model, 0.3)
    assert filtered_df.columns == docs_df.columns
    id_counts = Counter(row.doc_id for row in filtered_df.collect())
    assert id_counts == Counter(row.doc_id for row in scored if row.score >= 0.3)
    assert id_counts[8] == 1 and id_counts[4] == 2


@pytest.mark.parametrize("labels", [[], [(5, 0)]])
def test_score_is_neutral_when_training_data_is_missing_a_class(spark, labels):
    docs_df = documents(spark, [(5, "Some text.\nMore text.")])
    neutral_model = fit_quality_model(
        docs_df, spark.createDataFrame(labels, LABEL_SCHEMA)
    )
    assert score_quality(docs_df, neutral_model).first().score == 0.5


def test_empty_input_returns_no_rows(spark, model):
    assert score_quality(documents(spark, []), model).collect() == []
