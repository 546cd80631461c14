"""Score document quality with a conditional random field (CRF) over lines.

The CRF labels each line good or bad based on the line, its neighbours and their labels. A
document's score is the expected fraction of its visible characters that are in good lines.
"""

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, xxhash64

from slackwater.llm.arrays import (
    binary_array,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    slice_batch,
    text_bytes,
)
from slackwater.llm.crf import ChainCrf, fit_crf
from slackwater.llm.documents import (
    text_or_empty,
    select_texts,
    sample_training_documents,
)
from slackwater.llm.line_features import NUM_FEATURES, Lines

LINES_PER_PASSAGE = 32
BYTES_PER_SLICE = 2 << 20
# Per-line overhead of feature extraction, in equivalent bytes of text.
BYTES_PER_LINE = 40
FEATURE_BYTES = 4 * NUM_FEATURES


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_passages: int = 6000
) -> ChainCrf:
    """Fit the CRF to ``labels(doc_id, quality)``, where 1 is good and 0 is bad.

    Labelled documents are split into passages of up to ``LINES_PER_PASSAGE`` lines, which inherit
    the label. At most ``max_passages`` are sampled by hash; only their features are collected.
    Passages are concatenated in pairs, so the CRF also learns transitions between labels.

    Other label values, labels without a document and blank texts are ignored. Unless both classes
    are present, the model is uninformative and gives every line a probability of 0.5.
    """
    valid_labels = labels.filter(col("quality").isin(0, 1)).select(
        "doc_id", col("quality").cast("int")
    )
    sample = sample_training_documents(docs, valid_labels, max_passages).filter(
        col("text").rlike(r"\S")
    )
    passages = sample.mapInArrow(
        _split_passages, "doc_id bigint, quality int, features binary"
    )
    sort_key = xxhash64("doc_id", "quality", "features")
    training_data = passages.orderBy(sort_key).limit(max_passages).toArrow()
    passage_labels = training_data["quality"].to_numpy()
    if len(set(passage_labels)) < 2:
        return ChainCrf(np.zeros(NUM_FEATURES), 0.0, np.zeros((2, 2)))

    data, offsets = text_bytes(training_data["features"].combine_chunks())
    offsets = offsets // FEATURE_BYTES
    features = data.view(np.float32).reshape(-1, NUM_FEATURES)
    chain_offsets = np.append(offsets[:-1:2], offsets[-1])
    return fit_crf(features, chain_offsets, np.repeat(passage_labels, np.diff(offsets)))


def score_quality(docs: DataFrame, model: ChainCrf) -> DataFrame:
    """Return ``doc_id``, a quality ``score`` from 0 to 1 and ``line_scores`` for each input row.

    The full text is scored; other columns are ignored. Null, empty or blank text scores 0. Null
    and duplicate ids pass through, and empty input returns no rows.
    """
    scored = select_texts(docs).select(
        "doc_id", _score_text(model, col("text")).alias("judged")
    )
    return scored.select("doc_id", "judged.*")


def drop_low_quality(docs: DataFrame, model: ChainCrf, min_score: float) -> DataFrame:
    """Keep rows whose ``score_quality`` score is at least ``min_score``, with all their columns."""
    score_col = f"score_{uuid.uuid4().hex}"
    scored = docs.withColumn(score_col, _score_text(model, text_or_empty())["score"])
    return scored.filter(col(score_col) >= min_score).drop(score_col)


def _score_text(model: ChainCrf, text: Column) -> Column:
    @arrow_udf("score double, line_scores array<float>")
    def score_batch(texts: pa.Array) -> pa.Array:
        results = []
        for _, lines in _featurise_batch(pa.record_batch({"text": texts})):
            good_probs = model.marginals(lines.features, lines.offsets)
            expected_good_chars = np.add.reduceat(
                good_probs * lines.weights, lines.offsets[:-1]
            )
            visible_chars = np.add.reduceat(lines.weights, lines.offsets[:-1])
            score = np.minimum(expected_good_chars / np.maximum(visible_chars, 1), 1)
            line_scores = list_array(good_probs.astype(np.float32), lines.offsets)
            results.append(
                pa.StructArray.from_arrays(
                    [score, line_scores], ["score", "line_scores"]
                )
            )
        return pa.concat_arrays(results)

    return score_batch(text)


def _featurise_batch(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, Lines]]:
    """Split a batch into size-limited slices and yield each with its line features."""
    line_counts = (
        pc.count_substring(batch["text"], "\n").to_numpy().astype(np.int64) + 1
    )
    row_costs = (
        pc.binary_length(batch["text"]).to_numpy() + BYTES_PER_LINE * line_counts
    )
    return (
        (chunk, Lines.of(chunk["text"]))
        for chunk in slice_batch(batch, row_costs, BYTES_PER_SLICE)
    )


def _split_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk, lines in _featurise_batch(batch):
            passage_counts = -(-np.diff(lines.offsets) // LINES_PER_PASSAGE)
            doc_index = np.repeat(np.arange(len(chunk)), passage_counts)
            remaining_lines = np.diff(lines.offsets)[
                doc_index
            ] - LINES_PER_PASSAGE * concat_ranges(0, passage_counts)
            byte_offsets = (
                lengths_to_offsets(np.minimum(remaining_lines, LINES_PER_PASSAGE))
                * FEATURE_BYTES
            )
            passages = chunk.select(["doc_id", "quality"]).take(doc_index)
            yield passages.append_column(
                "features", binary_array(lines.features.ravel(), byte_offsets)
            )
