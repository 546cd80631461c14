"""Run each operator on a directory of corpus tables and return compact results for comparison."""

import os
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from slackwater.llm import pii_candidates, secret_scan
from slackwater.llm.draws import strings
from slackwater.llm.exact_dedup import find_exact_duplicates
from slackwater.llm.markov import bootstrap_samples, fit_randomness_model
from slackwater.llm.max_score import quantise, top_k_search
from slackwater.llm.packing import pack_documents
from slackwater.llm.pii import find_pii, fit_pii_model
from slackwater.llm.pii_examples import generate_examples
from slackwater.llm.quality import fit_quality_model, score_quality
from slackwater.llm.sentence_pieces import PieceModel, decode_pieces, encode_pieces
from slackwater.llm.simhash import find_near_duplicates
from slackwater.llm.spans import sort_array_by
from slackwater.llm.substring_dedup import remove_repeated_substrings
from slackwater.llm.tables import DOCUMENTS, EMBEDDINGS, LABELS

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
MIN_QUALITY = 0.3


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def held_out() -> Column:
    """Return a predicate for the 20% of documents whose labels are held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report per document how much 50-byte substring deduplication removes, and hash the rest."""
    return remove_repeated_substrings(
        DOCUMENTS.read(spark, sf_dir), min_length=50
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group, ignoring whitespace, and which one is kept."""
    groups = find_exact_duplicates(DOCUMENTS.read(spark, sf_dir))
    return groups.withColumnRenamed("digest", "text_sha256")


def packed_pieces(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document piece with its position in a 1024-token sequence and a checksum."""
    tokenizer_path = resolve_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir)
    return pack_documents(
        DOCUMENTS.read(spark, sf_dir), tokenizer_path, capacity=1024
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's quality score and prediction, and whether its label was held out."""
    docs = DOCUMENTS.read(spark, sf_dir)
    model = fit_quality_model(docs, LABELS.read(spark, sf_dir).filter(~held_out()))
    return score_quality(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the 20 highest-scoring other embeddings for each one whose id is a multiple of 20.

    The score is the inner product after rounding each component down to a multiple of 1/64.
    """
    embeddings = EMBEDDINGS.read(spark, sf_dir)
    vectors = embeddings.select(
        "vec_id", quantise(col("embedding"), 64).alias("vector")
    )
    return top_k_search(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's SimHash of 3-word shingles and its group within Hamming distance 3."""
    groups = find_near_duplicates(
        DOCUMENTS.read(spark, sf_dir), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def leaked_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's secret spans, with counts and a digest of the rule-based matches."""
    docs = DOCUMENTS.read(spark, sf_dir)
    detections = secret_scan.find_secrets(
        docs, fit_randomness_model(bootstrap_samples(docs))
    )
    kinds = strings(secret_scan.KINDS)
    return _summarise_spans(
        detections,
        secret_scan.RULE_KINDS,
        lambda span: [span["start"], array_position(kinds, span["kind"])],
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest of the rule-based matches."""
    detections = find_pii(
        DOCUMENTS.read(spark, sf_dir), fit_pii_model(generate_examples(spark))
    )
    kinds = strings(pii_candidates.KINDS)
    return _summarise_spans(
        detections,
        pii_candidates.RULE_KINDS,
        lambda span: [array_position(kinds, span["kind"]), span["start"]],
    )


def piece_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's SentencePiece ids, their count and a digest of the decoded text."""
    model = PieceModel.load(resolve_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir))
    decoded = decode_pieces(encode_pieces(DOCUMENTS.read(spark, sf_dir), model), model)
    return decoded.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_pieces"),
        "ids",
        sha2("text", 256).alias("decoded_sha256"),
    )


def _summarise_spans(
    detections: DataFrame,
    rule_kinds: Sequence[str],
    sort_key: Callable[[Column], list[Column]],
) -> DataFrame:
    def format_spans(spans: Column) -> Column:
        labels = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(labels, ",")

    def count_rule_spans(kind: str) -> Column:
        return size(F.filter(rule_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    rule_spans = F.filter("spans", lambda span: span["score"].isNull())
    return detections.withColumn("spans", sort_array_by(col("spans"), sort_key)).select(
        "doc_id",
        *(count_rule_spans(kind).alias(f"n_{kind}") for kind in rule_kinds),
        sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
