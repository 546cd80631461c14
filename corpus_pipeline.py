"""Convert raw documents into packed training sequences.

    python corpus_pipeline.py --data <input tables directory> --output <new directory>

Each stage consumes the previous stage's output. Results are materialized to shared storage and read
back, so losing an executor recomputes at most part of one stage. Every stage except the last
preserves its input columns, and every stage returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from slackwater.llm.exact_dedup import drop_exact_duplicates
from slackwater.llm.packing import pack_documents
from slackwater.llm.pii import fit_pii_model, redact_pii
from slackwater.llm.pii_examples import generate_examples
from slackwater.llm.quality import drop_low_quality, fit_quality_model
from slackwater.llm.reports import (
    BYTE_BPE_FILE,
    MIN_QUALITY,
    held_out,
    resolve_tokenizer_path,
)
from slackwater.llm.simhash import drop_near_duplicates
from slackwater.llm.tables import DOCUMENTS, LABELS
from slackwater.operators.reuse import releasing
from slackwater.session import build_session
from slackwater.sinks.folders import create_scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects, including null and blank texts.

    Trains on ``labels`` in ``sf_dir``. If a class is missing, only null and blank texts are dropped.
    """
    model = fit_quality_model(docs, LABELS.read(spark, sf_dir).filter(~held_out()))
    return drop_low_quality(docs, model, MIN_QUALITY)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping one row: the longest, then the lowest ID."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest ID per cluster linked by SimHash Hamming distance <= 3."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. Null text stays null."""
    redacted = redact_pii(docs, fit_pii_model(generate_examples(spark)))
    return redacted.withColumn("n_chars", length("text").cast("bigint"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Chunk token IDs and pack them into 1024-token sequences. Null text is treated as empty."""
    chunks = pack_documents(docs, resolve_tokenizer_path(BYTE_BPE_FILE), capacity=1024)
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks."""
    docs = DOCUMENTS.read(spark, sf_dir)
    previous_folder = None
    for name, stage in STAGES:
        with releasing():
            result, folder = stage(spark, docs, sf_dir), create_scratch_folder(
                spark, name
            )
            folder.write(result)
        if previous_folder:
            previous_folder.discard()
        docs = spark.read.schema(result.schema).parquet(folder.path)
        previous_folder = folder
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder with the documents and labels tables"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the packed pieces"
    )
    args = parser.parse_args()
    run(build_session("corpus_pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
