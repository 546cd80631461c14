"""Distinguish random strings from ordinary identifiers using two character-level Markov models.

Both training and scoring are DataFrame operations. Only the transition counts, whose size is
bounded by the alphabet, are collected to the driver.
"""

from dataclasses import dataclass
from string import ascii_letters, digits

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    base64,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    get,
    initcap,
    left,
    lit,
    lower,
    position,
    regexp_extract_all,
    rtrim,
    sequence,
    sha2,
    split,
    transform,
    translate,
    unhex,
    upper,
    xxhash64,
)

from slackwater.llm.documents import sample_training_documents
from slackwater.llm.draws import random_int, random_choice, strings
from slackwater.llm.spans import let

# State 0 represents the start of a token and any character outside this alphabet.
ALPHABET = ascii_letters + digits + "+/_-"
NUM_STATES = len(ALPHABET) + 1
SMOOTHING = 0.5

# Words common in source code, which the model would not learn from prose alone.
CODE_WORDS = """
    get set is has add new create update delete find load save read write parse format build init
    user name id key value type list map index item node file path data text string number count
    size time date config option default request response client server service manager factory
    handler event error exception message query table column row view model object class method
    http https url json xml html sql api utf8 base64 sha256 x86 v1 v2 max min buffer stream cache
    context window application property abstract public version package library src com org docs
""".split()
WORDS_PER_DOCUMENT = 60


@dataclass(frozen=True)
class RandomnessModel:
    """Per-transition log-likelihood ratios of random strings to identifiers, in nats."""

    log_ratios: list[float]

    def log_ratio(self, token: Column) -> Column:
        """Return the log-likelihood ratio of ``token`` as a random string versus an identifier."""
        # Spark constant-folds this into a single array literal.
        table = split(lit(",".join(map(str, self.log_ratios))), ",").cast(
            "array<double>"
        )
        return aggregate(
            _transitions(token), lit(0.0), lambda acc, idx: acc + table[idx]
        )


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit a model by counting transitions in ``samples(token, is_random)``, ignoring nulls."""
    transitions = samples.dropna(subset=["token", "is_random"]).select(
        col("is_random").cast("int"), explode(_transitions(col("token"))).alias("step")
    )
    counts = np.full((2, NUM_STATES * NUM_STATES), SMOOTHING)
    for is_random, transition, count in (
        transitions.groupBy("is_random", "step").count().collect()
    ):
        counts[is_random, transition] += count
    counts = counts.reshape(2, NUM_STATES, NUM_STATES)
    ordinary_log_probs, random_log_probs = np.log(
        counts / counts.sum(axis=2, keepdims=True)
    )
    return RandomnessModel(
        (random_log_probs - ordinary_log_probs).round(4).ravel().tolist()
    )


def bootstrap_samples(
    docs: DataFrame, max_documents: int = 1000, generated: int = 30_000
) -> DataFrame:
    """Generate labelled samples (``token``, ``is_random``) for an unlabelled corpus.

    Ordinary samples are words, and identifiers built from them in common naming styles. The words
    come from up to ``max_documents`` documents and from ``CODE_WORDS``. The random samples are
    ``generated`` digests, in encodings commonly used for secret keys.
    """
    sample = sample_training_documents(docs, docs.select("doc_id"), max_documents)
    words = regexp_extract_all("text", lit(r"\b[A-Za-z][a-z]{1,29}+\b"), lit(0))
    vocab = sample.select("doc_id", array_distinct(words).alias("words")).filter(
        "size(words) > 0"
    )
    exploded = vocab.withColumn(
        "id", explode(sequence(lit(1), lit(WORDS_PER_DOCUMENT)))
    )
    from_prose = exploded.select(
        _generate_identifier(col("words"), xxhash64("doc_id", "id"))
    )

    seeds = docs.sparkSession.range(generated)
    from_code = seeds.select(_generate_identifier(strings(CODE_WORDS), col("id")))
    ordinary = from_prose.union(from_code).select("*", lit(False))
    return ordinary.union(seeds.select(_key(col("id")), lit(True))).toDF(
        "token", "is_random"
    )


def _transitions(token: Column) -> Column:
    """Return the index of the transition into each character of ``token``."""
    characters = regexp_extract_all(token, lit("(?s)."), lit(0))
    states_expr = transform(
        characters, lambda character: position(character, lit(ALPHABET))
    )
    return let(
        states_expr,
        lambda states: transform(
            states,
            lambda state, i: coalesce(get(states, i - 1), lit(0)) * NUM_STATES + state,
        ),
    )


def _generate_identifier(words: Column, seed: Column) -> Column:
    first, second, third = (lower(random_choice(seed, salt, words)) for salt in "123")
    styles = array(
        first,
        concat(initcap(first), second),
        concat(first, initcap(second), initcap(third)),
        concat_ws("_", first, second, random_int(seed, "suffix", 3000)),
        upper(concat_ws("_", first, second)),
        concat_ws("/", first, concat_ws("-", second, third)),
        concat_ws(
            "-", random_int(seed, "number", 10**9), random_int(seed, "part", 100)
        ),
    )
    return random_choice(seed, "style", styles)


def _key(seed: Column) -> Column:
    hex_digest = sha2(seed.cast("string"), 256)
    base64_digest = rtrim(base64(unhex(hex_digest)), lit("="))
    encodings = array(
        hex_digest,
        base64_digest,
        translate(base64_digest, "+/", "-_"),
        translate(base64_digest, "+/", ""),
        upper(translate(base64_digest, "+/", "")),
        lower(translate(base64_digest, "+/", "")),
    )
    return left(random_choice(seed, "encoding", encodings), lit(32))
