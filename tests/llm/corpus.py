"""Small synthetic corpora for the tests."""

import random

import pyarrow as pa

SYLLABLES = "ka lo mi ren sta tor vel un dra é ßi po que ni".split()
FUNCTION_WORDS = "the of and a to in is it".split()


def prose(rng: random.Random, words: int) -> str:
    """Generate sentences and paragraphs of synthetic words."""
    parts, capitalize_next = [], True
    for _ in range(words):
        synthetic_word = "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        word = rng.choice(FUNCTION_WORDS) if rng.random() < 0.3 else synthetic_word
        separator = rng.choices([" ", ", ", ". ", ".\n"], [85, 6, 7, 2])[0]
        parts.append((word.capitalize() if capitalize_next else word) + separator)
        capitalize_next = "." in separator
    return "".join(parts).rstrip(" ,.\n") + "."


def junk(rng: random.Random, words: int) -> str:
    """Generate low-quality text: a navigation menu, one repeated word or symbol-heavy spam."""
    tokens = prose(rng, words).split(" ")
    variants = [" | ".join(tokens), " ".join(tokens[:1] * words), "$$$ ".join(tokens)]
    return rng.choice(variants)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blanks, a very long text, and duplicate texts, rows and ids."""
    rng = random.Random(1)
    duplicate_row_text = prose(rng, 40)
    shared_text = prose(rng, 30)
    return [
        (1, None),
        (2, ""),
        (3, " \n\t "),
        (4, duplicate_row_text),
        (4, duplicate_row_text),
        (5, shared_text),
        (6, shared_text),
        (None, shared_text),
        (None, None),
        (-7, "\U0001f600 \x00    ▁ 漢字 <|endoftext|>"),
        (8, prose(rng, 60_000)),
        (9, prose(rng, 20)),
        (9, prose(rng, 25)),
    ]


def documents(spark, rows, num_partitions: int = 3, extra: tuple[str, ...] = ()):
    """Build a DataFrame from (doc_id, text) rows, with a null column for each ``extra`` name."""
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
    }
    columns |= {name: pa.nulls(len(rows), pa.string()) for name in extra}
    return spark.createDataFrame(pa.table(columns)).repartition(num_partitions)


def id_sort_key(doc_id: int | None) -> float:
    """Return a sort key that orders ids with nulls last."""
    return float("inf") if doc_id is None else doc_id
