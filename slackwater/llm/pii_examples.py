"""Generate synthetic sentences with labelled PII, for training when no annotated text exists.

All values are randomly generated from the formats below; none comes from a real person.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    length,
    lit,
    map_from_arrays,
    regexp_replace,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from slackwater.llm.draws import random_int, random_choice, strings
from slackwater.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    NON_PII_KEYWORDS,
    UNITS,
    luhn_sum,
)

# Replacement values for each format placeholder. "L" becomes a valid Luhn check digit and "Z" an
# invalid one; all other characters are literals.
PLACEHOLDERS = {
    "#": list("0123456789"),
    "N": list("23456789"),
    "D": list("012"),
    "X": list("0123456789abcdef"),
    "U": [
        "anna",
        "li",
        "j.smith",
        "maria_g",
        "bob77",
        "rené",
        "kim.lee",
        "webmaster",
        "tom",
    ],
    "H": ["example", "mail", "uni-west", "post", "web4", "inbox"],
    "T": ["com", "org", "net", "de", "fr", "edu"],
    "V": ["look", "available", "hosted", "online", "us", "works", "more", "published"],
}
PII_FORMATS = {
    "email": [
        "U@H.T",
        "U@H.H.T",
        "U @ H.T",
        "U [at] H [dot] T",
        "U(at)H(dot)T",
        "U[at]H.T",
        "U at H dot T",
        "U (at) H.H.T",
    ],
    "ip": [
        "2XXX:XXXX:XXXX:XXXX:XXXX:XXXX:XXXX:XXXX",
        "2XXX:XXX:XX:X:XXXX:XXX:XXXX:XX",
        "2XXX:XXX::XXXX:XXX:XXXX",
        "2XXX:XXX::X",
        "fe80::XXXX:XXXX:XXXX:XXXX",
        "1##[.]N#[.]#[.]1##",
        "N#[.]1##[.]N#[.]#",
    ],
    "card": [
        "4##############L",
        "5### #### #### ###L",
        "4###-####-####-###L",
        "4###.####.####.###L",
        "37## ###### ####L",
        "34############L",
        "36##-######-###L",
        "4###########L",
    ],
    "phone": [
        "(N##) N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "1-N##-N##-####",
        "N##N######",
        "N##-####",
        "+1 (N##) N##-####",
        "+N# N# #### ####",
        "+N#/N##/######",
        "00N# N## ######",
        "0N# #### ####",
        "0N## #######",
        "0N##/######",
        "0N ## ## ## ##",
        "N## ## ## ##",
    ],
    "ssn": ["###-##-####", "### ## ####", "#########"],
}
# Hard negatives: dates, times, amounts, identifiers and web addresses that resemble PII.
NON_PII_FORMATS = [
    "20D#-0N-D#",
    "D#.0N.19##",
    "0N/D#/20D#",
    "20D#-0N-D# D#:D#:D#",
    "19##-20D#",
    "(18##-19##)",
    "19## 19## 20D#",
    "D#:D#:D#",
    "XX:XX:XX:XX:XX:XX",
    "N.#######",
    "N#.##########",
    "N ### ###",
    "N#.###.###",
    "N## ### ###",
    "#.##.####.#",
    "N## - N##",
    "# ## # ## ##",
    "978-#-###-#####-#",
    "978##########",
    "#####-####",
    "#######",
    "########",
    "#########",
    "##########",
    "############",
    "1############",
    "##############Z",
    "###############Z",
    "4##############Z",
    "#### #### #### ###Z",
    "####-####-####-###Z",
    "##################Z",
    "V at H.T",
    "V at www.H.T",
]
NEUTRAL_WORDS = [
    "the",
    "and",
    "see",
    "with",
    "was",
    "here",
    "then",
    "for",
    "und",
    "que",
]
CONNECTORS = [" ", ": ", " is ", " number ", " no. ", " me on "]


def generate_examples(spark: SparkSession, num_rows: int = 12_000) -> DataFrame:
    """Generate rows of ``text`` and ground-truth ``spans``; about half are hard negatives."""
    formats = [
        f"{kind}|{template}"
        for kind, templates in PII_FORMATS.items()
        for template in templates
    ]
    formats += [f"|{template}" for template in NON_PII_FORMATS]
    seed = col("id")
    format_parts = split(random_choice(seed, "format", strings(formats)), r"\|")
    samples = spark.range(num_rows).select(
        "id",
        format_parts[0].alias("kind"),
        _fill_placeholders(format_parts[1], seed).alias("value"),
    )

    is_pii = col("kind") != ""
    keywords = coalesce(
        try_element_at(_lists(CONTEXT_KEYWORDS), "kind"), strings(NON_PII_KEYWORDS)
    )
    keyword_prefix = concat(
        random_choice(seed, "cue", keywords),
        random_choice(seed, "link", strings(CONNECTORS)),
    )
    neutral_prefix = concat(
        random_choice(seed, "before", strings(NEUTRAL_WORDS)), lit(" ")
    )
    before = when(random_int(seed, "announced", 2) == 0, keyword_prefix).otherwise(
        neutral_prefix
    )
    has_unit = ~is_pii & (random_int(seed, "measured", 5) == 0)
    after = random_choice(
        seed, "after", when(has_unit, strings(UNITS)).otherwise(strings(NEUTRAL_WORDS))
    )
    value = _apply_check_digit(col("value"), seed)
    sentence_parts = samples.withColumns(
        {"before": before, "value": value, "after": after}
    )
    start = length("before")
    true_span = struct(
        "kind", start.alias("start"), (start + length("value")).alias("end")
    )
    return sentence_parts.select(
        concat("before", "value", lit(" "), "after").alias("text"),
        when(is_pii, array(true_span)).otherwise(array()).alias("spans"),
    )


def _lists(mapping: dict[str, list[str]]) -> Column:
    return map_from_arrays(
        strings(list(mapping)), array(*map(strings, mapping.values()))
    )


def _fill_placeholders(template: Column, seed: Column) -> Column:
    def replace_character(character: Column, index: Column) -> Column:
        options = coalesce(
            try_element_at(_lists(PLACEHOLDERS), character), array(character)
        )
        return random_choice(seed, index, options)

    return array_join(transform(split(template, ""), replace_character), "")


def _apply_check_digit(value: Column, seed: Column) -> Column:
    """Replace a trailing "L" with the Luhn check digit, or a trailing "Z" with an invalid one."""
    valid_digit = 10 - luhn_sum(concat(value, lit("0")))
    invalid_digit = valid_digit + 1 + random_int(seed, "error", 9)
    digit = when(value.endswith("L"), valid_digit).otherwise(invalid_digit) % 10
    return regexp_replace(value, lit("[LZ]$"), digit.cast("string"))
