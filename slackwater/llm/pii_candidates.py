"""Rule-based PII matching, candidate generation and candidate feature extraction."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    concat,
    element_at,
    forall,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    rlike,
    split,
    struct,
    transform,
)

from slackwater.llm.draws import strings
from slackwater.llm.spans import find_matches, let, matches_to_spans

RULE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*RULE_KINDS, "ssn")

# Formats that are always treated as PII. The lookbehinds and possessive quantifiers do not affect
# the matches; they keep the search linear and prevent stack overflows on very long runs.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP_ADDRESS = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

# High-recall patterns. They overlap on purpose, so a strict pattern still finds a number when a
# loose one also consumes the adjacent digits.
_AT = r"(?: ?@ ?| ?[\[(]at[\])] ?| at )"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?| dot )"
_LOCAL = r"[\p{L}\w.+-]"
CANDIDATE_PATTERNS = [
    (
        "email",
        rf"(?i)(?<!{_LOCAL}){_LOCAL}{{1,64}}+{_AT}[\w-]++(?:{_DOT}[\w-]++){{1,4}}",
    ),
    ("ip", r"(?<![\w:])\p{XDigit}{1,4}+(?::\p{XDigit}{0,4}+){2,7}+(?!\w)"),
    ("ip", r"(?<!\w)\d{1,3}+(?:\[\.\]\d{1,3}+){3}(?!\w)"),
    ("card", r"(?<!\w)\d(?:[ .-]?\d){12,18}(?!\w)"),
    ("card", r"(?<!\w)(?:\d{13,19}+|\d{4}(?:[ -]\d{4}){3})(?!\w)"),
    ("phone", r"(?<![\w+])[+(]?\d[\d ()./-]{5,20}\d(?!\w|\.\d)"),
    ("phone", r"(?<![\w+])(?:\+\d{1,3} )?(?:\(\d{3}\) |\d{3}[.-])\d{3}[.-]\d{4}(?!\w)"),
    ("ssn", r"(?<![\w-])\d{3}[ -]?\d{2}[ -]?\d{4}(?![\w-])"),
]
# Matches every email candidate but rules out most prose.
EMAIL_PREFILTER = r"(?i)\.[\w-]|dot[ \])]"

# Keywords that typically precede each kind of PII, and keywords that precede non-PII numbers.
CONTEXT_KEYWORDS = {
    "email": ["email", "e-mail", "mail", "contact", "write", "courriel", "correo"],
    "ip": ["ip", "ipv6", "address", "host", "client", "login"],
    "card": [
        "card",
        "visa",
        "mastercard",
        "amex",
        "credit",
        "karte",
        "carte",
        "tarjeta",
    ],
    "phone": [
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ],
    "ssn": ["ssn", "social security", "taxpayer"],
}
NON_PII_KEYWORDS = "order invoice isbn serial version tracking part total ref".split()
UNITS = ["km", "kg", "bytes", "people", "units", "eur", "usd", "ms"]
DATE = r"^(?:(?:19|20)\d\d[./-]\d\d?[./-]\d\d?|\d\d?[./-]\d\d?[./-](?:19|20)\d\d)(?!\d)"
YEARS = r"^\(?(?:1[5-9]|20)\d\d\D+(?:1[5-9]|20)\d\d(?!\d)"
MAX_FEATURE_VALUE = 63


def find_rule_based_spans(text: Column) -> Column:
    """Return the validated matches of the rule-based formats, ordered by kind and then start."""

    def find_numeric_spans(has_digit: Column) -> Column:
        return concat(
            matches_to_spans(
                "ip", find_matches(text, IP_ADDRESS, has_digit), _has_valid_octets
            ),
            matches_to_spans(
                "card",
                find_matches(text, CARD, has_digit),
                lambda value: length(_extract_digits(value)).between(16, 19)
                & (luhn_sum(value) == 0),
            ),
            matches_to_spans(
                "phone",
                find_matches(text, PHONE, text.contains("+")),
                lambda value: length(_extract_digits(value)).between(8, 15),
            ),
        )

    emails = matches_to_spans("email", find_matches(text, EMAIL, text.contains("@")))
    return concat(emails, let(text.rlike("[0-9]"), find_numeric_spans))


def generate_candidates(text: Column) -> Column:
    """Return PII candidates with their ``kind``, ``start``, ``end`` and integer ``features``."""

    def match_pattern(kind: str, pattern: str, prefilters: Column) -> Column:
        matches = find_matches(
            text, pattern, prefilters["email" if kind == "email" else "digit"]
        )
        return transform(matches, lambda match: match.withField("kind", lit(kind)))

    def build_candidate(match: Column) -> Column:
        span_fields = (match[name].alias(name) for name in ("kind", "start", "end"))
        return struct(*span_fields, _extract_features(match).alias("features"))

    prefilters = struct(
        text.rlike(EMAIL_PREFILTER).alias("email"), text.rlike("[0-9]").alias("digit")
    )
    all_matches = let(
        prefilters,
        lambda flags: concat(
            *(match_pattern(*entry, flags) for entry in CANDIDATE_PATTERNS)
        ),
    )
    return transform(all_matches, build_candidate)


def luhn_sum(value: Column) -> Column:
    """Compute the Luhn checksum of the digits in ``value``, modulo 10. Zero means valid."""
    digits = regexp_extract_all(reverse(value), lit("[0-9]"), lit(0)).cast("array<int>")
    weighted = transform(digits, lambda digit, i: digit * (1 + i % 2))
    digit_sums = transform(
        weighted, lambda product: product - 9 * (product > 9).cast("int")
    )
    return aggregate(digit_sums, lit(0), lambda acc, digit: acc + digit) % 10


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _preceding_keyword_pattern(keywords: list[str]) -> str:
    return rf"(?iu)(?<!\p{{L}})(?:{'|'.join(keywords)})(?!\p{{L}})\D*$"


def _extract_features(match: Column) -> Column:
    value = match["value"]
    before = match["before"]
    after = match["after"]
    kind_index = array_position(strings(KINDS), match["kind"]).cast("int")
    keyword_pattern = element_at(
        strings([_preceding_keyword_pattern(CONTEXT_KEYWORDS[kind]) for kind in KINDS]),
        kind_index,
    )
    count_patterns = (r"\d", r"\p{L}", r"\w+", " ", "-", r"\.", "/", ":", r"[\[(]", "@")
    shape_patterns = (
        r"^\+",
        r"^\(?0",
        r"^\(?1",
        r"^[3-6]",
        "::",
        r"(?i)\bdot\b",
        DATE,
        YEARS,
    )
    format_features = [
        length(value),
        length(regexp_extract(value, r"\w+", 0)),
        length(regexp_extract(reverse(value), r"\w+", 0)),
        luhn_sum(value) == 0,
        *(regexp_count(value, lit(pattern)) for pattern in count_patterns),
        *(value.rlike(pattern) for pattern in shape_patterns),
    ]
    context_features = [
        rlike(before, keyword_pattern),
        before.rlike(_preceding_keyword_pattern(NON_PII_KEYWORDS)),
        after.rlike(rf"(?i)^ ?(?:{'|'.join(UNITS)})\b"),
    ]
    features = array(
        *(
            feature.cast("int")
            for feature in (kind_index, *format_features, *context_features)
        )
    )
    return transform(features, lambda feature: least(feature, lit(MAX_FEATURE_VALUE)))
