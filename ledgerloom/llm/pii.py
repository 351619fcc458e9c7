"""PII detection using only built-in functions: regex matching, checksum validation and context-based scoring."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.frames import column, sanitize_text, unique_column_name
from ledgerloom.llm.spans import (
    bind_once,
    merge_sorted_spans,
    find_matches,
    redact,
    with_context,
)

CONTEXT_BONUS = 0.35
CONTEXT_PENALTY = 0.2
MIN_SCORE = 0.4


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one PII type. A validated match starts at `score`; context words raise or lower it."""

    kind: str
    pattern: str
    score: float
    confirm: Callable[[Column], Column] | None = None
    raising: Sequence[str] = ()
    lowering: Sequence[str] = ()


def passes_luhn(value: Column) -> Column:
    """Check that the value has 12 to 19 digits and a valid Luhn checksum."""

    def is_valid(digits: Column) -> Column:
        weighted = F.transform(
            _to_base36_values(F.reverse(digits)), lambda digit, i: digit * (1 + i % 2)
        )
        total = F.aggregate(
            weighted,
            F.lit(0),
            lambda acc, term: acc + term - 9 * (term > 9).cast("int"),
        )
        return F.length(digits).between(12, 19) & (total % 10 == 0)

    return bind_once(_extract_digits(value), is_valid)


def passes_mod_97(value: Column) -> Column:
    """Validate an IBAN: 15 to 34 characters, equal to 1 modulo 97 once the first four are moved to the end (ISO 7064)."""

    def update_remainder(remainder: Column, number: Column) -> Column:
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    def is_valid(iban: Column) -> Column:
        rotated = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
        return F.length(iban).between(15, 34) & (
            F.aggregate(_to_base36_values(rotated), F.lit(0), update_remainder) == 1
        )

    return bind_once(F.replace(value, F.lit(" ")), is_valid)


def passes_routing_sum(value: Column) -> Column:
    """Validate a US bank routing number: its digits, with repeating weights 3, 7, 1, must sum to a multiple of 10."""
    weighted = F.transform(
        _to_base36_values(value), lambda digit, i: digit * F.lit([3, 7, 1])[i % 3]
    )
    return F.aggregate(weighted, F.lit(0), lambda acc, term: acc + term) % 10 == 0


def _has_valid_octets(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _has_phone_length(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


def _is_assignable_ssn(value: Column) -> Column:
    return ~value.rlike(r"^(000|666|9)|-00-|0000$")


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _to_base36_values(characters: Column) -> Column:
    """Map each character to its base-36 value: 0 to 9 for digits and 10 to 35 for letters."""
    return F.transform(
        F.split(characters, ""), lambda character: F.conv(character, 36, 10).cast("int")
    )


_PHONE_CONTEXT_WORDS = (
    "phone",
    "telephone",
    "tel",
    "call",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
_SERIAL_CONTEXT_WORDS = (
    "order",
    "invoice",
    "serial",
    "tracking",
    "isbn",
    "sku",
    "part",
)

# Possessive quantifiers and lookbehinds don't change what matches. They keep matching linear and avoid stack
# overflows on long runs.
# The last three types are prone to false positives, so they reach MIN_SCORE only with a supporting context word.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.8,
        raising=("email", "mail", "contact", "mailto", "courriel", "correo"),
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        0.6,
        _has_valid_octets,
        raising=("ip", "address", "host", "client", "server", "login"),
        lowering=("version", "release", "build", "section"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]){11,}+",
        0.65,
        passes_luhn,
        raising=(
            "card",
            "credit",
            "debit",
            "visa",
            "mastercard",
            "amex",
            "karte",
            "carte",
            "tarjeta",
        ),
        lowering=_SERIAL_CONTEXT_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.6,
        _has_phone_length,
        _PHONE_CONTEXT_WORDS,
        _SERIAL_CONTEXT_WORDS,
    ),
    Recognizer(
        "iban",
        r"[A-Z](?<![A-Za-z0-9]{2})[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9][A-Z0-9]{0,2}|[A-Z0-9]{1,3})?\b",
        0.75,
        passes_mod_97,
        raising=("iban", "account", "bank", "transfer", "konto", "compte", "cuenta"),
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-]{2})[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        0.3,
        _is_assignable_ssn,
        raising=("ssn", "social security", "taxpayer"),
        lowering=_SERIAL_CONTEXT_WORDS,
    ),
    Recognizer(
        "routing",
        r"[0-9](?<![\w-]{2})[0-9]{8}(?![\w-])",
        0.2,
        passes_routing_sum,
        ("routing", "aba", "rtn"),
    ),
    Recognizer(
        "local_phone",
        r"(?=[(0-9])(?<![\w+-])(?<!\+[0-9]{1,3} )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        0.25,
        raising=_PHONE_CONTEXT_WORDS,
        lowering=_SERIAL_CONTEXT_WORDS,
    ),
)


def find_pii(
    docs: DataFrame,
    text: str = "text",
    name: str = "pii",
    min_score: float = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Add the array column `name`, with (kind, start, end, score) for each span that scores at least `min_score`.

    Spans are ordered by start, then by recognizer order; spans of different types may overlap. At the default
    `min_score`, context never suppresses a validated email, ip, card, phone or iban. Null or empty texts have no
    spans, and long texts are not truncated. All rows are preserved, including duplicates, and empty input gives an
    empty result. An existing column called `name` is replaced and the others pass through. No shuffle is required.
    """
    spans = bind_once(
        sanitize_text(text),
        lambda clean_text: merge_sorted_spans(
            *(_find_scored_spans(clean_text, recognizer) for recognizer in recognizers)
        ),
    )
    return docs.withColumn(
        name, F.filter(spans, lambda span: span["score"] >= min_score)
    )


def redact_pii(
    docs: DataFrame, text: str = "text", min_score: float = MIN_SCORE
) -> DataFrame:
    """Replace spans found by `find_pii` with placeholders such as [EMAIL]. Null and PII-free texts are unchanged."""
    spans_col = unique_column_name(docs, "pii")
    return (
        find_pii(docs, text, spans_col, min_score)
        .withColumn(text, redact(column(text), F.col(spans_col)))
        .drop(spans_col)
    )


def _find_scored_spans(text: Column, recognizer: Recognizer) -> Column:
    def has_context_word(match: Column, words: Sequence[str]) -> Column:
        alternation = "|".join(rf"\Q{word}\E" for word in words)
        return (
            match["context"]
            .rlike(rf"(?iu)(?<!\p{{L}})(?:{alternation})(?!\p{{L}})")
            .cast("int")
            if words
            else F.lit(0)
        )

    def score_match(match: Column) -> Column:
        adjustment = CONTEXT_BONUS * has_context_word(
            match, recognizer.raising
        ) - CONTEXT_PENALTY * has_context_word(match, recognizer.lowering)
        return F.struct(
            F.lit(recognizer.kind).alias("kind"),
            match["start"].alias("start"),
            match["end"].alias("end"),
            F.round(
                F.greatest(
                    F.lit(0.0), F.least(F.lit(1.0), recognizer.score + adjustment)
                ),
                6,
            ).alias("score"),
        )

    matches = find_matches(text, recognizer.pattern)
    if recognizer.confirm:
        matches = F.filter(matches, lambda match: recognizer.confirm(match["value"]))
    return F.transform(with_context(text, matches), score_match)
