"""Finding and masking personal data, with SQL functions only and without a shuffle.

Regular expressions propose spans, validators (Luhn, mod-97, the routing checksum, ranges) confirm them, and words
nearby raise or lower their score. The patterns are possessive and start only where a run starts, so the JVM matches
them in linear time and with a flat stack on texts of any length.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeband.llm.spans import let, mask_spans, prefix_scan

CONTEXT_BEFORE = 40
CONTEXT_AFTER = 20
CONTEXT_WEIGHT = 0.35

# Words that make a number likelier to name a thing than a person.
IMPERSONAL_WORDS = (
    "build",
    "invoice",
    "isbn",
    "order",
    "part",
    "serial",
    "sku",
    "tracking",
    "version",
)


@dataclass(frozen=True)
class Recognizer:
    """One kind of personal data.

    A match of ``pattern`` that passes ``confirm`` starts at ``score``, and one of the ``context`` words nearby raises
    that. A ``base`` kind is reported whatever its score. Texts without a match of ``cue`` are not searched at all.
    """

    kind: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    context: Sequence[str]
    base: bool = False
    cue: str = "[0-9]"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _digit_count_validator(least: int, most: int) -> Callable[[Column], Column]:
    return lambda value: F.length(_extract_digits(value)).between(least, most)


def _digit_sum(value: Column, worth: Callable[[Column, Column], Column]) -> Column:
    """The sum of ``worth(digit, place)``, with places counted from 0 at the right."""
    digits = F.split(F.reverse(_extract_digits(value)), "").cast("array<int>")
    return F.aggregate(
        F.transform(digits, worth), F.lit(0), lambda total, term: total + term
    )


def passes_luhn(value: Column) -> Column:
    """Whether the digits of ``value`` pass the Luhn check."""
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    return (
        _digit_sum(
            value,
            lambda digit, place: F.when(place % 2 == 1, doubled[digit]).otherwise(
                digit
            ),
        )
        % 10
        == 0
    )


def passes_mod_97(value: Column) -> Column:
    """Whether ``value`` has the length and the check digits of an international bank account number."""
    compact = F.replace(value, F.lit(" "))
    rotated = F.split(
        F.concat(F.substr(compact, F.lit(5)), F.left(compact, F.lit(4))), ""
    )
    numbers = F.transform(rotated, lambda symbol: F.conv(symbol, 36, 10).cast("int"))
    rest = F.aggregate(
        numbers,
        F.lit(0),
        lambda held, new: (held * F.when(new < 10, 10).otherwise(100) + new) % 97,
    )
    return F.length(compact).between(15, 34) & (rest == 1)


def _is_routing_number(value: Column) -> Column:
    return (
        _digit_sum(value, lambda digit, place: digit * F.lit([1, 7, 3])[place % 3]) % 10
        == 0
    )


def _is_card_number(value: Column) -> Column:
    return F.when(_digit_count_validator(14, 19)(value), passes_luhn(value))


def _is_ipv4_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda part: part.rlike("^0*+(?:1?[0-9]{0,2}|2[0-4][0-9]|25[0-5])$"),
    )


def _is_social_security_number(value: Column) -> Column:
    return ~value.rlike("^(?:000|666|9)|-00-|-0000$")


def _with_boundaries(pattern: str) -> str:
    """``pattern`` where it is no part of a longer word or number."""
    return rf"(?<![0-9A-Za-z+])(?<![0-9)][ .-])(?:{pattern})(?![0-9A-Za-z]|[ .-][0-9])"


_CARD_WORDS = ("amex", "card", "credit", "debit", "mastercard", "payment", "visa")
_PHONE_WORDS = ("call", "cell", "fax", "mobile", "phone", "tel", "telephone")

RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
        0.85,
        ("contact", "email", "mail", "write"),
        base=True,
        cue="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ipv4_address,
        0.6,
        ("address", "client", "host", "ip", "login", "server"),
        base=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]){13,}+",
        _is_card_number,
        0.7,
        _CARD_WORDS,
        base=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _digit_count_validator(10, 15),
        0.7,
        _PHONE_WORDS,
        base=True,
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        passes_mod_97,
        0.9,
        ("account", "bank", "iban", "transfer"),
    ),
    Recognizer(
        "ssn",
        _with_boundaries("[0-9]{3}-[0-9]{2}-[0-9]{4}"),
        _is_social_security_number,
        0.5,
        ("security", "social", "ssn"),
    ),
    Recognizer(
        "routing_number",
        _with_boundaries("[0-9]{9}"),
        _is_routing_number,
        0.3,
        ("aba", "bank", "routing"),
    ),
    Recognizer(
        "short_card",
        _with_boundaries("[0-9](?:[ -]?[0-9]){11,12}"),
        passes_luhn,
        0.3,
        _CARD_WORDS,
    ),
    Recognizer(
        "local_phone",
        _with_boundaries(
            r"(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ .-])[0-9]{3,4}[ .-]?[0-9]{3,4}"
        ),
        _digit_count_validator(9, 12),
        0.3,
        _PHONE_WORDS,
    ),
)


def detect_pii_spans(
    text: Column,
    threshold: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> Column:
    """The spans of personal data in ``text``, each with ``score`` and ``base``, by start and then by recognizer."""

    def on_cue(cue: str) -> Column:
        found = [
            _candidate_spans(text, each, order)
            for order, each in enumerate(recognizers)
            if each.cue == cue
        ]
        return F.when(text.rlike(cue), F.concat(*found)).otherwise(F.array())

    proposed = F.concat(*map(on_cue, dict.fromkeys(each.cue for each in recognizers)))
    accepted = F.filter(
        proposed,
        lambda span: span.score.isNotNull() & (span.base | (span.score >= threshold)),
    )
    return F.transform(F.sort_array(accepted), lambda span: span.dropFields("order"))


def find_pii(
    docs: DataFrame,
    threshold: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Every row with the ``spans`` of personal data in its whole text, however long.

    Spans of one kind are leftmost and do not overlap; those of different kinds may, and ties in start go by the order
    of the recognizers. A null or empty text has none. Rows are handled one by one, so repeated rows stay and an empty
    table stays empty. Other columns, null or not, pass through; one named ``spans`` is replaced.
    """
    return docs.withColumn(
        "spans", detect_pii_spans(F.col("text"), threshold, recognizers)
    )


def mask_pii(
    docs: DataFrame,
    threshold: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Every row with marks such as ``[EMAIL]`` in place of the spans that ``find_personal_data`` gives.

    Only ``text`` changes, and a null text stays null.
    """
    return docs.withColumn(
        "text",
        mask_spans(
            F.col("text"), detect_pii_spans(F.col("text"), threshold, recognizers)
        ),
    )


def _candidate_spans(text: Column, recognizer: Recognizer, order: int) -> Column:
    """A span per match, with a null score if it is not confirmed. The gaps between matches give their places."""

    def describe(values: Column, gaps: Column, ends: Column) -> Column:
        def span(value: Column, index: Column) -> Column:
            before = F.right(gaps[index], F.lit(CONTEXT_BEFORE))
            after = F.left(gaps[index + 1], F.lit(CONTEXT_AFTER))
            score = let(
                F.concat_ws(" ", before, after),
                lambda nearby: _score_with_context(recognizer, nearby),
            )
            return F.struct(
                (ends[index + 1] - F.length(value)).alias("start"),
                F.lit(order).alias("order"),
                ends[index + 1].alias("end"),
                F.lit(recognizer.kind).alias("kind"),
                F.when(recognizer.confirm(value), score).alias("score"),
                F.lit(recognizer.base).alias("base"),
            )

        return F.transform(values, span)

    def locate(values: Column, gaps: Column) -> Column:
        steps = F.transform(
            values, lambda value, index: F.length(gaps[index]) + F.length(value)
        )
        return let(
            prefix_scan(steps, operator.add), lambda ends: describe(values, gaps, ends)
        )

    def if_any(values: Column) -> Column:
        located = let(
            F.split(text, recognizer.pattern), lambda gaps: locate(values, gaps)
        )
        return F.when(F.size(values) > 0, located).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), if_any)


def _score_with_context(recognizer: Recognizer, nearby: Column) -> Column:
    words = F.split(F.lower(nearby), r"\P{L}+")

    def mentions(listed: Sequence[str]) -> Column:
        return F.arrays_overlap(words, F.lit(list(listed)).cast("array<string>")).cast(
            "int"
        )

    adjusted = recognizer.score + CONTEXT_WEIGHT * (
        mentions(recognizer.context) - mentions(IMPERSONAL_WORDS)
    )
    return F.round(F.greatest(F.least(adjusted, F.lit(1.0)), F.lit(0.0)), 6)
