"""PII detection in text using only native Spark expressions.

A regex finds candidate spans, a validator (e.g. a checksum) confirms them, and surrounding context
words raise or lower each span's score. Detection is a single projection, linear in the text length:
the patterns never rescan a run of characters or recurse, and span offsets need no second search.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    element_at,
    flatten,
    forall,
    isnotnull,
    least,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

SPANS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, value: string, score: double>>"
)
_RANKED_SPANS_SCHEMA = "array<struct<start: long, rank: int, kind: string, end: long, value: string, score: double>>"
_CONTEXT_CHARACTERS = 40
_CONTEXT_GAIN, _CONTEXT_LOSS = 0.3, 0.2
_SUMS_PER_BLOCK = 128

# Context words that suggest a number or address is not PII.
_NEGATIVE_CONTEXT_WORDS = (
    "example",
    "sample",
    "dummy",
    "version",
    "isbn",
    "order",
    "invoice",
    "serial",
    "tracking",
)


@dataclass(frozen=True)
class Recogniser:
    """Detection rule for one kind of PII.

    ``pattern`` is a Java regex, and ``clue`` is a cheap prefilter regex that every match satisfies.
    ``score`` is the base score of a validated match with no ``context`` or negative context words nearby.
    """

    kind: str
    pattern: str
    clue: str
    score: float
    context: tuple[str, ...]
    confirm: Callable[[Column], Column]


def passes_luhn(digits: Column) -> Column:
    """Check whether a string of digits has a valid Luhn check digit."""

    def luhn_term(digit: Column, index: Column) -> Column:
        value = digit.try_cast("int") * (1 + index % 2)
        return when(value > 9, value - 9).otherwise(value)

    return (
        aggregate(
            transform(split(reverse(digits), ""), luhn_term),
            lit(0),
            lambda acc, x: acc + x,
        )
        % 10
        == 0
    )


def passes_mod_97(code: Column) -> Column:
    """Check whether an uppercase alphanumeric string equals 1 modulo 97, with A-Z mapped to 10-35."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    return aggregate(split(code, ""), lit(0), update_remainder) == 1


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card(value: Column) -> Column:
    return when(
        length(_extract_digits(value)).between(12, 19),
        passes_luhn(_extract_digits(value)),
    )


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


def _is_iban(value: Column) -> Column:
    code = replace(value, lit(" "))
    return length(code).between(15, 34) & passes_mod_97(
        concat(substr(code, lit(5)), substring(code, 1, 4))
    )


def _is_ssn(value: Column) -> Column:
    return ~value.rlike("^(000|666|9)|-00-|-0000$")


_PHONE_CONTEXT_WORDS = (
    "phone",
    "telephone",
    "tel",
    "mobile",
    "cell",
    "fax",
    "call",
    "telefon",
    "téléphone",
    "teléfono",
)
RECOGNISERS = (
    Recogniser(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue="@",
        score=0.9,
        context=("email", "e-mail", "mail", "mailto", "contact", "courriel", "correo"),
        confirm=isnotnull,
    ),
    Recogniser(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        clue=r"[0-9]\.[0-9]",
        score=0.7,
        context=("ip", "address", "host", "client", "login"),
        confirm=_is_ip,
    ),
    Recogniser(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        clue="[0-9]",
        score=0.7,
        context=(
            "card",
            "credit",
            "debit",
            "visa",
            "mastercard",
            "amex",
            "cvv",
            "karte",
            "carte",
            "tarjeta",
        ),
        confirm=_is_card,
    ),
    Recogniser(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        clue=r"\+",
        score=0.7,
        context=_PHONE_CONTEXT_WORDS,
        confirm=_is_phone,
    ),
    Recogniser(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}"
        r"| [A-Z0-9]{4}(?: (?![A-Z]{4})[A-Z0-9]{4}){1,6}(?: [0-9][A-Z0-9]{0,2})?)\b",
        clue="[A-Z][A-Z][0-9][0-9]",
        score=0.9,
        context=("iban", "bank", "account", "transfer", "konto", "compte", "cuenta"),
        confirm=_is_iban,
    ),
    Recogniser(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        clue="-[0-9]",
        score=0.4,
        context=("ssn", "social security", "taxpayer"),
        confirm=_is_ssn,
    ),
    Recogniser(
        "local_phone",
        r"(?<![0-9+(.-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![ .-]?[0-9])",
        clue="[0-9][ .-][0-9]",
        score=0.3,
        context=_PHONE_CONTEXT_WORDS,
        confirm=_is_phone,
    ),
)


def find_personal_data(
    docs: DataFrame,
    min_score: float = 0.5,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
) -> DataFrame:
    """Add a ``spans`` column of PII matches in ``text`` scoring at least ``min_score``, ordered by start, then kind.

    Offsets are zero-based code point positions with exclusive ends. Matches of one kind are leftmost and
    non-overlapping, and substrings of a match that fails validation are not retried. Spans of different
    kinds may overlap. At the default threshold, email, ip, card, phone and iban spans are kept in any
    context, while ssn and local_phone spans require a nearby context word.

    Null or empty text yields no spans, and long text is never truncated. Rows are processed
    independently, so duplicates are preserved and empty input gives empty output. Other columns pass
    through unchanged, including nulls; an existing ``spans`` column is overwritten.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    candidates = concat(
        *(_spans(text, recogniser, rank) for rank, recogniser in enumerate(recognisers))
    )
    accepted = sort_array(F.filter(candidates, lambda span: span["score"] >= min_score))
    fields = ("kind", "start", "end", "value", "score")
    return docs.withColumn(
        "spans",
        transform(accepted, lambda span: struct(*(span[f] for f in fields))).cast(
            SPANS_SCHEMA
        ),
    )


def _spans(text: Column, recogniser: Recogniser, rank: int) -> Column:
    """Return the spans matched by one recogniser. Matches that fail validation get a null score."""

    def build_spans(values: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            value = values[index]
            score = when(
                recogniser.confirm(value),
                _score_match(recogniser, gaps[index], gaps[index + 1]),
            )
            return struct(
                end - length(value), lit(rank), lit(recogniser.kind), end, value, score
            )

        offset_deltas = transform(
            values,
            lambda value, index: (length(gaps[index]) + length(value)).cast("long"),
        )
        return transform(_let(offset_deltas, _running_sums), build_span).cast(
            _RANKED_SPANS_SCHEMA
        )

    matches_and_gaps = array(
        regexp_extract_all(text, lit(recogniser.pattern), 0),
        split(text, recogniser.pattern),
    )
    spans = _let(matches_and_gaps, lambda pair: build_spans(pair[0], pair[1]))
    return when(text.rlike(recogniser.clue), spans).otherwise(
        array().cast(_RANKED_SPANS_SCHEMA)
    )


def _score_match(recogniser: Recogniser, before: Column, after: Column) -> Column:
    """Score a match using the text between it and the adjacent matches of the same kind."""
    context_length = lit(_CONTEXT_CHARACTERS)
    context = concat_ws(" ", right(before, context_length), left(after, context_length))

    def contains_any(words: Sequence[str]) -> Column:
        return context.rlike(
            rf"(?iu)(?<!\p{{L}})(?:{'|'.join(words)})(?!\p{{L}})"
        ).cast("int")

    adjusted = (
        recogniser.score
        + _CONTEXT_GAIN * contains_any(recogniser.context)
        - _CONTEXT_LOSS * contains_any(_NEGATIVE_CONTEXT_WORDS)
    )
    return F.round(least(adjusted, lit(1.0)), 2)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it at each use in a lambda."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def _running_sums(steps: Column) -> Column:
    """Compute the cumulative sums of an array. Appending copies the array, so they are built in small blocks."""

    def cumsum_from(start: Column, values: Column) -> Column:
        return aggregate(
            values,
            array(start),
            lambda acc, x: array_append(acc, element_at(acc, -1) + x),
        )

    def get_block(index: Column) -> Column:
        return F.slice(steps, index * _SUMS_PER_BLOCK + 1, _SUMS_PER_BLOCK)

    zero = lit(0).cast("long")
    block_indices = sequence(lit(0), (size(steps) / _SUMS_PER_BLOCK).cast("int"))
    offsets = cumsum_from(
        zero,
        transform(
            block_indices,
            lambda i: aggregate(get_block(i), zero, lambda acc, x: acc + x),
        ),
    )
    return flatten(
        transform(
            offsets,
            lambda start, i: F.slice(
                cumsum_from(start, get_block(i)), 2, _SUMS_PER_BLOCK
            ),
        )
    )
