"""Column expressions that detect PII: email addresses, IP addresses, card and phone numbers.

A span is a struct of `kind`, `start`, `end` and `value`. Offsets are zero-based and measured in
code points, and `end` is exclusive.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from framemill.llm.columns import bind, prefix_scan

PII_KINDS = ("email", "ip", "card", "phone")

# The possessive quantifiers and lookbehinds don't change what matches. They keep matching linear
# and prevent stack overflows on very long runs of letters or digits.
_EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP_PATTERN = r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD_PATTERN = r"[0-9](?:[\x20-]?+[0-9])++"
_PHONE_PATTERN = r"\+[0-9][\x20().0-9-]+[0-9]"


def find_pii_spans(text: Column) -> Column:
    """Return the PII spans in `text`, ordered by kind as in `PII_KINDS`, then by start offset.

    Matches are leftmost and don't overlap within a kind. A match that fails validation is dropped
    without retrying its substrings. IP octets must be at most 255, card numbers must have 16 to 19
    digits and pass the Luhn check, and phone numbers must have 8 to 15 digits.
    """

    def text_if_contains(symbol: str) -> Column:
        return F.when(F.contains(text, F.lit(symbol)), text).otherwise("")

    def find_numeric_spans(text_with_digits: Column) -> Column:
        return F.concat(
            find_spans(text_with_digits, "ip", _IP_PATTERN, _is_ip),
            find_spans(text_with_digits, "card", _CARD_PATTERN, _is_card),
        )

    return F.concat(
        find_spans(text_if_contains("@"), "email", _EMAIL_PATTERN),
        bind(F.when(text.rlike("[0-9]"), text).otherwise(""), find_numeric_spans),
        find_spans(text_if_contains("+"), "phone", _PHONE_PATTERN, _is_phone),
    )


def find_spans(
    text: Column,
    kind: str,
    pattern: str,
    predicate: Callable[[Column], Column] | None = None,
) -> Column:
    """Return the spans matching `pattern`, optionally filtered by a `predicate` on their value.

    Spark doesn't return match offsets, so they are computed as a cumulative sum of the lengths of
    the matches and the gaps between them.
    """

    def build_span(value: Column, end: Column) -> Column:
        start = end - F.length(value)
        fields = {"kind": F.lit(kind), "start": start, "end": end, "value": value}
        return F.struct(*(field.alias(name) for name, field in fields.items()))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
        )
        ends = F.when(
            F.size(matches) > 0, prefix_scan(lengths, operator.add)
        ).otherwise(F.array())
        return F.zip_with(matches, ends, build_span)

    spans = bind(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)
    return F.filter(spans, lambda span: predicate(span.value)) if predicate else spans


def _is_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_phone(value: Column) -> Column:
    return bind(
        F.length(_extract_digits(value)), lambda n_digits: n_digits.between(8, 15)
    )


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index_from_right: Column) -> Column:
        weighted = digit.cast("int") * (index_from_right % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    def is_valid_number(digits: Column) -> Column:
        terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
        checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
        return F.length(digits).between(16, 19) & (checksum % 10 == 0)

    return bind(_extract_digits(value), is_valid_number)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")
