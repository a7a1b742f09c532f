"""Detect PII in text in linear time: email addresses, IP addresses, card numbers and phone numbers."""

import re
from typing import NamedTuple

# The domain is optional so that a long run without one is consumed in one match, not retried from each character.
EMAIL_PATTERN = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+)?")
IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

DIGIT_PATTERN = re.compile(r"[0-9]")

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")


class Span(NamedTuple):
    """A character range from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def find_identifiers(text: str) -> list[Span]:
    """Return each pattern's valid matches, ordered by kind and then start. Matches of different kinds may overlap."""
    spans = []
    if "@" in text:
        spans += [
            Span("email", *match.span())
            for match in EMAIL_PATTERN.finditer(text)
            if match[1]
        ]
    if DIGIT_PATTERN.search(text):
        for kind, pattern, is_valid in (
            ("ip", IP_PATTERN, _is_ip),
            ("card", CARD_PATTERN, _is_card),
            ("phone", PHONE_PATTERN, _is_phone),
        ):
            spans += [
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return spans


def canonicalize_identifier(text: str, span: Span) -> str:
    """Return a canonical ``kind:value`` key, ignoring case and the separators in card and phone numbers."""
    value = text[span.start : span.end]
    return f"{span.kind}:{''.join(DIGIT_PATTERN.findall(value)) if span.kind in ('card', 'phone') else value.lower()}"


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    """Return whether the value has 16 to 19 digits and passes the Luhn check."""
    digits = [int(digit) for digit in reversed(DIGIT_PATTERN.findall(value))]
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 16 <= len(digits) <= 19 and (sum(digits[::2]) + doubled_sum) % 10 == 0


def _is_phone(value: str) -> bool:
    return 8 <= len(DIGIT_PATTERN.findall(value)) <= 15
