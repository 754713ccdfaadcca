"""Regex detection of structured PII: e-mail addresses, IPv4 addresses, card numbers and international phone numbers."""

import re
from collections.abc import Iterator
from typing import NamedTuple


class Span(NamedTuple):
    """A labelled text span. Offsets are in code points, and `end` is exclusive."""

    kind: str
    start: int
    end: int


PATTERN_KINDS = ("email", "ip", "card", "phone")

# The e-mail and IP patterns consume their prefix even when the rest does not match. Retrying from each
# character of that prefix would also fail, and would take quadratic time.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++)?")
_IP = re.compile(r"[0-9]+((?:\.[0-9]++){3})?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")


def extract_digits(text: str) -> str:
    return _NOT_DIGITS.sub("", text)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def is_ipv4(text: str) -> bool:
    octets = text.split(".")
    return len(octets) == 4 and all(
        octet.isdecimal() and int(octet.lstrip("0")[:4] or 0) <= 255 for octet in octets
    )


def pattern_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each kind, skipping those that fail validation."""
    if "@" in text:
        yield from (
            Span("email", *match.span()) for match in _EMAIL.finditer(text) if match[1]
        )
    if not any(digit in text for digit in "0123456789"):
        return
    yield from (
        Span("ip", *match.span())
        for match in _IP.finditer(text)
        if match[1] and is_ipv4(match[0])
    )
    for match in _CARD.finditer(text):
        if 14 <= len(digits := extract_digits(match[0])) <= 19 and passes_luhn(digits):
            yield Span("card", *match.span())
    yield from (
        Span("phone", *match.span())
        for match in _PHONE.finditer(text)
        if 10 <= len(extract_digits(match[0])) <= 15
    )
