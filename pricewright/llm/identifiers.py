"""Detect direct identifiers in text: email addresses, IPv4 addresses, card and phone numbers.

Matches of each kind are leftmost and non-overlapping. A match that fails validation is dropped
without trying a shorter one. Every search runs in time linear in the text length.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Every IP address, card and phone number lies within one such run, so one scan covers all three.
_NUMERIC_RUN = re.compile(r"[+0-9][+ ().0-9-]{6,}+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A text span with code point offsets. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def _extract_digits(number: str) -> str:
    return "".join(filter(str.isdigit, number))


def _is_ip(address: str) -> bool:
    octets = (octet.lstrip("0") for octet in address.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card(number: str) -> bool:
    digits = list(map(int, reversed(_extract_digits(number))))
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(number: str) -> bool:
    return 9 <= len(_extract_digits(number)) <= 15


_NUMERIC_MATCHERS = (
    ("ip", _IP, _is_ip),
    ("card", _CARD, _is_card),
    ("phone", _PHONE, _is_phone),
)


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning outwards from the @. Trying every start in a long word is quadratic."""
    min_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()
        else:
            min_start = domain.start()


def find_identifiers(text: str) -> list[Span]:
    """Return all identifiers, ordered by ``IDENTIFIER_KINDS`` then position. Kinds may overlap."""
    numeric_spans = (
        Span(kind, *match.span())
        for run in _NUMERIC_RUN.finditer(text)
        for kind, pattern, is_valid in _NUMERIC_MATCHERS
        for match in pattern.finditer(text, *run.span())
        if is_valid(match[0])
    )
    return [
        *_find_emails(text),
        *sorted(numeric_spans, key=lambda span: IDENTIFIER_KINDS.index(span.kind)),
    ]


def normalise_entity(text: str, span: Span) -> str:
    """Return a span's canonical ``kind:value``: digits for cards and phones, otherwise lowercase."""
    value = text[span.start : span.end]
    return f"{span.kind}:{_extract_digits(value) if span.kind in ('card', 'phone') else value.lower()}"
