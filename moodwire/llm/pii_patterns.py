"""Regex-based PII detection for email addresses, IP addresses, card numbers and international phone numbers.

Matches of each kind are leftmost and non-overlapping. A match that fails validation is dropped without trying a shorter
one. The patterns are ASCII, so they run directly on UTF-8 bytes, and are written to take linear time on any input.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = f"{string.ascii_letters}{string.digits}._%+-".encode()
_DOMAIN = re.compile(rb"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(rb"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(rb"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _extract_digits(match: re.Match) -> str:
    return match[0].translate(None, b"+ ().-").decode()


def _is_ip(match: re.Match) -> bool:
    octets = (octet.lstrip(b"0") for octet in match[0].split(b"."))
    return all((len(octet), octet) <= (3, b"255") for octet in octets)


def _is_card(match: re.Match) -> bool:
    return 12 <= len(digits := _extract_digits(match)) <= 19 and passes_luhn(digits)


def _is_phone(match: re.Match) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15


def _find_emails(text: bytes) -> Iterator[Span]:
    """Match each domain, then extend left over the local part, stopping at the previous address or at sign."""
    boundary = 0
    for domain in _DOMAIN.finditer(text):
        start = boundary + len(
            text[boundary : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        boundary = domain.start()
        if start < boundary:
            yield Span("email", start, boundary := domain.end())


def find_base_spans(text: bytes) -> list[Span]:
    """Return all valid matches as byte offsets, sorted by start and then by kind in ``BASE_KINDS`` order."""
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match)
        ]
    return sorted(spans, key=lambda span: span.start)
