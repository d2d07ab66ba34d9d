"""Regex-based PII detection. Each search runs in time linear in the length of the text."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

# PII kinds in reporting order. The first four have regex patterns.
PII_KINDS = (
    "email",
    "ip",
    "card",
    "phone",
    "person",
    "address",
    "birth_date",
    "national_id",
    "account",
    "secret",
)
PATTERN_KINDS = PII_KINDS[:4]

_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A PII span over code points ``[start, end)``. ``by_pattern`` is true for regex matches."""

    kind: str
    start: int
    end: int
    by_pattern: bool = False


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost matches that pass validation, ordered by kind and then start."""
    by_kind = {
        "email": _find_emails(text),
        "ip": (
            match.span()
            for match in _IP_PATTERN.finditer(text)
            if _is_ip_address(match[0])
        ),
        "card": (
            match.span()
            for match in _CARD_PATTERN.finditer(text)
            if is_card_number(match[0])
        ),
        "phone": (
            match.span()
            for match in _PHONE_PATTERN.finditer(text)
            if _is_phone(match[0])
        ),
    }
    return [
        Span(kind, start, end, True)
        for kind, spans in by_kind.items()
        for start, end in spans
    ]


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email offsets by scanning outwards from each ``@``; trying every start is quadratic."""
    min_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        min_start = domain.start()
        if start < domain.start():
            min_start = domain.end()
            yield start, domain.end()


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ip_address(candidate: str) -> bool:
    octets = (octet.lstrip("0") for octet in candidate.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def is_card_number(written: str) -> bool:
    """Return whether the string has 16 to 19 digits and a valid Luhn checksum."""
    digits = _extract_digits(written)
    weighted = (int(digit) << (i % 2) for i, digit in enumerate(reversed(digits)))
    return (
        16 <= len(digits) <= 19
        and sum(value // 10 + value % 10 for value in weighted) % 10 == 0
    )


def _is_phone(candidate: str) -> bool:
    return 8 <= len(_extract_digits(candidate)) <= 15
