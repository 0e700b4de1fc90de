"""PII detection for email addresses, IP addresses, card numbers and phone numbers, using regexes and validators.

Matches of the same kind are leftmost and non-overlapping. A match that fails validation is dropped, and its substrings
are not retried. Every search runs in linear time, even on a text that is one long run of letters or digits.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")

# Every identifier contains a match for this pattern, so texts without a match can be skipped.
PREFILTER_PATTERN = r"@|[0-9]\.[0-9]+\.[0-9]|[0-9]([ -]?[0-9]){12}|\+[0-9]"

_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    """A range of text, as code point offsets with an exclusive end."""

    kind: str
    start: int
    end: int


def find_identifiers(text: str) -> list[Span]:
    """Return all identifiers, in ``IDENTIFIER_KINDS`` order and then by position. Different kinds may overlap."""
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def normalize_entity(text: str, span: Span) -> str:
    """Return an identifier's canonical ``kind:value`` form, normalizing case and separators."""
    value = text[span.start : span.end]
    return f"{span.kind}:{_NOT_DIGITS.sub('', value) if span.kind in ('card', 'phone') else value.lower()}"


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning backwards from each domain. A forward scan would retry at every letter of a long run."""
    search_start = 0
    for domain in _DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
            search_start = domain.end()
        else:
            search_start = domain.start()


def _is_ip(found: str) -> bool:
    octets = [octet.lstrip("0") for octet in found.split(".")]
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card(found: str) -> bool:
    """Return True if the match has 13 to 19 digits and passes the Luhn check."""
    digits = _NOT_DIGITS.sub("", found)[::-1]
    weighted = (int(digit) << index % 2 for index, digit in enumerate(digits))
    return (
        13 <= len(digits) <= 19
        and sum(value // 10 + value % 10 for value in weighted) % 10 == 0
    )


def _is_phone(found: str) -> bool:
    return 9 <= len(_NOT_DIGITS.sub("", found)) <= 15
