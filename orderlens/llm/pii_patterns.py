"""Regex and checksum detection of PII: email addresses, IP addresses, card numbers and phone numbers.

Every search runs in linear time on any input.
"""

import re
import string
from collections.abc import Iterator

PATTERN_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_BYTES = (string.ascii_letters + string.digits + "._%+-").encode()
_DOMAIN = re.compile(rb"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(rb"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(rb"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = bytes(set(range(256)) - set(string.digits.encode()))


def find_patterns(text: bytes) -> list[tuple[int, int, str]]:
    """Return ``(start, end, kind)`` for each match, using byte offsets.

    Matches of the same kind are leftmost and non-overlapping. A match that fails validation is dropped without retrying
    its substrings. IP octets must be at most 255, cards need 14 to 19 digits that pass the Luhn check, and phone
    numbers need a plus sign and 10 to 15 digits.
    """
    spans = [(start, end, "email") for start, end in _find_emails(text)]
    if extract_digits(text):
        spans += [
            (*match.span(), "ip") for match in _IP.finditer(text) if _is_ip(match[0])
        ]
        spans += [
            (*match.span(), "card")
            for match in _CARD.finditer(text)
            if is_card(extract_digits(match[0]))
        ]
        spans += [
            (*match.span(), "phone")
            for match in _PHONE.finditer(text)
            if 10 <= len(extract_digits(match[0])) <= 15
        ]
    return spans


def extract_digits(text: bytes) -> bytes:
    return text.translate(None, _NOT_DIGITS)


def is_card(digits: bytes) -> bool:
    """Return whether the digits have a valid payment card length and Luhn checksum."""
    if not 14 <= len(digits) <= 19:
        return False
    values = [digit - ord("0") for digit in reversed(digits)]
    return (
        sum(values[::2]) + sum(2 * value - 9 * (value > 4) for value in values[1::2])
    ) % 10 == 0


def _is_ip(address: bytes) -> bool:
    octets = [octet.lstrip(b"0") for octet in address.split(b".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _find_emails(text: bytes) -> Iterator[tuple[int, int]]:
    """Yield email spans, scanning back from each domain to avoid trying a local-part match at every position."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_BYTES)
        )
        if start < domain.start():
            yield start, domain.end()
        min_start = domain.end() if start < domain.start() else domain.start()
