"""Regex detection of fixed-format PII: email addresses, IP addresses, card and phone numbers.

Matches of each kind are leftmost and non-overlapping. A match that fails validation is dropped
without retrying a shorter one. Every search runs in linear time on any input.
"""

import itertools
import re
import string
from collections.abc import Iterator

PII_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_RE = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_RE = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_RE = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_RE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT_RE = re.compile("[0-9]")
_DIGIT_GROUP_RE = re.compile("[0-9]+")
_CARD_LENGTHS = range(13, 20)


def find_pattern_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield (kind, start, stop) for each match, in ``PII_KINDS`` order and then by start."""
    cursor = 0
    for domain in _DOMAIN_RE.finditer(text) if "@" in text else ():
        start = cursor + len(text[cursor : domain.start()].rstrip(_LOCAL_PART_CHARS))
        cursor = domain.start()
        if start < domain.start():
            yield "email", start, (cursor := domain.end())
    if not any(digit in text for digit in string.digits):
        return
    rules = (
        ("ip", _IP_RE, _is_ip_address),
        ("card", _CARD_RE, _is_card),
        ("phone", _PHONE_RE, _is_phone),
    )
    for kind, pattern, is_valid in rules:
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def contains_card_number(text: str) -> bool:
    """Return whether consecutive digit groups form a valid card number, ignoring surrounding text."""
    groups = _DIGIT_GROUP_RE.findall(text)
    return any(
        len(digits) in _CARD_LENGTHS and _is_card(digits)
        for start in range(len(groups))
        for digits in itertools.accumulate(groups[start : start + _CARD_LENGTHS[-1]])
    )


def luhn_check_digit(digits: str) -> str:
    """Return the Luhn check digit to append to ``digits``."""
    values = [int(digit) for digit in reversed(digits)]
    total = sum(values[1::2]) + sum(
        sum(divmod(2 * value, 10)) for value in values[0::2]
    )
    return str(-total % 10)


def _is_ip_address(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card(text: str) -> bool:
    digits = "".join(_DIGIT_GROUP_RE.findall(text))
    return len(digits) in _CARD_LENGTHS and digits[-1] == luhn_check_digit(digits[:-1])


def _is_phone(text: str) -> bool:
    return 9 <= len(_DIGIT_RE.findall(text)) <= 15
