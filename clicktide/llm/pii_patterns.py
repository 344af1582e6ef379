"""Detect high-confidence PII with regex patterns and validators. All searches run in linear time."""

import re
import string
from collections.abc import Iterator

# PII kinds, in tie-break order for spans with the same start.
PATTERN_KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_A_DIGIT = re.compile("[^0-9]")


def find_pattern_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield ``(kind, start, end)`` for each kind's leftmost non-overlapping matches, if valid."""
    yield from (("email", *span) for span in _find_emails(text))
    detectors = {
        "ip": (_IP, _is_ip),
        "card": (_CARD, _is_card),
        "phone": (_PHONE, _is_phone),
    }
    for kind, (pattern, is_valid) in detectors.items():
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans, matching the domain first and then the local part to avoid backtracking."""
    search_start = 0
    for domain in _DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield start, domain.end()
        search_start = domain.end() if start < domain.start() else domain.start()


def _is_ip(found: str) -> bool:
    octets = [octet.lstrip("0") for octet in found.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(found: str) -> bool:
    """Return whether the match has 12 to 19 digits and passes the Luhn check."""
    digits = _NOT_A_DIGIT.sub("", found)
    if not 12 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_phone(found: str) -> bool:
    return 9 <= len(_NOT_A_DIGIT.sub("", found)) <= 15
