"""Detect email addresses, IPv4 addresses, card numbers and phone numbers in linear time."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ENTITY_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Every entity contains a match for this pattern. Most texts have none and can be skipped.
_PREFILTER_PATTERN = r"@|[0-9][ ().0-9-]{6}"


class Entity(NamedTuple):
    """A span in code points, with a normalized `value` shared by all mentions of the entity."""

    start: int
    end: int
    kind: str
    value: str


def find_entities(text: str) -> list[Entity]:
    """Return the leftmost matches of each kind that pass validation, sorted by start and kind. Kinds may overlap."""
    entities = list(_find_emails(text))
    for match in _IP.finditer(text):
        octets = [octet.lstrip("0") or "0" for octet in match[0].split(".")]
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets):
            entities.append(Entity(*match.span(), "ip", ".".join(octets)))
    for match in _CARD.finditer(text):
        if 14 <= len(digits := _extract_digits(match[0])) <= 19 and passes_luhn(digits):
            entities.append(Entity(*match.span(), "card", digits))
    for match in _PHONE.finditer(text):
        if 10 <= len(digits := _extract_digits(match[0])) <= 15:
            entities.append(Entity(*match.span(), "phone", digits))
    return sorted(entities, key=lambda entity: entity.start)


def find_entities_batch(texts: pa.Array) -> dict[int, list[Entity]]:
    """Return entities keyed by text index, omitting texts that have none."""
    candidate_indices = np.flatnonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
    )
    return {
        index: entities
        for index in candidate_indices.tolist()
        if (entities := find_entities(texts[index].as_py()))
    }


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _find_emails(text: str) -> Iterator[Entity]:
    """Match each domain, then scan backwards for the local part. Matching at every character would be quadratic."""
    scan_offset = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        start = scan_offset + len(
            text[scan_offset : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        scan_offset = domain.start()
        if start < domain.start():
            scan_offset = domain.end()
            yield Entity(start, scan_offset, "email", text[start:scan_offset].lower())


def _extract_digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))
