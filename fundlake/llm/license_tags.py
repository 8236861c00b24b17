"""Parse machine-readable license tags, such as `SPDX-License-Identifier: MIT OR Apache-2.0` and `License: MIT`.

Punctuation is significant in tags, so they are parsed from the raw text rather than aligned word by word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from fundlake.llm.license_templates import CATEGORIES, CATEGORY_BY_LICENSE, UNKNOWN

# Matches every text that contains a tag, and rules out most others.
TAG_PREFILTER_PATTERN = r"(?i)licen[sc]e(-identifier)?\"?[ \t]*:"

_TERM = r"\(*+[A-Z0-9](?:[\w.-]*\w)?\+?\)*+"
_TAG = re.compile(
    rf"\b(SPDX-License-Identifier|Licen[sc]e)\"?[ \t]*+:[ \t\"]*+({_TERM}(?:[ \t]++(?:AND|OR|WITH)[ \t]++{_TERM})*+)",
    re.IGNORECASE | re.ASCII,
)
_CANONICAL_LICENSE_IDS = {key.upper(): key for key in CATEGORY_BY_LICENSE}


def find_license_tags(text: str) -> Iterator[tuple[str, str, int, int]]:
    """Yield (effective license, category, start, end) for each tag in `text`.

    AND resolves to the most restrictive license and OR to the least restrictive. An unrecognized identifier
    gets the category `UNKNOWN` in an SPDX tag. After a plain `License:` it is treated as prose and skipped.
    """
    for tag in _TAG.finditer(text):
        license_id = _resolve_license_expression(
            re.findall(r"[()]|[^\s()]+", re.sub(r"(?i)\sWITH\s+[^\s)]+", "", tag[2]))
        )
        if license_id in CATEGORY_BY_LICENSE or "-" in tag[1]:
            yield license_id, CATEGORY_BY_LICENSE.get(license_id, UNKNOWN), *tag.span()


def _resolve_license_expression(tokens: list[str]) -> str:
    """Return the effective license of a tokenized expression.

    The stack holds a list of OR alternatives per nesting level. Each alternative lists licenses joined by AND.
    """
    stack = [[[]]]
    for token in [*tokens, *")" * tokens.count("(")]:
        if token == "(":
            stack.append([[]])
        elif token == ")" and len(stack) > 1:
            inner_license = _select_least_restrictive(stack.pop())
            stack[-1][-1].append(inner_license)
        elif token.upper() == "OR":
            stack[-1].append([])
        elif token.upper() not in ("AND", ")"):
            stack[-1][-1].append(
                _CANONICAL_LICENSE_IDS.get(
                    re.sub(r"(\+|-ONLY|-OR-LATER)$", "", token.upper()), token
                )
            )
    return _select_least_restrictive(stack[0])


def _select_least_restrictive(choices: list[list[str]]) -> str:
    def get_restrictiveness(license_id: str) -> int:
        return CATEGORIES.index(CATEGORY_BY_LICENSE.get(license_id, UNKNOWN))

    return min(
        (max(choice, key=get_restrictiveness) for choice in choices if choice),
        key=get_restrictiveness,
        default="",
    )
