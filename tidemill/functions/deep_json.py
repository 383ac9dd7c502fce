"""Flatten arbitrarily nested JSON objects, preserving document order."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from typing import Any

# Matches a bracket or an entire string literal, so that brackets inside strings are ignored.
_STRING_OR_BRACKET = r'"[^"\\]*(?:\\.[^"\\]*)*"|[][{}]'


def leaves_of(text: str | None) -> dict[str, Any]:
    """Flatten a JSON object into a mapping from dotted path to leaf value.

    A leaf is any value other than a non-empty object. The result is empty if the text is not a valid JSON object.
    """
    try:
        document = _parse(text or "")
    except ValueError:
        return {}
    leaves, path = {}, []
    stack = [iter(document.items())] if isinstance(document, dict) else []
    while stack:
        for key, value in stack[-1]:
            if isinstance(value, dict) and value:
                path.append(key)
                stack.append(iter(value.items()))
                break
            leaves[".".join([*path, key])] = value
        else:
            del stack[-1:], path[-1:]
    return leaves


def _parse(text: str) -> Any:
    try:
        return _load(text, int)
    except RecursionError:
        return _parse_iteratively(text)


def _parse_iteratively(text: str) -> Any:
    """Parse one nesting level at a time with a stack, leaving a ``NaN`` placeholder for each child in its parent."""
    stack: list[tuple[list[str], list[Any]]] = [([], [])]
    position = 0
    for match in re.finditer(_STRING_OR_BRACKET, text):
        if match[0] in "[{":
            stack[-1][0].append(text[position : match.start()] + " NaN ")
            stack.append(([], []))
            position = match.start()
        elif match[0] in "]}" and len(stack) > 1:
            value = _parse_level(*stack.pop(), text[position : match.end()])
            stack[-1][1].append(value)
            position = match.end()
    return _parse_level(*stack.pop(), text[position:])


def _parse_level(fragments: list[str], children: list[Any], last_fragment: str) -> Any:
    child_iter: Iterator[Any] = iter(children)

    def resolve_placeholder(constant: str) -> Any:
        if constant != "NaN" or (child := next(child_iter, None)) is None:
            raise ValueError(f"{constant} is not JSON")
        return child

    return _load("".join([*fragments, last_fragment]), resolve_placeholder)


def _load(text: str, on_constant) -> Any:
    return json.loads(
        text,
        object_pairs_hook=_merge_duplicate_keys,
        parse_int=float,
        parse_constant=on_constant,
    )


def _merge_duplicate_keys(pairs: list[tuple[str, Any]]) -> dict[str, Any]:
    members: dict[str, Any] = {}
    for key, value in pairs:
        members.pop(key, None)
        members[key] = value
    return members
