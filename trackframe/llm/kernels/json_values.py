"""Parse and canonically serialize JSON of any nesting depth. Whole numbers are parsed as integers.

Uses the standard library, with an iterative fallback for values nested beyond the recursion limit.
"""

import json
import math
import re
from typing import Any

_WHITESPACE = re.compile(r"[ \t\n\r]*")
_CONTAINERS = {"[": list, "{": dict}
_CLOSERS = {list: "]", dict: "}"}

_ENCODER = json.JSONEncoder(
    sort_keys=True, separators=(",", ":"), ensure_ascii=False, check_circular=False
)


class JsonReader:
    """Parses a JSON value embedded in a longer text, without mistaking its string contents for outer delimiters."""

    def __init__(self) -> None:
        self._decode = json.JSONDecoder(
            parse_float=_parse_number, parse_constant=_parse_number
        ).raw_decode

    def read(self, text: str, start: int = 0) -> tuple[Any, int]:
        """Parse the value at ``start`` and return it with the position after any trailing whitespace.

        Raises ValueError if it is malformed or has no canonical form, such as an infinite number or a lone surrogate.
        """
        try:
            value, end = self._decode(text, _skip_whitespace(text, start))
        except RecursionError:
            value, end = self._read_deep(text, start)
        if text.find("\\u", start, end) >= 0:
            canonical(value).encode()
        return value, _skip_whitespace(text, end)

    def _read_deep(self, text: str, pos: int) -> tuple[Any, int]:
        stack: list[list | dict] = [[]]
        while True:
            if isinstance(parent := stack[-1], dict):
                key, pos = self._decode(text, _consume_delimiter(text, pos, '"') - 1)
                pos = _consume_delimiter(text, pos, ":")
            pos = _skip_whitespace(text, pos)
            container_type = _CONTAINERS.get(text[pos : pos + 1])
            value, pos = (
                (container_type(), pos + 1)
                if container_type
                else self._decode(text, pos)
            )
            if isinstance(parent, dict):
                parent[key] = value
            else:
                parent.append(value)
            if container_type:
                stack.append(value)
            while len(stack) > 1 and text.startswith(
                _CLOSERS[type(stack[-1])], pos := _skip_whitespace(text, pos)
            ):
                stack.pop()
                pos, container_type = pos + 1, None
            if len(stack) == 1:
                return stack[0][0], pos
            if not container_type:
                pos = _consume_delimiter(text, pos, ",")


def canonical(value: Any) -> str:
    """Serialize ``value`` as JSON with sorted keys, no whitespace, and minimal escaping."""
    try:
        return _ENCODER.encode(value)
    except RecursionError:
        return _serialize_deeply_nested(value)


def _serialize_deeply_nested(value: Any) -> str:
    parts, stack = [], [(iter([("", value)]), "")]
    while stack:
        members, closing_bracket = stack[-1]
        prefix, item = next(members, (None, None))
        if prefix is None:
            parts.append(closing_bracket)
            stack.pop()
        elif isinstance(item, dict):
            parts.append(prefix + "{")
            entries = [
                ("," * bool(i) + canonical(key) + ":", item[key])
                for i, key in enumerate(sorted(item))
            ]
            stack.append((iter(entries), "}"))
        elif isinstance(item, list):
            parts.append(prefix + "[")
            stack.append(
                (
                    iter([("," * bool(i), element) for i, element in enumerate(item)]),
                    "]",
                )
            )
        else:
            parts.append(prefix + canonical(item))
    return "".join(parts)


def _parse_number(text: str) -> int | float:
    if not math.isfinite(value := float(text)):
        raise ValueError(f"{text} is not finite")
    return int(value) if value.is_integer() and abs(value) < 2**53 else value


def _skip_whitespace(text: str, pos: int) -> int:
    return _WHITESPACE.match(text, pos).end()


def _consume_delimiter(text: str, pos: int, delimiter: str) -> int:
    if not text.startswith(delimiter, pos := _skip_whitespace(text, pos)):
        raise ValueError(f"expected {delimiter} at {pos}")
    return pos + 1
