"""Strict parsing of JSON arrays of objects, for use inside Spark tasks.

Spark's built-in parser converts numbers through a double and rejects a whole file over one long number,
long key or deeply nested value. This parser has no such limits and preserves each number's original text.
"""

import json
import re
from collections.abc import Iterable

_STRINGS_AND_BRACKETS = re.compile(r'("[^"\\]*(?:\\.[^"\\]*)*"|[][{}])')


class _RawJson(str):
    """JSON text that is serialized verbatim: a number or punctuation."""


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON.")


_COMMA, _COLON = _RawJson(","), _RawJson(":")
_decode = json.JSONDecoder(
    parse_int=_RawJson, parse_float=_RawJson, parse_constant=_reject_constant
).decode
_TYPE_NAMES = {
    str: "string",
    _RawJson: "number",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}


def json_objects(body: str | None) -> list[dict] | None:
    """Parse ``body`` as a single JSON array of objects, returning None for any other input."""
    value = _try_parse_json(body)
    return value if type(value) is list and set(map(type, value)) <= {dict} else None


def single_object(line: str | None) -> list[dict] | None:
    """Parse ``line`` as a JSON object and wrap it in a list, returning None for any other input."""
    value = _try_parse_json(line)
    return [value] if type(value) is dict else None


def extract_field_texts(objects: Iterable[dict], key: str) -> list[str | None]:
    """Extract each object's top-level ``key``: strings unchanged, null or missing as None, others as compact JSON."""
    values = [obj.get(key) for obj in objects]
    if set(map(type, values)) <= {str, _RawJson, type(None)}:
        return values
    return [
        value if value is None or isinstance(value, str) else _to_compact_json(value)
        for value in values
    ]


def keys_and_types(members: dict) -> list[tuple[bytes, str]]:
    """Return each top-level key as UTF-8 bytes with its JSON type. Duplicate keys use the last value."""
    return [
        (key.encode(errors="replace"), _TYPE_NAMES[type(value)])
        for key, value in members.items()
    ]


def _try_parse_json(text: str | None) -> object:
    try:
        try:
            return _decode(text or "")
        except RecursionError:
            return _decode_iteratively(text)
    except ValueError:
        return None


def _decode_iteratively(text: str) -> object:
    """Decode each array and object separately, using ``[n]`` as a placeholder for its n-th nested container."""

    def decode_container(tokens: list[str], children: list) -> list | dict:
        value = _decode("".join(tokens))
        for key in value if type(value) is dict else range(len(value)):
            if type(value[key]) is list:
                value[key] = children[int(value[key][0])]
        return value

    stack = [(["["], [])]
    for token in _STRINGS_AND_BRACKETS.split(text):
        if token in ("[", "{"):
            stack.append(([], []))
        stack[-1][0].append(token)
        if token in ("]", "}") and len(stack) > 1:
            value = decode_container(*stack.pop())
            tokens, children = stack[-1]
            tokens.append(f"[{len(children)}]")
            children.append(value)
    ((tokens, children),) = stack
    (value,) = decode_container([*tokens, "]"], children)
    return value


def _to_compact_json(value: object) -> str:
    parts, stack = [], [value]
    while stack:
        item = stack.pop()
        if isinstance(item, (list, dict)):
            brackets, members = (
                ("{}", item.items()) if type(item) is dict else ("[]", zip(item))
            )
            tokens = [
                token
                for *key, value in members
                for token in (_COMMA, *key, *[_COLON] * len(key), value)
            ]
            parts.append(brackets[0])
            stack += [_RawJson(brackets[1]), *tokens[:0:-1]]
        else:
            parts.append(
                item if type(item) is _RawJson else json.dumps(item, ensure_ascii=False)
            )
    return "".join(parts)
