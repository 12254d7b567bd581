"""Plain-Python statement of the record store's semantics, for brute-force comparison.

Bodies are parsed with the standard json module keeping every member in order, so repeated
names and member order are explicit."""

from __future__ import annotations

import json


class _Obj(list):
    """A JSON object as its list of (name, value) members, repeats kept."""


class Number(float):
    """A JSON number with a fraction or an exponent, and how it is written."""

    def __new__(cls, text):
        number = super().__new__(cls, text)
        number.text = text
        return number


def compact(value) -> str:
    """JSON text without spaces, numbers as written."""
    if isinstance(value, dict):
        return "{" + ",".join(f"{compact(k)}:{compact(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(compact, value)) + "]"
    return value.text if isinstance(value, Number) else json.dumps(value, ensure_ascii=False)


def _load(text):
    try:
        return json.loads(text, object_pairs_hook=_Obj, parse_float=Number)
    except (ValueError, TypeError):
        return None


def _text(value):
    if value is None:
        return None
    if isinstance(value, str):
        return value
    return compact(_plain(value))


def _plain(value):
    if isinstance(value, _Obj):
        return {k: _plain(v) for k, v in value}
    if isinstance(value, list):
        return [_plain(v) for v in value]
    return value


def _attr_map(obj: _Obj) -> dict:
    result = {}
    for name, value in obj:
        result.pop(name, None)
        result[name] = _text(value)
    return result


def _key_text(value):
    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, str):
        return value
    if isinstance(value, (int, float)):
        return compact(value)
    return None


def writes_of(path: str, body: str):
    """List of (position, key, value) or None when the body is rejected."""
    doc = _load(body)
    if not isinstance(doc, _Obj):
        return None
    if path == "/process":
        members = dict(doc)
        key = _key_text(members.get("key")) if "key" in members else None
        value = members.get("value")
        if key is None or not isinstance(value, _Obj):
            return None
        return [(0, key, _attr_map(value))]
    if path == "/batchProcess":
        if not all(isinstance(v, _Obj) for _, v in doc):
            return None
        return [(i, k, _attr_map(v)) for i, (k, v) in enumerate(doc)]
    return None


def write_log(requests):
    """requests: iterable of (request_id, received_at, node, path, body)."""
    log = []
    for request_id, received_at, node, path, body in requests:
        for position, key, value in writes_of(path, body) or []:
            log.append((request_id, position, received_at, node, key, value))
    return log


def latest(log):
    state = {}
    for request_id, position, received_at, node, key, value in sorted(log, key=lambda w: (w[2], w[0], w[1])):
        state[key] = (value, request_id, position)
    return state
