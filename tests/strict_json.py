"""A record-at-a-time brute-force decoder used only by the tests.

It states the strict decoding rules directly in Python, one payload at a
time, so the Spark column expressions can be checked against it on whole
tables.
"""

from __future__ import annotations

import json

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1

TITLE_FIELDS = {"id": "long", "name": "string", "role": "string", "isManager": "boolean"}
WORK_TIME_FIELDS = {"titleId": "long", "hours": "long"}


class _Int(int):
    """An integer that keeps its spelling."""


class _Float(float):
    """A number with fraction or exponent that keeps its spelling."""


def _spelt(kind):
    def make(text):
        number = kind(text)
        number.text = text
        return number

    return make


class _Reject(Exception):
    def __init__(self, reason):
        self.reason = reason


def _no_constants(name):
    raise ValueError(name)


def _java_trim(s: str) -> str:
    i, j = 0, len(s)
    while i < j and ord(s[i]) <= 0x20:
        i += 1
    while j > i and ord(s[j - 1]) <= 0x20:
        j -= 1
    return s[i:j]


def _is_int_text(s: str) -> bool:
    body = s[1:] if s[:1] in "+-" else s
    return body.isascii() and body.isdigit()


def _to_long(v):
    if v is None:
        return None
    if isinstance(v, bool) or isinstance(v, list):
        raise _Reject("bad_type")
    if isinstance(v, int):
        if LONG_MIN <= v <= LONG_MAX:
            return v
        raise _Reject("bad_type")
    if isinstance(v, float):
        t = int(v)  # truncates toward zero
        if LONG_MIN <= t <= LONG_MAX:
            return t
        raise _Reject("bad_type")
    if isinstance(v, str):
        s = _java_trim(v)
        if s in ("", "null"):
            return None
        if _is_int_text(s):
            t = int(s)
            if LONG_MIN <= t <= LONG_MAX:
                return t
        raise _Reject("bad_type")
    raise _Reject("bad_type")


def _to_string(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return v.text
    if isinstance(v, str):
        return v
    raise _Reject("bad_type")


def _to_boolean(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v != 0
    if isinstance(v, str):
        s = _java_trim(v)
        if s in ("true", "True"):
            return True
        if s in ("false", "False"):
            return False
        if s in ("", "null"):
            return None
    raise _Reject("bad_type")


_CONVERT = {"long": _to_long, "string": _to_string, "boolean": _to_boolean}


def decode(payload: bytes | None, fields: dict[str, str]):
    """Return ("null", None, None), ("rejected", reason, None) or ("kept", None, values)."""
    if payload is None:
        return ("null", None, None)
    try:
        text = bytes(payload).decode("utf-8")
    except UnicodeDecodeError:
        return ("rejected", "malformed", None)
    if text.strip(" \t\r\n") == "null":
        return ("null", None, None)
    start = text.lstrip(" \t\r\n")
    if not start.startswith("{"):
        return ("rejected", "malformed", None)
    decoder = json.JSONDecoder(object_pairs_hook=lambda pairs: pairs, parse_constant=_no_constants,
                               parse_int=_spelt(_Int), parse_float=_spelt(_Float))
    try:
        pairs, _ = decoder.raw_decode(start)
    except ValueError:
        return ("rejected", "malformed", None)
    if any(name not in fields for name, _ in pairs):
        return ("rejected", "unknown_field", None)
    last = dict(pairs)  # a repeated field keeps its last value
    values = {name: None for name in fields}
    try:
        for name, value in last.items():
            if isinstance(value, list):  # a JSON object or array
                raise _Reject("bad_type")
            values[name] = _CONVERT[fields[name]](value)
    except (_Reject, OverflowError):
        return ("rejected", "bad_type", None)
    return ("kept", None, values)
