"""Plain-Python statement of the payload rules, used to check the Spark jobs.

Written independently of the library from the rules it implements: a value is
accepted when its UTF-8 text (invalid bytes replaced) is one JSON object with
members named exactly ``id`` and ``name``; the last repeated member wins.
"""

from __future__ import annotations

import json
from decimal import Decimal


class _Invalid(Exception):
    pass


def _reject_constant(name):
    raise _Invalid(name)


def _last_wins(pairs):
    out = {}
    for k, v in pairs:
        out[k] = v
    return out


def load(text: str):
    """Parse strict JSON; numbers with a fraction or exponent become Decimal."""
    return json.loads(text, object_pairs_hook=_last_wins, parse_float=Decimal, parse_constant=_reject_constant)


def decode(b: bytes | None) -> str | None:
    return None if b is None else bytes(b).decode("utf-8", "replace")


def lenient_prefix(text: str) -> bool:
    """True when the text is one JSON object followed by other text: such
    values may be accepted or rejected."""
    try:
        doc, end = json.JSONDecoder(object_pairs_hook=_last_wins).raw_decode(text.lstrip(" \t\r\n"))
    except ValueError:
        return False
    return isinstance(doc, dict)


def json_text(v) -> str:
    if isinstance(v, Decimal):
        return str(v)
    if isinstance(v, list):
        return "[" + ",".join(json_text(x) for x in v) + "]"
    if isinstance(v, dict):
        return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + json_text(x) for k, x in v.items()) + "}"
    return json.dumps(v, ensure_ascii=False)


def parse(value: bytes | None, key_field: str = "id", value_field: str = "name"):
    """(kv_key, kv_value, reason) for one raw record value."""
    text = decode(value)
    if text is None:
        return None, None, "null_value"
    try:
        doc = load(text)
    except (ValueError, _Invalid):
        return None, None, "malformed_json"
    if not isinstance(doc, dict):
        return None, None, "not_object"
    if key_field not in doc or value_field not in doc:
        return None, None, "missing_field"
    return json_text(doc[key_field]), json_text(doc[value_field]), None


def same_json(a: str | None, b: str | None) -> bool:
    """Equal as JSON values: strings exactly, objects unordered, numbers by
    value. Numbers count as equal when equal as exact decimals or as the same
    IEEE double: a number written with an exponent is held as a double, whose
    printed form may spell more digits of that same double."""
    if a is None or b is None:
        return a is b
    if a == b:
        return True
    if a.startswith('"') or b.startswith('"'):
        return False
    try:
        return _eq(load(a), load(b))
    except (ValueError, _Invalid):
        return False


def _is_number(v) -> bool:
    return isinstance(v, (int, Decimal, float)) and not isinstance(v, bool)


def _eq(x, y) -> bool:
    if _is_number(x) and _is_number(y):
        return Decimal(x) == Decimal(y) or float(x) == float(y)
    if isinstance(x, list) and isinstance(y, list):
        return len(x) == len(y) and all(_eq(p, q) for p, q in zip(x, y))
    if isinstance(x, dict) and isinstance(y, dict):
        return x.keys() == y.keys() and all(_eq(x[k], y[k]) for k in x)
    return type(x) is type(y) and x == y


def render_text(j: str) -> str:
    """Text rendering: a JSON string loses quotes and escapes."""
    return json.loads(j) if j.startswith('"') else j
