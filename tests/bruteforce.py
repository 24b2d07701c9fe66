"""Row-at-a-time Python versions of the validation and decoding rules, used as test oracles."""

from __future__ import annotations

import json
import re

INT64_MIN, INT64_MAX = -(2 ** 63), 2 ** 63 - 1
FIELDS = ("tsclient", "tsserver", "sessid", "event", "value")
_SURROGATE = re.compile("[\ud800-\udfff]")


class _Bad(Exception):
    pass


def _reject_constant(name):
    raise _Bad(name)


def _fix(s: str) -> str:
    return _SURROGATE.sub("�", s)


def _loads(text: str):
    """json.loads that keeps duplicate keys as ordered pairs and rejects NaN/Infinity."""
    return json.loads(text, object_pairs_hook=lambda pairs: ("obj", pairs), parse_constant=_reject_constant,
                      parse_float=lambda s: ("float", s))


def _is_int(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool) and INT64_MIN <= v <= INT64_MAX


def validate_body(body: str):
    """(acceptable, reason, items) for a request body, items as 5-tuples."""
    try:
        doc = _loads(body)
    except (ValueError, _Bad, RecursionError):
        return False, "MALFORMED_JSON", []
    if doc is None:
        raw_items = []
    elif isinstance(doc, list):
        raw_items = doc
    else:
        return False, "MALFORMED_JSON", []
    items = []
    for it in raw_items:
        if it is None:
            items.append((0, 0, "", "", ""))
            continue
        if not (isinstance(it, tuple) and it[0] == "obj"):
            return False, "MALFORMED_JSON", []
        found = {}
        for k, v in it[1]:
            lk = k.lower()
            if lk in FIELDS:
                found[lk] = v
        row = []
        for f in FIELDS:
            v = found.get(f)
            if f in ("tsclient", "tsserver"):
                if v is None:
                    row.append(0)
                elif _is_int(v):
                    row.append(v)
                else:
                    return False, "MALFORMED_JSON", []
            else:
                if v is None:
                    row.append("")
                elif isinstance(v, str):
                    row.append(_fix(v))
                else:
                    return False, "MALFORMED_JSON", []
        items.append(tuple(row))
    if not items:
        return True, "EMPTY_BATCH", []
    for tc, _, sessid, event, value in items:
        if tc <= 0:
            return True, "INVALID_TSCLIENT", items
        if sessid == "":
            return True, "MISSING_SESSID", items
        if event == "":
            return True, "MISSING_EVENT", items
        if value == "":
            return True, "MISSING_VALUE", items
    return True, None, items


def decode_message(message: str):
    """The five decoded fields of a topic record, or None when it is not one JSON object."""
    try:
        doc = _loads(message)
    except (ValueError, _Bad, RecursionError):
        return None
    if not (isinstance(doc, tuple) and doc[0] == "obj"):
        return None
    d = dict(doc[1])
    out = []
    for f in FIELDS:
        v = d.get(f)
        if f in ("tsclient", "tsserver"):
            out.append(v if _is_int(v) else 0)
        else:
            out.append(_fix(v) if isinstance(v, str) else "")
    return tuple(out)
