"""A brute-force strict decoder in plain Python, the yardstick for the Spark decoder."""

from __future__ import annotations

import json

OWN_FIELD = {"order-created": "someField1", "order-shipped": "someField2", "order-invoiced": "someField3"}


class Number(str):
    """A JSON number as it was written."""


def _text(value) -> str:
    """JSON text without white space outside strings."""
    if isinstance(value, Number):
        return str(value)
    if isinstance(value, dict):
        return "{" + ",".join(f"{_text(k)}:{_text(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_text, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


def decode(topic: str, value: bytes | None) -> tuple:
    """(outcome, correlationId, field, payload_timestamp) of one record."""
    if value is None or len(value) == 0:
        return ("null_payload", None, None, None)

    def reject(constant):
        raise ValueError(constant)

    try:
        obj = json.loads(value.decode("utf-8", errors="replace"), parse_int=Number, parse_float=Number, parse_constant=reject)
    except ValueError:
        return ("not_json", None, None, None)
    if obj is None:
        return ("null_payload", None, None, None)
    if not isinstance(obj, dict):
        return ("not_object", None, None, None)
    if set(obj) - {"correlationId", OWN_FIELD[topic], "timestamp"}:
        return ("unknown_field", None, None, None)
    cid, ts, field = obj.get("correlationId"), obj.get("timestamp"), obj.get(OWN_FIELD[topic])
    if cid is not None and not isinstance(cid, str):
        return ("bad_type", None, None, None)
    if ts is not None and not (isinstance(ts, Number) and ts.removeprefix("-").isdigit() and -(2**63) <= int(ts) < 2**63):
        return ("bad_type", None, None, None)
    if field is not None and type(field) is not str:
        field = _text(field)
    return ("ok", None if cid is None else str(cid), field, 0 if ts is None else int(ts))
