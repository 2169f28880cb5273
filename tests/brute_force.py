"""Plain-Python decoders used as independent oracles for the Spark transforms.

They work row by row on small inputs and follow the documented rules of the
strict purchase-record binding, not the Spark implementation.
"""

from __future__ import annotations

import datetime as dt
import json
import re

FIELDS = [
    "transactionId", "productId", "name", "productCategory", "productPrice",
    "productQuantity", "productBrand", "currency", "customerId", "transactionDate",
    "paymentMethod", "totalAmount",
]
STRINGS = {"transactionId", "productId", "name", "productCategory", "productBrand", "customerId", "paymentMethod"}
DOUBLES = {"productPrice", "currency", "totalAmount"}
NUMERIC = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")
ISO = re.compile(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?(Z|[+-]\d{2}(?::?\d{2})?)?")
NULL_LIT = re.compile(r"null([ \t\r\n,:\[\]{}\"].*)?", re.S)
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


class _Pairs(list):
    pass


def _reject_constant(name):
    raise ValueError(name)


_DECODER = json.JSONDecoder(object_pairs_hook=_Pairs, parse_constant=_reject_constant, strict=True)


class Bad(Exception):
    pass


def _number(v):
    if v is None:
        return 0.0
    if isinstance(v, bool):
        raise Bad
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and NUMERIC.fullmatch(v.strip()):
        return float(v.strip())
    raise Bad


def _string(v):
    if v is None:
        return None
    if isinstance(v, (list, _Pairs)):
        raise Bad
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    return str(v)


def iso_to_millis(text):
    m = ISO.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        base = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s or 0), tzinfo=dt.timezone.utc)
    except ValueError:
        return None
    ms = (base - EPOCH) // dt.timedelta(milliseconds=1) + int((frac or "0")[:3].ljust(3, "0"))
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        digits = zone[1:].replace(":", "")
        off = int(digits[:2]) * 60 + (int(digits[2:4]) if len(digits) > 2 else 0)
        ms -= sign * off * 60_000
    return ms


def _date(v):
    if v is None:
        return None
    if isinstance(v, bool):
        raise Bad
    if isinstance(v, int):
        return v
    if isinstance(v, str):
        ms = iso_to_millis(v)
        if ms is None:
            raise Bad
        return ms
    raise Bad


def decode(value: bytes | None):
    """Return (error, null_record, record-or-None); dates as epoch milliseconds."""
    if value is None or len(value) == 0:
        return "empty", False, None
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "malformed", False, None
    body = text.lstrip(" \t\r\n")
    if NULL_LIT.fullmatch(body):
        return None, True, None
    try:
        obj, _ = _DECODER.raw_decode(body)
    except (ValueError, RecursionError):
        return "malformed", False, None
    if not isinstance(obj, _Pairs):
        return "malformed", False, None
    if any(k not in FIELDS for k, _ in obj):
        return "unknown_field", False, None
    d = dict(obj)
    rec = {}
    try:
        for f in FIELDS:
            v = d.get(f)
            if f in STRINGS:
                rec[f] = _string(v)
            elif f in DOUBLES:
                rec[f] = _number(v)
            elif f == "productQuantity":
                q = int(_number(v))
                if not -(2**31) <= q < 2**31:
                    raise Bad
                rec[f] = q
            else:
                rec[f] = _date(v)
    except Bad:
        return "bad_value", False, None
    return None, False, rec


def decoded_messages(folder: str) -> list[dict]:
    """Distinct transaction messages decoded row by row (dates as epoch milliseconds)."""
    import os

    import duckdb

    path = os.path.join(folder, "topic_archive.parquet")
    rows = duckdb.sql(
        f"""SELECT DISTINCT "partition", "offset", epoch_us("timestamp") AS ts, value
            FROM '{path}' WHERE topic = 'transaction'"""
    ).fetchall()
    out = []
    for p, o, ts, v in rows:
        err, _, rec = decode(v)
        if err is None and rec is not None:
            out.append({"partition": p, "offset": o, "ts": ts, **rec})
    return out


def latest_by_id(decoded: list[dict]) -> dict:
    """transactionId -> (winning record, deliveries)."""
    best, count = {}, {}
    for r in decoded:
        tid = r["transactionId"]
        if tid is None:
            continue
        count[tid] = count.get(tid, 0) + 1
        rank = (r["ts"], r["partition"], r["offset"])
        if tid not in best or rank > best[tid][0]:
            best[tid] = (rank, r)
    return {k: (v[1], count[k]) for k, v in best.items()}
