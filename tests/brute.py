"""Plain-Python versions of the record and file rules, used to check the Spark jobs."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from parcelflow import schemas

NUMERIC = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
TIME = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")
RANGES = {"int": (-(2 ** 31), 2 ** 31 - 1), "bigint": (-(2 ** 63), 2 ** 63 - 1)}

BAD = object()


def _pairs(items):
    return items  # keep duplicates visible


def load_object(text):
    """The top-level JSON object of ``text`` as a list of (key, value) pairs, or None."""
    try:
        parsed = json.loads(text, object_pairs_hook=_pairs, parse_float=Decimal)
    except (ValueError, TypeError):
        return None
    return parsed if isinstance(parsed, list) and all(isinstance(p, tuple) for p in parsed) and \
        (parsed or text.strip().startswith("{")) else None


def as_text(v):
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, default=str, separators=(",", ":"))


def convert(raw, field):
    kind = field.dataType.simpleString()
    if raw is None:
        return None
    if kind == "string":
        text = as_text(raw)
        return text if len(text) <= schemas.TEXT_LIMITS.get(field.name, schemas.TEXT_LIMIT) else BAD
    if kind in RANGES:
        if isinstance(raw, bool) or isinstance(raw, (list, tuple)):
            return BAD
        text = str(raw) if not isinstance(raw, str) else raw
        if not NUMERIC.fullmatch(text):
            return BAD
        try:
            whole = Decimal(text).quantize(Decimal(1), rounding=ROUND_HALF_UP)
        except InvalidOperation:
            return BAD
        lo, hi = RANGES[kind]
        return int(whole) if lo <= whole <= hi else BAD
    if kind == "date":
        if not isinstance(raw, str) or not DATE.fullmatch(raw):
            return BAD
        try:
            return dt.date.fromisoformat(raw)
        except ValueError:
            return BAD
    if kind == "timestamp_ntz":
        if not isinstance(raw, str) or not TIME.fullmatch(raw):
            return BAD
        try:
            return dt.datetime.strptime(raw, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return BAD
    raise ValueError(kind)


def conform(text, schema, strict=True, empty_as_null=False):
    """(accepted, values) of one JSON record by the table rules."""
    if text is None:
        return False, None
    pairs = load_object(text)
    if pairs is None:
        return False, None
    lowered = [k.lower() for k, _ in pairs]
    if len(set(lowered)) != len(lowered):
        return False, None
    names = [f.name.lower() for f in schema.fields]
    if strict and any(k not in names for k in lowered):
        return False, None
    record = {k.lower(): v for k, v in pairs}
    values = []
    for f in schema.fields:
        raw = record.get(f.name.lower())
        if empty_as_null and raw == "":
            raw = None
        v = convert(raw, f)
        if v is BAD:
            return False, None
        values.append(v)
    return True, tuple(values)


def history_target(name):
    for prefix, table in (("history/orders/", "orders"), ("history/delivery/", "delivery"),
                          ("history/masterdata/", "masterdata"), ("history/inventory/", "inventory")):
        if name.startswith(prefix):
            return table
    return None


def backfill_file(name, body):
    """(target, outcome, rows) of one landing file, or None outside the history folders."""
    target = history_target(name)
    if target is None:
        return None
    if body is None or body.strip() == "":
        return target, "empty", []
    try:
        doc = json.loads(body, object_pairs_hook=_pairs, parse_float=Decimal)
    except ValueError:
        return target, "invalid", []
    if isinstance(doc, list) and doc and all(isinstance(p, tuple) for p in doc):
        doc = [v for _, v in doc] if len(doc) == 1 else None
        if doc is None or not isinstance(doc[0], list):
            return target, "invalid", []
        doc = doc[0]
    if not isinstance(doc, list):
        return target, "invalid", []
    if not doc:
        return target, "empty", []
    rows = []
    for element in doc:
        if not (isinstance(element, list) and all(isinstance(p, tuple) for p in element)):
            return target, "invalid", []
    for element in doc:
        ok, values = conform(_dump(element), schemas.TABLE_SCHEMAS[target], strict=False,
                             empty_as_null=True)
        if not ok:
            return target, "failed", []
        rows.append(values)
    return target, "loaded", rows


def _dump(pairs):
    def enc(v):
        if isinstance(v, list) and all(isinstance(p, tuple) for p in v):
            return "{" + ",".join(json.dumps(k) + ":" + enc(x) for k, x in v) + "}"
        if isinstance(v, list):
            return "[" + ",".join(enc(x) for x in v) + "]"
        if isinstance(v, Decimal):
            return str(v)
        return json.dumps(v)
    return enc(pairs)


def catalogue_csv_rows(body):
    """Data lines of the catalogue CSV as tuples (empty cells NULL, stock as int)."""
    lines = re.split(r"\r?\n", body)
    out = []
    for line in lines[1:]:
        if line == "":
            continue
        cells = next(csv.reader(io.StringIO(line)))
        cells = [c if c != "" else None for c in cells] + [None] * (5 - len(cells))
        stock = cells[4]
        try:
            stock = int(stock) if stock is not None else None
        except ValueError:
            stock = None
        out.append((cells[0], cells[1], cells[2], cells[3], stock))
    return out
