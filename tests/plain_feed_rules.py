"""Plain-Python statement of the feed rules, used to check the Spark jobs.

Each record is read_records on its own with ``json`` and ``datetime``; the ordering
rules (first marker, gating) are applied by sorting in Python.
"""

from __future__ import annotations

import datetime as dt
import json
import re

import numpy as np

WIRE = re.compile(r"[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}")
STRINGS = ("name", "origin", "destination", "link")
NUMBERS = ("position", "spacing", "speed")


def parse_time(text):
    if not isinstance(text, str) or not WIRE.fullmatch(text):
        return None
    try:
        return dt.datetime.strptime(text, "%d/%m/%Y %H:%M:%S")
    except ValueError:
        return None


def read_record(value):
    """(kind, reason-if-invalid, fields) of one record value."""
    if value is None:
        return "invalid", "no_value", None, None
    if len(value) == 0:
        return "invalid", "no_value", "", None
    text = bytes(value).decode("utf-8", errors="replace")
    try:
        obj = json.loads(text)
    except ValueError:
        return "invalid", "not_json", text, None
    if not isinstance(obj, dict):
        return "invalid", "not_json", text, None
    time = parse_time(obj.get("time"))
    fields = {k: obj.get(k) if isinstance(obj.get(k), str) else None for k in STRINGS}
    for k in NUMBERS:
        v = obj.get(k)
        ok = isinstance(v, int | float) and not isinstance(v, bool)
        fields[k] = float(np.float32(float(v))) if ok else None
    fields["time"] = time
    fields["time_text"] = obj.get("time") if isinstance(obj.get("time"), str) else None
    if time is None:
        return "invalid", "bad_time", text, fields
    return ("marker" if fields["name"] == "null" else "data"), None, text, fields


def classify(records):
    """records: list of dicts with partition, offset, timestamp, value.
    Returns {(partition, offset): (reason or None, fields)}."""
    read_records = []
    for r in records:
        kind, reason, text, fields = read_record(r["value"])
        read_records.append((r, kind, reason, fields))

    def key(r):
        return (r["timestamp"], r["partition"], r["offset"])

    markers = sorted((j for j in read_records if j[1] == "marker"), key=lambda j: key(j[0]))
    first = markers[0] if markers else None
    out = {}
    for r, kind, reason, fields in read_records:
        k = (r["partition"], r["offset"])
        if reason is not None:
            out[k] = (reason, fields)
        elif kind == "marker":
            out[k] = ("first_marker" if first is not None and key(r) == key(first[0]) else "extra_marker", fields)
        elif first is None or key(r) <= key(first[0]) or fields["time"] < first[3]["time"]:
            out[k] = ("before_start", fields)
        else:
            out[k] = (None, fields)
    return out, (first[3]["time"] if first else None)
