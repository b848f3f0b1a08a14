"""Plain-Python statements of the rules, used to check the Spark jobs.

These walk rows one by one on the test machine; they exist only to state the
expected answers for small tables and are never used by the library.
"""

from __future__ import annotations

import base64
import binascii
import datetime as dt
import math
import re
from collections import Counter, defaultdict

EPOCH = dt.datetime(1970, 1, 1)


def decode(body):
    if body is None:
        return None
    letters = re.sub(r"[^A-Za-z0-9+/]", "", body.replace("-", "+").replace("_", "/"))
    if len(letters) % 4 == 1:
        return None
    letters += "=" * (-len(letters) % 4)
    try:
        raw = base64.b64decode(letters, validate=True)
    except (binascii.Error, ValueError):
        return None
    return raw.decode("utf-8", "replace")


def length(body):
    text = decode(body)
    return None if text is None else len(text)


def seconds(stored):
    if stored is None:
        return None
    head = stored.split(".", 1)[0]
    if not re.fullmatch(r"[+-]?[0-9]+", head):
        return None
    return int(head)


def wall(secs):
    return None if secs is None else EPOCH + dt.timedelta(seconds=secs)


def iso(secs):
    return None if secs is None else wall(secs).strftime("%Y-%m-%dT%H:%M:%S")


def year(stored):
    secs = seconds(stored)
    return None if secs is None else wall(secs).year


def missing(value):
    return None if value in (None, "", "NULL") else value


def categories(value):
    value = missing(value)
    if value is None:
        return []
    return [c for c in value.split(", ") if c != ""]


def mean(values):
    values = [v for v in values if v is not None]
    return sum(values) / len(values) if values else None


def pearson(points):
    if len(points) < 2:
        return None
    n = len(points)
    mx = sum(x for x, _ in points) / n
    my = sum(y for _, y in points) / n
    cov = sum((x - mx) * (y - my) for x, y in points) / n
    vx = sum((x - mx) ** 2 for x, _ in points) / n
    vy = sum((y - my) ** 2 for _, y in points) / n
    if vx <= 0 or vy <= 0:
        return None
    r = cov / math.sqrt(vx * vy)
    return r


def median(values):
    s = sorted(values)
    n = len(s)
    if n == 0:
        return None
    return float(s[n // 2]) if n % 2 else (s[n // 2 - 1] + s[n // 2]) / 2


def degrees(edges, column):
    return Counter(e[column] for e in edges if e[column] is not None)


# Landing lines -----------------------------------------------------------------

LAYOUTS = {
    "businesses": ("\t", 11),
    "reviews": ("\t", 5),
    "friendship_graph": (",", 2),
}


def split_line(text, sep):
    fields, cur, quoted = [], [], False
    for ch in text:
        if ch == '"':
            quoted = not quoted
        if ch == sep and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    out = []
    for f in fields:
        if len(f) >= 2 and f[0] == '"' and f[-1] == '"':
            f = f[1:-1].replace('""', '"')
        out.append(f)
    return out


def strip_cr(line):
    return line[:-1] if line.endswith("\r") else line


def is_blank(line):
    return strip_cr(line).strip() == ""


def is_decimal(v):
    return re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", v) is not None


def is_int32(v):
    return re.fullmatch(r"[+-]?[0-9]+", v) is not None and -(2**31) <= int(v) < 2**31


def field(fields, i):
    if i >= len(fields):
        return None
    return missing(fields[i])


def classify(row):
    """(dataset, is_data, fields, reason) of one raw line."""
    dataset = row["file_name"].split("/", 1)[0]
    if row["line_no"] == 1 or is_blank(row["line"]) or dataset not in LAYOUTS:
        return dataset, False, None, None
    sep, width = LAYOUTS[dataset]
    fields = split_line(strip_cr(row["line"]), sep)
    if len(fields) < width:
        return dataset, True, fields, "short_row"
    if len(fields) > width:
        return dataset, True, fields, "long_row"
    if dataset == "businesses":
        for i in (6, 7, 8):
            v = field(fields, i)
            if v is not None and not is_decimal(v):
                return dataset, True, fields, "bad_number"
        v = field(fields, 9)
        if v is not None and not is_int32(v):
            return dataset, True, fields, "bad_number"
    return dataset, True, fields, None


def group_rows(rows, key):
    out = defaultdict(list)
    for r in rows:
        out[key(r)].append(r)
    return out
