"""A plain-Python statement of the CSV cleaning rules, used to check the Spark job."""

from __future__ import annotations

import datetime as dt
import re

ALIASES = ["adj close", "adj_close", "adjclose"]
ISO = re.compile(r"^(\d{4}-\d{2}-\d{2})(?: \d{2}:\d{2}:\d{2}(?:\.\d+)?)?(?:[+-]\d{2}:?\d{2}|Z)?$")
US = re.compile(r"^(\d{2})/(\d{2})/(\d{4})$")
NUM = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)$")


def names_of(header: str) -> list[str]:
    names = [n.strip(" ").lower() for n in header.removesuffix("\r").split(",")]
    if "date" not in names:
        names = ["date" if n == "timestamp" else n for n in names]
    if "close" not in names:
        for a in ALIASES:
            if a in names:
                names = ["close" if n == a else n for n in names]
                break
    return names


def split_fields(line: str) -> list[str]:
    out, cur, quoted = [], [], False
    for ch in line.removesuffix("\r"):
        if ch == '"':
            quoted = not quoted
            cur.append(ch)
        elif ch == "," and not quoted:
            out.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    out.append("".join(cur))
    return out


def _field(names, fields, name):
    if name not in names:
        return None
    i = names.index(name)
    if i >= len(fields):
        return None
    v = fields[i].strip(" ")
    if len(v) >= 2 and v.startswith('"') and v.endswith('"'):
        v = v[1:-1]
    return v


def parse_date(s):
    if s is None:
        return None
    m = ISO.match(s)
    try:
        if m:
            return dt.date.fromisoformat(m.group(1))
        m = US.match(s)
        if m:
            return dt.date(int(m.group(3)), int(m.group(1)), int(m.group(2)))
    except ValueError:
        return None
    return None


def parse_number(s):
    if s is None:
        return None
    s = s.strip(" ")
    return float(s) if NUM.match(s) else None


def parse_whole(s):
    x = parse_number(s)
    return int(x) if x is not None and x == int(x) else None


def clean(files: dict[str, str | None], lines: list[tuple[str, int, str]]):
    """Return (clean rows, reject rows) as lists of tuples."""
    headers = {f: names_of(t) for f, n, t in lines if n == 1}
    for f, n, t in lines:
        third = [x.strip(" ").lower() for x in split_fields(t)] if n == 3 else []
        names = headers.get(f, ["date"])
        if "date" not in names and "date" in third:
            at = third.index("date")
            headers[f] = [*names, *[""] * (at + 1 - len(names))]
            headers[f][at] = "date"
    good, bad = [], []
    for f, n, t in lines:
        if n < 2:
            continue
        names = headers.get(f, [])
        fields = split_fields(t)
        d = parse_date(_field(names, fields, "date"))
        c = parse_number(_field(names, fields, "close"))
        if "date" not in names:
            bad.append((f, n, "no_date_column", t))
        elif "close" not in names:
            bad.append((f, n, "no_close_column", t))
        elif d is None:
            bad.append((f, n, "bad_date", t))
        elif c is None:
            bad.append((f, n, "bad_close", t))
        else:
            sym = files.get(f)
            if sym is None:
                s = _field(names, fields, "symbol")
                sym = s if s else None
            good.append(
                (
                    f,
                    n,
                    sym,
                    d,
                    parse_number(_field(names, fields, "open")),
                    parse_number(_field(names, fields, "high")),
                    parse_number(_field(names, fields, "low")),
                    c,
                    parse_whole(_field(names, fields, "volume")),
                )
            )
    return good, bad
