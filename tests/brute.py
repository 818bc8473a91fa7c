"""Plain-Python statements of the load rules, used as brute-force checks."""

from __future__ import annotations

import math
import re

WS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0                　"


def clean(line: str) -> str:
    if line.startswith("﻿"):
        line = line[1:]
    if line.endswith("\r"):
        line = line[:-1]
    return line


def split(line: str) -> list[str]:
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            i += 1
            buf = []
            while i < n:
                if line[i] == '"':
                    if i + 1 < n and line[i + 1] == '"':
                        buf.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                buf.append(line[i])
                i += 1
            else:
                fields.append("".join(buf))
                return fields
            j = line.find(";", i)
            rest = line[i:] if j < 0 else line[i:j]
            fields.append("".join(buf) + rest)
            if j < 0:
                return fields
            i = j + 1
        else:
            j = line.find(";", i)
            if j < 0:
                fields.append(line[i:])
                return fields
            fields.append(line[i:j])
            i = j + 1


def number(text):
    if text is None:
        return None
    t = text.strip(WS)
    if not re.fullmatch(r"[+-]?(?:\d(?:_?\d)*(?:\.(?:\d(?:_?\d)*)?)?|\.\d(?:_?\d)*)(?:[eE][+-]?\d(?:_?\d)*)?"
                        r"|[+-]?(?:nan|inf|infinity)", t, flags=re.I | re.A):
        return None
    return float(t)


def text(v):
    s = v.strip(WS)
    return s or None


def coords(v):
    t = text(v)
    if t is None:
        return None, None
    parts = t.split(",")
    if len(parts) != 2:
        return None, None
    a, b = number(parts[0]), number(parts[1])
    return (a, b) if a is not None and b is not None else (None, None)


def load_file(lines: list[tuple[int, str]], limit: int = 100):
    """Apply the load rules to one file's (line_no, line) pairs.

    Returns (status, reason, records, rejects, headers, abort_line, longest).
    """
    lines = sorted(lines)
    head = next(((no, l) for no, l in lines if clean(l).strip(WS) != ""), None)
    if head is None:
        return "skipped", "empty", [], [], [], None, 0
    parts = clean(head[1]).split(";")
    if len(parts) != 10:
        return "skipped", "wrong_width", [], [], [], None, 0
    if parts[0].lstrip(WS) != "GHCN_DIN":
        return "skipped", "wrong_marker", [], [], [], None, 0
    records, rejects, headers = [], [], [head[0]]
    run, longest, abort = 0, 0, None
    for no, line in lines:
        if no <= head[0]:
            continue
        f = split(clean(line))
        if f[0].strip(WS) == "GHCN_DIN":
            headers.append(no)
            continue
        if len(f) != 10:
            rejects.append(no)
            run += 1
            longest = max(longest, run)
            if run >= limit:
                abort = no
                break
            continue
        run = 0
        lat, lon = coords(f[8])
        records.append((no, text(f[0]), text(f[1]), number(f[2]), number(f[3]), number(f[4]), number(f[5]),
                        number(f[6]), text(f[7]), lat, lon, text(f[9])))
    return ("aborted" if abort is not None else "completed"), None, records, rejects, headers, abort, longest


def same_float(a, b) -> bool:
    if a is None or b is None:
        return a is b
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return a == b
