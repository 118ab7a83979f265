"""Brute-force chronology rules in plain Python, used as the expected side of the tests.

It follows the rules as stated, one document at a time: each pattern is matched with
Python's ``re`` and the guards are applied afterwards as filters on the surrounding text.
"""

from __future__ import annotations

import datetime as dt
import re

WS = "[\\t\\n\\x0b\\x0c\\r \\xa0]"
N = "([0-9]{1,2})"
Y = "(2024)"
AP = "([AP]M)"

# (pattern id, regex, parts in group order, guard)
PATTERNS = [
    (1, f"Date{WS}*:{WS}*{Y}-{N}-{N}{WS}+Time{WS}*:{WS}*{N}:{N}(?::{N})?(?:{WS}*{AP})?", "ymdHMSp", None),
    (2, f"{Y}/{N}/{N}{WS}+{N}:{N}:{N}(?:\\.[0-9]+)?", "ymdHMS", None),
    (3, f"{N}/{N}/{Y}{WS}+{N}:{N}(?::{N})?(?:{WS}*{AP})?", "dmyHMSp", None),
    (4, f"Time of Admission{WS}*:{WS}*{N}:{N}{WS}*{AP}", "HMp", None),
    (5, f"Date of Admission{WS}*:{WS}*{Y}/{N}/{N}", "ymd", None),
    (6, f"Date of Discharge{WS}*:{WS}*{Y}/{N}/{N}", "ymd", None),
    (7, f"Collection:{WS}*{N}/{N}/{Y}{WS}+{N}:{N}{AP}", "dmyHMp", None),
    (8, f"Order Date{WS}+{N}-{N}-{Y}-{N}:{N}", "dmyHM", None),
    (9, f"Validation:{WS}*{N}/{N}/{Y}{WS}+{N}:{N}", "dmyHM", None),
    (10, f"Date of visit[^:]*:{WS}*{N}/{N}/{Y}", "dmy", None),
    (11, f"Receiving{WS}*:{WS}*{N}/{N}/{Y}{WS}+{N}:{N}:{N}{AP}", "dmyHMSp", None),
    (12, f"Date{WS}*:{WS}*{Y}-{N}-{N}", "ymd", None),
    (13, f"{Y}/{N}/{N}", "ymd", "age"),
    (14, f"{N}/{N}/{Y}", "dmy", "age"),
    (15, f"{N}-{N}-{Y}", "dmy", "age"),
    (16, f"Time{WS}*:{WS}*{N}:{N}(?::{N})?(?:{WS}*{AP})?", "HMSp", None),
    (17, f"{N}:{N}{WS}*{AP}", "HMp", "digit"),
]
COMPILED = [(pid, re.compile(rx, re.IGNORECASE), parts, guard) for pid, rx, parts, guard in PATTERNS]
AGE_AFTER = re.compile(f"{WS}*age", re.IGNORECASE)


def doc_text(content):
    if content is None:
        return None
    return " ".join(p for p in content if p is not None)


def _valid(y, m, d):
    try:
        return dt.datetime(y, m, d)
    except ValueError:
        return None


def parse(parts: str, groups) -> tuple[dt.datetime | None, str]:
    vals = dict(zip(parts, groups))
    has_date = "y" in vals
    has_time = "H" in vals
    precision = "datetime" if has_date and has_time else ("date" if has_date else "time")
    if has_date:
        y = int(vals["y"])
        if parts.startswith("dmy"):
            a, b = int(vals["d"]), int(vals["m"])
            day = _valid(y, b, a) or _valid(y, a, b)
        else:
            day = _valid(y, int(vals["m"]), int(vals["d"]))
        if day is None:
            return None, precision
    else:
        day = dt.datetime(1900, 1, 1)
    if not has_time:
        return day, precision
    h, mi = int(vals["H"]), int(vals["M"])
    s = int(vals["S"]) if vals.get("S") else 0
    ap = (vals.get("p") or "").upper()
    if ap:
        if not 1 <= h <= 12:
            return None, precision
        h = h % 12 + (12 if ap == "PM" else 0)
    elif not 0 <= h <= 23:
        return None, precision
    if not (0 <= mi <= 59 and 0 <= s <= 59):
        return None, precision
    return day.replace(hour=h, minute=mi, second=s), precision


def mentions(text):
    """All matches: (pattern_id, start, end, raw, ts, precision)."""
    out = []
    if text is None:
        return out
    for pid, rx, parts, guard in COMPILED:
        for m in rx.finditer(text):
            if guard == "age" and AGE_AFTER.match(text, m.end()):
                continue
            if guard == "digit" and re.search("[0-9]:?$", text[max(0, m.start() - 2) : m.start()]):
                continue
            ts, precision = parse(parts, m.groups())
            out.append((pid, m.start(), m.end(), m.group(0), ts, precision if ts else None))
    return out


RANK = {"datetime": 0, "date": 1, "time": 2}


def merged(text):
    parsed = sorted((m for m in mentions(text) if m[4] is not None), key=lambda m: (m[1], m[2], m[0]))
    groups = []
    for pid, start, end, raw, ts, prec in parsed:
        if groups and start < groups[-1]["end"]:
            g = groups[-1]
            g["end"] = max(g["end"], end)
            g["members"].append((pid, start, end, ts, prec))
        else:
            groups.append({"start": start, "end": end, "members": [(pid, start, end, ts, prec)]})
    out = []
    for g in groups:
        best = min(g["members"], key=lambda x: (RANK[x[4]], -x[2], x[0]))
        out.append({"start": g["start"], "end": g["end"], "ts": best[3], "precision": best[4], "pattern_id": best[0], "n": len(g["members"])})
    return out


def carried(text):
    ms = merged(text)
    out = []
    for i, m in enumerate(ms):
        if m["precision"] != "time":
            out.append({**m, "carried": False})
            continue
        earlier = [x for x in ms[:i] if x["precision"] != "time"]
        later = [x for x in ms[i + 1 :] if x["precision"] != "time"]
        src = earlier[-1] if earlier else (later[0] if later else None)
        if src is None:
            continue
        t = m["ts"]
        out.append({**m, "ts": src["ts"].replace(hour=t.hour, minute=t.minute, second=t.second), "carried": True})
    return out


def segments(text):
    """[(segment_no, timestamp, content)]"""
    ms = carried(text)
    if not ms:
        return [(1, None, text)]
    out = []
    for i, m in enumerate(ms):
        begin = 0 if i == 0 else m["start"]
        stop = ms[i + 1]["start"] if i + 1 < len(ms) else len(text)
        out.append((i + 1, m["ts"], text[begin:stop]))
    return out


def last_mention(text):
    ms = [m for m in mentions(text) if m[4] is not None]
    if not ms:
        return [(1, None, text)]
    if len(ms) == 1:
        return [(1, ms[0][4], text)]
    best = max(ms, key=lambda m: (m[1], m[0]))
    return [(1, best[4], text[best[1] :])]


def chronology(rows, mode="segments"):
    """rows: iterable of dicts with document_id, mrn, encounter_id, content."""
    out = []
    for r in rows:
        content = r["content"]
        base = (r["document_id"], r["mrn"], r["encounter_id"])
        if content is None or any(p is None for p in content):
            out.append((*base, None, doc_text(content), 1, "decode_error"))
            continue
        text = doc_text(content)
        segs = segments(text) if mode == "segments" else last_mention(text)
        for no, ts, seg in segs:
            out.append((*base, ts, seg, no, "ok" if ts else "no_timestamp"))

    def key(x):
        doc, mrn, enc, ts, content, no, _ = x
        return (
            ts is None, ts or dt.datetime.min, doc, no, content is None, content or "",
            enc is None, enc or "", mrn is None, mrn or "",
        )

    return sorted(out, key=key)
