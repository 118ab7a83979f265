"""The seventeen date and time mention patterns and how each one's value is parsed.

Each pattern is written once as a template. ``{Y}``, ``{M}``, ``{D}``, ``{h}``, ``{mi}``,
``{s}`` and ``{ap}`` stand for year, month, day, hour, minute, second and AM/PM; they
expand to capturing groups, so the same template serves two purposes:

* scanning: ``regexp_extract_all`` and ``split`` over the document text find every match
  and its offsets (Java regex, case ignored);
* parsing: the matched text is matched again, anchored, and the groups give the parts
  that build the timestamp with ``try_make_timestamp_ntz``.

Digits are ASCII; whitespace is ASCII whitespace or no-break space. Quantifiers on digit
runs are possessive, so the guards of P13-P15 (not followed by ``Age``) and P17 (not
preceded by a digit or digit-colon) reject a match rather than backtrack into a shorter one.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartline.functions.text import MENTION_WS

WS = MENTION_WS
DIGITS = "[0-9]{1,2}+"

# Pattern templates, in pattern-number order. Labels, separators and value shapes are the
# ones the date rules recognise; see the module docstring for the placeholders.
PATTERN_TEMPLATES: dict[int, str] = {
    1: r"Date{W}*:{W}*{Y}-{M}-{D}{W}+Time{W}*:{W}*{h}:{mi}(?::{s})?(?:{W}*{ap})?",
    2: r"{Y}/{M}/{D}{W}+{h}:{mi}:{s}(?:\.[0-9]+)?",
    3: r"{D}/{M}/{Y}{W}+{h}:{mi}(?::{s})?(?:{W}*{ap})?",
    4: r"Time of Admission{W}*:{W}*{h}:{mi}{W}*{ap}",
    5: r"Date of Admission{W}*:{W}*{Y}/{M}/{D}",
    6: r"Date of Discharge{W}*:{W}*{Y}/{M}/{D}",
    7: r"Collection:{W}*{D}/{M}/{Y}{W}+{h}:{mi}{ap}",
    8: r"Order Date{W}+{D}-{M}-{Y}-{h}:{mi}",
    9: r"Validation:{W}*{D}/{M}/{Y}{W}+{h}:{mi}",
    10: r"Date of visit[^:]*+:{W}*{D}/{M}/{Y}",
    11: r"Receiving{W}*:{W}*{D}/{M}/{Y}{W}+{h}:{mi}:{s}{ap}",
    12: r"Date{W}*:{W}*{Y}-{M}-{D}",
    13: r"{Y}/{M}/{D}(?!{W}*age)",
    14: r"{D}/{M}/{Y}(?!{W}*age)",
    15: r"{D}-{M}-{Y}(?!{W}*age)",
    16: r"Time{W}*:{W}*{h}:{mi}(?::{s})?(?:{W}*{ap})?",
    17: r"(?<![0-9])(?<![0-9]:){h}:{mi}{W}*{ap}",
}

# Lower-case literals a match must contain; "{y}" stands for each recognised year. A
# pattern is only scanned in texts holding all of its literals (any year satisfies {y}).
REQUIRED_LITERALS: dict[int, tuple[str, ...]] = {
    1: ("date", "time"),
    2: ("{y}/",),
    3: ("/{y}",),
    4: ("time of admission",),
    5: ("date of admission",),
    6: ("date of discharge",),
    7: ("collection:",),
    8: ("order date",),
    9: ("validation:",),
    10: ("date of visit",),
    11: ("receiving",),
    12: ("date",),
    13: ("{y}/",),
    14: ("/{y}",),
    15: ("-{y}",),
    16: ("time",),
    17: (":",),
}

DEFAULT_YEARS: tuple[int, ...] = (2024,)

PRECISION_RANK = {"datetime": 0, "date": 1, "time": 2}

_PLACEHOLDER = re.compile(r"\{(Y|M|D|h|mi|s|ap|W)\}")


@dataclass(frozen=True)
class MentionPattern:
    pattern_id: int
    scan: str  # regex for scanning text (case ignored)
    parse: str  # anchored regex with capturing groups, applied to a match
    groups: dict  # part name -> group index in ``parse``
    day_first: bool  # year-last date (D/M/Y), parsed day first
    has_date: bool
    has_time: bool
    layout: dict  # part name -> 1-based index among the match's digit runs (negative: from the end)
    literals: tuple  # alternatives per required literal, lower case

    @property
    def precision(self) -> str:
        if self.has_date and self.has_time:
            return "datetime"
        return "date" if self.has_date else "time"


def _expand(template: str, years: tuple[int, ...]) -> tuple[str, dict]:
    year_alt = "|".join(str(y) for y in years)
    groups: dict[str, int] = {}
    parts = {
        "W": WS,
        "Y": f"({year_alt})",
        "M": f"({DIGITS})",
        "D": f"({DIGITS})",
        "h": f"({DIGITS})",
        "mi": f"({DIGITS})",
        "s": f"({DIGITS})",
        "ap": "([AP]M)",
    }
    out = []
    pos = 0
    for m in _PLACEHOLDER.finditer(template):
        out.append(template[pos : m.start()])
        name = m.group(1)
        if name != "W":
            groups[name] = len(groups) + 1
        out.append(parts[name])
        pos = m.end()
    out.append(template[pos:])
    return "".join(out), groups


def build_patterns(years: tuple[int, ...] = DEFAULT_YEARS) -> list[MentionPattern]:
    """The seventeen patterns for the given years (the year is a literal in every date)."""
    result = []
    for pid, template in PATTERN_TEMPLATES.items():
        body, groups = _expand(template, tuple(years))
        day_first = "{Y}" in template and template.index("{D}") < template.index("{Y}")
        order = [n for n in _PLACEHOLDER.findall(template) if n not in ("W", "ap")]
        if "[^:]" in template:
            # Free label text may hold digits: count this pattern's parts from the end.
            layout = {n: i - len(order) for i, n in enumerate(order)}
        else:
            layout = {n: i + 1 for i, n in enumerate(order)}
        result.append(
            MentionPattern(
                pattern_id=pid,
                scan="(?i)" + body,
                parse="(?i)^(?:" + body + ")$",
                groups=groups,
                day_first=day_first,
                has_date="Y" in groups,
                has_time="h" in groups,
                layout=layout,
                literals=tuple(
                    tuple(lit.replace("{y}", str(y)) for y in years) if "{y}" in lit else (lit,)
                    for lit in REQUIRED_LITERALS[pid]
                ),
            )
        )
    return result


DIGIT_RUNS = "[0-9]+"


def may_match(lower_text: Column, p: MentionPattern) -> Column:
    """Cheap necessary condition for a match: the lower-cased text holds the pattern's literals."""
    cond = F.lit(True)
    for alternatives in p.literals:
        any_of = F.lit(False)
        for lit in alternatives:
            any_of = any_of | F.contains(lower_text, F.lit(lit))
        cond = cond & any_of
    return cond


def digit_runs(raw: Column) -> Column:
    """The digit runs of a match, in order."""
    return F.regexp_extract_all(raw, F.lit(DIGIT_RUNS), 0)


def parse_mention(raw: Column, p: MentionPattern, runs: Column | None = None) -> Column:
    """Timestamp for one match of pattern ``p``, or null when it names no valid date or time.

    The parts are read from the match's digit runs (``runs``, computed from ``raw`` when not
    given), whose order each pattern fixes; AM/PM, when the pattern allows it, is the match's last two
    characters. Year-first dates are year/month/day. Year-last dates are day first,
    falling back to month first only when day first is impossible. Hours run 0-23, or
    1-12 with AM/PM (12 AM is midnight); minutes and seconds 0-59; a fraction of a second
    is dropped. Time-only values are dated 1900-01-01.
    """
    if runs is None:
        runs = digit_runs(raw)

    def part(name: str) -> Column:
        return F.try_element_at(runs, F.lit(p.layout[name])).try_cast("int")

    zero = F.lit(0)
    if p.has_date:
        y, a, b = part("Y"), part("D"), part("M")
        if p.day_first:
            day_first_ok = F.try_make_timestamp_ntz(y, b, a, zero, zero, zero).isNotNull()
            month = F.when(day_first_ok, b).otherwise(a)
            day = F.when(day_first_ok, a).otherwise(b)
        else:
            month, day = b, a
    else:
        y, month, day = F.lit(1900), F.lit(1), F.lit(1)
    if not p.has_time:
        return F.try_make_timestamp_ntz(y, month, day, zero, zero, zero)
    h, mi = part("h"), part("mi")
    s = F.coalesce(part("s"), zero) if "s" in p.layout else zero
    if "ap" in p.groups:
        ap = F.upper(F.substring(raw, -2, 2))
        has_ap = (ap == "AM") | (ap == "PM")
        hour = F.when(~has_ap, F.when(h.between(0, 23), h)).when(
            h.between(1, 12), (h % 12) + F.when(ap == "PM", 12).otherwise(0)
        )
    else:
        hour = F.when(h.between(0, 23), h)
    ok = hour.isNotNull() & mi.between(0, 59) & s.between(0, 59)
    return F.when(ok, F.try_make_timestamp_ntz(y, month, day, hour, mi, s))
