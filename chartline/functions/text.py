"""Text helpers expressed as Spark SQL column expressions (JVM-side, codegen friendly)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() treats as whitespace: ASCII whitespace, the separators
# U+001C-U+001F, NEL, no-break space and the Unicode space separators.
WHITESPACE_CLASS = (
    r"[\t\n\x0B\f\r \x1C-\x1F\u0085\u00A0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"
)

# Whitespace allowed inside date mentions: ASCII whitespace or no-break space.
MENTION_WS = r"[\t\n\x0B\f\r \u00A0]"


def strip_ws(c: Column | str) -> Column:
    """Remove surrounding whitespace, no-break space included (Spark's trim removes only spaces)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def is_blank(c: Column | str) -> Column:
    """True for null or whitespace-only text."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNull() | (F.length(strip_ws(col)) == 0)


def joined_text(content: Column | str) -> Column:
    """Non-null pieces of a content array joined with one space (null for null content)."""
    col = F.col(content) if isinstance(content, str) else content
    return F.array_join(col, " ")


def tokens(c: Column | str) -> Column:
    """Lower-cased maximal runs of Unicode letters or digits, in order."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_extract_all(F.lower(col), F.lit(r"[\p{L}\p{Nd}]+"), 0)


def sentences(c: Column | str) -> Column:
    """Split text after '.', '!' or '?' followed by whitespace; pieces are stripped, empties dropped."""
    col = F.col(c) if isinstance(c, str) else c
    parts = F.split(col, rf"(?<=[.!?]){WHITESPACE_CLASS}+", -1)
    return F.filter(F.transform(parts, lambda s: strip_ws(s)), lambda s: F.length(s) > 0)
