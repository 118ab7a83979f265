"""Decoding of exported content: a list literal such as ``['a', "b"]`` or plain text.

Exports write a document's pieces as a list literal. Content that starts with ``[`` and
ends with ``]`` must be such a literal: quoted strings (single or double quotes) or bare
numbers, separated by commas and optional whitespace, with an optional trailing comma.
Quoted strings with no comma between them are separate elements. Neighbouring ``\\uHHHH`` are
decoded together; half a character alone becomes U+FFFD. Inside quotes the escapes
``\\n \\t \\r \\' \\" \\\\ \\xHH \\uHHHH`` are decoded and a backslash before any other
character stays. A bracketed content that is not such a literal (for example
``[scan failed ...]`` or a raw line break inside quotes) does not decode. Any other content
is a single piece.

Everything is a Spark SQL expression: one validating regex, one tokenizing
``regexp_extract_all`` and a per-token escape decoder, so decoding runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unrolled-loop forms keep the Java regex engine iterative on long quoted strings.
_DQ = r'"[^"\\\r\n]*+(?:\\[^\r\n][^"\\\r\n]*+)*+"'
_SQ = r"'[^'\\\r\n]*+(?:\\[^\r\n][^'\\\r\n]*+)*+'"
_NUM = r"[-+]?[0-9]+(?:\.[0-9]+)?"
_WS = r"[ \t\n\x0B\f\r]"
_ITEM = rf"(?:(?:{_DQ}|{_SQ})(?:{_WS}*+(?:{_DQ}|{_SQ}))*+|{_NUM})"
LIST_LITERAL = rf"\A\[{_WS}*+(?:{_ITEM}(?:{_WS}*+,{_WS}*+{_ITEM})*+(?:{_WS}*+,)?)?{_WS}*+\]\z"
TOKEN = rf"{_DQ}|{_SQ}|{_NUM}"
ESCAPE_PIECE = r"\\x[0-9a-fA-F]{2}|(?:\\u[0-9a-fA-F]{4})+|\\[nrt'\"\\]|\\|[^\\]+"

# Half of a character beyond the basic plane, without its other half.
_HIGH, _LOW = r"\\u[dD][89abAB][0-9a-fA-F]{2}", r"\\u[dD][c-fC-F][0-9a-fA-F]{2}"
_LONE_HALF = rf"{_HIGH}(?!{_LOW})|(?<!{_HIGH}){_LOW}"

DECODE_OK = "ok"
DECODE_ERROR = "decode_error"


def _decode_piece(piece: Column) -> Column:
    return (
        F.when(piece == F.lit("\\n"), F.lit("\n"))
        .when(piece == F.lit("\\t"), F.lit("\t"))
        .when(piece == F.lit("\\r"), F.lit("\r"))
        .when(piece == F.lit("\\'"), F.lit("'"))
        .when(piece == F.lit('\\"'), F.lit('"'))
        .when(piece == F.lit("\\\\"), F.lit("\\"))
        .when(
            piece.startswith("\\x") & (F.length(piece) == 4),
            F.decode(F.unhex(F.concat(F.lit("00"), F.substring(piece, 3, 2))), "UTF-16BE"),
        )
        .when(
            piece.rlike(r"^\\u[0-9a-fA-F]{4}"),
            F.decode(F.unhex(F.replace(F.regexp_replace(piece, _LONE_HALF, r"\\ufffd"), F.lit("\\u"), F.lit(""))), "UTF-16BE"),
        )
        .otherwise(piece)
    )


def _decode_token(token: Column) -> Column:
    quoted = token.startswith('"') | token.startswith("'")
    inner = F.substring(token, F.lit(2), F.length(token) - 2)
    pieces = F.regexp_extract_all(inner, F.lit(ESCAPE_PIECE), 0)
    decoded = F.array_join(F.transform(pieces, _decode_piece), "")
    return F.when(quoted, decoded).otherwise(F.regexp_replace(token, r"^\+", ""))


def is_bracketed(content: Column) -> Column:
    """True when the content starts with '[' and ends with ']' (no trimming)."""
    return content.startswith("[") & content.endswith("]")


def decode_status(content: Column) -> Column:
    """``ok`` or ``decode_error`` for a content string (null content counts as an error)."""
    return (
        F.when(content.isNull(), F.lit(DECODE_ERROR))
        .when(is_bracketed(content) & ~content.rlike(LIST_LITERAL), F.lit(DECODE_ERROR))
        .otherwise(F.lit(DECODE_OK))
    )


def decode_pieces(content: Column) -> Column:
    """The list of pieces, or null when the content does not decode."""
    tokens = F.regexp_extract_all(content, F.lit(TOKEN), 0)
    return (
        F.when(content.isNull(), F.lit(None))
        .when(
            is_bracketed(content),
            F.when(content.rlike(LIST_LITERAL), F.transform(tokens, _decode_token)),
        )
        .otherwise(F.array(content))
    )
