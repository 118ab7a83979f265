import os
import tempfile

import pytest

from chartline.functions.listlit import LIST_LITERAL
from chartline.operators import chronology as C
from chartline.sources import EmptyInputError, MissingColumnError, scan_table


def _fresh_dir():
    return tempfile.mkdtemp(prefix="chartline-test-")


# Made-up exported rows exercising quoting: commas, doubled quotes, backslashes, CRLF,
# surrounding spaces, empty fields and non-ASCII text.
TRICKY = [
    ("1", "M1", "E1", 'He said "ok", then left\r\nnext line \\ end', "2024-01-01 10:00:00"),
    ("2", "", "E2", "  padded  ", "2024-01-02 10:00:00"),
    ("3", "M3", "", "Ümlaut \U0001F600 and \xa0 nbsp", "2024-01-03 10:00:00"),
    ("4", "M4", "E4", "", "2024-01-04 10:00:00"),
]


def test_scan_table_checks(spark):
    df = spark.createDataFrame([("a",)], "document_id string")
    with pytest.raises(MissingColumnError, match="encounter_id"):
        scan_table(spark, df, required=["document_id", "encounter_id"])
    with pytest.raises(EmptyInputError):
        scan_table(spark, df.where("false"), required=["document_id"], fail_on_empty=True)
    assert scan_table(spark, df, required=["document_id"], fail_on_empty=True).count() == 1


# Made-up exported contents covering each way a list can be written out.
DECODE_CASES = [
    ('["a", "b"]', ["a", "b"], "ok"),
    ("['a', 'b']", ["a", "b"], "ok"),
    ("['a' 'b']", ["a", "b"], "ok"),
    ("['a', ]", ["a"], "ok"),
    ("[1, 'x']", ["1", "x"], "ok"),
    ("[]", [], "ok"),
    ("plain\ntext", ["plain\ntext"], "ok"),
    ("['it\\'s', \"q\\\"x\", 'tab\\there', 'nb\\xa0sp', 'u\\u00e9', 'back\\\\slash', 'keep\\d']",
     ["it's", 'q"x', "tab\there", "nb\xa0sp", "u\xe9", "back\\slash", "keep\\d"], "ok"),
    ("[scan failed Seen 2024/01/22.]", None, "decode_error"),
    ("['raw\nbreak']", None, "decode_error"),
    ("['unterminated]", None, "decode_error"),
    (" ['leading space']", [" ['leading space']"], "ok"),
]


def test_decode_content_cases(spark):
    df = spark.createDataFrame([(str(i), c) for i, (c, _, _) in enumerate(DECODE_CASES)], "document_id string, content string")
    got = {r.document_id: r for r in C.decode_content(df).collect()}
    for i, (content, pieces, status) in enumerate(DECODE_CASES):
        row = got[str(i)]
        assert row.status == status, content
        assert row.pieces == pieces, content
        assert row.text == (content if status == "decode_error" else " ".join(pieces))


def test_decode_on_exported_table(spark, sf001):
    import re

    legacy = spark.read.parquet(f"{sf001}/legacy_extract.parquet")
    rows = C.decode_content(legacy).collect()
    assert len(rows) == legacy.count()
    literal = re.compile(LIST_LITERAL.replace("\\A", "^").replace("\\z", "$").replace("*+", "*").replace("++", "+"))
    for r in rows:
        bracketed = r.content.startswith("[") and r.content.endswith("]")
        if not bracketed:
            assert r.status == "ok" and r.pieces == [r.content]
        elif r.status == "ok":
            assert literal.match(r.content)
        else:
            assert r.pieces is None and r.text == r.content
