"""Tables are read whole, however their files are laid out."""

import pytest
from pyspark.sql import functions as F

from chartline.functions.listlit import decode_pieces, decode_status
from chartline.operators import reports
from chartline.plans import chronology

#: An emoji written as two escapes.
ESCAPED = "\\u" + "d83d" + "\\u" + "de00"


@pytest.fixture(params=["parts", "later file"])
def laid_out(request, spark, sf0001, tmp_path):
    folder = str(tmp_path)
    for name in ("encounter_docs", "discharge_notes"):
        table = spark.read.parquet(f"{sf0001}/{name}.parquet")
        table.repartition(3).write.parquet(f"{folder}/{name}.parquet")
        if request.param == "later file":
            table.write.parquet(f"{folder}/{name}-2.parquet")
    return folder, 2 if request.param == "later file" else 1


def test_list_literals(spark):
    cases = {
        "[2024-03-05]": None,
        "[1 2]": None,
        "['a' \"b\", 3]": ["a", "b", "3"],
        "['" + ESCAPED + "!']": ["\U0001f600!"],
        r"['\ud83d!', '\ude00A']": ["�!", "�A"],
    }
    df = spark.createDataFrame([(k,) for k in cases], "c string").select("c", decode_pieces(F.col("c")).alias("p"), decode_status(F.col("c")).alias("s"))
    for row in df.collect():
        assert row.p == cases[row.c], row
        assert (row.s == "ok") == (cases[row.c] is not None)


def test_header_takes_the_first_value_on_its_own_line(spark):
    rows = [("e", "d", None, 1, "Name: ; MRN: 5; Name: Bob; Gender:\nwell today")]
    chron = spark.createDataFrame(rows, "encounter_id string, document_id string, timestamp timestamp_ntz, segment_no int, content string")
    row = reports.extract_header(chron).first().asDict()
    assert "Bob" in row.values()
    assert not any(v and "well" in v for v in row.values())


def test_cues_are_whole_words(spark):
    df = spark.createDataFrame([("Assessment: urinary tract infection.",), ("CT of the chest clear.",), ("Sodium 5mmol/l.",)], "s string")
    assert [r[0] for r in df.select(reports.route_section(F.col("s"))).collect()] == ["history", "labs", "labs"]
