import datetime as dt
import os
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F


def _split_copy(src_folder, name, order_col, parts, dest):
    """Copy a table into ``dest`` as ``parts`` files, cut by ``order_col`` (arrival order)."""
    table = pq.read_table(f"{src_folder}/{name}.parquet")
    table = table.sort_by([(order_col, "ascending")])
    n = table.num_rows
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        pq.write_table(table.slice(lo, hi - lo), os.path.join(dest, f"{name}-{i:03d}.parquet"))


@pytest.fixture(scope="module")
def split_dir(sf0001):
    dest = tempfile.mkdtemp(prefix="chartline-stream-")
    _split_copy(sf0001, "encounter_docs", "created_at", 3, dest)
    _split_copy(sf0001, "discharge_notes", "updated_at", 3, dest)
    _split_copy(sf0001, "questions", "asked_at", 3, dest)
    for name in ("question_vectors", "doc_vectors"):
        pq.write_table(pq.read_table(f"{sf0001}/{name}.parquet"), os.path.join(dest, f"{name}.parquet"))
    return dest


def _bag(rows):
    return Counter(tuple(r) for r in rows)


def _as_key(v):
    return tuple(v) if isinstance(v, list) else v


class CountingModel:
    """Made-up answer model for the test: records every request it is sent."""

    def __init__(self, path):
        self.path = path

    def __call__(self, messages):
        with open(self.path, "a") as f:
            f.write(messages[-1]["content"].replace("\n", " ") + "\n")
        return "ok"


def test_wall_clock_arithmetic_ignores_session_zone(spark):
    from chartline.functions.times import hours_between, instant_to_ntz, ntz_to_instant

    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # Made-up wall-clock values around a daylight-saving change of the session zone.
        df = spark.createDataFrame([("2024-03-10 02:30:00", "2024-03-11 02:30:00")], "a string, b string").select(
            F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b")
        )
        r = df.select(hours_between(F.col("a"), F.col("b")).alias("h"), instant_to_ntz(ntz_to_instant(F.col("a"))).alias("rt")).collect()[0]
        assert r.h == 24.0
        assert r.rt == dt.datetime(2024, 3, 10, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
