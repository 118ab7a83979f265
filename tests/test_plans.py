from pyspark.sql import functions as F

from chartline.operators import chronology as C
from chartline.plans import chronology as jobs
from chartline.plans import retrieval as qa


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_encounter_filter_reaches_the_scan(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/encounter_docs.parquet")
    plan = _plan(jobs.chronology_of(docs.where(F.col("encounter_id") == "39990001")))
    assert "PushedFilters: [IsNotNull(encounter_id), EqualTo(encounter_id,39990001)]" in plan


def test_chronology_is_one_map_stage_without_python(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/encounter_docs.parquet")
    plan = _plan(jobs.chronology_of(docs))
    assert "hashpartitioning" not in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<document_id:string,mrn:string,encounter_id:string,content:array<string>>" in scan


def test_mention_extraction_prunes_columns(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/encounter_docs.parquet")
    plan = _plan(C.extract_mentions(docs))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "doc_type" not in scan and "author" not in scan and "source_system" not in scan


def test_search_has_no_cartesian_product(spark, sf001):
    plan = _plan(qa.nearest_chunks_job(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "WindowGroupLimit" in plan
