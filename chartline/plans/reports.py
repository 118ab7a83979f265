"""Timeline, coding and discharge-report jobs over the source documents and lookup tables (lexicon, codes, rules).

A job computes the chronology and its facts once, writes them to its run folder and reads
them back, so the several branches of a report (header, facts, terms, codes) share one
computation and a lost executor never forces the text pipeline to run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartline.operators import reports as rp
from chartline.operators import values
from chartline.operators.quality import latest_revisions, revision_order
from chartline.plans.chronology import chronology_of
from chartline.session import new_run_dir, path_join, reports_dir
from chartline.sources.reports import read_reports, write_reports
from chartline.sources.tables import read_table

DOCS = "encounter_docs"
ASSIGNED_CODES = ("encounter_id", "term", "category", "system", "code", "description")


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the written table."""
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


class ReportInputs:
    """The chronology and its facts for one run, written once under the run folder."""

    def __init__(self, spark: SparkSession, data_dir: str, job: str):
        self.spark = spark
        self.data_dir = data_dir
        self.run_dir = new_run_dir(spark, job)
        docs = read_table(spark, data_dir, DOCS)
        self.chron = materialize(spark, chronology_of(docs), path_join(self.run_dir, "chronology"))
        self.facts = materialize(spark, rp.timeline_facts(self.chron), path_join(self.run_dir, "facts"))

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def term_hits(self) -> DataFrame:
        if not hasattr(self, "_hits"):
            hits = rp.term_hits(self.facts, self.table("term_lexicon"))
            self._hits = materialize(self.spark, hits, path_join(self.run_dir, "term_hits"))
        return self._hits

    def representation(self) -> DataFrame:
        if not hasattr(self, "_rep"):
            rep = rp.represent_encounter(self.term_hits())
            self._rep = materialize(self.spark, rep, path_join(self.run_dir, "representation"))
        return self._rep

    def coded(self) -> DataFrame:
        if not hasattr(self, "_coded"):
            coded = rp.assign_codes(self.representation(), self.table("code_table"))
            self._coded = materialize(self.spark, coded, path_join(self.run_dir, "coded"))
        return self._coded

    def header(self) -> DataFrame:
        return rp.extract_header(self.chron)


def _facts_only(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.timeline_facts(chronology_of(read_table(spark, data_dir, DOCS)))


def _stored_facts(spark: SparkSession, facts: DataFrame, job: str) -> DataFrame:
    return materialize(spark, facts, path_join(new_run_dir(spark, job), "facts"))


def daily_timeline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each encounter's source sentences under the day they belong to, undated ones under 'unclear'."""
    return rp.daily_timeline(_facts_only(spark, data_dir))


def case_changes_job(spark: SparkSession, data_dir: str, since: str = "2024-12-01 00:00:00") -> DataFrame:
    """Facts added to each case's timeline after ``since``, and facts withdrawn from it.

    Compares what the documents ingested up to then said with what all say now. Only documents whose
    current revision is another one are read for facts.
    """
    docs = read_table(spark, data_dir, DOCS)
    row, order = F.struct(*docs.columns), revision_order(docs.columns)
    then = F.col("created_at") <= F.lit(since).cast("timestamp_ntz")
    revisions = docs.groupBy("document_id").agg(F.max_by(row, F.when(then, order)).alias("removed"), F.max_by(row, order).alias("added"))
    revisions = materialize(spark, revisions.where("not removed <=> added"), path_join(new_run_dir(spark, "case_changes"), "revisions"))

    def facts(change: str) -> DataFrame:
        found = rp.timeline_facts(chronology_of(revisions.where(F.col(change).isNotNull()).select(f"{change}.*")))
        return found.select("encounter_id", rp.day_label(), "document_id", "sentence", F.lit(change).alias("change"))

    both = facts("removed").unionByName(facts("added")).groupBy("encounter_id", "day_label", "document_id", "sentence")
    return both.agg(F.min("change").alias("change"), F.count("*").alias("sides")).where("sides = 1").drop("sides")


def timeline_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Markdown timeline per encounter, written as one report per encounter under kind 'timeline'."""
    inputs = ReportInputs(spark, data_dir, "timeline_report")
    report = materialize(spark, rp.timeline_report(rp.daily_timeline(inputs.facts)), path_join(inputs.run_dir, "timeline"))
    write_reports(report.select(F.lit("timeline").alias("kind"), "encounter_id", "markdown"), reports_dir(spark))
    return report


def verify_statements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each statement's best supporting source sentence, the share of its words found there and a supported flag."""
    statements = read_table(spark, data_dir, "statements")
    facts = _facts_only(spark, data_dir).join(statements.select("encounter_id").distinct(), "encounter_id", "left_semi")
    return rp.verify_statements(statements, _stored_facts(spark, facts, "verify_statements"))


def statement_support_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per encounter, how many of its statements the source supports."""
    return rp.statement_support_summary(verify_statements_job(spark, data_dir))


def represent_encounter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each encounter's diagnoses and procedures from lexicon terms found in its documents."""
    facts = _stored_facts(spark, _facts_only(spark, data_dir), "represent_encounter")
    return rp.represent_encounter(rp.term_hits(facts, read_table(spark, data_dir, "term_lexicon")))


def relevant_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five coding rules naming most of each encounter's terms."""
    rep = represent_encounter_job(spark, data_dir)
    return rp.relevant_rules(rep, read_table(spark, data_dir, "coding_rules"), read_table(spark, data_dir, "term_lexicon"))


def assign_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """ICD codes for represented diagnoses and ACHI codes for procedures; unmatched terms keep a null code."""
    rep = represent_encounter_job(spark, data_dir)
    return rp.assign_codes(rep, read_table(spark, data_dir, "code_table")).select(*ASSIGNED_CODES)


def code_shortlist_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten code table entries that fit each represented diagnosis and procedure best, for a coder to choose from."""
    return rp.code_shortlist(represent_encounter_job(spark, data_dir), read_table(spark, data_dir, "code_table"))


def lab_results_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Laboratory values of the current document revisions as rows with test, number, unit and time."""
    return values.lab_results(chronology_of(latest_revisions(read_table(spark, data_dir, DOCS))))


def patient_identity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's identity from the documents of all their encounters, with the fields that contradict each other."""
    return values.patient_identity(read_table(spark, data_dir, DOCS))


def unmatched_terms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Represented terms without a code and how many encounters need a manual code for them."""
    rep = represent_encounter_job(spark, data_dir)
    return rp.unmatched_terms(rp.assign_codes(rep, read_table(spark, data_dir, "code_table")))


def principal_diagnosis_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of principal diagnoses across encounters, with codes and shares."""
    inputs = ReportInputs(spark, data_dir, "principal_diagnosis_mix")
    return rp.principal_diagnosis_mix(inputs.coded())


def diagnosis_cooccurrence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many encounters represent each pair of diagnoses together."""
    return rp.diagnosis_cooccurrence(represent_encounter_job(spark, data_dir))


def extract_header_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each encounter's patient header fields and admission and discharge dates from labelled text."""
    return rp.extract_header(chronology_of(read_table(spark, data_dir, DOCS)))


def _code_sheet(inputs: ReportInputs) -> DataFrame:
    return rp.code_sheet(inputs.coded(), inputs.header(), rp.term_evidence(inputs.term_hits()))


def code_sheet_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each encounter's Markdown code sheet: header, then the four coded headings with evidence."""
    return _code_sheet(ReportInputs(spark, data_dir, "code_sheet"))


def _coding_report(inputs: ReportInputs) -> DataFrame:
    sheet = _code_sheet(inputs)
    rules = rp.relevant_rules(inputs.representation(), inputs.table("coding_rules"), inputs.table("term_lexicon"))
    rule_lists = rules.groupBy("encounter_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "rule_id"))), lambda r: r["rule_id"]).alias("rules")
    )
    counts = inputs.coded().groupBy("encounter_id").agg(
        F.count("code").alias("n_codes"), F.count(F.when(F.col("code").isNull(), 1)).alias("n_unmatched")
    )
    return (
        sheet.join(rule_lists, "encounter_id", "left")
        .join(counts, "encounter_id")
        .select(
            "encounter_id",
            "markdown",
            F.coalesce("rules", F.array().cast("array<long>")).alias("rules"),
            "n_codes",
            "n_unmatched",
        )
    )


def coding_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code sheet per encounter with its relevant rules, written as Markdown plus a rules summary."""
    inputs = ReportInputs(spark, data_dir, "coding_report")
    report = materialize(spark, _coding_report(inputs), path_join(inputs.run_dir, "coding"))
    write_reports(report.select(F.lit("codes").alias("kind"), "encounter_id", "markdown"), reports_dir(spark))
    report.select("encounter_id", "rules", "n_codes", "n_unmatched").write.mode("overwrite").parquet(
        path_join(inputs.run_dir, "rules_summary")
    )
    return report


def _discharge_summary(inputs: ReportInputs) -> DataFrame:
    return rp.discharge_summary(inputs.header(), inputs.facts, inputs.coded())


def discharge_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One discharge summary per encounter: header fields, coded problems and routed source facts."""
    return _discharge_summary(ReportInputs(spark, data_dir, "discharge_summary"))


def discharge_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discharge summary per encounter as Markdown, written under kind 'discharge'."""
    inputs = ReportInputs(spark, data_dir, "discharge_report")
    report = materialize(spark, rp.discharge_report(_discharge_summary(inputs)), path_join(inputs.run_dir, "discharge"))
    write_reports(report.select(F.lit("discharge").alias("kind"), "encounter_id", "markdown"), reports_dir(spark))
    return report


def write_encounter_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three report kinds for every encounter, stored one file per kind and encounter in
    the stable report folder (replacing earlier files of the same kind and encounter) and
    returned as read back from it."""
    inputs = ReportInputs(spark, data_dir, "write_encounter_reports")
    timeline = rp.timeline_report(rp.daily_timeline(inputs.facts)).select(F.lit("timeline").alias("kind"), "encounter_id", "markdown")
    coding = _coding_report(inputs).select(F.lit("codes").alias("kind"), "encounter_id", "markdown")
    discharge = rp.discharge_report(_discharge_summary(inputs)).select(F.lit("discharge").alias("kind"), "encounter_id", "markdown")
    reports = materialize(spark, timeline.unionByName(coding).unionByName(discharge), path_join(inputs.run_dir, "reports"))
    folder = reports_dir(spark)
    write_reports(reports, folder)
    written = reports.select("kind", "encounter_id")
    return read_reports(spark, folder).join(written, ["kind", "encounter_id"], "left_semi")


def encounter_readmissions_job(spark: SparkSession, data_dir: str, window_days: int = 30) -> DataFrame:
    """Encounters of a patient admitted within ``window_days`` of the discharge of that
    patient's previous encounter, from the admission and discharge dates in the documents.

    The patient is the encounter's record number in the source rows; encounters are ordered
    per patient by admission date (a window per patient, whose size is the patient's number
    of encounters). One row per encounter with a dated admission and an earlier encounter.
    """
    docs = read_table(spark, data_dir, DOCS)
    header = rp.extract_header(chronology_of(docs))
    patients = docs.where(F.col("encounter_id").isNotNull() & F.col("mrn").isNotNull()).groupBy("encounter_id").agg(
        F.min("mrn").alias("mrn")
    )

    def as_date(c: str):
        return F.to_date(F.try_to_timestamp(F.col(c), F.lit("yyyy/M/d")))

    dated = header.drop("mrn").join(patients, "encounter_id").select(
        "mrn", "encounter_id", as_date("admission_date").alias("admission"), as_date("discharge_date").alias("discharge")
    ).where(F.col("admission").isNotNull())
    w = Window.partitionBy("mrn").orderBy("admission", "encounter_id")
    prior = dated.withColumn("previous_encounter_id", F.lag("encounter_id").over(w)).withColumn(
        "previous_discharge", F.lag("discharge").over(w)
    )
    gap = F.datediff(F.col("admission"), F.col("previous_discharge"))
    return prior.where(F.col("previous_encounter_id").isNotNull()).select(
        "mrn",
        "encounter_id",
        F.col("admission").alias("admission_date"),
        "previous_encounter_id",
        F.col("previous_discharge").alias("previous_discharge_date"),
        gap.alias("days_since_discharge"),
        (gap.isNotNull() & (gap >= 0) & (gap <= window_days)).alias("readmission"),
    )
