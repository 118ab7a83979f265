"""Question-answering jobs over the discharge summary table, the chunk index and questions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartline.functions.text import strip_ws
from chartline.operators import retrieval as rt
from chartline.operators import tables
from chartline.operators.similarity import mean_vectors, most_similar
from chartline.session import new_run_dir, path_join
from chartline.sources.tables import read_table, scan_table

# Expected-result SQL (DuckDB dialect, tables as views) stating what some jobs return; the
# tests compare the jobs with it. WS is Python's whitespace set, as stripping uses it.
_WS = r"[\t\n\x0B\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


VALIDATE_REQUESTS_SQL = f"""
with q as (
  select request_id, {_strip_sql('encounter_id')} as encounter_id, {_strip_sql('question')} as question
  from questions
), known as (
  select distinct filename_encounter_id as k from discharge_notes where filename_encounter_id is not null
)
select request_id, encounter_id, question,
  case when encounter_id is null or encounter_id = '' then 'blank_id'
       when encounter_id not in (select k from known) then 'unknown_id'
       when question is null or question = '' then 'blank_question'
       else 'valid' end as status
from q
"""

_TEXT_COLUMNS = ("author_role", "narrative", "assessment", "medications", "plan_text")

TEXT_CELLS_SQL = "select * from (" + " union all ".join(
    f"select filename_encounter_id as encounter_id, note_seq, {i} as column_no, '{c}' as column_name, "
    f"{_strip_sql(c)} as cell from discharge_notes"
    for i, c in enumerate(_TEXT_COLUMNS, start=1)
) + ") where cell is not null and cell <> ''"

ASSEMBLE_DOCUMENTS_SQL = f"""
with r as (
  select filename_encounter_id as encounter_id, note_seq,
    list_filter([{', '.join(_strip_sql(c) for c in _TEXT_COLUMNS)}], lambda x: x is not null and x <> '') as cells
  from discharge_notes where filename_encounter_id is not null
), r2 as (
  select encounter_id, note_seq, cells, array_to_string(cells, ' ') as row_text from r where len(cells) > 0
)
select 'doc_' || encounter_id as doc_id, encounter_id,
  string_agg(row_text, ' ' order by note_seq asc nulls last, row_text) as document,
  cast(sum(len(cells)) as bigint) as n_cells
from r2 group by encounter_id
"""

SELECT_TEXT_COLUMNS_SQL = """
select cast(ordinal_position as integer) as position, column_name from information_schema.columns
where table_name = 'discharge_notes' and data_type = 'VARCHAR'
  and not regexp_matches(lower(column_name), 'id|encounter|filename|date|time|created|updated')
"""

LIST_ENCOUNTERS_SQL = """
with r as (
  select filename_encounter_id as encounter_id, updated_at, note_seq from discharge_notes
  where filename_encounter_id is not null
), f as (
  select encounter_id, min(updated_at) as u from r group by encounter_id
), g as (
  select r.encounter_id, f.u, min(case when note_seq is null then 1 else 0 end) as nn, min(note_seq) as s
  from r join f on r.encounter_id = f.encounter_id and r.updated_at = f.u group by r.encounter_id, f.u
), ranked as (
  select encounter_id, row_number() over (order by u, nn, s, encounter_id) as rank, count(*) over () as total from g
)
select cast(rank as integer) as rank, encounter_id, total, greatest(total - 10, 0) as remaining
from ranked where rank <= 10
"""

NOTES = "discharge_notes"
QUESTIONS = "questions"
QVECS = "question_vectors"
DVECS = "doc_vectors"
KEY = "filename_encounter_id"
#: Requests with the same context that are answered together.
ASKED_TOGETHER = 500


def _notes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, NOTES)


def select_text_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The discharge table's columns that count as searchable text, by type and name."""
    return tables.text_columns_frame(_notes(spark, data_dir))


def text_cells_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The discharge table unpivoted into one row per non-blank text cell."""
    return tables.text_cells(_notes(spark, data_dir))


def assemble_encounter_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One searchable document per encounter from its discharge-table cells."""
    return tables.assemble_documents(_notes(spark, data_dir)).drop("n_rows")


def list_encounters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten encounters available for questions, the total and how many are not shown."""
    return tables.list_encounters(_notes(spark, data_dir))


def search_index(spark: SparkSession, data_dir: str, embedder: Callable | None = None) -> DataFrame:
    """Per-encounter documents of the discharge table with their embeddings (not written)."""
    notes = scan_table(spark, read_table(spark, data_dir, NOTES), required=[KEY], fail_on_empty=True, table=NOTES)
    docs = tables.assemble_documents(notes)
    return rt.embed(docs, "document", embedder=embedder).select("doc_id", "encounter_id", "document", "embedding")


def build_search_index_job(spark: SparkSession, data_dir: str, embedder: Callable | None = None) -> DataFrame:
    """Build and write the per-encounter search index; fails on a missing key or empty table."""
    path = path_join(new_run_dir(spark, "build_search_index"), "index")
    search_index(spark, data_dir, embedder).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def embed_documents_job(spark: SparkSession, data_dir: str, embedder: Callable | None = None) -> DataFrame:
    """Assembled documents and questions embedded by one model: kind, id, encounter_id, text, embedding."""
    docs = tables.assemble_documents(_notes(spark, data_dir)).select(
        F.lit("document").alias("kind"), F.col("doc_id").alias("id"), "encounter_id", F.col("document").alias("text")
    )
    questions = (
        read_table(spark, data_dir, QUESTIONS)
        .dropDuplicates(["request_id"])
        .select(
            F.lit("question").alias("kind"),
            F.col("request_id").cast("string").alias("id"),
            strip_ws(F.col("encounter_id")).alias("encounter_id"),
            strip_ws(F.col("question")).alias("text"),
        )
        .where(F.col("text").isNotNull() & (F.col("text") != ""))
    )
    return rt.embed(docs.unionByName(questions), "text", embedder=embedder)


def validate_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each question request with its first validation failure, or valid."""
    q = read_table(spark, data_dir, QUESTIONS)
    return rt.validate_requests(q, _notes(spark, data_dir)).select("request_id", "encounter_id", "question", "status")


def _vector_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question vectors with the stripped encounter id of their request (one row per request)."""
    q = read_table(spark, data_dir, QUESTIONS).dropDuplicates(["request_id"]).select(
        "request_id", strip_ws(F.col("encounter_id")).alias("encounter_id")
    )
    return read_table(spark, data_dir, QVECS).join(q, "request_id")


def _chunk_hits(spark: SparkSession, data_dir: str, requests: DataFrame, k: int = 3) -> DataFrame:
    index = read_table(spark, data_dir, DVECS)
    hits = rt.nearest(requests, index.select("vec_id", "encounter_id", "embedding"), k=k)
    return hits.join(index.select("vec_id", "chunk_text"), "vec_id").select("request_id", "rank", "vec_id", "distance", "chunk_text")


def approx_nearest_chunks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate three-nearest chunks per question vector: candidates by short codes, then exact distances."""
    index = read_table(spark, data_dir, DVECS)
    hits = rt.approx_nearest(_vector_requests(spark, data_dir), index.select("vec_id", "encounter_id", "embedding"), k=3)
    return hits.join(index.select("vec_id", "chunk_text"), "vec_id").select("request_id", "rank", "vec_id", "distance", "chunk_text")


def similar_encounters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five encounters most similar to each, by the mean of their chunks' vectors."""
    similar = most_similar(mean_vectors(read_table(spark, data_dir, DVECS), "encounter_id"), k=5)
    return similar.withColumnRenamed("id", "encounter_id")


def nearest_chunks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each question vector, the three nearest chunks of its own encounter."""
    return _chunk_hits(spark, data_dir, _vector_requests(spark, data_dir))


def _valid_vector_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = rt.validate_requests(read_table(spark, data_dir, QUESTIONS), _notes(spark, data_dir))
    valid = valid.where(F.col("status") == "valid").dropDuplicates(["request_id"])
    return valid.join(read_table(spark, data_dir, QVECS), "request_id").select(
        "request_id", "encounter_id", "question", "embedding"
    )


def build_context_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid request with a question vector: its hits joined as context, or the no-information reply."""
    reqs = _valid_vector_requests(spark, data_dir)
    hits = _chunk_hits(spark, data_dir, reqs)
    return rt.build_context(reqs.select("request_id", "encounter_id"), hits).select(
        "request_id", "encounter_id", "context", "reply"
    )


def _contexts_with_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    reqs = _valid_vector_requests(spark, data_dir)
    hits = _chunk_hits(spark, data_dir, reqs)
    return rt.build_context(reqs.select("request_id", "encounter_id", "question"), hits)


def build_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The system and user chat messages for each request that has context."""
    ctx = _contexts_with_questions(spark, data_dir).where(F.col("context").isNotNull())
    return rt.build_messages(ctx).select("request_id", "messages")


def generate_answers_job(spark: SparkSession, data_dir: str, generator: Callable | None = None) -> DataFrame:
    """One answer per request with context; answers are written once, then read back."""
    msgs = rt.build_messages(_contexts_with_questions(spark, data_dir).where(F.col("context").isNotNull()))
    path = path_join(new_run_dir(spark, "generate_answers"), "answers")
    rt.generate(msgs, generator).write.mode("overwrite").parquet(path)
    answers = spark.read.parquet(path)
    return answers.select(
        "request_id", "answer", F.when(F.col("failed").isNull(), F.lit("answered")).otherwise(F.lit("error")).alias("status")
    )


def request_status_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per outcome: validation failures, then valid ones without a vector, without a hit, with a hit."""
    checked = rt.validate_requests(read_table(spark, data_dir, QUESTIONS), _notes(spark, data_dir))
    vec_ids = read_table(spark, data_dir, QVECS).select("request_id").withColumn("_has_vec", F.lit(True))
    valid_vec = checked.where(F.col("status") == "valid").dropDuplicates(["request_id"]).join(
        read_table(spark, data_dir, QVECS), "request_id"
    )
    hit_ids = _chunk_hits(spark, data_dir, valid_vec.select("request_id", "encounter_id", "embedding")).select(
        "request_id"
    ).distinct().withColumn("_hit", F.lit(True))
    outcome = (
        F.when(F.col("status") != "valid", F.col("status"))
        .when(F.col("_has_vec").isNull(), F.lit("no_vector"))
        .when(F.col("_hit").isNull(), F.lit("no_hit"))
        .otherwise(F.lit("hit"))
    )
    labelled = checked.join(vec_ids, "request_id", "left").join(hit_ids, "request_id", "left").withColumn("outcome", outcome)
    counts = labelled.groupBy("outcome").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("request_id").alias("distinct_requests")
    )
    names = ["blank_id", "unknown_id", "blank_question", "no_vector", "no_hit", "hit"]
    all_outcomes = spark.createDataFrame([(n,) for n in names], "outcome string")
    return all_outcomes.join(counts, "outcome", "left").select(
        "outcome",
        F.coalesce("requests", F.lit(0)).cast("long").alias("requests"),
        F.coalesce("distinct_requests", F.lit(0)).cast("long").alias("distinct_requests"),
    )


def hit_quality_by_encounter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per encounter: requests with a hit and the mean and largest rank-1 distance."""
    reqs = _vector_requests(spark, data_dir)
    top1 = _chunk_hits(spark, data_dir, reqs).where(F.col("rank") == 1)
    return (
        top1.join(reqs.select("request_id", "encounter_id"), "request_id")
        .groupBy("encounter_id")
        .agg(
            F.count_distinct("request_id").alias("requests"),
            F.avg("distance").alias("mean_top1"),
            F.max("distance").alias("max_top1"),
        )
    )


def answer_requests(
    spark: SparkSession,
    questions: DataFrame,
    notes: DataFrame,
    index: DataFrame,
    answers_path: str,
    contexts_path: str,
    embedder: Callable | None = None,
    generator: Callable | None = None,
    k: int = 3,
    answered: DataFrame | None = None,
    known_key: str = KEY,
) -> DataFrame:
    """Validate every question, retrieve its encounter's context from ``index`` and answer it.

    Answers are appended to ``answers_path`` before they are joined back to the question
    rows, so a retried task or a second action reuses them instead of calling the model
    again. Requests already present in ``answered`` (earlier answers of the same job) are
    not sent to the model at all. Invalid and no-hit requests never reach it.

    Requests with the same hits share one context, which is written to ``contexts_path`` once:
    an encounter's documents and the questions about it may both be many. The result names
    the context by ``context_id`` and ``part``; :func:`with_contexts` adds its text.
    """
    checked = rt.validate_requests(questions, notes, known_key)
    distinct_valid = checked.where(F.col("status") == "valid").dropDuplicates(["request_id"]).select("request_id", "encounter_id", "question")
    q_emb = rt.embed(distinct_valid, "question", embedder=embedder)
    idx = index.select(F.col("doc_id").alias("vec_id"), "encounter_id", "embedding", "document")
    hits = rt.nearest(
        q_emb.select("request_id", "encounter_id", "embedding"),
        idx.select("vec_id", "encounter_id", "embedding"),
        k=k,
        zero_matches=True,
    )
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("rank", "vec_id"))), lambda hit: hit["vec_id"])
    sources = distinct_valid.join(hits.groupBy("request_id").agg(in_order.alias("sources")), "request_id", "left")
    sources = sources.withColumn("sources", F.coalesce("sources", F.array().cast("array<string>")))
    # Written before its uses, so each question is embedded once.
    sources_path = path_join(new_run_dir(spark, "answer_sources"), "sources")
    sources.write.parquet(sources_path)
    sources = spark.read.parquet(sources_path)

    shared = sources.groupBy("encounter_id", "sources").agg(
        F.min("request_id").alias("context_id"), F.ceil(F.count(F.lit(1)) / F.lit(float(ASKED_TOGETHER))).cast("int").alias("parts")
    )
    asked = sources.join(shared, ["encounter_id", "sources"]).withColumn("part", F.pmod(F.xxhash64("request_id"), F.col("parts")).cast("int"))
    alike = shared.withColumnRenamed("context_id", "request_id")
    found = alike.select("request_id", F.posexplode("sources").alias("rank", "vec_id")).join(idx.select("vec_id", "document"), "vec_id")
    contexts = rt.build_context(alike.select("request_id", "encounter_id", "parts"), found, text_col="document")
    contexts.withColumnRenamed("request_id", "context_id").write.mode("overwrite").parquet(contexts_path)
    contexts = spark.read.parquet(contexts_path)

    waiting = asked.where(F.size("sources") > 0)
    if answered is not None:
        waiting = waiting.join(answered.select("request_id").distinct(), "request_id", "left_anti")
    waiting = waiting.groupBy("context_id", "part").agg(F.collect_list(F.struct("request_id", "question")).alias("questions"))
    ctx = waiting.join(_in_parts(contexts), ["context_id", "part"], "left").where(F.col("context").isNotNull())
    msgs = rt.build_messages(ctx.withColumn("question", F.lit(None).cast("string")))
    rt.generate(msgs, generator, questions="questions").write.mode("append").parquet(answers_path)
    answers = spark.read.parquet(answers_path).dropDuplicates(["request_id"])
    per_request = (
        asked.select("request_id", "context_id", "part")
        .join(contexts.select("context_id", "reply"), "context_id")
        .join(answers, "request_id", "left")
        .select(
            "request_id",
            F.when(F.col("reply").isNotNull(), F.lit("no_hit"))
            .when(F.col("failed").isNotNull(), F.lit("error"))
            .otherwise(F.lit("answered"))
            .alias("_status"),
            "context_id",
            "part",
            F.coalesce(F.col("answer"), F.col("reply")).alias("answer"),
        )
    )
    valid = F.col("status") == "valid"
    return checked.join(per_request, "request_id", "left").select(
        "request_id",
        "encounter_id",
        "question",
        F.when(valid, F.col("_status")).otherwise(F.col("status")).alias("status"),
        *(F.when(valid, F.col(c)).alias(c) for c in ("context_id", "part", "answer")),
    )


def _in_parts(contexts: DataFrame) -> DataFrame:
    """Each context once for every part of the requests that share it, so that many requests are spread over tasks."""
    return contexts.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts", "reply")


def with_contexts(results: DataFrame, contexts: DataFrame, keys: Sequence[str] = ("context_id", "part")) -> DataFrame:
    """The results of :func:`answer_requests` with the text of their contexts. It is joined when the rows are read:
    written out, a long context would be stored once for each of its questions."""
    texts = _in_parts(contexts).select(*keys, "context")
    return results.join(texts, list(keys), "left").select("request_id", "encounter_id", "question", "status", "context", "answer")


def answer_questions(spark: SparkSession, questions: DataFrame, notes: DataFrame, index: DataFrame, answers_path: str, **options) -> DataFrame:
    """Validate and answer every question (see :func:`answer_requests`, which takes the same options), with its context."""
    run_dir = new_run_dir(spark, "answered_requests")
    contexts_path, results_path = path_join(run_dir, "contexts"), path_join(run_dir, "results")
    answer_requests(spark, questions, notes, index, answers_path, contexts_path, **options).write.parquet(results_path)
    return with_contexts(spark.read.parquet(results_path), spark.read.parquet(contexts_path))


def answer_questions_job(spark: SparkSession, data_dir: str, embedder: Callable | None = None, generator: Callable | None = None) -> DataFrame:
    """Answer every question about an encounter from the discharge-summary search index."""
    run_dir = new_run_dir(spark, "answer_questions")
    index_path = path_join(run_dir, "index")
    search_index(spark, data_dir, embedder).write.mode("overwrite").parquet(index_path)
    return answer_questions(
        spark,
        read_table(spark, data_dir, QUESTIONS),
        _notes(spark, data_dir),
        spark.read.parquet(index_path),
        path_join(run_dir, "answers"),
        embedder=embedder,
        generator=generator,
    )


def segment_index(spark: SparkSession, data_dir: str, embedder: Callable | None = None) -> DataFrame:
    """Search index over distinct chronology segments: one vector per segment."""
    from chartline.plans.chronology import chronology_of

    rows = chronology_of(read_table(spark, data_dir, "encounter_docs")).where(
        F.col("encounter_id").isNotNull() & F.col("content").isNotNull() & (F.length(strip_ws(F.col("content"))) > 0)
    )
    distinct = rows.select("encounter_id", "document_id", "segment_no", "content").distinct()
    keyed = distinct.withColumn(
        "doc_id",
        F.concat_ws("#", F.col("document_id"), F.col("segment_no").cast("string"), F.substring(F.sha2(F.col("content"), 256), 1, 16)),
    )
    return rt.embed(keyed, "content", embedder=embedder).select(
        "doc_id", "encounter_id", "document_id", "segment_no", F.col("content").alias("document"), "embedding"
    )


def search_segments_job(spark: SparkSession, data_dir: str, embedder: Callable | None = None, generator: Callable | None = None) -> DataFrame:
    """Answer every question from the three nearest chronology segments of its encounter.

    Requests are validated against the encounters of the source documents; the context is
    the hit segments in rank order. One row per question row.
    """
    run_dir = new_run_dir(spark, "search_segments")
    index_path = path_join(run_dir, "segment_index")
    segment_index(spark, data_dir, embedder).write.mode("overwrite").parquet(index_path)
    known = read_table(spark, data_dir, "encounter_docs").select(F.col("encounter_id").alias(KEY))
    return answer_questions(
        spark,
        read_table(spark, data_dir, QUESTIONS),
        known,
        spark.read.parquet(index_path),
        path_join(run_dir, "answers"),
        embedder=embedder,
        generator=generator,
    )
