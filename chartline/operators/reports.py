"""Timelines, statement checks, coding and discharge summaries built from the chronology.

These steps organise and cite source text; they make no clinical judgement. Facts are
source sentences quoted verbatim with their document id. Lexicon terms are found with an
equi-join between the words of the text and the first words of the normalised terms, so the work grows with
the text and the lexicon separately rather than with their product, and no lexicon is
broadcast on trust. Term matching does not understand negation: coded output is a draft
for a human coder.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartline.functions.text import WHITESPACE_CLASS, sentences, strip_ws, tokens
from chartline.operators.retrieval import ship_library

UNCLEAR = "unclear"
ALNUM = r"[\p{L}\p{Nd}]"
NON_ALNUM = r"[^\p{L}\p{Nd}]"

DIAGNOSIS_CATEGORIES = ("principal", "additional", "supplemental")
KIND_ORDER = ("diagnosis", "supplemental", "procedure")

#: Statements of an encounter that are checked together.
_STATEMENTS_TOGETHER = 8192

# Header labels read from document text: output field and label, in report order.
HEADER_LABELS = (
    ("name", "Name"),
    ("mrn", "MRN"),
    ("gender", "Gender"),
    ("dob", "DOB"),
    ("age", "Age"),
    ("id_no", "ID No"),
    ("nationality", "Nationality"),
    ("dept_unit", "Dept/Unit"),
    ("physician", "Treating Physician"),
    ("admission_date", "Date of Admission"),
    ("discharge_date", "Date of Discharge"),
)
HEADER_FIELDS = (
    "name",
    "mrn",
    "gender",
    "dob",
    "age",
    "id_no",
    "nationality",
    "dept_unit",
    "admission_date",
    "discharge_date",
    "physician",
)

# Narrative sections of the discharge summary and the lower-case cues that route a fact
# to them; a fact goes to the first section whose cue it contains, or to none.
SECTION_CUES = (
    (
        "labs",
        (
            "mmol/l", "umol/l", "g/l", "mg/l", "ng/l", "x10^9/l", "bp ", "hr ", "spo2", "x-ray",
            "echocardiogram", "ct ", "mri", "ultrasound", "culture", "haemoglobin", "crp ", "wcc ",
        ),
    ),
    ("recommendations", ("follow up", "discharge medications", "plan:", "review ", "continue ", "advised")),
    ("status_at_discharge", ("mobilising", "diet ", "discharged", "stable", "improved", "unchanged")),
    ("history", ("patient reports", "known ", "denies", "no ", "assessment:", "impression:", "presented", "history")),
)

SECTION_HEADINGS = (
    ("history", "Brief History & Initial Physical Examination"),
    ("labs", "Laboratory & Radiology Results & Findings"),
    ("main_problem", "Main Problem (Principal diagnosis)"),
    ("other_problems", "Other Problems (Additional and supplemental diagnoses)"),
    ("procedures", "Procedures (Management, Treatment)"),
    ("status_at_discharge", "Progress/Status of Patient at Discharge"),
    ("recommendations", "Discharge Recommendations/Medications/Special Instructions"),
)

REPORT_HEADER_LINES = (
    ("Name", "name"),
    ("MRN", "mrn"),
    ("Gender", "gender"),
    ("DOB", "dob"),
    ("Age", "age"),
    ("ID No", "id_no"),
    ("Nationality", "nationality"),
    ("Dept/Unit", "dept_unit"),
    ("Date of Admission", "admission_date"),
    ("Date of Discharge", "discharge_date"),
)


# ---------------------------------------------------------------------------
# Facts and the daily timeline
# ---------------------------------------------------------------------------


def _order_key(prefix: str = "") -> Column:
    """Timeline order as one comparable struct: timestamp (nulls last), document id,
    segment number, position in the segment."""
    return F.struct(
        F.col(prefix + "timestamp").isNull().alias("k0"),
        F.col(prefix + "timestamp").alias("k1"),
        F.col(prefix + "document_id").alias("k2"),
        F.col(prefix + "segment_no").alias("k3"),
        F.col(prefix + "pos").alias("k4"),
    )


def day_label() -> Column:
    """The heading of a fact's day."""
    return F.coalesce(F.date_format("day", "yyyy-MM-dd"), F.lit(UNCLEAR)).alias("day_label")


def timeline_facts(chron: DataFrame) -> DataFrame:
    """One row per fact: a sentence of a chronology row, with its day and timeline order.

    A (document, sentence) pair already listed on a day is listed once, at its first place.
    Columns: encounter_id, day, document_id, sentence, timestamp, segment_no, pos, order.
    """
    rows = chron.where(F.col("encounter_id").isNotNull() & F.col("content").isNotNull())
    exploded = rows.select(
        "encounter_id", "document_id", "timestamp", "segment_no", F.posexplode(sentences(F.col("content"))).alias("pos", "sentence")
    ).withColumn("day", F.to_date("timestamp"))
    first = exploded.groupBy("encounter_id", "day", "document_id", "sentence").agg(F.min(_order_key()).alias("order"))
    return first.select(
        "encounter_id",
        "day",
        "document_id",
        "sentence",
        F.col("order")["k1"].alias("timestamp"),
        F.col("order")["k3"].alias("segment_no"),
        F.col("order")["k4"].alias("pos"),
        "order",
    )


def daily_timeline(facts: DataFrame) -> DataFrame:
    """Facts per encounter and day, in timeline order; undated facts under 'unclear'."""
    grouped = facts.groupBy("encounter_id", "day").agg(
        F.array_sort(F.collect_list(F.struct("order", "document_id", "sentence"))).alias("_facts")
    )
    return grouped.select(
        "encounter_id",
        "day",
        day_label(),
        F.transform("_facts", lambda f: F.struct(f["document_id"].alias("document_id"), f["sentence"].alias("sentence"))).alias(
            "facts"
        ),
    )


def timeline_report(timeline: DataFrame) -> DataFrame:
    """One Markdown timeline per encounter: '## <day>' then '- <sentence> [<document id>]'
    lines, days ascending and 'unclear' last, a blank line between days."""
    block = F.concat(
        F.lit("## "),
        F.col("day_label"),
        F.lit("\n"),
        F.array_join(F.transform("facts", lambda f: F.concat(F.lit("- "), f["sentence"], F.lit(" ["), f["document_id"], F.lit("]"))), "\n"),
    )
    per_day = timeline.select(
        "encounter_id",
        F.struct(F.col("day").isNull().alias("_undated"), F.col("day").alias("_day"), block.alias("_block"), F.size("facts").alias("_n")).alias(
            "_entry"
        ),
    )
    grouped = per_day.groupBy("encounter_id").agg(F.array_sort(F.collect_list("_entry")).alias("_days"))
    return grouped.select(
        "encounter_id",
        F.array_join(F.transform("_days", lambda d: d["_block"]), "\n\n").alias("markdown"),
        F.size(F.filter("_days", lambda d: ~d["_undated"])).cast("int").alias("n_days"),
        F.aggregate("_days", F.lit(0).cast("long"), lambda acc, d: acc + d["_n"]).alias("n_facts"),
    )


# ---------------------------------------------------------------------------
# Statement verification
# ---------------------------------------------------------------------------


def _best_sentences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each statement of a row the first of the row's sentences that hold most of its words, and minus their number.

    The sentences are listed by word, so a statement reads only the lists of its own words.
    """
    for batch in batches:
        found = []
        for encounter, block, asking, held in zip(*(batch.column(c) for c in ("encounter_id", "_block", "_asking", "_held"))):
            asking, held = asking.values, held.values
            words = held.flatten().dictionary_encode()
            codes = words.indices.to_numpy()
            order = np.argsort(codes, kind="stable")
            sentence = np.repeat(np.arange(len(held)), held.value_lengths().to_numpy())[order]
            starts = np.searchsorted(codes[order], np.arange(len(words.dictionary) + 1))
            asked = asking.field("words")
            code = pc.fill_null(pc.index_in(asked.flatten(), words.dictionary), -1).to_numpy()
            ends = np.cumsum(asked.value_lengths().to_numpy())
            hits = []
            for number, (low, high) in enumerate(zip([0, *ends[:-1]], ends)):
                lists = [sentence[starts[c] : starts[c + 1]] for c in code[low:high] if c >= 0]
                if lists:
                    counts = np.bincount(np.concatenate(lists))
                    best = counts.argmax()
                    hits.append((number, best, -counts[best]))
            if hits:
                number, best, rank = np.array(hits, np.int64).T
                columns = [asking.field("statement_id").take(pa.array(number)), pa.repeat(encounter, len(hits)), pa.repeat(block, len(hits))]
                names = ["statement_id", "encounter_id", "_block", "_pos", "rank"]
                found.append(pa.RecordBatch.from_arrays([*columns, pa.array(best), pa.array(rank)], names))
        if found:
            yield from pa.Table.from_batches(found).combine_chunks().to_batches()


def verify_statements(statements: DataFrame, facts: DataFrame, threshold: float = 0.8, block_size: int = 32768) -> DataFrame:
    """Best supporting source sentence for each statement and the share of its words found there.

    Sentences repeated within an encounter count once (at their first place). They are packed in
    blocks of about ``block_size``, and so are the encounter's statements. Each block of statements meets
    each block of sentences in arrays, so no (statement, sentence) pair becomes a row, and a large
    encounter is searched in many tasks. Ties go to the earliest sentence, also where no word is
    shared. ``facts`` is read several times and should be a stored table.
    """
    ship_library()
    facts = facts.join(statements.select("encounter_id").distinct(), "encounter_id", "left_semi")
    place = F.struct(F.struct(F.col("day").isNull(), F.col("day")).alias("d"), F.col("order").alias("o"), F.col("document_id").alias("doc"))
    per_encounter = facts.groupBy("encounter_id").agg(
        F.ceil(F.count(F.lit(1)) / block_size).alias("_blocks"), F.min(F.struct(place.alias("first"), "sentence")).alias("_earliest")
    )
    sources = (
        facts.groupBy("encounter_id", "sentence")
        .agg(F.min(place).alias("first"))
        .join(per_encounter.select("encounter_id", "_blocks"), "encounter_id")
        .groupBy("encounter_id", F.pmod(F.xxhash64("sentence"), F.col("_blocks")).alias("_block"))
        .agg(F.sort_array(F.collect_list(F.struct("first", "sentence"))).alias("_sources"))
    )
    stmt = statements.select("statement_id", "encounter_id", F.array_distinct(tokens(F.col("text"))).alias("_words"))
    worded = stmt.where(F.size("_words") > 0)
    parts = worded.groupBy("encounter_id").agg(F.ceil(F.count(F.lit(1)) / _STATEMENTS_TOGETHER).alias("_parts"))
    asking = (
        worded.join(parts, "encounter_id")
        .groupBy("encounter_id", F.pmod(F.xxhash64("statement_id"), F.col("_parts")).alias("_part"))
        .agg(F.collect_list(F.struct("statement_id", F.col("_words").alias("words"))).alias("_asking"))
        .join(per_encounter.select("encounter_id", "_blocks"), "encounter_id")
        .select("encounter_id", "_asking", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)).alias("_block"))
    )
    held = F.transform("_sources", lambda source: F.array_distinct(tokens(source["sentence"])))
    pairs = asking.join(sources.select("encounter_id", "_block", held.alias("_held")), ["encounter_id", "_block"])
    kinds = [f"{c} {statements.schema[c].dataType.simpleString()}" for c in ("statement_id", "encounter_id")]
    nearest = pairs.mapInArrow(_best_sentences, ", ".join([*kinds, "_block bigint", "_pos bigint", "rank bigint"]))
    sources = sources.select("encounter_id", "_block", F.posexplode("_sources").alias("_pos", "_source"))
    best = nearest.join(sources, ["encounter_id", "_block", "_pos"]).groupBy("statement_id").agg(
        F.min(F.struct("rank", F.col("_source")["first"].alias("first"), F.col("_source")["sentence"].alias("sentence"))).alias("_best")
    )
    found = stmt.join(best, "statement_id", "left").join(per_encounter, "encounter_id", "left")
    evidence = F.when(F.size("_words") > 0, F.coalesce(F.when(F.col("_best").isNotNull(), F.struct(F.col("_best")["first"].alias("first"), F.col("_best")["sentence"].alias("sentence"))), F.col("_earliest")))
    best_share = F.coalesce(-F.col("_best")["rank"] / F.size("_words"), F.lit(0.0))
    return found.withColumn("_evidence", evidence).select(
        "statement_id",
        "encounter_id",
        F.col("_evidence")["sentence"].alias("evidence"),
        F.col("_evidence")["first"]["doc"].alias("document_id"),
        best_share.alias("best_share"),
        (best_share >= F.lit(threshold)).alias("supported"),
    )


def statement_support_summary(verified: DataFrame) -> DataFrame:
    """Per encounter: statements, supported ones, their percentage (one decimal, halves to even) and the mean best share."""
    return verified.groupBy("encounter_id").agg(
        F.count(F.lit(1)).alias("statements"),
        F.count(F.when(F.col("supported"), 1)).alias("supported"),
        F.bround(F.try_divide(F.count(F.when(F.col("supported"), 1)) * F.lit(100.0), F.count(F.lit(1))), 1).alias("pct_supported"),
        F.avg("best_share").alias("mean_share"),
    )


# ---------------------------------------------------------------------------
# Lexicon terms
# ---------------------------------------------------------------------------


def normalize_term(c: Column) -> Column:
    """Lower case, trimmed, inner whitespace collapsed to one space."""
    return F.regexp_replace(F.lower(strip_ws(c)), f"{WHITESPACE_CLASS}+", " ")


def normalize_lexicon(lexicon: DataFrame) -> DataFrame:
    """One row per normalised term with its kind: the first of diagnosis, supplemental,
    procedure among the kinds it is listed with.

    ``words`` is the term without outer punctuation. A term without any letter or digit names
    nothing and is left out.
    """
    rank = F.when(F.col("kind") == KIND_ORDER[0], 0).when(F.col("kind") == KIND_ORDER[1], 1).when(F.col("kind") == KIND_ORDER[2], 2)
    norm = lexicon.select(normalize_term(F.col("term")).alias("term"), F.lower(strip_ws(F.col("kind"))).alias("kind"))
    norm = norm.withColumn("words", F.regexp_replace("term", f"^{NON_ALNUM}+|{NON_ALNUM}+$", "")).withColumn("_rank", rank)
    norm = norm.where((F.col("words") != "") & F.col("_rank").isNotNull())
    return norm.groupBy("term", "words").agg(F.min_by("kind", "_rank").alias("kind"))


def _occurrences(text: Column, term: Column) -> Column:
    """How often ``term`` stands in ``text`` between non-word characters or the ends, overlaps included."""
    literal = F.regexp_replace(term, r"(\p{Punct})", r"\\$1")
    pattern = F.concat(F.lit(f"(?<!{ALNUM})(?="), literal, F.lit(f"(?!{ALNUM}))"))
    return F.regexp_count(F.lower(text), pattern)


def find_terms(df: DataFrame, text_col: str, terms: DataFrame) -> DataFrame:
    """The rows of ``df`` with each lexicon term in ``text_col`` and its number of ``occurrences``.

    An equi-join between the text's words and the terms' first words finds candidates. Only a
    key of the text takes part in it; the text is fetched for candidates alone, and the whole
    term with its punctuation is then counted there.
    """
    keyed = df.withColumn("_text", F.xxhash64(text_col))
    words = keyed.select("_text", F.explode(F.array_distinct(tokens(text_col))).alias("_first"))
    firsts = terms.select(F.regexp_extract("words", f"{ALNUM}+", 0).alias("_first"), "term", "kind")
    found = words.join(firsts, "_first").select("_text", "term", "kind").distinct()
    hits = keyed.join(found, "_text").drop("_text").where(F.contains(F.lower(text_col), "term"))
    return hits.withColumn("occurrences", _occurrences(F.col(text_col), F.col("term"))).where("occurrences > 0")


def term_hits(facts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Facts holding a lexicon term: encounter, term, kind, occurrences, sentence, timestamp and ``place`` in the timeline."""
    place = F.struct(F.struct(F.col("day").isNull(), F.col("day")), F.col("order")).alias("place")
    facts = facts.select("encounter_id", "sentence", "timestamp", place)
    return find_terms(facts, "sentence", normalize_lexicon(lexicon))


def represent_encounter(hits: DataFrame) -> DataFrame:
    """Principal, additional and supplemental diagnoses and procedures per encounter, from :func:`term_hits`.

    mentions counts occurrences over the encounter's facts; the most-mentioned diagnosis
    is principal (ties: earliest first_seen, nulls last, then term).
    """
    per_term = hits.groupBy("encounter_id", "term", "kind").agg(
        F.sum("occurrences").alias("mentions"),
        F.min("timestamp").alias("first_seen"),
        F.min_by("sentence", "place").alias("evidence"),
    )
    w = Window.partitionBy("encounter_id", "kind").orderBy(
        F.col("mentions").desc(), F.col("first_seen").asc_nulls_last(), F.col("term")
    )
    ranked = per_term.withColumn("_r", F.when(F.col("kind") == "diagnosis", F.row_number().over(w)))
    category = (
        F.when(F.col("kind") == "procedure", F.lit("procedure"))
        .when(F.col("kind") == "supplemental", F.lit("supplemental"))
        .when(F.col("_r") == 1, F.lit("principal"))
        .otherwise(F.lit("additional"))
    )
    return ranked.select("encounter_id", "term", category.alias("category"), "mentions", "first_seen", "evidence")


def rule_terms(rules: DataFrame, lexicon: DataFrame) -> DataFrame:
    """(rule_id, term) for every lexicon term a rule names."""
    return find_terms(rules.select("rule_id", "text"), "text", normalize_lexicon(lexicon)).select("rule_id", "term").distinct()


def relevant_rules(representation: DataFrame, rules: DataFrame, lexicon: DataFrame, top_k: int = 5) -> DataFrame:
    """Top rules per encounter by how many of its distinct terms they name, then rule id."""
    enc_terms = representation.select("encounter_id", "term").distinct()
    scores = enc_terms.join(rule_terms(rules, lexicon), "term").groupBy("encounter_id", "rule_id").agg(
        F.count(F.lit(1)).cast("int").alias("score")
    )
    w = Window.partitionBy("encounter_id").orderBy(F.col("score").desc(), F.col("rule_id"))
    return (
        scores.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top_k)
        .select("encounter_id", F.col("rank").cast("int").alias("rank"), "rule_id", "score")
    )


def assign_codes(representation: DataFrame, codes: DataFrame) -> DataFrame:
    """ICD codes for diagnoses and ACHI codes for procedures; unmatched terms keep a null code."""
    table = (
        codes.select(
            F.upper(strip_ws(F.col("system"))).alias("system"),
            normalize_term(F.col("term")).alias("term"),
            "code",
            "description",
        )
        .where(F.col("term").isNotNull())
        .distinct()
    )
    rep = representation.withColumn(
        "system", F.when(F.col("category") == "procedure", F.lit("ACHI")).otherwise(F.lit("ICD"))
    )
    return rep.join(table, ["system", "term"], "left").select(
        "encounter_id", "term", "category", "system", "code", "description", "mentions"
    )


def code_candidates(representation: DataFrame, codes: DataFrame, top_k: int = 5) -> DataFrame:
    """For each represented term, the ``top_k`` code-table entries that share most words with it, then by code."""
    terms = representation.select("term").distinct().withColumn("word", F.explode(F.array_distinct(tokens(F.col("term")))))
    entries = codes.select("system", "code", "description", F.explode(F.array_distinct(tokens(F.concat_ws(" ", "term", "description")))).alias("word"))
    shared = terms.join(entries, "word").groupBy("term", "system", "code", "description").agg(F.count_distinct("word").alias("shared"))
    best = Window.partitionBy("term").orderBy(F.col("shared").desc(), "code", "system", "description")
    return shared.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top_k)


def code_shortlist(representation: DataFrame, codes: DataFrame, top_k: int = 10) -> DataFrame:
    """For each encounter's terms, the ``top_k`` entries of their code system that could fit.

    Entries that :func:`assign_codes` would match come first, then those sharing most of the term's
    words in their term or description. Terms that share no word with any entry have no row, and
    repeated entries count once. Each distinct term is ranked once, however many encounters hold it.
    """
    system = F.when(F.col("category") == "procedure", F.lit("ACHI")).otherwise(F.lit("ICD")).alias("system")
    coded = representation.select("encounter_id", "term", system)
    words = F.array_distinct(tokens(F.col("term")))
    terms = coded.select("system", "term").distinct().select("system", "term", F.size(words).alias("_n"), F.explode(words).alias("_word"))
    entry = [F.col("term").alias("entry_term"), "code", "description"]
    entries = codes.select(F.upper(strip_ws(F.col("system"))).alias("system"), *entry).distinct()
    entries = entries.withColumn("_word", F.explode(F.array_distinct(tokens(F.concat_ws(" ", "entry_term", "description")))))
    shared = terms.join(entries, ["system", "_word"]).groupBy("system", "term", "_n", "entry_term", "code", "description").agg(F.count("*").alias("_shared"))
    shared = shared.withColumn("score", F.col("_shared") / F.col("_n"))
    matched = F.coalesce(normalize_term(F.col("entry_term")) == F.col("term"), F.lit(False))
    best = Window.partitionBy("system", "term").orderBy(
        matched.desc(), F.col("score").desc(), *[F.col(c).asc_nulls_last() for c in ("code", "description", "entry_term")]
    )
    ranked = shared.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top_k)
    return coded.join(ranked, ["system", "term"]).select(
        "encounter_id", "term", "rank", "system", "entry_term", "code", "description", "score"
    )


def unmatched_terms(coded: DataFrame) -> DataFrame:
    """Represented terms left without a code, with the encounters needing a manual code and their mentions."""
    return (
        coded.where(F.col("code").isNull())
        .groupBy("system", "term")
        .agg(F.count_distinct("encounter_id").alias("encounters"), F.sum("mentions").cast("long").alias("mentions"))
    )


def principal_diagnosis_mix(coded: DataFrame) -> DataFrame:
    """Principal diagnoses by (term, code): encounters and their share of all encounters with a principal diagnosis."""
    principal = coded.where(F.col("category") == "principal")
    total = principal.agg(F.count_distinct("encounter_id")).scalar()
    return (
        principal.groupBy("term", "code")
        .agg(F.count_distinct("encounter_id").alias("encounters"))
        .withColumn("share", (F.col("encounters") / total).cast("double"))
    )


def diagnosis_cooccurrence(representation: DataFrame) -> DataFrame:
    """Encounters holding each unordered pair of diagnoses, and how often the first is principal.

    Pairs are formed inside each encounter's set of diagnosis terms, whose size is bounded
    by the lexicon, not by the amount of text.
    """
    diag = representation.where(F.col("category").isin(*DIAGNOSIS_CATEGORIES))
    per_enc = diag.groupBy("encounter_id").agg(
        F.array_sort(F.collect_list(F.struct("term", (F.col("category") == "principal").alias("principal")))).alias("_t")
    )
    pairs = F.flatten(
        F.transform(
            "_t",
            lambda a, i: F.transform(
                F.filter("_t", lambda b, j: j > i),
                lambda b: F.struct(a["term"].alias("term_a"), b["term"].alias("term_b"), a["principal"].alias("principal_a")),
            ),
        )
    )
    return (
        per_enc.select("encounter_id", F.explode(pairs).alias("p"))
        .groupBy(F.col("p")["term_a"].alias("term_a"), F.col("p")["term_b"].alias("term_b"))
        .agg(F.count(F.lit(1)).alias("encounters"), F.count(F.when(F.col("p")["principal_a"], 1)).alias("principal_a"))
    )


# ---------------------------------------------------------------------------
# Header fields
# ---------------------------------------------------------------------------


def label_regex(label: str) -> str:
    """A pattern whose first group is the value after this label, up to the end of its line or sentence or the next label."""
    others = "|".join(lbl.replace(" ", r"\s+") for _, lbl in HEADER_LABELS)
    lbl = label.replace(" ", r"\s+")
    return (
        rf"(?i)(?<![\p{{L}}\p{{Nd}}]){lbl}{WHITESPACE_CLASS}*:(?:(?![\r\n]){WHITESPACE_CLASS})*+"
        rf"(?!;|\r|\n|\.{WHITESPACE_CLASS}|\.?$|(?:{others}){WHITESPACE_CLASS}*:)"
        rf"(.*?)(?=;|\n|\r|\.{WHITESPACE_CLASS}|(?<![\p{{L}}\p{{Nd}}])(?:{others}){WHITESPACE_CLASS}*:|$)"
    )


def has_label(text: Column | str, label: str) -> Column:
    """Whether a text holds all words of this label, whatever their case. Few texts do, and only these can hold a value;
    looking for the words is far quicker than looking for the value."""
    lower = F.lower(text)
    return reduce(and_, (F.contains(lower, F.lit(word.lower())) for word in label.split()))


def header_values(chron: DataFrame) -> DataFrame:
    """Per chronology row, the first non-empty value of each header label in its content."""
    rows = chron.where(F.col("encounter_id").isNotNull() & F.col("content").isNotNull())
    cols = []
    for field, label in HEADER_LABELS:
        raw = F.when(has_label("content", label), F.regexp_extract(F.col("content"), label_regex(label), 1))
        value = F.regexp_replace(strip_ws(raw), r"\.$", "")
        cols.append(F.when(F.length(value) > 0, value).alias(field))
    return rows.select("encounter_id", "document_id", "timestamp", "segment_no", "content", *cols)


def extract_header(chron: DataFrame) -> DataFrame:
    """Patient header fields per encounter: the earliest row's value wins, except the
    discharge date, where the latest dated row wins."""
    vals = header_values(chron)
    earliest = F.struct(F.col("timestamp").isNull(), F.col("timestamp"), F.col("document_id"), F.col("segment_no"), F.col("content"))
    latest = F.struct(F.col("timestamp"), F.col("document_id"), F.col("segment_no"), F.col("content"))
    aggs = []
    for field, _ in HEADER_LABELS:
        first = F.min_by(F.col(field), F.when(F.col(field).isNotNull(), earliest))
        if field == "discharge_date":
            dated = F.max_by(F.col(field), F.when(F.col(field).isNotNull() & F.col("timestamp").isNotNull(), latest))
            aggs.append(F.coalesce(dated, first).alias(field))
        else:
            aggs.append(first.alias(field))
    all_encounters = chron.where(F.col("encounter_id").isNotNull()).select("encounter_id").distinct()
    per_enc = vals.groupBy("encounter_id").agg(*aggs)
    return all_encounters.join(per_enc, "encounter_id", "left").select("encounter_id", *HEADER_FIELDS)


# ---------------------------------------------------------------------------
# Code sheet and discharge summary
# ---------------------------------------------------------------------------

CODE_SHEET_HEADINGS = (
    ("principal", "Principal diagnosis"),
    ("additional", "Additional diagnoses"),
    ("supplemental", "Supplemental diagnoses"),
    ("procedure", "Procedures"),
)


def term_evidence(hits: DataFrame, n: int = 2) -> DataFrame:
    """The first ``n`` facts (timeline order) holding each term, joined with one space."""
    w = Window.partitionBy("encounter_id", "term").orderBy("place")
    top = hits.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n)
    return top.groupBy("encounter_id", "term").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_r", "sentence"))), lambda x: x["sentence"]), " ").alias(
            "evidence_text"
        )
    )


def code_sheet(coded: DataFrame, header: DataFrame, evidence: DataFrame) -> DataFrame:
    """Markdown code sheet per encounter: header lines, then the four coded headings."""
    lines = coded.join(evidence, ["encounter_id", "term"], "left").select(
        "encounter_id",
        "category",
        F.struct(
            (-F.col("mentions")).alias("m"),
            F.col("term").alias("t"),
            F.col("code").alias("c"),
            F.concat(
                F.lit("- "),
                F.when(F.col("code").isNull(), F.concat(F.col("term"), F.lit(" (no code)"))).otherwise(
                    F.concat_ws(" ", F.col("code"), F.col("description"))
                ),
                F.lit("\n  - "),
                F.coalesce(F.col("evidence_text"), F.lit("")),
                F.lit("\n"),
            ).alias("line"),
        ).alias("_line"),
    )
    per_enc = lines.groupBy("encounter_id").agg(
        *[
            F.array_join(
                F.transform(F.array_sort(F.collect_list(F.when(F.col("category") == cat, F.col("_line")))), lambda x: x["line"]), ""
            ).alias(f"_{cat}")
            for cat, _ in CODE_SHEET_HEADINGS
        ]
    )
    joined = per_enc.join(header.select("encounter_id", "mrn", "admission_date", "discharge_date"), "encounter_id", "left")
    parts = [
        F.lit("Encounter: "), F.col("encounter_id"), F.lit("\n"),
        F.lit("MRN: "), F.coalesce("mrn", F.lit("")), F.lit("\n"),
        F.lit("Date of Admission: "), F.coalesce("admission_date", F.lit("")), F.lit("\n"),
        F.lit("Date of Discharge: "), F.coalesce("discharge_date", F.lit("")), F.lit("\n"),
    ]
    for cat, heading in CODE_SHEET_HEADINGS:
        parts += [F.lit(f"## {heading}\n"), F.col(f"_{cat}")]
    return joined.select("encounter_id", F.concat(*parts).alias("markdown"))


def route_section(sentence: Column) -> Column:
    """The narrative section a fact belongs to, by the first section whose cue it has as whole words, or null."""
    lower = F.lower(sentence)
    expr = None
    for section, cues in SECTION_CUES:
        words = "|".join(re.escape(cue.strip()) for cue in cues)
        cond = lower.rlike(rf"(?<!\p{{L}})(?:{words})(?![\p{{L}}\p{{Nd}}])")
        expr = F.when(cond, F.lit(section)) if expr is None else expr.when(cond, F.lit(section))
    return expr


def discharge_summary(header: DataFrame, facts: DataFrame, coded: DataFrame) -> DataFrame:
    """One summary per encounter: header fields, coded problems and procedures, and source
    facts routed by keyword into the four narrative sections (each distinct sentence once,
    in timeline order)."""
    day_rank = F.struct(F.col("day").isNull(), F.col("day"))
    firsts = facts.groupBy("encounter_id", "sentence").agg(F.min(F.struct(day_rank.alias("d"), F.col("order").alias("o"))).alias("_o"))
    routed = firsts.withColumn("section", route_section(F.col("sentence"))).where(F.col("section").isNotNull())
    narrative = routed.groupBy("encounter_id").agg(
        *[
            F.transform(
                F.array_sort(F.collect_list(F.when(F.col("section") == name, F.struct("_o", "sentence")))), lambda x: x["sentence"]
            ).alias(name)
            for name, _ in SECTION_CUES
        ]
    )
    item = F.struct(
        (-F.col("mentions")).alias("m"),
        F.col("term").alias("t"),
        F.col("code").alias("c"),
        F.concat_ws(" ", F.col("term"), F.col("code")).alias("item"),
    )
    problems = coded.groupBy("encounter_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("category") == "principal", item))).alias("_main"),
        F.array_sort(F.collect_list(F.when(F.col("category").isin("additional", "supplemental"), item))).alias("_other"),
        F.array_sort(F.collect_list(F.when(F.col("category") == "procedure", item))).alias("_proc"),
    )
    empty = F.array().cast("array<string>")

    def items(c: str) -> Column:
        return F.coalesce(F.transform(F.col(c), lambda x: x["item"]), empty)

    out = header.join(narrative, "encounter_id", "left").join(problems, "encounter_id", "left")
    return out.select(
        "encounter_id",
        *HEADER_FIELDS,
        F.coalesce("history", empty).alias("history"),
        F.coalesce("labs", empty).alias("labs"),
        items("_main").alias("main_problem"),
        items("_other").alias("other_problems"),
        items("_proc").alias("procedures"),
        F.coalesce("status_at_discharge", empty).alias("status_at_discharge"),
        F.coalesce("recommendations", empty).alias("recommendations"),
    )


def discharge_report(summary: DataFrame) -> DataFrame:
    """The discharge summary as Markdown: header lines, seven sections, treating physician."""
    parts = []
    for label, field in REPORT_HEADER_LINES:
        parts += [F.lit(f"{label}: "), F.coalesce(F.col(field), F.lit("")), F.lit("\n")]
    for field, heading in SECTION_HEADINGS:
        body = F.when(F.size(F.col(field)) == 0, F.lit("- unclear\n")).otherwise(
            F.concat(F.array_join(F.transform(F.col(field), lambda x: F.concat(F.lit("- "), x)), "\n"), F.lit("\n"))
        )
        parts += [F.lit(f"## {heading}\n"), body]
    parts += [F.lit("Treating Physician: "), F.coalesce(F.col("physician"), F.lit(""))]
    return summary.select("encounter_id", F.concat(*parts).alias("markdown"))
