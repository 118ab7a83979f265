"""Chronology: find date and time mentions in free text and cut documents into dated segments.

All per-document work runs inside the document's own row. The seventeen patterns scan the
text, each match is parsed, overlapping matches are merged, time-only mentions borrow a date
from their neighbours and the text is cut at the mentions, all with Spark SQL array
functions. A document never leaves its partition until the final ordering, so the plan is a
single map stage followed by one range exchange for the global sort, and mention rows never
carry the document text.

Input documents have ``document_id``, ``mrn``, ``encounter_id`` and ``content`` (an array of
text pieces); ``created_at`` and other columns are carried along when present. A document's
text is its non-null pieces joined with one space, and offsets count code points.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartline.functions import listlit
from chartline.functions.patterns import (
    DEFAULT_YEARS,
    PRECISION_RANK,
    build_patterns,
    digit_runs,
    may_match,
    parse_mention,
)
from chartline.functions.memo import per_context
from chartline.functions.text import joined_text

STATUS_OK = "ok"
STATUS_NO_TIMESTAMP = "no_timestamp"
STATUS_DECODE_ERROR = "decode_error"

MENTION_TYPE = (
    "array<struct<start:int,end:int,pattern_id:int,raw:string,ts:timestamp_ntz,precision:string>>"
)
SEGMENT_TYPE = "array<struct<segment_no:int,timestamp:timestamp_ntz,content:string>>"

CHRONOLOGY_COLUMNS = ["row_no", "document_id", "mrn", "encounter_id", "timestamp", "content", "segment_no", "status"]


# ---------------------------------------------------------------------------
# Decoding (exported content given as text)
# ---------------------------------------------------------------------------


def decode_content(docs: DataFrame, content_col: str = "content") -> DataFrame:
    """Decode exported content text into ``pieces``, ``text`` and ``status``.

    One row per input row, repeats included. Rows whose bracketed content is not a list
    literal get status ``decode_error``, null pieces and their raw content as text.
    """
    raw = F.col(content_col)
    pieces = listlit.decode_pieces(raw)
    status = listlit.decode_status(raw)
    return (
        docs.withColumn("pieces", pieces)
        .withColumn("status", status)
        .withColumn(
            "text",
            F.when(F.col("status") == STATUS_DECODE_ERROR, raw).otherwise(F.array_join("pieces", " ")),
        )
    )


def quarantine_decode_errors(decoded: DataFrame, content_col: str = "content") -> DataFrame:
    """Rows whose content failed to decode, with their original columns unchanged."""
    return decoded.where(F.col("status") == STATUS_DECODE_ERROR)


# ---------------------------------------------------------------------------
# Mentions as arrays inside each document row
# ---------------------------------------------------------------------------


def _starts_from_gaps(matches: Column, gaps: Column) -> Column:
    """Start of each match: the summed lengths of the earlier gaps and matches."""

    def start(raw: Column, k: Column) -> Column:
        before_gaps = F.aggregate(F.slice(gaps, F.lit(1), k + 1), F.lit(0), lambda acc, g: acc + F.length(g))
        before_matches = F.aggregate(F.slice(matches, F.lit(1), k), F.lit(0), lambda acc, m: acc + F.length(m))
        return (before_gaps + before_matches).cast("int")

    return F.transform(matches, start)


def _pattern_mentions(matches: Column, starts: Column, pattern) -> Column:
    """Struct per match of one pattern: offsets and the parsed value. ``precision`` is the
    pattern's; it counts only where ``ts`` is not null."""
    located = F.arrays_zip(starts.alias("start"), matches.alias("raw"))
    return F.transform(
        located,
        lambda m: F.struct(
            m["start"].alias("start"),
            (m["start"] + F.length(m["raw"])).cast("int").alias("end"),
            F.lit(pattern.pattern_id).alias("pattern_id"),
            m["raw"].alias("raw"),
            parse_mention(m["raw"], pattern, digit_runs(m["raw"])).alias("ts"),
            F.lit(pattern.precision).alias("precision"),
        ),
    )


def spread(df: DataFrame) -> DataFrame:
    """Deal a batch input over as many partitions as ``spark.chartline.input.partitions`` says.

    Unset by default. It helps where a small table in few files would leave cores idle, as the
    text work is CPU-bound per row.
    """
    partitions = df.sparkSession.conf.get("spark.chartline.input.partitions", None)
    return df.repartition(int(partitions)) if partitions and not df.isStreaming else df


def with_mentions(df: DataFrame, text_col: str = "text", years: Sequence[int] = DEFAULT_YEARS, out: str = "mentions") -> DataFrame:
    """Add ``out``: every match of every pattern in ``text_col`` with its parsed timestamp.

    Each pattern scans independently, so matches of different patterns may overlap. A
    match that does not parse keeps a null ``ts``; ``precision`` is the pattern's.
    """
    df = spread(df)
    matches, gaps, mentions = _mention_columns(text_col, tuple(years))
    tmp = [name for name, _ in matches] + [name for name, _ in gaps]
    scanned = (
        df.withColumn("_lower", F.lower(F.col(text_col)))
        .select("*", *[c.alias(name) for name, c in matches])
        .select("*", *[c.alias(name) for name, c in gaps])
    )
    return scanned.withColumn(out, mentions).drop("_lower", *tmp)


@per_context
def _mention_columns(text_col: str, years: tuple[int, ...]) -> tuple[list, list, Column]:
    """Per pattern, its matches and the gaps between them, and the mentions built from both.

    A pattern is scanned only where the text holds its literals, and the gaps (a second
    pass of the same regex, which gives the offsets) are only computed where the pattern
    matched at all.
    """
    patterns = build_patterns(years)
    text = F.col(text_col)
    lower = F.col("_lower")
    none = F.array().cast("array<string>")
    matches = [
        (f"_m{p.pattern_id}", F.when(may_match(lower, p), F.regexp_extract_all(text, F.lit(p.scan), 0)).otherwise(none))
        for p in patterns
    ]
    gaps = [
        (f"_g{p.pattern_id}", F.when(F.size(F.col(f"_m{p.pattern_id}")) > 0, F.split(text, p.scan, -1)).otherwise(none))
        for p in patterns
    ]
    per_pattern = []
    for p in patterns:
        m = F.col(f"_m{p.pattern_id}")
        per_pattern.append(_pattern_mentions(m, _starts_from_gaps(m, F.col(f"_g{p.pattern_id}")), p))
    mentions = F.when(text.isNull(), F.array().cast(MENTION_TYPE)).otherwise(F.concat(*per_pattern))
    return matches, gaps, mentions


def parsed_mentions(mentions: Column) -> Column:
    """Mentions that parsed, sorted by start (then end and pattern)."""
    return F.array_sort(F.filter(mentions, lambda m: m["ts"].isNotNull()))


def _rank(precision: Column) -> Column:
    return (
        F.when(precision == "datetime", PRECISION_RANK["datetime"])
        .when(precision == "date", PRECISION_RANK["date"])
        .otherwise(PRECISION_RANK["time"])
    )


@per_context
def merged_of(mentions_col: str) -> Column:
    """Merged mentions of the named mentions column (built once per application)."""
    return merge_expr(F.col(mentions_col))


@per_context
def carried_of(merged_col: str) -> Column:
    """Dated merged mentions of the named column (built once per application)."""
    return carry_expr(F.col(merged_col))


@per_context
def segments_of(carried_col: str, text_col: str) -> Column:
    """Segments from the named dated-mentions and text columns (built once per application)."""
    return segments_expr(F.col(carried_col), F.col(text_col))


@per_context
def last_mention_of(mentions_col: str, text_col: str) -> Column:
    """The one-segment last-mention rule over the named columns (built once per application)."""
    return last_mention_expr(F.col(mentions_col), F.col(text_col))


def merge_expr(mentions: Column) -> Column:
    """Merge overlapping parsed mentions (gaps and islands over the sorted array).

    A mention joins the current group when its start is below the group's largest end.
    The group keeps the smallest start, the largest end and the value of its best member:
    datetime before date before time, then the larger end, then the lower pattern id.
    """
    ordered = parsed_mentions(mentions)
    group_type = (
        "array<struct<start:int,end:int,n:int,best:struct<rank:int,neg_end:int,pattern_id:int,"
        "ts:timestamp_ntz,precision:string>>>"
    )

    def key(m: Column) -> Column:
        return F.struct(
            _rank(m["precision"]).alias("rank"),
            (-m["end"]).alias("neg_end"),
            m["pattern_id"].alias("pattern_id"),
            m["ts"].alias("ts"),
            m["precision"].alias("precision"),
        )

    def step(acc: Column, m: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        joined = F.struct(
            last["start"].alias("start"),
            F.greatest(last["end"], m["end"]).alias("end"),
            (last["n"] + 1).alias("n"),
            F.least(last["best"], key(m)).alias("best"),
        )
        fresh = F.struct(m["start"].alias("start"), m["end"].alias("end"), F.lit(1).alias("n"), key(m).alias("best"))
        overlaps = (F.size(acc) > 0) & (m["start"] < last["end"])
        return F.when(
            overlaps, F.concat(F.slice(acc, F.lit(1), F.size(acc) - 1), F.array(joined))
        ).otherwise(F.concat(acc, F.array(fresh)))

    groups = F.aggregate(ordered, F.array().cast(group_type), step)
    return F.transform(
        groups,
        lambda g: F.struct(
            g["start"].alias("start"),
            g["end"].alias("end"),
            g["best"]["ts"].alias("ts"),
            g["best"]["precision"].alias("precision"),
            g["best"]["pattern_id"].alias("pattern_id"),
            g["n"].alias("n_merged"),
        ),
    )


def carry_expr(merged: Column) -> Column:
    """Date time-only mentions from the nearest earlier dated mention, else the nearest later.

    Time-only mentions with no dated mention in the document are dropped.
    """

    def dated(x: Column) -> Column:
        return x["precision"] != "time"

    def one(g: Column, k: Column) -> Column:
        earlier = F.try_element_at(F.filter(merged, lambda x, j: (j < k) & dated(x)), F.lit(-1))
        later = F.try_element_at(F.filter(merged, lambda x, j: (j > k) & dated(x)), F.lit(1))
        source = F.coalesce(earlier["ts"], later["ts"])
        carried_ts = F.try_make_timestamp_ntz(
            F.year(source), F.month(source), F.dayofmonth(source), F.hour(g["ts"]), F.minute(g["ts"]), F.second(g["ts"])
        )
        is_time = g["precision"] == "time"
        return F.struct(
            g["start"].alias("start"),
            g["end"].alias("end"),
            F.when(is_time, carried_ts).otherwise(g["ts"]).alias("ts"),
            g["precision"].alias("precision"),
            g["pattern_id"].alias("pattern_id"),
            is_time.alias("carried"),
        )

    return F.filter(F.transform(merged, one), lambda x: x["ts"].isNotNull())


def segments_expr(carried: Column, text: Column) -> Column:
    """Cut the text at each mention's start; text before the first mention joins the first segment.

    No mention gives one segment holding the whole text with a null timestamp. The segments
    concatenate back to the text.
    """
    n = F.size(carried)
    length = F.length(text)

    def one(m: Column, i: Column) -> Column:
        begin = F.when(i == 0, F.lit(0)).otherwise(m["start"])
        stop = F.when(i == n - 1, length).otherwise(F.try_element_at(carried, i + 2)["start"])
        return F.struct(
            (i + 1).cast("int").alias("segment_no"),
            m["ts"].alias("timestamp"),
            F.substring(text, begin + 1, stop - begin).alias("content"),
        )

    whole = F.array(
        F.struct(F.lit(1).alias("segment_no"), F.lit(None).cast("timestamp_ntz").alias("timestamp"), text.alias("content"))
    )
    return F.when(n == 0, whole).otherwise(F.transform(carried, one)).cast(SEGMENT_TYPE)


def last_mention_expr(mentions: Column, text: Column) -> Column:
    """The original one-row rule: the mention with the largest start (ties: larger pattern id)
    dates the document; with several mentions the text from its start on is kept."""
    parsed = F.filter(mentions, lambda m: m["ts"].isNotNull())
    best = F.array_max(F.transform(parsed, lambda m: F.struct(m["start"].alias("start"), m["pattern_id"].alias("pattern_id"), m["ts"].alias("ts"))))
    n = F.size(parsed)
    content = F.when(n <= 1, text).otherwise(F.substring(text, best["start"] + 1, F.length(text)))
    return F.array(
        F.struct(
            F.lit(1).alias("segment_no"),
            F.when(n > 0, best["ts"]).alias("timestamp"),
            content.alias("content"),
        )
    ).cast(SEGMENT_TYPE)


# ---------------------------------------------------------------------------
# Public operators
# ---------------------------------------------------------------------------


def explode_structs(df: DataFrame, array_col: Column | str, keep: Sequence[str], key_field: str) -> DataFrame:
    """One row per element of an array of structs, fields as columns.

    Uses the outer form and drops the placeholder row of an empty array afterwards: the
    plain form lets the optimizer copy the whole array expression into an inferred filter
    below the generator, which evaluates it twice.
    """
    col = F.col(array_col) if isinstance(array_col, str) else array_col
    return df.select(*keep, F.inline_outer(col)).where(F.col(key_field).isNotNull())


def document_text(docs: DataFrame, content_col: str = "content", out: str = "text") -> DataFrame:
    """Add the document's text: its non-null pieces joined with one space."""
    return docs.withColumn(out, joined_text(content_col))


def extract_mentions(docs: DataFrame, years: Sequence[int] = DEFAULT_YEARS, keep: Sequence[str] = ("document_id", "encounter_id", "created_at")) -> DataFrame:
    """One row per pattern match: ``pattern_id``, ``start``, ``end`` (exclusive) and ``raw``."""
    with_m = with_mentions(document_text(docs), years=years)
    return explode_structs(with_m, "mentions", keep, "start").select(*keep, "pattern_id", "start", "end", "raw")


def normalize_mentions(docs: DataFrame, years: Sequence[int] = DEFAULT_YEARS, keep: Sequence[str] = ("document_id", "encounter_id", "created_at")) -> DataFrame:
    """One row per match that parses, with ``ts`` and ``precision``."""
    with_m = with_mentions(document_text(docs), years=years)
    parsed = F.filter("mentions", lambda m: m["ts"].isNotNull())
    return explode_structs(with_m, parsed, keep, "start").select(*keep, "pattern_id", "start", "end", "ts", "precision")


def distinct_source_rows(df: DataFrame) -> DataFrame:
    """Collapse exact repeats of a source row; ``document_id``, ``created_at`` and ``content``
    identify it. Only two hashes of the content travel through the shuffle with the key."""
    content_json = F.to_json(F.col("content"))
    return df.withColumn("_h1", F.xxhash64(content_json)).withColumn("_h2", F.hash(content_json)).dropDuplicates(
        ["document_id", "created_at", "_h1", "_h2"]
    ).drop("_h1", "_h2")


def merge_mentions(docs: DataFrame, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """Overlapping parsed mentions merged, per distinct source row."""
    keep = ["document_id", "encounter_id", "created_at"]
    with_m = with_mentions(document_text(docs), years=years)
    merged = with_m.select(*keep, "content", merged_of("mentions").alias("merged"))
    return explode_structs(distinct_source_rows(merged), "merged", keep, "start").select(
        *keep, "start", "end", "ts", "precision", "pattern_id", "n_merged"
    )


def carry_date(docs: DataFrame, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """Merged mentions with time-only values dated from their neighbours, per distinct source row."""
    keep = ["document_id", "encounter_id", "created_at"]
    with_m = with_mentions(document_text(docs), years=years)
    merged = with_m.select(*keep, "content", merged_of("mentions").alias("_merged"))
    carried = merged.select(*keep, "content", carried_of("_merged").alias("carried"))
    return explode_structs(distinct_source_rows(carried), "carried", keep, "start").select(
        *keep, "start", "end", "ts", "precision", "pattern_id", "carried"
    )


def with_segments(docs: DataFrame, mode: str = "segments", years: Sequence[int] = DEFAULT_YEARS, text_col: str | None = None) -> DataFrame:
    """Add ``segments`` (array of segment_no, timestamp, content) to every document row."""
    if text_col is None:
        docs = document_text(docs)
        text_col = "text"
    with_m = with_mentions(docs, text_col=text_col, years=years)
    # Each stage is its own projected column: a stage refers to its input several times
    # inside array lambdas, and a column is computed once per row where an inlined
    # expression would be recomputed at every reference.
    if mode == "segments":
        staged = (
            with_m.withColumn("_merged", merged_of("mentions"))
            .withColumn("_carried", carried_of("_merged"))
            .withColumn("segments", segments_of("_carried", text_col))
            .drop("_merged", "_carried")
        )
    elif mode == "last_mention":
        staged = with_m.withColumn("segments", last_mention_of("mentions", text_col))
    else:
        raise ValueError(f"unknown chronology mode: {mode}")
    return staged.drop("mentions")


def segment_documents(docs: DataFrame, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """Consecutive dated segments of each distinct source row; they concatenate to its text."""
    keep = ["document_id", "encounter_id", "created_at"]
    seg = with_segments(docs.select(*keep, "content"), years=years)
    return explode_structs(distinct_source_rows(seg), "segments", keep, "segment_no").select(
        *keep, "segment_no", "timestamp", "content"
    )


def chronology_rows(
    docs: DataFrame,
    mode: str = "segments",
    years: Sequence[int] = DEFAULT_YEARS,
    keep: Sequence[str] = ("document_id", "mrn", "encounter_id"),
    decoded: bool = False,
) -> DataFrame:
    """One row per segment of every document row (repeats give repeated rows), unordered.

    ``status`` is ``ok`` with a timestamp, ``no_timestamp`` without one, and
    ``decode_error`` for content that is null, holds a null piece or (with ``decoded``) failed
    to decode; such a row keeps a null timestamp and its readable text.
    """
    keep = list(keep)
    if decoded:
        # Input from decode_content: text/status columns already present.
        base = docs.select(*keep, "text", F.col("status").alias("_decode_status"))
        error = F.col("_decode_status") == STATUS_DECODE_ERROR
        error_text = F.col("text")
    else:
        base = document_text(docs.select(*keep, "content")).withColumn(
            "_decode_status",
            F.when(
                F.col("content").isNull() | F.exists("content", lambda p: p.isNull()), F.lit(STATUS_DECODE_ERROR)
            ).otherwise(F.lit(STATUS_OK)),
        )
        error = F.col("_decode_status") == STATUS_DECODE_ERROR
        error_text = F.col("text")
    seg = with_segments(base, mode=mode, years=years, text_col="text")
    error_segment = F.array(
        F.struct(F.lit(1).alias("segment_no"), F.lit(None).cast("timestamp_ntz").alias("timestamp"), error_text.alias("content"))
    ).cast(SEGMENT_TYPE)
    rows = explode_structs(
        seg, F.when(error, error_segment).otherwise(F.col("segments")), [*keep, "_decode_status"], "segment_no"
    )
    status = (
        F.when(F.col("_decode_status") == STATUS_DECODE_ERROR, F.lit(STATUS_DECODE_ERROR))
        .when(F.col("timestamp").isNotNull(), F.lit(STATUS_OK))
        .otherwise(F.lit(STATUS_NO_TIMESTAMP))
    )
    return rows.withColumn("status", status).select(*keep, "timestamp", "content", "segment_no", "status")


def chronology_order(prefix: str = "") -> list[Column]:
    """Order of the chronology: timestamp (nulls last), document id as text, segment number,
    content, then encounter and record number (nulls last)."""

    def c(name: str) -> Column:
        return F.col(prefix + name)

    return [
        c("timestamp").asc_nulls_last(),
        c("document_id").asc_nulls_last(),
        c("segment_no").asc_nulls_last(),
        c("content").asc_nulls_last(),
        c("encounter_id").asc_nulls_last(),
        c("mrn").asc_nulls_last(),
    ]
