"""A research copy of documents, without the names and numbers of patients and clinicians."""

from __future__ import annotations

import hmac
from collections.abc import Iterable, Iterator
from itertools import groupby

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartline.functions.text import joined_text, strip_ws
from chartline.operators.reports import HEADER_LABELS, has_label, label_regex
from chartline.operators.retrieval import ship_library

#: Header fields whose values name a person.
PERSONAL = ("name", "mrn", "id_no", "dob", "physician")
REMOVED = "[REMOVED]"

#: Documents that one task masks with one list of identifiers.
_TOGETHER = 2000


def _identifiers(text: str) -> Column:
    """All values with a personal label in a text, and the row's own record number and author."""
    labels = [label for field, label in HEADER_LABELS if field in PERSONAL]
    none = F.array().cast("array<string>")

    def labelled(text: Column) -> Column:
        found = (F.when(has_label(text, label), F.regexp_extract_all(text, F.lit(label_regex(label)), 1)) for label in labels)
        return F.flatten(F.array(*(F.coalesce(values, none) for values in found)))

    # As the argument of a function, the text is put together once, not once for each label.
    values = F.transform(F.flatten(F.transform(F.array(text), labelled)), lambda v: F.regexp_replace(strip_ws(v), r"\.$", ""))
    values = F.concat(values, F.array(*(F.coalesce(strip_ws(name), F.lit("")) for name in ("mrn", "author"))))
    return F.array_distinct(F.filter(values, lambda value: strip_ws(value) != ""))


def _folded(text: str) -> str:
    """Lower case, character by character, so that places stay."""
    lower = text.lower()
    return lower if len(lower) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


class Masker:
    """Finds many identifiers in one pass over a text."""

    def __init__(self, identifiers: Iterable[str]) -> None:
        self.names = ahocorasick.Automaton()
        for name in set(map(_folded, identifiers)):
            self.names.add_word(name, len(name))
        if len(self.names):
            self.names.make_automaton()

    def masked(self, text: str) -> str:
        """The text with each whole occurrence replaced; overlapping ones are replaced together."""
        spans: list[list[int]] = []
        if len(self.names):
            for last, length in self.names.iter(_folded(text)):
                start, end = last - length + 1, last + 1
                if (start and _is_word(text[start - 1])) or (end < len(text) and _is_word(text[end])):
                    continue
                while spans and spans[-1][1] > start:
                    start = min(start, spans.pop()[0])
                spans.append([start, end])
        parts, at = [], 0
        for start, end in spans:
            parts += [text[at:start], REMOVED]
            at = end
        return "".join(parts) + text[at:]


def _is_word(character: str) -> bool:
    return character.isalpha() or character.isdecimal()


def _masked_rows(secret: bytes):
    def key(value: str | None) -> str | None:
        return None if value is None else hmac.new(secret, value.encode(), "sha256").hexdigest()

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            yield from batch.to_pylist()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["document_key", "patient_key", "encounter_key", "doc_type", "text"]
        for (encounter, _), group in groupby(rows(batches), key=lambda row: (row["encounter"], row["part"])):
            known, masker, found = [], None, []
            for row in group:
                if row["identifier"] is not None:
                    known.append(row["identifier"])
                    continue
                if encounter is None:
                    masker = Masker(row["own"])
                masker = masker or Masker(known)
                text = None if row["text"] is None else masker.masked(row["text"])
                found.append((key(row["document_id"]), key(row["mrn"]), key(row["encounter"] or row["encounter_id"]), row["doc_type"], text))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(column, pa.string()) for column in zip(*found, strict=True)], names)

    return run


def deidentified(docs: DataFrame, secret: bytes) -> DataFrame:
    """``(document_key, patient_key, encounter_key, doc_type, text)`` for each row of ``docs``.

    What is labelled as a person's name or number in any document of an encounter, and its rows'
    record numbers and authors, is replaced in all of its documents, whatever the case. Rows without an
    encounter are masked by their own values. Keys are made with ``secret``: with the same secret, equal
    ids have equal keys in every run; without it, no key can be traced to an id by trying ids.

    The documents of a large encounter are dealt over several tasks, each with all its identifiers.
    """
    ship_library()
    encounter = strip_ws("encounter_id")
    rows = docs.select("document_id", "mrn", "encounter_id", "doc_type", "author", joined_text("content").alias("text"))
    rows = rows.withColumn("encounter", F.when(encounter != "", encounter)).withColumn("own", _identifiers("text")).drop("author")
    parts = rows.where("encounter is not null").groupBy("encounter").agg(F.ceil(F.count("*") / _TOGETHER).cast("int").alias("parts"))
    # Plain explode would find all identifiers of a row another time, to leave out rows without any.
    names = rows.where("encounter is not null").select("encounter", F.explode_outer("own").alias("identifier"))
    names = names.where("identifier is not null").distinct().join(parts, "encounter")
    names = names.select("encounter", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "identifier")
    part = F.pmod(F.xxhash64("document_id", "text"), F.coalesce("parts", F.lit(200))).cast("int")
    dealt = rows.join(parts, "encounter", "left").withColumn("part", part).drop("parts")
    dealt = dealt.withColumn("own", F.when(F.col("encounter").isNull(), F.col("own")))
    both = dealt.unionByName(names, allowMissingColumns=True)
    both = both.repartition("encounter", "part").sortWithinPartitions("encounter", "part", F.col("identifier").isNull())
    return both.mapInArrow(_masked_rows(secret), "document_key string, patient_key string, encounter_key string, doc_type string, text string")
