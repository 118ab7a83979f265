"""Case sources: their texts rebuild the chronology and none is longer or shorter than it should be."""

from itertools import groupby, pairwise

import pytest
from chartline.plans import chronology as jobs


def texts_by_encounter(df):
    rows = sorted(df.collect(), key=lambda row: (row.encounter_id, row.part_no))
    found = {encounter: list(part) for encounter, part in groupby(rows, key=lambda row: row.encounter_id)}
    for part in found.values():
        assert [row.part_no for row in part] == list(range(1, len(part) + 1))
    return {encounter: [row.text for row in part] for encounter, part in found.items()}


def source_of(rows):
    """The lines of chronology rows, encounter by encounter."""
    source = {}
    for row in sorted(rows, key=lambda r: (r.timestamp is None, r.timestamp, r.document_id, r.segment_no) if r.timestamp else (True, r.document_id, r.segment_no)):
        time = row.timestamp.strftime("%Y-%m-%d %H:%M:%S") if row.timestamp else "unclear"
        content = (row.content or "").replace("\n", " ").replace("\r", " ")
        source.setdefault(row.encounter_id, []).append(f"{time} [{row.document_id}] {content}\n")
    return source


def check_laws(texts, lines, limit):
    assert "".join(texts) == "".join(lines)
    assert all(0 < len(text) <= limit for text in texts)
    assert all(len(a) + len(b) > limit for a, b in pairwise(texts))
    ends, at = set(), 0
    inside = set()
    for line in lines:
        inside |= set(range(at + 1, at + len(line))) if len(line) <= limit else set()
        at += len(line)
    at = 0
    for text in texts:
        at += len(text)
        ends.add(at)
    assert not ends & inside


@pytest.mark.parametrize("limit", [150, 1000, 20_000])
def test_whole_chronology(spark, sf0001, limit):
    rows = jobs.chronology_of(jobs.latest_document_revisions_job(spark, sf0001)).where("encounter_id is not null").collect()
    source = source_of(rows)
    texts = texts_by_encounter(jobs.pack_case_prompts_job(spark, sf0001, limit=limit))
    assert texts.keys() == source.keys()
    for encounter, lines in source.items():
        check_laws(texts[encounter], lines, limit)
