"""Secrets in texts: three fixed patterns, and a network for what they miss.

A character network learns how secrets look from the patterns' findings and from generated ones of
other formats, set into the texts' own prose, against long tokens of harmless kinds: numbers, mail
addresses, paths and words. Long tokens of no known kind teach it nothing, as they may be secrets.
All findings teach it: tasks train it on their parts of them side by side, and the means of the
trained weights are where the next round starts. It adds tokens that no pattern covers. Its threshold
is the highest that still finds the wanted share of held-out secrets.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterator
from copy import deepcopy

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartline.llm.character_net import CharacterNet, encode
from chartline.llm.flat import pieces
from chartline.llm.tables import saved
from chartline.sources.tables import read_table

KINDS = ("assign", "access", "hex", "learned")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_NAMES = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{16,}")
#: Words of one case and numbers, joined as in paths, names and dates.
_HARMLESS = re.compile(r"[+/_.=-]*(?:(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)(?:[+/_.=-]+|\Z))*")
_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_ALL = _LETTERS + "0123456789"
#: Starts, characters and lengths of secrets that carry no telling name before them.
_FORMATS = (
    ("ghp_", _ALL, 36), ("sk_live_", _ALL, 24), ("xoxb-", _ALL + "-", 48), ("AIza", _ALL + "_-", 35), ("glpat-", _ALL + "_-", 20),
    ("npm_", _ALL, 36), ("eyJ", _ALL + "_-.", 120), ("", _ALL + "+/", 40), ("", _ALL, 24), ("", _LETTERS, 32),
)
BEFORE, INSIDE, AFTER = 32, 48, 16
#: Examples that one task trains the network on, and how often the tasks' weights are averaged.
TOGETHER, ROUNDS = 10_000, 6

Span = tuple[int, int, int]


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, as (start, kind, end) in order."""
    found = []
    lowered = text.lower()
    if any(name in lowered for name in _NAMES):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def windows(before: str, token: str, after: str) -> list[str]:
    """The token in overlapping parts, each between the texts before and after the token."""
    before, after = before[-BEFORE:].rjust(BEFORE), after[:AFTER].ljust(AFTER)
    last = max(0, len(token) - INSIDE)
    return [(before + token[at : at + INSIDE].ljust(INSIDE) + after).replace("\0", " ") for at in [*range(0, last, INSIDE // 2), last]]


def candidates(text: str, known: list[Span]) -> Iterator[tuple[int, int, bool]]:
    """Long tokens: start, end, and whether a pattern covers them."""
    for match in _CANDIDATE.finditer(text):
        start, end = match.span()
        yield start, end, any(a < end and start < b for a, _, b in known)


def _findings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text"):
        rows = set()
        for text in batch.column("text").to_pylist():
            for start, end, known in candidates(text, pattern_spans(text)) if text else ():
                mail = "@" in (text[start - 1 : start], text[end : end + 1])
                if known or mail or _HARMLESS.fullmatch(text, start, end):
                    found = windows(text[max(0, start - BEFORE) : start], text[start:end], text[end : end + AFTER])
                    rows |= {(window, int(known)) for window in (found[:1] if known else found)}
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*sorted(rows), strict=True)], ["window", "label"])


def generated_secret(context: str) -> str:
    """A generated secret in the place of this window's token, one in three at the end of a path. It follows from the window."""
    chance = random.Random(context)
    before, after = context[:BEFORE], context[BEFORE + INSIDE :]
    start, letters, length = chance.choice(_FORMATS)
    secret = start + "".join(chance.choices(letters, k=length))
    if chance.randrange(3):
        return chance.choice(windows(before, secret, after))
    return windows(before, "/srv/data/files/" * 3 + secret, after)[-1]


def generated_harmless() -> list[str]:
    """Windows of long tokens that are no secrets: paths, names, dates, versions and numbers. They are the
    same for all texts, so that a network is trained however few such tokens these hold."""
    chance, found = random.Random(8), []
    for i in range(600):
        words = ["".join(chance.choices("aeioulnrstdmkp", k=chance.randint(2, 9))) for _ in range(8)]
        numbers = [str(chance.randrange(10 ** chance.randint(1, 8))) for _ in range(8)]
        parts = (words, numbers, [x for pair in zip(words, numbers, strict=True) for x in pair], [word.title() for word in words])[i % 4]
        token = chance.choice("/._-+").join(parts)[: chance.randint(16, 60)]
        found.append(windows(" ".join(words[::-1]) + " ", token, chance.choice((" ", ".", ", ", "\n")) + " ".join(words)))
    return [window for part in found for window in part]


def _with_secrets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        harmless = batch.filter(pc.equal(batch.column("label"), 0)).column("window").to_pylist()
        made = pa.array([generated_secret(window) for window in harmless], pa.string())
        yield batch
        yield pa.RecordBatch.from_arrays([made, pa.array(np.ones(len(made), np.int64))], ["window", "label"])


def training_examples(docs: DataFrame) -> DataFrame:
    """``(window, label, held)``: all distinct findings in the texts, generated harmless tokens, and a generated
    secret in the place of each harmless one. A quarter is ``held`` out of the training."""
    schema = "window string, label bigint"
    found = docs.select("text").mapInArrow(_findings, schema)
    harmless = docs.sparkSession.createDataFrame([(window, 0) for window in generated_harmless()], schema)
    examples = found.unionByName(harmless).distinct().mapInArrow(_with_secrets, schema)
    return examples.withColumn("held", F.pmod(F.xxhash64("window", F.lit("held")), F.lit(4)) == 0)


def _trained(net: CharacterNet, share: float):
    def run(part: pa.Table) -> pa.Table:
        part = part.sort_by([("window", "ascending"), ("label", "ascending")])
        codes = encode(part.column("window").to_pylist(), BEFORE + INSIDE + AFTER)
        own = deepcopy(net)
        own.fit(codes, part.column("label").to_numpy().astype(float), share, epochs=2)
        return pa.table({"part": part.column("part")[:1], "examples": [len(codes)], "weights": [own.flat()]})

    return run


def _scores(net: CharacterNet):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = net.scores(encode(batch.column("window").to_pylist(), BEFORE + INSIDE + AFTER))
            score = np.floor(np.clip(scores, -30, 30) * 100).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(score)], ["label", "score"])

    return run


def train_detector(docs: DataFrame, recall: float = 0.98) -> tuple[CharacterNet, float]:
    """The network and its threshold, from all :func:`training_examples`.

    Those held out calibrate it and set the threshold; their scores are counted in hundredths.
    """
    examples = saved(training_examples(docs), "secret-examples")
    training, held = examples.where("not held"), examples.where("held")
    counts = dict(training.groupBy("label").count().collect())
    total = sum(counts.values())
    count = -(-total // TOGETHER)
    part = F.pmod(F.xxhash64("window", "label"), F.lit(count)).alias("part")
    # With a count of its own, the few bytes of the examples are not joined into one long task.
    parts = training.select("window", "label", part).repartition(count, "part").groupBy("part")
    net = CharacterNet((BEFORE, BEFORE + INSIDE))
    for _ in range(ROUNDS):
        rows = parts.applyInArrow(_trained(net, counts[1] / total), "part bigint, examples bigint, weights array<double>").collect()
        rows.sort()
        net.load(np.average([row.weights for row in rows], axis=0, weights=[row.examples for row in rows]))
    scored = held.mapInArrow(_scores(net), "label bigint, score bigint").groupBy("score", "label").count().collect()
    score, label, count = np.array(sorted(scored), float).T
    net.calibrate(score / 100, label, count)
    secret = label > 0
    passed = np.cumsum(count[secret])
    lowest = score[secret][np.searchsorted(passed, int((1 - recall) * passed[-1]), side="right")] / 100
    return net, float(max(net.calibrated(lowest), 0.5))


def _all_spans(texts: list[str], detector) -> list[tuple[list[Span], list[Span]]]:
    """For each text the patterns' spans, and these with the network's in order."""
    known = [pattern_spans(text) for text in texts]
    rows = [(i, start, end) for i, text in enumerate(texts) for start, end, covered in candidates(text, known[i]) if not covered]
    whole = [list(spans) for spans in known]
    if rows:
        net, threshold = detector
        parts = [windows(texts[i][max(0, start - BEFORE) : start], texts[i][start:end], texts[i][end : end + AFTER]) for i, start, end in rows]
        scores = net.probability(encode([window for part in parts for window in part], BEFORE + INSIDE + AFTER))
        highest = np.maximum.reduceat(scores, np.cumsum([0, *map(len, parts)])[:-1])
        for (i, start, end), secret in zip(rows, (highest >= threshold).tolist(), strict=True):
            if secret:
                whole[i].append((start, 3, end))
    return [(base, sorted(spans)) for base, spans in zip(known, whole, strict=True)]


def _named(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _found(detector):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["n_assign", "n_access", "n_hex", "base_sha256", "spans"]
        for batch in pieces(batches, "text"):
            texts = batch.column("text").fill_null("").to_pylist()
            rows = []
            for base, spans in _all_spans(texts, detector.value):
                counts = [sum(kind == k for _, kind, _ in base) for k in range(3)]
                rows.append((*counts, hashlib.sha256(_named(base).encode()).hexdigest(), _named(spans)))
            columns = [pa.array(x) for x in zip(*rows, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", *names])

    return run


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of every document: ``(doc_id, n_assign, n_access, n_hex, base_sha256, spans)``.

    ``spans`` lists ``kind:start:end`` in characters by start; kind ``learned`` is the
    network's. The counts and the digest cover only the patterns' spans. Null and empty texts
    have none; each row is searched alone, so repeated rows give equal rows.
    """
    detector = docs.sparkSession.sparkContext.broadcast(train_detector(docs))
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string"
    return docs.select("doc_id", "text").mapInArrow(_found(detector), schema)


def without_spans(text: str, spans: list[Span], mark: str) -> str:
    """The text with each run of overlapping spans replaced by the mark."""
    kept, end = [], 0
    for start, _, stop in spans:
        if start >= end:
            kept += [text[end:start], mark]
        end = max(end, stop)
    return "".join([*kept, text[end:]])


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The same rows and columns, with every secret in ``text`` replaced by ``mark``."""
    detector = docs.sparkSession.sparkContext.broadcast(train_detector(docs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            texts = batch.column("text").to_pylist()
            spans = _all_spans([t or "" for t in texts], detector.value)
            clean = [t and without_spans(t, found, mark) for t, (_, found) in zip(texts, spans, strict=True)]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "text", pa.array(clean, pa.string()))

    return docs.mapInArrow(run, docs.schema)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets found in every document."""
    return find_secrets(read_table(spark, folder, "documents"))
