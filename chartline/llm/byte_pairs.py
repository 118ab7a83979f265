"""Byte-level BPE encoding that can go on from, or change, what is already encoded.

A sequence of tokens is the encoding of its bytes if every two neighbours are the encoding of
theirs. So each prefix of a word has one token that can stand last: the one that ends there and
fits the last token of what is before it. These tokens, one a byte, are all there is to store.
Walking back from the end gives the encoding; more bytes add entries and change none; after an
edit only entries near it are found anew.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import cache
from itertools import pairwise
from struct import Struct

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartline.llm.flat import pieces
from chartline.sources.tables import read_table

#: The split pattern that belongs to the ranks: words, numbers, signs and white space apart.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"

#: A word can depend on so many characters after it: the two letters after an apostrophe.
_LOOKAHEAD = 2
#: So many words and units are held.
_MOST = 300_000
_NEXT = 1 << 32
_PACKED = [Struct(f"<{n}I") for n in range(32)]
_BATCH_BYTES = 4 << 20


class PairCoder(dict):
    """Encodes words by a table of ranks: ``{token's bytes: rank}``, the rank being its id.

    Holds for the pairs of tokens met so far whether they are the encoding of their bytes.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.out = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.out[rank] = token
        self.longest = max(map(len, ranks))
        self.words: dict[bytes, bytes] = {}
        self.units: dict[bytes, bytes | None] = {}
        self.older: dict[bytes, bytes | None] = {}

    @classmethod
    def from_file(cls, path: str) -> PairCoder:
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def merged(self, word: bytes) -> list[int]:
        """The encoding by its definition: join the two neighbours of lowest rank, leftmost first."""
        parts = [word[i : i + 1] for i in range(len(word))]
        while True:
            joins = [(self.ranks[a + b], i) for i, (a, b) in enumerate(pairwise(parts)) if a + b in self.ranks]
            if not joins:
                return [self.ranks[part] for part in parts]
            i = min(joins)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def __missing__(self, pair: int) -> bool:
        left, right = divmod(pair, _NEXT)
        fits = self[pair] = self.merged(self.out[left] + self.out[right]) == [left, right]
        return fits

    def extend(self, last: list[int], word: bytes, old: list[int] | None = None, same: int = 0) -> None:
        """Add to ``last``, the last tokens of the first prefixes of ``word``, those of the others.

        ``old`` may hold the last tokens of another word that ends in the same ``same`` bytes.
        Once as many entries as the longest token has bytes agree, the rest is taken over.
        """
        ranks, agreed = self.ranks.get, 0
        size = len(self.out[last[-1]]) if last else 0
        for end in range(len(last) + 1, len(word) + 1):
            # One token alone can stand last. Mostly it is the one before, grown by a byte.
            start = end - 1 - size
            token = ranks(word[start:end])
            if token is None or (start and not self[last[start - 1] * _NEXT + token]):
                for start in range(end - 1, -1, -1):
                    token = ranks(word[start:end])
                    if token is not None and (not start or self[last[start - 1] * _NEXT + token]):
                        break
            last.append(token)
            size = end - start
            if old is not None:
                left = len(word) - end
                agreed = agreed + 1 if left < len(old) and old[-1 - left] == token else 0
                if agreed >= self.longest and left <= same:
                    last += old[len(old) - left :]
                    return

    def tokens(self, last: list[int]) -> list[int]:
        """The encoding that the last tokens of all prefixes lead to."""
        found, end = [], len(last)
        while end:
            found.append(last[end - 1])
            end -= len(self.out[found[-1]])
        return found[::-1]

    def word(self, word: bytes) -> bytes:
        """The ids of a word as 32-bit integers; those of words met lately are held."""
        ids = self.words.get(word)
        if ids is None:
            last: list[int] = []
            self.extend(last, word)
            tokens = self.tokens(last)
            ids = self.words[word] = _PACKED[len(tokens)].pack(*tokens) if len(tokens) < len(_PACKED) else np.array(tokens, "<u4").tobytes()
        return ids

    def learn(self, units: set[bytes]) -> None:
        """Hold the ids of these units, which follow a space; of none if the space is not alone."""
        if len(self.words) > _MOST:
            self.words = {}
        for unit in units:
            if unit in self.older:
                self.units[unit] = self.older[unit]
                continue
            text = unit.decode()
            alone = text and not text[0].isspace() and not text[-1].isspace()
            self.units[unit] = b"".join([self.word(word.encode()) for word in _WORDS.findall(" " + text)]) if alone else None

    def encode_all(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text as 32-bit integers, lowest byte first.

        A single space always starts a word. So texts are cut there first, and the units between
        are split into words once for all their places. Texts with other spaces are split whole.
        """
        if len(self.units) > _MOST:
            self.older, self.units = self.units, {}
        coded = []
        for text in texts:
            first, *units = text.split(b" ")
            self.learn(set(units).difference(self.units))
            ids = list(map(self.units.__getitem__, units))
            if None in ids or (units and (first.decode()[-1:] or " ").isspace()):
                first, ids = text, []
            coded.append(b"".join([self.word(word.encode()) for word in _WORDS.findall(first.decode())] + ids))
        return coded

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.out.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_WORDS = regex.compile(PATTERN)


def _alike(a: bytes, b: bytes) -> int:
    """How many bytes both start with."""
    n = min(len(a), len(b))
    different = np.flatnonzero(np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n))
    return int(different[0]) if len(different) else n


class EncodedText:
    """A text kept encoded while it grows and changes."""

    def __init__(self, coder: PairCoder, text: str = "") -> None:
        self.coder, self.text = coder, ""
        self.starts: list[int] = []
        self.words: list[tuple[bytes, list[int]]] = []
        self.append(text)

    @property
    def ids(self) -> list[int]:
        return [token for _, last in self.words for token in self.coder.tokens(last)]

    def append(self, text: str) -> None:
        self.replace(len(self.text), len(self.text), text)

    def replace(self, start: int, end: int, new: str) -> None:
        """Put ``new`` in the place of the characters from ``start`` to ``end``.

        Words are split anew from the first one that the change can reach to the first behind it
        that starts where one did before. A changed word goes on from what it shares with the old.
        """
        moved = len(new) - (end - start)
        kept = max(0, bisect_right(self.starts, start - _LOOKAHEAD) - 1)
        self.text = self.text[:start] + new + self.text[end:]
        starts, words, rest = self.starts[:kept], self.words[:kept], len(self.starts)
        for match in _WORDS.finditer(self.text, self.starts[kept] if self.starts else 0):
            at = match.start() - moved
            same = bisect_left(self.starts, max(at, end))
            if same < len(self.starts) and self.starts[same] == at:
                rest = same
                break
            word, last = match[0].encode(), []
            old, before = self.words[len(words)] if len(words) < len(self.words) else (b"", [])
            last = before[: _alike(word, old)]
            self.coder.extend(last, word, before, _alike(word[::-1], old[::-1]))
            starts.append(match.start())
            words.append((word, last))
        self.starts = starts + [at + moved for at in self.starts[rest:]]
        self.words = words + self.words[rest:]


@cache
def _coder(path: str) -> PairCoder:
    """One coder for all tasks of a Python process."""
    return PairCoder.from_file(path)


def _encoded(file: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(SparkFiles.get(file))
        for batch in pieces(batches, "text", _BATCH_BYTES):
            ids = coder.encode_all(batch.column("text").fill_null("").cast(pa.binary()).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return run


def _decoded(file: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(SparkFiles.get(file))
        for batch in pieces(batches, "ids", _BATCH_BYTES):
            ids = batch.column("ids").fill_null(b"")
            text = pa.array(map(coder.decode, ids.to_pylist()), pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, text], [*batch.schema.names, "decoded"])

    return run


def encoded_documents(docs: DataFrame, ranks: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's token ids: ``(doc_id, ids)``, 32 bits each, lowest byte first.

    ``ranks`` is the path of a file of tokens and ranks; Spark hands it to the executors. Null
    and empty texts have no ids. Texts of any length are encoded whole, each alone in its row:
    repeated rows give equal rows, other columns of ``docs`` are ignored, an empty table gives none.
    """
    docs.sparkSession.sparkContext.addFile(ranks)
    kind = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(_encoded(os.path.basename(ranks)), f"doc_id {kind}, ids binary")


def decoded_documents(encoded: DataFrame, ranks: str) -> DataFrame:
    """The result of ``encoded_documents`` with the bytes that the ids stand for as ``decoded``."""
    encoded.sparkSession.sparkContext.addFile(ranks)
    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(_decoded(os.path.basename(ranks)), f"doc_id {kind}, ids binary, decoded binary")


def token_digests(docs: DataFrame, ranks: str) -> DataFrame:
    """How many tokens each document has, with digests of its ids and of what they decode to:
    ``(doc_id, n_tokens, ids_sha256, decoded_sha256)``, to compare encodings of whole corpora."""
    return decoded_documents(encoded_documents(docs, ranks), ranks).select(
        "doc_id",
        F.expr("cast(octet_length(ids) div 4 as bigint)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def ranks_file() -> str:
    """The ranks in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in byte-level tokens, and back."""
    return token_digests(read_table(spark, folder, "documents"), ranks_file())
