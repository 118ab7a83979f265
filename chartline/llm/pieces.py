"""SentencePiece encoding and decoding with seeded merge-dropout.

Segmentation merges the best-ranked pair of neighbouring pieces first. With dropout, each
candidate merge is skipped or not by a hash of the text, the word's position in it and the key.
So a word is cut in other ways from place to place and under other keys, in the same ways in
every run, and all of them decode to the text itself.

A word's candidates are numbered as they come up, and the hash gives the numbers to skip. The
pieces follow from the word and these numbers, so they are held for the next word that skips the
same ones.
"""

from __future__ import annotations

import gc
import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartline.llm.flat import mix, pieces
from chartline.sources.tables import read_table

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
_MOST_VARIANTS = 800_000
#: Words up to this length are merged in arrays, so many together.
_WIDTH, _TOGETHER = 24, 8192
_NEVER = 1 << 40
_BATCH_BYTES = 4 << 20
_ALL = (1 << 64) - 1
_STEP = np.uint64(0x9E3779B97F4A7C15)

#: A word and the numbers of its skipped candidate merges.
Variant = tuple[str, tuple[int, ...]]


class PieceCoder:
    """Encodes texts with the pieces of a merge-type model.

    ``dropout`` is the share of candidate merges skipped and ``key`` picks which. Holds the ids
    and the number of candidates of the variants seen lately.
    """

    def __init__(self, model: bytes, dropout: float = 0.0, key: int = 0) -> None:
        import sentencepiece

        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [source.id_to_piece(i) for i in range(source.get_piece_size())]
        plain = [not (source.is_byte(i) or source.is_control(i) or source.is_unknown(i)) for i in range(len(names))]
        self.ids = {name: i for i, name in enumerate(names) if plain[i]}
        self.rank = {name: -source.get_score(i) for name, i in self.ids.items()}
        self.bytes = [source.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.out = [name.replace(SPACE, " ").encode() if plain[i] else b"" for i, name in enumerate(names)]
        for b, i in enumerate(self.bytes):
            self.out[i] = bytes([b])
        self.letters = np.full(0x110000, -1, np.int64)
        for name, i in self.ids.items():
            if len(name) == 1:
                self.letters[ord(name)] = i
        order = {name: k for k, name in enumerate(sorted(self.ids, key=self.rank.__getitem__))}
        halves = [(self.ids[n[:k]] << 16 | self.ids[n[k:]], order[n], i) for n, i in self.ids.items() for k in range(1, len(n)) if n[:k] in self.ids and n[k:] in self.ids]
        self.pairs = np.array(sorted(halves), np.int64).T.copy()
        inner = {c for name in self.ids if len(name) > 1 for c in name}
        alone = "".join(re.escape(c) for c in "\n\t\x00" if c not in inner)
        joined = any(SPACE in name.lstrip(SPACE) for name in self.ids)
        self.words = re.compile(".+" if joined else f"[{alone}]|{SPACE}*[^{SPACE}{alone}]+|{SPACE}+", re.S)
        self.dropout, self.key = dropout, key
        self.forget()

    def forget(self) -> None:
        """Hold nothing. Variants are numbered from 0; a word leads to the number of its variant without skips."""
        self.variants: list[Variant] = []
        self.coded: list[bytes] = []
        self.number: dict[str, int] = {}
        self.candidates = np.zeros(0, np.int64)
        self.used = np.zeros(0, np.uint64)
        self.long = np.zeros(0, bool)
        #: From each short variant's first place on, one place per candidate: the number of the variant that skips it next, or -1.
        self.first = np.zeros(0, np.int64)
        self.following = np.full(1 << 20, -1, np.int32)
        self.places = 0

    def merged(self, word: str, skips: tuple[int, ...] = ()) -> tuple[list[str], int]:
        """The word's pieces and number of candidates: an agenda of merges, best rank first, then leftmost.

        ``_learn_short`` does the same for many words at once.
        """
        n, seen, skipped = len(word), 0, set(skips)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda: list[tuple[float, int, int, int]] = []

        def propose(start: int, middle: int) -> None:
            nonlocal seen
            end = after[middle]
            rank = self.rank.get(word[start:end])
            if rank is not None:
                if seen not in skipped:
                    heapq.heappush(agenda, (rank, start, middle, end))
                seen += 1

        for i in range(n - 1):
            propose(i, i + 1)
        while agenda:
            _, start, middle, end = heapq.heappop(agenda)
            if after[start] != middle or after[middle] != end:
                continue
            after[start], after[middle] = end, -1
            if end < n:
                before[end] = start
                propose(start, end)
            if before[start] >= 0:
                propose(before[start], start)
        found, i = [], 0
        while i < n:
            found.append(word[i : after[i]])
            i = after[i]
        return found, seen

    def _spelt(self, variant: Variant) -> tuple[bytes, int]:
        """The ids and number of candidates of one variant; characters without a piece are spelt in bytes."""
        ids: list[int] = []
        found, seen = self.merged(*variant)
        for piece in found:
            known = self.ids.get(piece)
            ids += [known] if known is not None else [self.bytes[b] for b in piece.encode()]
        return np.array(ids, np.int32).tobytes(), seen

    def learn(self, variants: list[Variant]) -> np.ndarray:
        """Hold these new variants and give their numbers. Short words run their agendas side by side in arrays."""
        n = len(variants)
        coded, seen, used = [b""] * n, np.zeros(n, np.int64), np.full(n, _ALL, np.uint64)
        lengths = np.fromiter((len(word) for word, _ in variants), np.int64, n)
        plain = np.fromiter(("\0" not in word for word, _ in variants), bool, n) & (lengths <= _WIDTH)
        for i in np.flatnonzero(~plain).tolist():
            coded[i], seen[i] = self._spelt(variants[i])
        short = np.argsort(np.where(plain, lengths, _NEVER), kind="stable")[: plain.sum()]
        for low in range(0, len(short), _TOGETHER):
            part = short[low : low + _TOGETHER]
            found, seen[part], used[part] = self._learn_short([variants[i] for i in part.tolist()])
            for i, ids in zip(part.tolist(), found, strict=True):
                coded[i] = ids
        return self._hold(variants, coded, seen, used, lengths > _WIDTH)

    def repeat(self, variants: list[Variant], alike: np.ndarray) -> np.ndarray:
        """Hold new variants that come out like these numbers."""
        coded = [self.coded[i] for i in alike.tolist()]
        return self._hold(variants, coded, self.candidates[alike], self.used[alike], self.long[alike])

    def _hold(self, variants: list[Variant], coded: list[bytes], seen: np.ndarray, used: np.ndarray, long: np.ndarray) -> np.ndarray:
        start = len(self.variants)
        self.variants += variants
        self.coded += coded
        ends = self.places + np.cumsum(np.where(long, 0, seen))
        self.first = np.r_[self.first, self.places, ends[:-1]] if len(ends) else self.first
        self.places = int(ends[-1]) if len(ends) else self.places
        if self.places > len(self.following):
            self.following = np.r_[self.following, np.full(self.places, -1, np.int32)]
        self.candidates, self.used, self.long = np.r_[self.candidates, seen], np.r_[self.used, used], np.r_[self.long, long]
        return np.arange(start, len(self.variants))

    def _candidates(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and id of the merge of each pair of pieces; the rank is ``_NEVER`` without one."""
        keys = left << 16 | right
        at = np.minimum(np.searchsorted(self.pairs[0], keys), len(self.pairs[0]) - 1)
        fits = (self.pairs[0][at] == keys) & (left >= 0) & (right >= 0)
        return np.where(fits, self.pairs[1][at], _NEVER), self.pairs[2][at]

    def _learn_short(self, variants: list[Variant]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """The ids, numbers of candidates and merged candidates for words of rising length: each round does every word's best merge."""
        words = [word for word, _ in variants]
        n, width, most = len(words), len(words[-1]), max(len(skips) for _, skips in variants)
        skipped = np.array([skips + (-1,) * (most - len(skips)) for _, skips in variants], np.int64).reshape(n, most)
        seen, used = np.zeros(n, np.int64), np.zeros(n, np.uint64)
        codes = np.array(words, f"<U{width}").view(np.uint32).reshape(n, width)
        ids = np.full((n, width + 1), -1, np.int64)
        ids[:, :-1] = self.letters[codes]
        after = np.tile(np.arange(1, width + 2), (n, 1))
        before = np.tile(np.arange(-1, width), (n, 1))
        rank, merged = np.full((n, width), _NEVER), np.zeros((n, width), np.int64)
        number = np.zeros((n, width), np.int64)

        def propose(row: np.ndarray, start: np.ndarray) -> None:
            middle = after[row, start]
            found, piece = self._candidates(ids[row, start], ids[row, np.minimum(middle, width)])
            fits = found < _NEVER
            if most:
                found = np.where((skipped[row] == seen[row, None]).any(1), _NEVER, found)
            number[row, start] = seen[row]
            seen[row] += fits
            rank[row, start], merged[row, start] = found, piece

        found, piece = self._candidates(ids[:, : width - 1], ids[:, 1:width])
        fits = found < _NEVER
        place = np.cumsum(fits, 1) - fits
        for skip in skipped.T:
            found[place == skip[:, None]] = _NEVER
        rank[:, :-1], merged[:, :-1], number[:, :-1], seen = found, piece, place, fits.sum(1)
        row = np.arange(n)
        while len(row):
            start = rank[row].argmin(1)
            live = rank[row, start] < _NEVER
            row, start = row[live], start[live]
            used[row] |= np.uint64(1) << np.minimum(number[row, start], 63).astype(np.uint64)
            middle = after[row, start]
            end = after[row, middle]
            ids[row, start], ids[row, middle] = merged[row, start], -1
            rank[row, middle] = _NEVER
            after[row, start], before[row, np.minimum(end, width)] = end, start
            propose(row, start)
            inner = before[row, start] >= 0
            propose(row[inner], before[row, start][inner])
        unknown = ((self.letters[codes] < 0) & (codes > 0)).any(1)
        left = ids[:, :-1] >= 0
        flat = ids[:, :-1][left].astype(np.int32).tobytes()
        ends = (np.cumsum(left.sum(1)) * 4).tolist()
        coded = [flat[low:high] for low, high in zip([0, *ends], ends)]
        for i in np.flatnonzero(unknown).tolist():
            coded[i], seen[i] = self._spelt(variants[i])
            used[i] = _ALL
        return coded, seen, used

    def _gaps(self, streams: np.ndarray, turn: np.ndarray) -> np.ndarray:
        """How many candidates are kept before the next skipped one, each being skipped by the same chance."""
        chance = ((mix(streams + turn * _STEP) >> np.uint64(11)) + 0.5) / (1 << 53)
        return np.minimum(np.log(chance) / np.log1p(-self.dropout), _NEVER).astype(np.int64)

    def _varied(self, numbers: np.ndarray, streams: np.ndarray) -> np.ndarray:
        """The variant of each word, given the words' numbers without skips and a hash of each word's place."""
        numbers, place, turn = numbers.copy(), np.arange(len(numbers)), np.zeros(1, np.uint64)
        skip = self._gaps(streams, turn)
        while True:
            hit = skip < self.candidates[numbers[place]]
            place, skip = place[hit], skip[hit]
            if not turn[0]:
                # Long words seldom skip the same candidates twice, so all their skips are drawn at once.
                long = self.long[numbers[place]]
                wanted = []
                for at in place[long].tolist():
                    word = self.variants[numbers[at]][0]
                    skips = np.cumsum(self._gaps(streams[at : at + 1], np.arange(3 * len(word), dtype=np.uint64)) + 1) - 1
                    wanted.append((word, tuple(skips[skips < 3 * len(word)].tolist())))
                numbers[place[long]] = self.learn(wanted)
                place, skip = place[~long], skip[~long]
            if not len(place):
                return numbers
            slot = self.first[numbers[place]] + skip
            missing = self.following[slot] < 0
            new, at = np.unique(slot[missing], return_index=True)
            parent, skipped = numbers[place[missing][at]], skip[missing][at]
            # A candidate that is never merged changes nothing when it is skipped.
            idle = (self.used[parent] >> np.minimum(skipped, 63).astype(np.uint64)) & np.uint64(1) == 0
            for part in (idle, ~idle):
                pairs = zip(parent[part].tolist(), skipped[part].tolist(), strict=True)
                wanted = [(word, (*skips, k)) for i, k in pairs for word, skips in [self.variants[i]]]
                held = self.repeat(wanted, parent[part]) if part is idle else self.learn(wanted)
                self.following[new[part]] = held
            numbers[place] = self.following[slot]
            turn += np.uint64(1)
            skip = skip + 1 + self._gaps(streams[place], turn)

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as 32-bit integers. A literal word mark is spelt in bytes."""
        mark = np.array([self.bytes[b] for b in SPACE.encode()], np.int32).tobytes()
        parts = [[self.words.findall(p.replace(" ", SPACE)) for p in (" " + t).split(SPACE)] if t else [] for t in texts]
        if len(self.variants) > _MOST_VARIANTS:
            self.forget()
        counts = [sum(map(len, part)) for part in parts]
        flat = [w for part in parts for words in part for w in words]
        new = list(set(flat).difference(self.number))
        self.number.update(zip(new, self.learn([(word, ()) for word in new]).tolist(), strict=True))
        numbers = np.fromiter(map(self.number.__getitem__, flat), np.int64, len(flat))
        if self.dropout:
            hashes = [blake2b(f"{self.key} {text}".encode(), digest_size=8).digest() for text in texts]
            position = np.arange(len(flat)) - np.repeat(np.cumsum([0, *counts])[:-1], counts)
            streams = mix(np.repeat(np.frombuffer(b"".join(hashes), np.uint64), counts) + position.astype(np.uint64) * _STEP)
            numbers = self._varied(numbers, streams)
        coded = map(self.coded.__getitem__, numbers.tolist())
        return [mark.join([b"".join(islice(coded, len(words))) for words in part]) for part in parts]

    def decode(self, ids: np.ndarray) -> str:
        """The text of these ids, without the space put before the first word."""
        return b"".join(map(self.out.__getitem__, ids.tolist())).decode()[1:]


@lru_cache(maxsize=1)
def _coder(path: str, dropout: float, key: int) -> PieceCoder:
    """The coder of this Python worker, which goes on with what it holds from task to task."""
    with open(path, "rb") as f:
        return PieceCoder(f.read(), dropout, key)


def _coded(file: str, dropout: float, key: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(SparkFiles.get(file), dropout, key)
        for batch in pieces(batches, "text", _BATCH_BYTES):
            texts = batch.column("text").fill_null("").to_pylist()
            # The held variants are many and in no cycles, so a search for cycles amid them is wasted.
            gc.disable()
            try:
                coded = [np.frombuffer(ids, np.int32) for ids in coder.encode_all(texts)]
            finally:
                gc.enable()
            lossless = [coder.decode(ids) == t for ids, t in zip(coded, texts, strict=True)]
            sizes = np.array([len(ids) for ids in coded], np.int64)
            offsets = pa.array(np.r_[0, np.cumsum(sizes)], pa.int32())
            lists = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(coded)))
            columns = [batch.column("doc_id"), pa.array(sizes), lists, pa.array(lossless)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids", "lossless"])

    return run


def encoded_documents(
    docs: DataFrame, model: str, dropout: float = 0.1, key: int = 0, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Every document as piece ids: ``(doc_id, n_tokens, ids, lossless)``.

    ``model`` is the path of a merge-type SentencePiece model with byte pieces; Spark hands the
    file to the executors. A word is cut anew at each place of each text. ``lossless`` says that the ids were
    decoded and gave the text again. Null and empty texts have no ids. Each row is coded alone,
    so repeated rows give equal rows.
    """
    docs.sparkSession.sparkContext.addFile(model)
    kind = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    schema = f"doc_id {kind}, n_tokens bigint, ids array<int>, lossless boolean"
    return rows.mapInArrow(_coded(os.path.basename(model), dropout, key), schema)


def tokenizer_file() -> str:
    """The model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's piece ids, with a tenth of the merges skipped."""
    return encoded_documents(read_table(spark, folder, "documents"), tokenizer_file())
