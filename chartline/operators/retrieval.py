"""Question answering over encounters: validation, embedding, nearest-neighbour search,
context and message building, and answer generation.

Search is exact and partitioned by encounter. An encounter's index vectors are packed into
blocks of bounded size, and so are its requests; each block of requests meets only the blocks
of its own encounter, is compared with one by a matrix product and keeps that block's best
``k``. The best of the blocks are merged with a ranking window that Spark limits per partition
before the shuffle. No (question, chunk) pair becomes a row, and a large encounter is spread
over many blocks and tasks instead of one.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, StringType, StructField, StructType

from chartline.functions.text import strip_ws

NO_INFORMATION = "No information found for encounter ID: "
SYSTEM_TEMPLATE = (
    "You are a medical assistant. Answer the user's question based on the following discharge "
    "summary context for encounter ID {id}:"
)
ERROR_PREFIX = "Error generating response: "

#: A run of letters or digits.
WORD = r"[\p{L}\p{Nd}]+"

BLOCK_SIZE = 256
#: Blocks of an encounter that are compared together, and requests of an encounter that are.
BLOCKS_TOGETHER, REQUESTS_TOGETHER = 16, 4096
#: Where components are cut into code bits: the quartiles of a standard normal distribution.
CODE_THRESHOLDS = (-0.67, 0.0, 0.67)


# ---------------------------------------------------------------------------
# Validation
# ---------------------------------------------------------------------------


def validate_requests(requests: DataFrame, known: DataFrame, known_key: str = "filename_encounter_id") -> DataFrame:
    """Strip id and question and give each request its first failure, or ``valid``.

    ``blank_id``: null or empty id; ``unknown_id``: equal as text to no known key (known keys
    are not trimmed); ``blank_question``: null or empty question. The membership test is a
    left join to the distinct known keys, which adaptive execution broadcasts when small.
    """
    keys = known.select(F.col(known_key).alias("_key")).where(F.col("_key").isNotNull()).distinct().withColumn("_known", F.lit(True))
    stripped = requests.withColumn("encounter_id", strip_ws(F.col("encounter_id"))).withColumn(
        "question", strip_ws(F.col("question"))
    )
    joined = stripped.join(keys, stripped["encounter_id"] == keys["_key"], "left")
    status = (
        F.when(F.col("encounter_id").isNull() | (F.col("encounter_id") == ""), F.lit("blank_id"))
        .when(F.col("_known").isNull(), F.lit("unknown_id"))
        .when(F.col("question").isNull() | (F.col("question") == ""), F.lit("blank_question"))
        .otherwise(F.lit("valid"))
    )
    return joined.withColumn("status", status).drop("_key", "_known")


# ---------------------------------------------------------------------------
# Embedding
# ---------------------------------------------------------------------------


class HashingEmbedder:
    """Deterministic offline sentence embedder: hashed token counts, L2-normalised.

    Tokens are lower-cased runs of letters or digits; each adds one to the bucket its
    xxhash selects. It stands in for a neural sentence model: documents and questions go
    through the same function, so retrieval is consistent, though lexical only.
    """

    def __init__(self, dim: int = 384, seed: int = 0):
        self.dim = dim
        self.seed = seed

    def __call__(self, texts: pd.Series) -> pd.Series:
        import regex
        import xxhash

        token_re = regex.compile(r"[\p{L}\p{Nd}]+")
        buckets: dict[str, int] = {}
        out = []
        for text in texts:
            if text is None:
                out.append(None)
                continue
            found = token_re.findall(text.lower())
            for tok in set(found).difference(buckets):
                buckets[tok] = xxhash.xxh64_intdigest(tok, seed=self.seed) % self.dim
            counts = np.bincount(np.fromiter(map(buckets.__getitem__, found), np.int64, len(found)), minlength=self.dim)
            norm = float(np.linalg.norm(counts))
            out.append((counts / (norm or 1.0)).astype(np.float32))
        return pd.Series(out, dtype=object)


def ship_library() -> None:
    """Pickle this package's functions by value, so Python workers without the package
    installed can still run its embedders and generators."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules["chartline"])


def embed(df: DataFrame, text_col: str, out: str = "embedding", embedder: Callable[[pd.Series], pd.Series] | None = None) -> DataFrame:
    """Add ``out``: the embedder applied to ``text_col`` through an Arrow-batched pandas UDF.

    The embedder is any callable from a pandas Series of texts to a Series of float lists;
    it is built once per task, never per row.
    """
    model = embedder or HashingEmbedder()
    ship_library()

    from pyspark.sql.functions import pandas_udf

    @pandas_udf(ArrayType(FloatType()))
    def apply_model(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield model(texts)

    return df.withColumn(out, apply_model(F.col(text_col)))


# ---------------------------------------------------------------------------
# Nearest neighbours
# ---------------------------------------------------------------------------


def _block_counts(vectors: DataFrame, size: int) -> DataFrame:
    """In how many blocks of about ``size`` each encounter's vectors of one length go."""
    return vectors.groupBy("encounter_id", "_length").agg(F.ceil(F.count(F.lit(1)) / F.lit(float(size))).cast("long").alias("_blocks"))


def _packed(vectors: DataFrame, counts: DataFrame, key: str, together: int = 1) -> DataFrame:
    """Each encounter's vectors of one length in numbered rows that hold ``together`` blocks each.

    Block numbers come from a hash of the key modulo the encounter's block count, so packing needs only a
    per-encounter count (a partial aggregate), never a sort of a large encounter.
    """
    fields = F.struct(F.col(key).alias("id"), F.col("_block").alias("block"), "embedding")
    return (
        vectors.join(counts, ["encounter_id", "_length"])
        .withColumn("_block", F.pmod(F.xxhash64(key), F.col("_blocks")))
        .groupBy("encounter_id", "_length", F.floor(F.col("_block") / together).alias("_row"))
        .agg(F.collect_list(fields).alias("_vectors"))
    )


def _smallest(values: np.ndarray, count: int) -> np.ndarray:
    """The columns of each row's ``count`` smallest whole numbers, ties to the first column."""
    width = values.shape[1]
    keys = values * float(width) + np.arange(width)
    if count < width:
        keys = np.partition(keys, count - 1, axis=1)[:, :count]
    return (np.sort(keys, axis=1) % width).astype(np.int64)


def _millionths(distances: np.ndarray) -> np.ndarray:
    """Distances rounded to 6 decimals, as whole numbers; those that are no number come last."""
    return np.where(np.isnan(distances), 4e6, np.floor(distances * 1e6 + 0.5))


def _code_bits(vectors: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """A vector in a few bits per component.

    Each component is compared with fixed thresholds, in units of the vector's mean component
    size. The number of bits in which two codes differ grows with the vectors' distance.
    """
    unit = (norms / np.sqrt(vectors.shape[1]))[:, None]
    return np.hstack([vectors > unit * t for t in CODE_THRESHOLDS]).astype(np.float32)


def _near_by_code(asking: np.ndarray, members: np.ndarray, blocks: np.ndarray, count: int) -> np.ndarray:
    """For each row of ``asking`` the ``count`` members of every block whose codes differ least."""
    found = []
    for block in np.unique(blocks):
        places = np.flatnonzero(blocks == block)
        codes = members[places]
        different = asking.sum(1)[:, None] + codes.sum(1) - 2 * (asking @ codes.T)
        found.append(places[_smallest(different, count)])
    return np.sort(np.hstack(found), axis=1)


def _scored(vectors: pa.StructArray, zero_matches: bool) -> tuple[pa.StructArray, np.ndarray, np.ndarray]:
    """The vectors that take part, their components and their norms.

    Those with null components do not, and those all zeros only with ``zero_matches``. Their norm is then 1, which
    puts them at distance 1 from all others.
    """
    components = vectors.field("embedding").flatten()
    values = components.to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    norms = np.sqrt(np.add.accumulate(values * values, axis=1)[:, -1])
    if zero_matches:
        norms[norms == 0] = 1.0
    usable = norms != 0
    if components.null_count:
        usable &= ~components.is_null().to_numpy(zero_copy_only=False).reshape(values.shape).any(1)
    return (vectors, values, norms) if usable.all() else (vectors.filter(pa.array(usable)), values[usable], norms[usable])


def _dots(asking: np.ndarray, members: np.ndarray, near: np.ndarray) -> np.ndarray:
    """The products of each row of ``asking`` with the members that ``near`` lists for it.

    Summed component by component, so that a pair's distance does not depend on the vectors around it.
    """
    dots, step = np.empty(near.shape), max(1, (1 << 20) // (near.shape[1] * asking.shape[1]))
    for low in range(0, len(near), step):
        products = asking[low : low + step, None] * members[near[low : low + step]]
        dots[low : low + step] = np.add.accumulate(products, axis=2, out=products)[:, :, -1]
    return dots


def _best_of_rows(k: int, rescored: int | None, zero_matches: bool):
    """The best ``k`` members for each request of a row that holds requests and members."""

    def best(asking: pa.StructArray, members: pa.StructArray) -> pa.RecordBatch | None:
        asking, questions, question_norms = _scored(asking, zero_matches)
        members, vectors, norms = _scored(members.take(pc.sort_indices(members.field("id"))), zero_matches)
        if not len(asking) or not len(members):
            return None
        if rescored:
            question_codes, codes, blocks = _code_bits(questions, question_norms), _code_bits(vectors, norms), members.field("block").to_numpy()
        else:
            units = (vectors / norms[:, None]).T
        places, distances = [], []
        for low in range(0, len(questions), 256):
            part, part_norms = questions[low : low + 256], question_norms[low : low + 256, None]
            if rescored:
                near = _near_by_code(question_codes[low : low + 256], codes, blocks, rescored)
            else:
                near = _smallest(_millionths(1.0 - (part / part_norms) @ units), k)
            distance = 1.0 - _dots(part, vectors, near) / (part_norms * norms[near])
            order = _smallest(_millionths(distance), k)
            places.append(np.take_along_axis(near, order, 1))
            distances.append(np.take_along_axis(distance, order, 1))
        place = np.vstack(places)
        request = np.repeat(np.arange(len(questions)), place.shape[1])
        columns = [asking.field("id").take(pa.array(request)), members.field("id").take(pa.array(place.ravel())), pa.array(np.vstack(distances).ravel())]
        return pa.RecordBatch.from_arrays(columns, ["request_id", "vec_id", "distance"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [best(asking.values, members.values) for asking, members in zip(batch.column("_asking"), batch.column("_vectors"))]
            found = [part for part in found if part is not None]
            if found:
                yield from pa.Table.from_batches(found).combine_chunks().to_batches()

    return run


def _search(
    requests: DataFrame, index: DataFrame, k: int, block_size: int, zero_matches: bool = False, rescored: int | None = None
) -> DataFrame:
    """Best ``k`` per request; with ``rescored``, only that many of a block's vectors, the nearest by code, are scored.

    Null vectors are not candidates, and those all zeros only with ``zero_matches``.
    """
    ship_library()

    def usable(df: DataFrame) -> DataFrame:
        return df.where(F.col("embedding").isNotNull()).withColumn("_length", F.size("embedding")).where("_length > 0")

    members, asking = usable(index), usable(requests)
    blocks = _block_counts(members, block_size)
    rows = F.sequence(F.lit(0).cast("long"), F.floor((F.col("_blocks") - 1) / BLOCKS_TOGETHER))
    asking = _packed(asking, _block_counts(asking, REQUESTS_TOGETHER), "request_id").select("encounter_id", "_length", F.col("_vectors").alias("_asking"))
    asking = asking.join(blocks, ["encounter_id", "_length"]).withColumn("_row", F.explode(rows))
    pairs = asking.join(_packed(members, blocks, "vec_id", BLOCKS_TOGETHER), ["encounter_id", "_length", "_row"]).select("_asking", "_vectors")
    schema = StructType(
        [
            StructField("request_id", requests.schema["request_id"].dataType),
            StructField("vec_id", index.schema["vec_id"].dataType),
            StructField("distance", DoubleType()),
        ]
    )
    best = pairs.mapInArrow(_best_of_rows(k, rescored, zero_matches), schema)
    w = Window.partitionBy("request_id").orderBy(F.round("distance", 6), "vec_id")
    return (
        best.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("request_id", F.col("rank").cast("int").alias("rank"), "vec_id", "distance")
    )


def nearest(
    requests: DataFrame, index: DataFrame, k: int = 3, block_size: int = BLOCK_SIZE, zero_matches: bool = False
) -> DataFrame:
    """The ``k`` nearest index vectors of the request's own encounter by cosine distance.

    ``requests`` has ``request_id``, ``encounter_id`` and ``embedding``; ``index`` has
    ``vec_id``, ``encounter_id`` and ``embedding``. Distance is 1 minus cosine similarity in
    double; ranking uses the distance rounded to 6 decimals, ties by smaller ``vec_id``.
    Null vectors match nothing; zero ones neither, unless ``zero_matches``, where they are at
    distance 1 from all others: a question or a document without words is then still found.

    Requests are packed by encounter, fanned out over the encounter's rows of blocks and joined
    to them, so the blocks of a large encounter are scored in separate tasks.
    """
    return _search(requests, index, k, block_size, zero_matches)


def approx_nearest(requests: DataFrame, index: DataFrame, k: int = 3, rescored: int = 32, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Approximate per-encounter top-k: like :func:`nearest`, but most vectors are compared by short codes only.

    In every block the ``rescored`` vectors whose codes differ least from the question's are
    scored exactly. So each request with candidates gets its full count of hits, with exact
    distances, as long as ``rescored`` is at least ``k``.
    """
    return _search(requests, index, k, block_size, rescored=max(rescored, k))


# ---------------------------------------------------------------------------
# Context, messages and answers
# ---------------------------------------------------------------------------


def build_context(requests: DataFrame, hits: DataFrame, text_col: str = "chunk_text") -> DataFrame:
    """Per request: hit texts joined with line breaks in rank order, or the no-information reply."""
    ctx = hits.groupBy("request_id").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("rank", text_col))), lambda h: h[text_col]), "\n"
        ).alias("context")
    )
    joined = requests.join(ctx, "request_id", "left")
    return joined.withColumn(
        "reply", F.when(F.col("context").isNull(), F.concat(F.lit(NO_INFORMATION), F.col("encounter_id")))
    )


def build_messages(contexts: DataFrame, template: str = SYSTEM_TEMPLATE) -> DataFrame:
    """The system message (template with the encounter id, two line breaks, the context)
    and the user message (the question)."""
    head, tail = template.split("{id}")
    system = F.concat(F.lit(head), F.col("encounter_id"), F.lit(tail), F.lit("\n\n"), F.col("context"))
    return contexts.withColumn(
        "messages",
        F.array(
            F.struct(F.lit("system").alias("role"), system.alias("content")),
            F.struct(F.lit("user").alias("role"), F.col("question").alias("content")),
        ),
    )


MessagesGenerator = Callable[[list[dict]], str]


class ExtractiveGenerator:
    """Offline default answer model: the context line sharing most words with the question.

    Ties go to the earlier line. It quotes the source rather than composing text, so every
    answer is traceable to the retrieved context. The words of the last context are kept, as
    questions about the same context come one after another.
    """

    def __init__(self):
        self._system, self._lines, self._places = None, [], {}

    def _read(self, system: str) -> None:
        """List the context's lines, and for each word the numbers of the lines that hold it."""
        import regex

        context = system.split("\n\n", 1)[1] if "\n\n" in system else system
        lines = [line for line in map(str.strip, regex.split(r"(?<=[.!?])\s+|\n", context)) if line]
        places = defaultdict(lambda: array("q"))
        for number, line in enumerate(lines):
            for word in set(regex.findall(WORD, line.lower())):
                places[word].append(number)
        self._system, self._lines, self._places = system, lines, dict(places)

    def __call__(self, messages: list[dict]) -> str:
        import regex

        if messages[0]["content"] != self._system:
            self._read(messages[0]["content"])
        if not self._lines:
            return ""
        words = set(regex.findall(WORD, (messages[-1]["content"] or "").lower()))
        held = [np.frombuffer(self._places[word], np.int64) for word in words if word in self._places]
        return self._lines[np.bincount(np.concatenate(held)).argmax()] if held else self._lines[0]


def generate(
    messages: DataFrame, generator: MessagesGenerator | None = None, keep: Sequence[str] = ("request_id",), questions: str | None = None
) -> DataFrame:
    """Call the answer model once per row of ``messages``; a failure becomes that row's error text.

    Runs in ``mapInPandas`` so the model is set up once per task. Output: the ``keep``
    columns, answer, failed. With ``questions``, a column of arrays of structs that hold the
    ``keep`` columns and a ``question``, the model is called once for each of these, with the
    question as the row's last message: a long context then travels once for many questions.
    """
    model = generator or ExtractiveGenerator()
    ship_library()
    keep = list(keep)
    fields = messages.schema[questions].dataType.elementType if questions else messages.schema
    schema = StructType([*(fields[c] for c in keep), StructField("answer", StringType()), StructField("failed", StringType())])

    def reply(payload: list[dict]) -> tuple[str, str | None]:
        try:
            return model(payload), None
        except Exception as exc:  # the model's failure becomes the row's answer
            return ERROR_PREFIX + str(exc), "error"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            payloads = ([{"role": m["role"], "content": m["content"]} for m in msgs] for msgs in batch["messages"])
            if questions:
                rows = [
                    (*(asked[c] for c in keep), *reply([*payload[:-1], {**payload[-1], "content": asked["question"]}]))
                    for payload, several in zip(payloads, batch[questions])
                    for asked in several
                ]
                yield pd.DataFrame(rows, columns=[*keep, "answer", "failed"])
            else:
                answers, failed = zip(*map(reply, payloads)) if len(batch) else ((), ())
                yield batch[keep].assign(answer=list(answers), failed=list(failed))

    return messages.select(*([questions] if questions else keep), "messages").mapInPandas(run, schema)
