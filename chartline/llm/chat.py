"""Formatting of conversations for training, and reading the formatted text back."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartline.llm.templates import Part, compile_template

#: Marks each turn's role, text and end. Only what an assistant writes is trained on.
TEMPLATE = (
    "{% for message in messages %}<|turn|>{{ message.role|escape }}<|text|>"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text|escape }}{% endgeneration %}"
    "{% else %}{{ message.text|escape }}{% endif %}<|end|>\n{% endfor %}"
)
#: Strings that chat formats use for control: each gets a backslash after its first character.
_CONTROL = re.compile(r"\\|<(?=\|)|<(?=/?s>)|<(?=</?SYS>>)|\[(?=/?INST\])")
_TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>\n", re.S)


def escape(text: str) -> str:
    """The text with no control string left in it; ``unescape`` gives the text again."""
    return _CONTROL.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


def read_turns(parts: Iterable[Part]) -> Iterator[tuple[str, str, str, int]]:
    """Each turn in formatted parts: role, text, text under the training mark, formatted length."""
    whole, trained = "", ""
    for text, marked in parts:
        whole += text
        trained += text if marked else ""
        if text.endswith("\n") and (turn := _TURN.fullmatch(whole)):
            yield unescape(turn[1]), unescape(turn[2]), unescape(trained), len(whole)
            whole, trained = "", ""
    if whole:
        raise ValueError("the formatted text ends inside a turn")


def _messages(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[object, str, str]]:
    for batch in batches:
        columns = [batch.column(name).to_pylist() for name in ("conv_id", "role", "text")]
        yield from zip(*columns, strict=True)


def _digests(template: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render, rows = compile_template(template, {"escape": escape}), []
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        for conv_id, messages in groupby(_messages(batches), key=lambda m: m[0]):
            turns, loss = hashlib.sha256(), hashlib.sha256()
            n_turns = loss_chars = formatted = 0
            for role, text, trained, size in read_turns(render({"messages": ({"role": r, "text": t} for _, r, t in messages)})):
                turns.update(f"{role}\n{text}\n".encode())
                loss.update(trained.encode())
                n_turns, loss_chars, formatted = n_turns + 1, loss_chars + len(trained), formatted + size
            rows.append((conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), formatted))
            if len(rows) == 4096:
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    return run


def _formatted(template: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template, {"escape": escape})
        for conv_id, messages in groupby(_messages(batches), key=lambda m: m[0]):
            text, spans, size = [], [], 0
            for part, marked in render({"messages": ({"role": r, "text": t} for _, r, t in messages)}):
                text.append(part)
                if marked and part:
                    spans.append({"start": size, "end": size + len(part)})
                size += len(part)
            spans = pa.array([spans], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays([pa.array([conv_id], pa.int64()), pa.array(["".join(text)]), spans], ["conv_id", "formatted", "trained"])

    return run


def _in_order(conversations: DataFrame) -> DataFrame:
    role, text = (F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("role", "text"))
    rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", role, text)
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").drop("turn")


def formatted_conversations(conversations: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """Each conversation as one text: ``(conv_id, formatted, trained)``.

    ``trained`` lists the spans (in characters) a model learns to write. Turns go by ``turn``,
    then role and text; null roles and texts are empty; repeated rows are turns of their own;
    rows without ``conv_id`` form one conversation.
    """
    schema = "conv_id bigint, formatted string, trained array<struct<start:bigint,end:bigint>>"
    return _in_order(conversations).mapInArrow(_formatted(template), schema)


def conversation_digests(conversations: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """What each formatted conversation holds when read back, for comparing whole corpora.

    ``(conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars)``: the digest
    of all roles and texts, and of the text under the training mark. Conversations are
    formatted and read turn by turn, so memory does not grow with their length. Rows are
    treated as in ``formatted_conversations``.
    """
    schema = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    return _in_order(conversations).mapInArrow(_digests(template), schema)
