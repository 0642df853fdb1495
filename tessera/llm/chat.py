"""Chat formatting with typed content parts.

A message holds parts: text, image, audio or document. ``PartVisitor`` flattens
them in order into one string; parts that are not text become placeholders, and
each placeholder's attachment reference and expanded token count are recorded.

The template writes a turn as ``<|turn|>role<|text|>content<|end|>``. Control
strings of this template and of other common ones are escaped inside roles and
texts: a caret goes after their first character, and one more where carets
already stand there. ``unescape`` takes one caret away, so any text comes back
exactly, and the formatted string can be parsed back into its turns.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
PLACEHOLDER = re.compile(r"<\|(image|audio|document)_(\d+)\|>")
CONTROL = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_RAW = re.compile("|".join(f"{re.escape(c[0])}(?=\\^*{re.escape(c[1:])})" for c in CONTROL))
_ESCAPED = re.compile("|".join(f"(?<={re.escape(c[0])})\\^(?=\\^*{re.escape(c[1:])})" for c in CONTROL))

# Tokens that one attachment expands to when a part does not state its own count.
DEFAULT_TOKENS = {"image": 576, "audio": 750, "document": 1024}

MESSAGE = "struct<turn: bigint, role: string, parts: array<struct<type: string, text: string, ref: string, tokens: int>>>"
FORMATTED = ("formatted string, loss array<struct<start: int, stop: int>>, "
             "attachments array<struct<placeholder: string, ref: string, tokens: int>>, expanded_tokens long")


def escape(text: str) -> str:
    """``text`` with every control string broken up by a caret."""
    return _RAW.sub(lambda m: m[0] + "^", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _ESCAPED.sub("", text)


@dataclass
class PartVisitor:
    """Flattens parts in order; numbers placeholders over the whole conversation."""

    attachments: list[dict] = field(default_factory=list)

    def visit(self, part: dict) -> str:
        kind = part["type"] or "text"
        if kind == "text":
            return escape(part["text"] or "")
        if kind not in DEFAULT_TOKENS:
            raise ValueError(f"unknown content part: {kind}")
        name = f"<|{kind}_{len(self.attachments) + 1}|>"
        tokens = part["tokens"] if part["tokens"] is not None else DEFAULT_TOKENS[kind]
        self.attachments.append({"placeholder": name, "ref": part["ref"], "tokens": tokens})
        return name


def format_messages(messages: Iterable[dict], trained_role: str = "assistant") -> dict:
    """One conversation as a string, with the character spans that the loss covers and its attachments."""
    visitor, pieces, loss, at = PartVisitor(), [], [], 0
    for message in messages:
        role = message["role"] or ""
        head = f"{TURN}{escape(role)}{TEXT}"
        content = "".join(visitor.visit(part) for part in message["parts"] or [])
        if role == trained_role:
            loss.append({"start": at + len(head), "stop": at + len(head) + len(content)})
        pieces += [head, content, END]
        at += len(head) + len(content) + len(END)
    return {"formatted": "".join(pieces), "loss": loss, "attachments": visitor.attachments,
            "expanded_tokens": sum(a["tokens"] for a in visitor.attachments)}


def parse_formatted(formatted: str) -> list[tuple[str, str]]:
    """Role and content of each turn, unescaped; placeholders stay in the content."""
    turns = []
    for turn in formatted.split(TURN)[1:]:
        role, _, content = turn.removesuffix(END).partition(TEXT)
        turns.append((unescape(role), unescape(content)))
    return turns


def format_conversations(messages: DataFrame) -> DataFrame:
    """One row per ``conv_id``: the formatted string, loss spans, attachments and their token total.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and either ``parts`` (type,
    text, ref, tokens) or a plain ``text``, which counts as one text part. Turns
    are ordered by ``turn``, then role and parts; NULL turns come first,
    repeated rows stay. A NULL role or text is empty. The result holds each
    conversation as one value, so one conversation must fit in a row.
    """
    if "parts" in messages.columns:
        parts = F.col("parts")
    else:
        parts = F.array(F.struct(F.lit("text").alias("type"), F.col("text"), F.lit(None).cast("string").alias("ref"),
                                 F.lit(None).cast("int").alias("tokens")))
    message = F.struct("turn", "role", parts.alias("parts")).cast(MESSAGE)
    grouped = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(message)).alias("messages"))

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [{"conv_id": row["conv_id"], **format_messages(row["messages"])} for row in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(rows, schema=_ARROW.insert(0, batch.schema.field("conv_id")))

    kind = messages.schema["conv_id"].dataType.simpleString()
    return grouped.mapInArrow(render, f"conv_id {kind}, {FORMATTED}")


_SPAN = pa.struct([("start", pa.int32()), ("stop", pa.int32())])
_ATTACHMENT = pa.struct([("placeholder", pa.string()), ("ref", pa.string()), ("tokens", pa.int32())])
_ARROW = pa.schema([("formatted", pa.string()), ("loss", pa.list_(_SPAN)), ("attachments", pa.list_(_ATTACHMENT)),
                    ("expanded_tokens", pa.int64())])


def conversation_digests(messages: DataFrame) -> DataFrame:
    """What the formatted conversations hold when read back: turn and loss digests and lengths."""
    schema = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                turns = parse_formatted(row["formatted"])
                told = "".join(f"{role}\n{text}\n" for role, text in turns)
                trained = "".join(unescape(row["formatted"][s["start"]:s["stop"]]) for s in row["loss"])
                rows.append((row["conv_id"], len(turns), _digest(told), len(trained), _digest(trained),
                             len(row["formatted"])))
            columns = list(zip(*rows)) or [[] for _ in names]
            kinds = [batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=names)

    formatted = format_conversations(messages).select("conv_id", "formatted", "loss")
    return formatted.mapInArrow(read_back, f"conv_id {messages.schema['conv_id'].dataType.simpleString()}, {schema}")


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
