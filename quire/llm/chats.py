"""Chat transcripts for training, rebuilt from an event log.

A chat service logs what happens to a message: pieces of text as they stream in,
edits, and regenerations that start it anew. The log is folded into final messages, and
each conversation is rendered as one text with the parts that a model should learn.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.common import bounded_batches

#: Event kinds that replace what a message held before with their own text, if they have any.
RESETS = ("edit", "regenerate")
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"
#: First characters of control strings of this and other chat templates. A backslash after one breaks the string.
_CONTROL = r"<(?=\||/?s>|</?SYS>>)|\[(?=/?INST\])"
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages ``conv_id, message, role, text`` of a log ``conv_id, seq, message, kind, role, text``.

    In order of ``seq``, the text of a message is that of its last edit or regeneration
    followed by all later pieces. Its role is the last one given. Null texts are empty;
    events with the same ``seq`` follow in order of their text. An event that the log holds twice
    counts once.
    """
    own = "PARTITION BY conv_id, message"
    current = events.select(
        "*", F.expr(f"max(CASE WHEN kind IN {RESETS} THEN seq END) OVER ({own})").alias("reset"),
        F.expr(f"max(CASE WHEN role IS NOT NULL THEN struct(seq, role) END) OVER ({own})").alias("named"))
    return (current.where("reset IS NULL OR seq >= reset").groupBy("conv_id", "message")
            .agg(F.max("named")["role"].alias("role"),
                 F.array_sort(F.collect_set(F.struct("seq", F.coalesce("text", F.lit("")).alias("text")))).alias("parts"))
            .select("conv_id", "message", "role", F.array_join("parts.text", "").alias("text")))


def escape(text: Column) -> Column:
    """Break control strings in a text; null becomes empty. Dropping each backslash but keeping the character after it undoes this."""
    return F.regexp_replace(F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\")), _CONTROL, r"$0\\")


def render_chats(messages: DataFrame) -> DataFrame:
    """One text per conversation: ``conv_id, formatted, loss_spans``.

    Messages follow in order of ``message``. ``loss_spans`` are the start and end characters of
    the assistant's texts in ``formatted``. Offsets are a running sum over messages, so
    long conversations cost no more per message than short ones.
    """
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT))
    pieces = (messages.select("conv_id", "message", (F.coalesce("role", F.lit("")) == "assistant").alias("learn"),
                              head.alias("head"), escape(F.col("text")).alias("body"))
              .withColumn("piece", F.concat("head", "body", F.lit(END)))
              .withColumn("after", F.expr("sum(length(piece)) OVER (PARTITION BY conv_id ORDER BY message)")))
    end = F.col("after") - len(END)
    span = F.struct((end - F.length("body")).alias("start"), end.alias("end"))
    return (pieces.groupBy("conv_id")
            .agg(F.array_sort(F.collect_list(F.struct("after", "piece"))).alias("pieces"),
                 F.array_sort(F.collect_list(F.when(F.col("learn"), span))).alias("loss_spans"))
            .select("conv_id", F.array_join("pieces.piece", "").alias("formatted"), "loss_spans"))


def parse_chat(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each message of a rendered conversation."""
    turns = [turn.removesuffix(END).split(TEXT, 1) for turn in formatted.split(TURN)[1:]]
    return [(unescape(role), unescape(text)) for role, text in turns]


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _ESCAPED.sub(r"\1", text)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for conv_id, formatted, spans in zip(*(c.to_pylist() for c in batch.columns)):
            turns = parse_chat(formatted)
            learned = "".join(unescape(formatted[s["start"]:s["end"]]) for s in spans)
            told = "".join(f"{role}\n{text}\n" for role, text in turns)
            out.append((conv_id, len(turns), sha256(told.encode()).hexdigest(), len(learned), sha256(learned.encode()).hexdigest(), len(formatted)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*out) if out else [()] * 6, [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()])],
            ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])


def chat_digests(rendered: DataFrame) -> DataFrame:
    """Checksums of what a reader gets back from rendered conversations, to compare exports.

    ``turns_sha256`` covers role, line break, text and line break of every message,
    ``loss_sha256`` the unescaped texts under ``loss_spans`` one after the other.
    """
    bounded_batches(rendered.sparkSession)
    return rendered.select(F.col("conv_id").cast("bigint").alias("conv_id"), "formatted", "loss_spans").mapInArrow(
        _digests, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
