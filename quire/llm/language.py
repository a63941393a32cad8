"""Language identification with a Bloom filter whose slots are masks of languages.

Every language has the set of letter trigrams that make up at least a small share
of its text. All sets lie in one bit-sliced Bloom filter: bit *l* of each slot
belongs to language *l*, so the slots of a trigram, combined with *and*, name all
languages that contain it. The trigrams that each language contains are counted
over the text and corrected for the filter's false positives; the highest share wins.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from quire.llm.common import blocks, bounded_batches, in_fold, read_table

UNKNOWN = "und"
#: A trigram belongs to a language if it makes up at least this share of its trigrams,
#: so no language has more than 1 / MIN_SHARE of them, however much text there is.
MIN_SHARE = 5e-5
PROBES = 4
_CHARS = 1 << 20
_PENDING = 1 << 21
_HASHES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


@dataclass(frozen=True)
class LanguageFilter:
    """Languages, slots of one or more 64-language words, and each language's false-positive rate."""

    languages: tuple[str, ...]
    slots: np.ndarray
    false_rate: np.ndarray


@cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letter trigrams of lower-cased texts as numbers, and where each text's trigrams begin (one more entry at the end).

    Anything but a letter counts as a space; the middle character is always a letter.
    """
    lowered = [t.lower() for t in texts]
    codes = np.frombuffer(("\0" + "\0".join(lowered) + "\0").encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[codes]
    codes = np.where(letter, codes, 32).astype(np.int64)
    middle = letter[1:-1]
    found = (codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:])[middle]
    ends = np.cumsum([len(t) + 1 for t in lowered])
    before = np.concatenate([[0], np.cumsum(middle)])
    return found, before[np.concatenate([[0], np.minimum(ends, len(middle))])]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending: dict[str, list[tuple[np.ndarray, np.ndarray]]] = defaultdict(list)

    def merged() -> Iterator[pa.RecordBatch]:
        for lang, parts in pending.items():
            grams, at = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
            counts = np.bincount(at, np.concatenate([n for _, n in parts])).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(counts)],
                                             ["lang", "gram", "n"])
        pending.clear()

    for batch in batches:
        texts = defaultdict(list)
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            texts[lang].append(text)
        for lang, own in texts.items():
            for start, end in blocks([len(t) for t in own], _CHARS):
                pending[lang].append(np.unique(trigrams(own[start:end])[0], return_counts=True))
        if sum(len(g) for parts in pending.values() for g, _ in parts) > _PENDING:
            yield from merged()
    yield from merged()


def train_filter(labelled: DataFrame) -> LanguageFilter:
    """Filter learned from the columns ``text`` and ``lang`` of all rows of ``labelled``; rows with a null are ignored.

    Only trigrams with their share reach the driver, at most ``1 / MIN_SHARE`` a language.
    """
    bounded_batches(labelled.sparkSession)
    counts = (labelled.select("lang", "text").where("lang is not null and text is not null")
              .mapInArrow(_count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    common = counts.join(totals, "lang").where(F.col("n") >= F.col("total") * MIN_SHARE).select("lang", "gram").toArrow()
    names, owner = np.unique(np.array(common["lang"].to_pylist(), object).astype(str), return_inverse=True)
    grams = common["gram"].to_numpy()
    most = max(np.bincount(owner, minlength=1))
    size = 1 << int(np.ceil(np.log2(max(64, most * PROBES * 2))))
    slots = np.zeros((size, len(names) // 64 + 1), np.uint64)
    for place in _places(grams, size):
        np.bitwise_or.at(slots, (place, owner // 64), np.uint64(1) << (owner % 64).astype(np.uint64))
    filled = np.array([((slots[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1)).mean() for i in range(len(names))])
    return LanguageFilter(tuple(names.tolist()), slots, filled**PROBES)


def _places(grams: np.ndarray, size: int) -> list[np.ndarray]:
    shift = np.uint64(64 - int(np.log2(size)))
    mixed = grams.astype(np.uint64)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * _HASHES[0]
    return [((mixed ^ (mixed >> np.uint64(32))) * h) >> shift for h in _HASHES[:PROBES]]


def shares(texts: list[str], model: LanguageFilter) -> np.ndarray:
    """Share of each text's trigrams that each language contains, corrected for false positives; -1 without letters."""
    found, starts = trigrams(texts)
    total = np.diff(starts)
    if not model.languages:
        return np.where(total > 0, 0.0, -1.0)[:, None]
    first, *rest = _places(found, len(model.slots))
    masks = model.slots[first]
    for place in rest:
        masks &= model.slots[place]
    out = np.empty((len(texts), len(model.languages)))
    for i, false in enumerate(model.false_rate):
        has = (masks[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1)
        count = np.diff(np.concatenate([[0], np.cumsum(has, dtype=np.int64)])[starts])
        out[:, i] = np.clip((count - total * false) / np.maximum(total * (1 - false), 1e-9), 0, 1)
    out[total == 0] = -1
    return out


def identify(text: Column, model: LanguageFilter) -> Column:
    """``struct<lang, score>``: the likeliest language of a text and the share of its trigrams that this language has.

    ``und`` with score 0 for null texts, texts without letters and an untrained
    filter. Ties go to the language that sorts first.
    """
    @arrow_udf("lang string, score double")
    def of(texts: pa.Array) -> pa.Array:
        values = [t or "" for t in texts.to_pylist()]
        names, scores = [], []
        for start, end in blocks([len(t) for t in values], _CHARS):
            found = shares(values[start:end], model)
            best = found.argmax(axis=1)
            top = found[np.arange(len(best)), best]
            names += [model.languages[b] if s >= 0 and model.languages else UNKNOWN for b, s in zip(best, top)]
            scores.append(np.maximum(top, 0))
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(np.concatenate(scores) if scores else [], pa.float64())], ["lang", "score"])

    return of(text)


def keep_identified(docs: DataFrame, model: LanguageFilter, min_score: float = 0.3) -> DataFrame:
    """Rows whose text is in a known language: not ``und``, and at least ``min_score`` of its trigrams fit. Columns stay."""
    bounded_batches(docs.sparkSession)
    found = identify(docs["text"], model)
    whole = docs.select(F.struct(*docs.columns).alias("doc"), found.alias("found"))
    return whole.where((F.col("found.lang") != UNKNOWN) & (F.col("found.score") >= min_score)).select("doc.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of them.

    A document is held out of the training if the CRC-32 of its ``doc_id`` leaves 1 when divided by 3.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(F.col("doc_id"), 3, 1)
    model = train_filter(docs.where(~held_out))
    bounded_batches(spark)
    return (docs.select("doc_id", held_out.alias("held_out"), identify(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")))
