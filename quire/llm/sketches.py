"""Document fingerprints that tell how versions of a text differ.

A fingerprint is an invertible Bloom lookup table: every paragraph is added to a few
cells chosen by its hash. The cells of two versions are subtracted, which cancels all that
both hold. Cells left with one paragraph give it away and are peeled off, until the whole difference
is known. If the cells are too few for the difference, both versions get more.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest

from quire.llm.common import as_bytes, bounded_batches

#: Cells of a fingerprint. A comparison that fails is repeated with ``GROWTH`` times as many.
CELLS, GROWTH = 12, 4
#: Cells that hold a paragraph.
PLACES = 3
#: A cell: how many paragraphs it holds, and the sums of their hashes, of a check value of each hash and of their bytes.
_FIELDS = ("count", "hashes", "checks", "bytes")
_MIX, _ROW = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xD6E8FEB86659FD93)


def _mix(hashes: np.ndarray, seed: int) -> np.ndarray:
    mixed = (hashes ^ np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)) * _MIX
    return (mixed ^ (mixed >> np.uint64(32))) * _MIX >> np.uint64(16)


class _Paragraphs:
    """Paragraphs of a list of texts, text by text: the hash, check value and bytes of each. A repeated paragraph has a hash for each time."""

    def __init__(self, texts: list[bytes]):
        parts = [text.replace(b"\n", b"\n\0").replace(b". ", b". \0").split(b"\0") for text in texts]
        self.counts = np.fromiter(map(len, parts), np.int64, len(parts))
        self.starts = self.counts.cumsum() - self.counts
        rows = np.arange(len(texts)).repeat(self.counts)
        hashes = np.frombuffer(b"".join(map(xxh3_64_digest, chain.from_iterable(parts))), ">u8").astype(np.uint64)
        self.sizes = np.fromiter(map(len, chain.from_iterable(parts)), np.int64, len(rows))
        order, first = _grouped(rows, hashes)
        at = np.arange(len(rows))
        times = np.empty(len(rows), np.uint64)
        times[order] = at - np.maximum.accumulate(np.where(first, at, 0))
        self.hashes = hashes + times * _MIX
        self.checks = _mix(self.hashes, 0)
        self.bytes = np.bincount(rows, self.sizes, len(texts)).astype(np.int64)

    def cells(self, texts: np.ndarray, width: int) -> dict[str, np.ndarray]:
        """Cells of the texts at the given places, ``width`` for each text."""
        counts = self.counts[texts]
        rows = np.arange(len(texts)).repeat(counts)
        chosen = np.arange(len(rows)) + (self.starts[texts] - counts.cumsum() + counts).repeat(counts)
        cells = {f: np.zeros(len(texts) * width, np.uint64 if f in ("hashes", "checks") else np.int64) for f in _FIELDS}
        hashes = self.hashes[chosen]
        _add(cells, _places(rows, hashes, width), np.ones(len(rows), np.int64), hashes, self.checks[chosen], self.sizes[chosen])
        return cells


def _grouped(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts equal hashes of a row side by side, and which of them come first in it."""
    order = np.argsort(hashes + rows.astype(np.uint64) * _ROW)
    rows, hashes = rows[order], hashes[order]
    first = np.ones(len(order), bool)
    first[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    return order, first


def _places(rows: np.ndarray, hashes: np.ndarray, width: int) -> list[np.ndarray]:
    """The cells that hold each paragraph, where every row has ``width`` cells."""
    part = width // PLACES
    return [rows * width + place * part + (_mix(hashes, place + 1) % np.uint64(part)).astype(np.int64) for place in range(PLACES)]


def _add(cells: dict[str, np.ndarray], places: list[np.ndarray], *values: np.ndarray) -> None:
    for at in places:
        for field, value in zip(_FIELDS, values):
            np.add.at(cells[field], at, value)


def _peel(cells: dict[str, np.ndarray], width: int) -> tuple[np.ndarray, ...]:
    """Row, hash, bytes and sign of all paragraphs that can be told from subtracted cells, which are taken out."""
    found = []
    at = np.flatnonzero(np.abs(cells["count"]) == 1)
    while True:
        signs, checks = cells["count"][at], cells["checks"][at]
        wrapped = signs.astype(np.uint64)
        hashes = cells["hashes"][at] * wrapped
        sound = np.flatnonzero(_mix(hashes, 0) * wrapped == checks)
        order, first = _grouped(at[sound] // width, hashes[sound])
        one = sound[order[first]]
        rows, hashes, sizes, signs = at[one] // width, hashes[one], cells["bytes"][at[one]] * signs[one], signs[one]
        found.append((rows, hashes, sizes, signs))
        if not len(rows):
            return tuple(np.concatenate(c) for c in zip(*found))
        places = _places(rows, hashes, width)
        _add(cells, places, -signs, hashes * (-signs).astype(np.uint64), -checks[one], -sizes * signs)
        # Only cells that lost a paragraph can have come down to one.
        at = np.concatenate(places)
        at = at[np.abs(cells["count"][at]) == 1]


def _fingerprints(cells: dict[str, np.ndarray]) -> np.ndarray:
    """Fingerprints of texts with ``CELLS`` cells each."""
    packed = [cells[f].astype(kind).reshape(-1, CELLS).view(np.uint8) for f, kind in zip(_FIELDS, ("<i4", "<u8", "<u4", "<i4"))]
    return np.array([row.tobytes() for row in np.concatenate(packed, axis=1)], object)


def _differences(texts: _Paragraphs, cells: dict[str, np.ndarray], old: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row, hash, bytes and sign (1: only old, -1: only new) of all paragraphs that are not in both versions.

    ``old`` and ``new`` are places in ``texts``, whose fingerprints have the given cells.
    """
    open_rows, width, found = np.arange(len(old)), CELLS, []
    minus = {f: (c.reshape(-1, CELLS)[old] - c.reshape(-1, CELLS)[new]).ravel() for f, c in cells.items()}
    while True:
        rows, *told = _peel(minus, width)
        failed = ((minus["count"] != 0) | (minus["hashes"] != 0)).reshape(-1, width).any(axis=1)
        known = ~failed[rows]
        found.append((open_rows[rows[known]], *(x[known] for x in told)))
        open_rows, width = open_rows[failed], width * GROWTH
        if not len(open_rows):
            return tuple(np.concatenate(c) for c in zip(*found))
        minus, less = (texts.cells(version[open_rows], width) for version in (old, new))
        for field in _FIELDS:
            minus[field] -= less[field]


def _lists(rows: np.ndarray, hashes: np.ndarray, count: int) -> pa.Array:
    order = np.lexsort((hashes, rows))
    ends = np.bincount(rows, minlength=count).cumsum()
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(hashes[order].view(np.int64)))


def _compare(versions: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            kept = batch.columns[:-versions - 1]
            # A text that several rows or columns hold is taken apart once.
            places: dict[bytes, int] = {}
            old, *news = [np.array([places.setdefault(text, len(places)) for text in as_bytes(column)]) for column in batch.columns[-versions - 1:]]
            texts = _Paragraphs(list(places))
            cells = texts.cells(np.arange(len(places)), CELLS)
            prints = _fingerprints(cells)
            out = [pa.array(prints[old], pa.binary())]
            for new in news:
                rows, hashes, sizes, signs = _differences(texts, cells, old, new)
                both, apart = texts.bytes[old] + texts.bytes[new], np.bincount(rows, sizes, batch.num_rows)
                likeness = np.where(both == 0, 1.0, 1 - apart / np.maximum(both, 1))
                only = [_lists(rows[signs == s], hashes[signs == s], batch.num_rows) for s in (1, -1)]
                out.append(pa.StructArray.from_arrays([pa.array(prints[new], pa.binary()), pa.array(likeness), *only],
                                                      ["fingerprint", "likeness", "removed", "added"]))
            yield pa.RecordBatch.from_arrays(kept + out, batch.schema.names[:len(kept)] + ["fingerprint"] + batch.schema.names[-versions:])
    return of


def compare_versions(table: DataFrame, text: str, versions: list[str]) -> DataFrame:
    """Fingerprint of the column ``text`` and what each of the columns ``versions`` changes in it.

    A paragraph is a line, or a sentence of one. Returns the other columns of ``table``, ``fingerprint``, and in place of each version a
    struct of its ``fingerprint``, the ``likeness`` (share of the bytes of both texts that lies in paragraphs
    of both, from 0 to 1), and the hashes of the ``removed`` and ``added`` paragraphs. Null texts are empty, and
    two empty texts are alike. A zero byte also ends a paragraph and has no weight. The order of paragraphs does not count, but how often each occurs does.
    """
    bounded_batches(table.sparkSession)
    others = [c for c in table.columns if c not in (text, *versions)]
    rows = table.select(*others, text, *versions)
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name in others]
    told = "struct<fingerprint: binary, likeness: double, removed: array<bigint>, added: array<bigint>>"
    return rows.mapInArrow(_compare(len(versions)), ", ".join(kept + ["fingerprint binary"] + [f"`{v}` {told}" for v in versions]))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint in printable characters."""
    return F.base64(fingerprint)
