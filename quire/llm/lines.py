"""Removal of passages that other documents already hold.

Texts are cut into chunks of lines at places that the lines themselves choose, so a
passage gives the same chunks wherever it stands. Of a chunk that several documents
hold, the document with the smallest id keeps its copy, once the bytes are found equal.

Runs of words are compared too, wherever they begin: of each passage of ``PASSAGE`` words, the
words themselves choose at least one run of ``RUN`` words. A run that several documents hold is
extended on both sides to all words that its document shares with the one that keeps its copy.

A line ends at a line break; a long line is cut at its sentence ends as well and is a
context of its own, so a paragraph that is repeated as a whole is removed as a whole.
Elsewhere a chunk ends where a rolling hash over the hashes of the last two lines says so.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from xxhash import xxh64_intdigest

from quire.llm.common import as_bytes, blocks, bounded_batches, read_table, stored

#: A chunk ends after one in so many pairs of lines.
SPACING = 2
#: Bytes from which a line is long. Shorter chunks than MIN_BYTES are never removed.
LONG_LINE, MIN_BYTES = 160, 40
#: Words of a passage that is found wherever it stands, and of the runs it is found by. Chosen runs
#: that follow each other touch, so less than PASSAGE - RUN words are left on each side of them.
PASSAGE, RUN = 50, 26
_ENDS = re.compile(rb"\n|[.!?]+[ \t]+")
_BEFORE, _AFTER = re.compile(rb"\S+\s+"), re.compile(rb"\s+\S+")
_MIX, _BASE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0x100000001B3)
#: Bytes of texts whose runs are chosen at once; a longer text is taken alone.
RUN_BLOCK = 1 << 22


def line_chunks(text: bytes) -> list[tuple[int, int]]:
    """Start and end byte of each chunk of at least two lines, or of one long line; together with the gaps they cover the text."""
    if not text:
        return []
    out: list[tuple[int, int]] = []
    ends = [m.end() for m in _ENDS.finditer(text)]
    if not ends or ends[-1] < len(text):
        ends.append(len(text))
    begin = start = lines = last = line_start = 0
    line_end = -1
    for end in ends:
        if start > line_end - 1:  # a new line, as line breaks count
            line_start, stop = start, text.find(b"\n", start)
            line_end = len(text) if stop < 0 else stop + 1
            if line_end - line_start >= LONG_LINE:
                if lines:
                    out.append((begin, start))
                begin, lines, last = start, 0, 0
        long = line_end - line_start >= LONG_LINE
        if not long and end < line_end:
            continue  # sentences of a short line stay together
        own = crc32(text[start:end].strip())
        lines += 1
        closes = (own + 31 * last) % 1000003 % SPACING == 0
        if long and end == line_end:
            if lines == 1 and out and out[-1][1] == begin and begin > line_start:
                begin = out.pop()[0]  # a single last sentence joins the chunk before it
            closes = True
        elif lines < 2:
            closes = False
        if closes:
            out.append((begin, end))
            begin, lines, last = end, 0, 0
        else:
            last = own
        start = end
    if lines:
        out.append((begin, len(text)))
    return out


def _words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of each word, as ``bytes.split`` finds them."""
    codes = np.frombuffer(text, np.uint8)
    inside = np.zeros(len(codes) + 2, np.int8)
    inside[1:-1] = (codes != 32) & ((codes < 9) | (codes > 13))
    steps = np.diff(inside)
    return np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)


def _hashes_of_words(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, and of each word with the white space after it."""
    longest = int(np.diff(starts, append=len(codes)).max())
    place = np.arange(starts[0], len(codes)) - starts.repeat(np.diff(starts, append=len(codes)))
    values = np.cumprod(np.full(longest, _BASE))[place] * (codes[starts[0]:].astype(np.uint64) + np.uint64(1))
    sums = np.add.reduceat(values, np.stack([starts, np.minimum(ends, len(codes) - 1)], axis=1).ravel() - starts[0])
    return sums[::2], sums[::2] + sums[1::2]


def word_runs(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Row, start byte, end byte and hash of the chosen runs of ``RUN`` words: of all that begin in a passage's first words, the one with the least hash."""
    found = [(np.zeros(0, np.int64),) * 4]
    for first, last in blocks([len(t) for t in texts], RUN_BLOCK):
        joined = b"\n".join(texts[first:last]) + b"\n"
        codes = np.frombuffer(joined, np.uint8)
        begins = np.cumsum([0] + [len(t) + 1 for t in texts[first:last]])
        starts, ends = _words(joined)
        if len(starts) < PASSAGE:
            continue
        rows = np.searchsorted(begins, starts, "right") - 1
        words, spaced = _hashes_of_words(codes, starts, ends)
        powers = np.cumprod(np.full(len(starts), _MIX))
        sums = np.zeros(len(starts) + 1, np.uint64)
        np.cumsum(spaced * powers, out=sums[1:])
        order = (sums[RUN - 1:-1] - sums[:-RUN]) * np.cumprod(np.full(len(starts), pow(int(_MIX), -1, 1 << 64), np.uint64))[:len(starts) - RUN + 1]
        order = (order + words[RUN - 1:] * powers[RUN - 1]) * _MIX
        order = (order ^ (order >> np.uint64(32))) * _MIX
        least = order >> np.uint64(32) << np.uint64(32) | np.arange(len(order), dtype=np.uint64)
        width, wanted = 1, PASSAGE - RUN + 1
        while width < wanted:  # least of so many runs from each on, with its number in the lower half
            step = min(width, wanted - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        least = least[rows[:len(least)] == rows[PASSAGE - 1:]]
        chosen = np.unique((least & np.uint64(0xFFFFFFFF)).astype(np.int64))
        row = rows[chosen]
        found.append((row + first, starts[chosen] - begins[row], ends[chosen + RUN - 1] - begins[row], order[chosen].view(np.int64)))
    return tuple(np.concatenate(c) for c in zip(*found))


def _find_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, starts, ends, hashes = [], [], [], []
        texts = as_bytes(batch.column(2))
        for row, text in enumerate(texts):
            for start, end in line_chunks(text):
                chunk = text[start:end].strip()
                if len(chunk) >= MIN_BYTES:
                    rows.append(row)
                    starts.append(start)
                    ends.append(end)
                    hashes.append(xxh64_intdigest(chunk))
        chunks = (np.array(rows, np.int64), np.array(starts, np.int64), np.array(ends, np.int64), np.array(hashes, np.uint64).view(np.int64))
        runs = word_runs(texts)
        rows, starts, ends, hashes = (np.concatenate(c) for c in zip(chunks, runs))
        at = pa.array(rows)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(at), batch.column(1).take(at), pa.array(hashes), pa.array(starts.astype(np.int32)), pa.array(ends.astype(np.int32)),
             pa.array(np.arange(len(rows)) >= len(chunks[0]))], ["own", "rank", "hash", "start", "end", "run"])


def _joined(spans: list[tuple[int, int]]) -> list[list[int]]:
    """Sorted spans with those that touch made one."""
    out: list[list[int]] = []
    for start, end in spans:
        if out and start <= out[-1][1]:
            out[-1][1] = max(end, out[-1][1])
        else:
            out.append([start, end])
    return out


def _covers(spans: list[list[int]], start: int, end: int) -> bool:
    at = bisect_right(spans, [start, 1 << 62]) - 1
    return at >= 0 and end <= spans[at][1]


def _structs(lists: pa.Array) -> Iterator[list[tuple]]:
    """The structs in each list as tuples, read column by column; a null list is empty."""
    rows = list(zip(*(field.to_numpy(zero_copy_only=False).tolist() for field in lists.flatten().flatten())))
    start = 0
    for end in lists.value_lengths().fill_null(0).to_numpy().cumsum().tolist():
        yield rows[start:end]
        start = end


def _chunk_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each marked chunk; of runs also the words around them, save where the next dropped run touches."""
    names = ["own", "hash", "drop", "start", "end", "before", "chunk", "after"]
    kinds = [pa.int64(), pa.int64(), pa.bool_(), pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
    for batch in batches:
        found = []
        for own, text, marks in zip(batch.column(0).to_pylist(), as_bytes(batch.column(1)), _structs(batch.column(2))):
            marks.sort()  # chunks, then runs, each by their start
            starts, ends = _words(text) if marks[-1][0] else (None, None)
            dropped = [(start, end) for run, start, end, _, drop in marks if run and drop]
            spans = _joined([(start, end) for run, start, end, _, drop in marks if drop and not run])
            open_left = {b[0] for a, b in zip([None, *dropped], dropped) if a is None or a[1] + 1 < b[0]}
            open_right = {a[0] for a, b in zip(dropped, [*dropped[1:], None]) if b is None or a[1] + 1 < b[0]}
            kept = set()
            for run, start, end, chunk, drop in marks:
                low, high = start, end
                if drop:
                    if run and start not in open_left and start not in open_right and _covers(spans, start, end):
                        continue  # dropped with the chunks around it
                elif chunk in kept:
                    continue  # one copy is enough to compare with
                else:
                    kept.add(chunk)
                if run and (not drop or start in open_left or start in open_right):
                    first = int(np.searchsorted(starts, start))
                    if not drop or start in open_left:
                        low = int(starts[max(0, first - PASSAGE + RUN)])
                    if not drop or start in open_right:
                        high = int(ends[min(len(ends), first + PASSAGE) - 1])
                found.append((own, chunk, drop, start, end, text[low:start], text[start:end].strip(), text[end:high]))
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*found) if found else [()] * len(names), kinds)], names)


def _shared(ours: list[bytes], theirs: list[bytes]) -> int:
    """Bytes of the words that two lists begin with."""
    total = 0
    for a, b in zip(ours, theirs):
        if a != b:
            break
        total += len(a)
    return total


def _common_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans that a document shares with the kept copy. Chunks with equal hashes but different bytes are left alone."""
    for batch in batches:
        found = []
        columns = [*batch.columns[:-1], *batch.columns[-1].flatten()]
        for own, start, end, before, chunk, after, kept_before, kept, kept_after in zip(*(c.to_pylist() for c in columns)):
            if chunk == kept:
                start -= before and _shared(_BEFORE.findall(before)[::-1], _BEFORE.findall(kept_before)[::-1]) or 0
                end += after and _shared(_AFTER.findall(after), _AFTER.findall(kept_after)) or 0
                found.append((own, start, end))
        yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], kind) for i, kind in enumerate((pa.int64(), pa.int32(), pa.int32()))],
                                         ["own", "start", "end"])


def drop_repeated_chunks(docs: DataFrame) -> DataFrame:
    """Take out of each text the chunks that a document with a smaller ``doc_id`` holds too.

    Returns ``doc``, a struct of the columns of ``docs`` with the new ``text``, and
    ``removed_chunks``. Every row stays, though its text may become empty; null texts stay
    null. Rows with a null ``doc_id`` come last, and rows with equal ids keep their common
    chunks. Repeats inside one document stay.
    """
    bounded_batches(docs.sparkSession)
    own = F.xxhash64("doc_id", "text")
    rank = F.coalesce(F.col("doc_id").cast("bigint"), F.lit((1 << 63) - 1))
    chunks = docs.select(own.alias("own"), rank.alias("rank"), "text").mapInArrow(
        _find_chunks, "own bigint, rank bigint, hash bigint, start int, end int, run boolean")
    chunks = stored(chunks, "line-chunks", compact=True)
    repeated = (chunks.groupBy("hash").agg(F.min("rank").alias("first"), F.max("rank").alias("last"))
                .where("first < last").select("hash", "first"))
    repeated = stored(repeated, "line-repeats", compact=True)
    marks = (chunks.join(repeated, "hash")
             .groupBy("own").agg(F.collect_set(F.struct("run", "start", "end", "hash", (F.col("rank") > F.col("first")).alias("drop"))).alias("marks")))

    texts = docs.select(own.alias("own"), "text").join(marks, "own").select("own", "text", "marks").mapInArrow(
        _chunk_texts, "own bigint, hash bigint, drop boolean, start int, end int, before binary, chunk binary, after binary")
    texts = stored(texts, "line-texts", compact=True)
    # Not grouped by hash, so that both sides of the join are plain scans and Spark can split a very common hash.
    kept = texts.where("not drop").select("hash", F.struct("before", "chunk", "after").alias("kept"))
    spans = (texts.where("drop").join(kept, "hash").select("own", "start", "end", "before", "chunk", "after", "kept")
             .mapInArrow(_common_spans, "own bigint, start int, end int")
             .groupBy("own").agg(F.collect_set(F.struct("start", "end")).alias("spans")))

    @arrow_udf("text string, removed int")
    def remove(texts: pa.Array, spans: pa.Array) -> pa.Array:
        left, removed = [], []
        for text, own in zip(as_bytes(texts), _structs(spans)):
            parts, at = [], 0
            for start, end in sorted(own):
                parts.append(text[at:start])
                at = max(at, end)
            left.append(b"".join([*parts, text[at:]]))
            removed.append(len(own))
        new = pa.array(left, pa.binary()).cast(pa.string())
        return pa.StructArray.from_arrays([new, pa.array(removed, pa.int32())], ["text", "removed"])

    spans = stored(spans, "line-spans", compact=True)
    whole = docs.select(F.struct(*docs.columns).alias("doc"), own.alias("key"))
    found = whole.join(spans, F.col("key") == F.col("own"), "left").select("doc", remove("doc.text", "spans").alias("new"))
    text = F.when(F.col("doc.text").isNotNull(), F.col("new.text")).alias("text")
    return found.select(F.struct(*(text if c == "text" else F.col(f"doc.`{c}`").alias(c) for c in docs.columns)).alias("doc"),
                        F.col("new.removed").alias("removed_chunks"))


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that an earlier document holds: ``doc_id, text, removed_chunks``."""
    found = drop_repeated_chunks(read_table(spark, data_dir, "documents"))
    return found.select("doc.doc_id", "doc.text", "removed_chunks")
