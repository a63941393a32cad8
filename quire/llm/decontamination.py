"""Benchmark questions in documents, also with other numbers, names or units.

Both sides are turned into templates: numbers, names and units become typed
placeholders. Documents are searched for the benchmark's runs of five template tokens
by hash. If a document holds most runs of an item, the values behind the
placeholders are compared: where an item repeats a value, the document must repeat its own.

Names are told by their capital letter, so a copy in other letter case has other templates.
A second template of both sides ignores case and keeps names as words; either one suffices.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from xxhash import xxh64_intdigest

from quire.llm.common import blocks, bounded_batches, read_table

WINDOW = 5
#: Least share of an item's distinct windows that a document must hold, and of repeated values that must stay consistent.
MIN_OVERLAP = 0.8
#: Characters of benchmark text that tasks hold at once. A larger benchmark is matched in several blocks.
BLOCK_CHARS = 8_000_000
UNITS = frozenset("""mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ton tons
    ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks month months
    year years mph kmh percent dollar dollars euro euros pound pounds cent cents degrees watt watts volt volts""".split())
NUMBER, NAME, UNIT = 1, 2, 3
_TOKENS = re.compile(r"\d[\d.,]*\d|\w+")
_STEPS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)
_SLOT = np.uint64(42)
_BLOCK_CHARS, _CACHED = 1 << 20, 1 << 19


class _Templates(dict):
    """Number of a token's template: a placeholder's kind, or the hash of the word."""

    def __missing__(self, token: str) -> int:
        if token[0].isdigit():
            code = NUMBER
        elif token in UNITS:
            code = UNIT
        elif token[0].isupper():
            code = NAME
        else:
            code = xxh64_intdigest(token.encode("utf-8", "replace")) | 4
        if len(self) >= _CACHED:
            self.clear()
        self[token] = code
        return code


class _FoldedTemplates(_Templates):
    """The same without regard to letter case, and with names as words."""

    def __missing__(self, token: str) -> int:
        folded = token.casefold()
        if token[0].isdigit():
            code = NUMBER
        elif folded in UNITS:
            code = UNIT
        else:
            code = xxh64_intdigest(folded.encode("utf-8", "replace")) | 4
        if len(self) >= _CACHED:
            self.clear()
        self[token] = code
        return code


_templates, _folded_templates = _Templates(), _FoldedTemplates()


def template(tokens: list[str], folded: bool = False) -> np.ndarray:
    """Template codes of tokens; placeholders are below 4."""
    return np.fromiter(map((_folded_templates if folded else _templates).__getitem__, tokens), np.uint64, len(tokens))


def windows(codes: np.ndarray, width: int = WINDOW) -> np.ndarray:
    """Hash of each run of ``width`` codes, at most ``WINDOW``."""
    count = max(0, len(codes) - width + 1)
    mixed = codes * _STEPS[0]
    mixed ^= mixed >> np.uint64(29)
    found = np.zeros(count, np.uint64)
    for i in range(width):
        found += mixed[i:i + count] * _STEPS[i]
    return found ^ (found >> np.uint64(32))


@dataclass(frozen=True)
class BenchmarkIndex:
    """Tokens of items, and the distinct windows of one template in order of hash with item and first position."""

    folded: bool
    ids: list[int]
    tokens: list[list[str]]
    hashes: np.ndarray
    items: np.ndarray
    places: np.ndarray
    sizes: np.ndarray
    likely: np.ndarray


def build_index(ids: list[int], texts: list[str], folded: bool) -> BenchmarkIndex:
    """Index of the given items; an item of fewer than ``WINDOW`` tokens has no window and is searched as a whole."""
    tokens = [_TOKENS.findall(t) for t in texts]
    found = [np.unique(windows(template(t, folded)), return_index=True) for t in tokens]
    hashes = np.concatenate([h for h, _ in found] or [np.zeros(0, np.uint64)])
    sizes = np.array([len(h) for h, _ in found], np.int64)
    order = np.argsort(hashes, kind="stable")
    likely = np.zeros(1 << 22, bool)
    likely[hashes >> _SLOT] = True
    places = np.concatenate([p for _, p in found] or [np.zeros(0, np.int64)])
    return BenchmarkIndex(folded, ids, tokens, hashes[order], np.repeat(np.arange(len(ids)), sizes)[order], places[order], sizes, likely)


def _consistent(item: list[str], doc: list[str], pairs: list[tuple[int, int]], folded: bool) -> tuple[float, int]:
    """Share of placeholder tokens that fit a one-to-one exchange of values, and how many of an item's values changed.

    ``pairs`` are positions of equal windows in the item and the document.
    """
    lead = Counter(d - i for i, d in pairs)
    best: dict[int, int] = {}
    for i, d in pairs:
        if i not in best or lead[d - i] > lead[best[i] - i]:
            best[i] = d
    aligned = {i + k: d + k for i, d in best.items() for k in range(WINDOW)}
    there, back = defaultdict(Counter), defaultdict(Counter)
    for (i, d), kind in zip(aligned.items(), template([item[i] for i in aligned], folded).tolist()):
        if kind < 4:
            ours, theirs = (item[i].casefold(), doc[d].casefold()) if folded else (item[i], doc[d])
            there[ours][theirs] += 1
            back[theirs][ours] += 1
    total = sum(c.total() for c in there.values())
    fit = min(sum(max(c.values()) for c in side.values()) for side in (there, back)) if total else 0
    return fit / total if total else 1.0, sum(c.most_common(1)[0][0] != value for value, c in there.items())


def _search(tokens: list[list[str]], index: BenchmarkIndex, min_overlap: float) -> Iterator[tuple[int, int, float, float, int]]:
    """Items in tokenised texts by one template: numbers of text and item, overlap, consistency and changed values."""
    ends = np.cumsum([len(t) for t in tokens])
    found = windows(np.concatenate([template(t, index.folded) for t in tokens]))
    at = np.flatnonzero(index.likely[found >> _SLOT])
    text = np.searchsorted(ends, at, side="right")
    inside = at + WINDOW <= ends[text] if len(at) else np.zeros(0, bool)
    at, text = at[inside], text[inside]
    low, high = (np.searchsorted(index.hashes, found[at], side=s) for s in ("left", "right"))
    count = high - low
    entry = np.repeat(low, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    if not len(entry):
        return
    at, text = np.repeat(at, count), np.repeat(text, count)
    held = np.unique(text * len(index.hashes) + entry)
    pair, windows_held = np.unique(held // len(index.hashes) * len(index.ids) + index.items[held % len(index.hashes)], return_counts=True)
    overlap = windows_held / index.sizes[pair % len(index.ids)]
    own = text * len(index.ids) + index.items[entry]
    for p, share in zip(pair[overlap >= min_overlap].tolist(), overlap[overlap >= min_overlap].tolist()):
        t, i = divmod(p, len(index.ids))
        mine = own == p
        places = zip(index.places[entry[mine]].tolist(), (at[mine] - (ends[t] - len(tokens[t]))).tolist())
        fit, changed = _consistent(index.tokens[i], tokens[t], list(places), index.folded)
        if fit >= MIN_OVERLAP:
            yield t, i, share, fit, changed


def _search_short(tokens: list[list[str]], index: BenchmarkIndex) -> Iterator[tuple[int, int, float, float, int]]:
    """Items of fewer than ``WINDOW`` tokens, which must stand in a text as they are, save for letter case."""
    short = defaultdict(lambda: defaultdict(list))
    for i, item in enumerate(index.tokens):
        if 0 < len(item) < WINDOW:
            short[len(item)][int(windows(template(item, True), len(item))[0])].append((i, [w.casefold() for w in item]))
    if not short:
        return
    ends = np.cumsum([len(t) for t in tokens])
    codes = np.concatenate([template(t, True) for t in tokens])
    for width, items in short.items():
        found = windows(codes, width)
        at = np.flatnonzero(np.isin(found, np.array(list(items), np.uint64)))
        for place, t in zip(at.tolist(), np.searchsorted(ends, at, side="right").tolist()):
            first = place - int(ends[t]) + len(tokens[t])
            words = [w.casefold() for w in tokens[t][first:first + width]]
            yield from ((t, i, 1.0, 1.0, 0) for i, item in items[int(found[place])] if words == item)


def find_items(texts: list[str], indexes: list[BenchmarkIndex], min_overlap: float = MIN_OVERLAP) -> list[tuple[int, int, float, float, int]]:
    """Items in texts: number of the text, item id, overlap, consistency and changed values, by the first index that finds the item."""
    out = []
    for start, end in blocks([len(t) for t in texts], _BLOCK_CHARS):
        tokens = [_TOKENS.findall(t) for t in texts[start:end]]
        found: dict[tuple[int, int], tuple[float, float, int]] = {}
        for index in indexes:
            for t, i, *values in _search(tokens, index, min_overlap):
                found.setdefault((t, i), tuple(values))
        for t, i, *values in _search_short(tokens, indexes[0]):
            found.setdefault((t, i), tuple(values))
        out += [(start + t, indexes[0].ids[i], *values) for (t, i), values in found.items()]
    return out


def benchmark_blocks(benchmark: DataFrame) -> Iterator[list[BenchmarkIndex]]:
    """Indexes by both templates of all items with an id and a text, each over at most ``BLOCK_CHARS`` characters or one item."""
    ids: list[int] = []
    texts: list[str] = []
    size = 0
    for item_id, text in benchmark.select("item_id", "text").where("item_id is not null and text is not null").distinct().toLocalIterator():
        if ids and size + len(text) > BLOCK_CHARS:
            yield [build_index(ids, texts, folded) for folded in (False, True)]
            ids, texts, size = [], [], 0
        ids.append(item_id)
        texts.append(text)
        size += len(text)
    if ids:
        yield [build_index(ids, texts, folded) for folded in (False, True)]


def find_contaminated(docs: DataFrame, benchmark: DataFrame, min_overlap: float = MIN_OVERLAP) -> DataFrame:
    """Benchmark items found in documents.

    Returns ``doc_id, item_id, overlap, consistency, changed_values``: the share of the item's
    windows in the document, the share of placeholder tokens with consistent values, and
    how many of the item's numbers, names and units the document has replaced (0: a plain
    copy). Items of fewer than five tokens are found as plain copies only. Null and empty texts match nothing.
    Repeated documents each get their rows, repeated items one.
    """
    bounded_batches(docs.sparkSession)
    schema = "doc_id bigint, item_id bigint, overlap double, consistency double, changed_values int"
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")

    def search(indexes: list[BenchmarkIndex]) -> DataFrame:
        def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch.column(0).to_pylist()
                found = find_items([t or "" for t in batch.column(1).to_pylist()], indexes, min_overlap)
                yield pa.RecordBatch.from_pylist([dict(zip(("doc_id", "item_id", "overlap", "consistency", "changed_values"),
                                                           (ids[t], *rest))) for t, *rest in found], names)

        return rows.mapInArrow(of, schema)

    names = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("overlap", pa.float64()),
                       ("consistency", pa.float64()), ("changed_values", pa.int32())])
    parts = [search(indexes) for indexes in benchmark_blocks(benchmark)]
    return reduce(DataFrame.union, parts) if parts else docs.sparkSession.createDataFrame([], schema)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, min_overlap: float = MIN_OVERLAP) -> DataFrame:
    """Rows of ``docs`` whose text holds no benchmark item, all columns as they were."""
    bounded_batches(docs.sparkSession)

    def free_of(indexes: list[BenchmarkIndex]) -> Column:
        @arrow_udf("boolean")
        def free(texts: pa.Array) -> pa.Array:
            clean = np.ones(len(texts), bool)
            clean[[t for t, *_ in find_items([t or "" for t in texts.to_pylist()], indexes, min_overlap)]] = False
            return pa.array(clean)

        return free(docs["text"])

    return reduce(lambda rest, indexes: rest.where(free_of(indexes)), benchmark_blocks(benchmark), docs)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds an item of the ``benchmark`` table, with the item."""
    return find_contaminated(*(read_table(spark, data_dir, name) for name in ("documents", "benchmark")))
