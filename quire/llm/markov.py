"""A hidden Markov language model over words.

Frequent words are symbols of their own. All other words fall into classes by their last
letters; the model gives the class, and the corpus counts give the word within it. So
every text has a probability, also with words that no training text holds.

Baum-Welch training adds up expected counts over all partitions in each pass. Texts are
scored by the scaled forward recursion over all of their tokens.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quire.llm.common import as_bytes, blocks, bounded_batches, in_fold, read_table, stored

STATES = 8
#: Passes over all training texts, after trial passes over a few windows that give the first parameters.
PASSES, TRIAL_PASSES, TRIAL_DOCUMENTS = 3, 25, 1000
#: Words with this share of the tokens are symbols, so there are at most 1 / SYMBOL_SHARE.
SYMBOL_SHARE = 1 / 30_000
#: Tasks hold the counts of words with this share of the tokens, at most 1 / LOOKUP_SHARE words. Rarer ones are joined.
LOOKUP_SHARE = 5e-7
CLASSES = 4096
#: No word has white space, so this cannot be one.
END = b"\n"
WINDOW = 64
_BLOCK_BYTES = 1 << 22
_PENDING = 1 << 21
_PRIOR = 0.05


def tokenise(texts: list[bytes]) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """Tokens of texts as places in a list of distinct tokens, that list, and tokens per text; each text ends with ``END``."""
    words: list[bytes] = []
    sizes = []
    for text in texts:
        own = text.lower().split()
        words += own
        words.append(END)
        sizes.append(len(own) + 1)
    index = dict(zip(dict.fromkeys(words), count()))
    return np.fromiter(map(index.__getitem__, words), np.int64, len(words)), list(index), np.array(sizes, np.int64)


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words)).view(np.int64)


def _classes(words: list[bytes]) -> np.ndarray:
    return np.fromiter((crc32(w[-3:]) % CLASSES for w in words), np.int64, len(words))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def merged() -> pa.RecordBatch:
        words, classes, counts = (np.concatenate(c) for c in zip(*pending))
        found, first, at = np.unique(words, return_index=True, return_inverse=True)
        total = np.bincount(at, counts).astype(np.int64)
        pending.clear()
        return pa.RecordBatch.from_arrays([pa.array(found), pa.array(classes[first]), pa.array(total)], ["word", "class", "n"])

    for batch in batches:
        texts = as_bytes(batch.column(0))
        for start, end in blocks([len(t) for t in texts], _BLOCK_BYTES):
            at, words, _ = tokenise(texts[start:end])
            pending.append((_hashes(words), _classes(words), np.bincount(at, minlength=len(words))))
            if sum(len(p[0]) for p in pending) > _PENDING:
                yield merged()
    if pending:
        yield merged()


@dataclass(frozen=True)
class Vocabulary:
    """Hashes of words that tasks look up, in order, their counts and symbols, and what each symbol's words share.

    Symbols below ``CLASSES`` are classes. ``shared`` is the logarithm of the sum of ``count + 1``
    over a class plus 1 for words never seen, and 0 for other symbols.
    """

    words: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    shared: np.ndarray
    tokens: int
    distinct: int


def read_vocabulary(counts: DataFrame) -> Vocabulary:
    """Vocabulary of word counts ``word, class, n``; words below ``LOOKUP_SHARE`` stay in the table."""
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    known = counts.where(F.col("n") >= tokens * LOOKUP_SHARE).toArrow()
    words, classes, n = (known[c].to_numpy() for c in ("word", "class", "n"))
    order = np.argsort(words)
    words, classes, n = words[order], classes[order].astype(np.int64), n[order]
    own = n >= tokens * SYMBOL_SHARE
    symbols = np.where(own, CLASSES + np.cumsum(own) - 1, classes)
    shared = np.ones(CLASSES + int(own.sum()))
    for name, total in counts.where(F.col("n") < tokens * SYMBOL_SHARE).groupBy("class").agg(F.sum(F.col("n") + 1)).collect():
        shared[name] += total
    return Vocabulary(words, n, symbols, np.log10(shared), tokens, distinct)


def _encode(vocabulary: Vocabulary) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = as_bytes(batch.column(3))
            out: list[list] = [[], [], [], [], [], []]
            for start, end in blocks([len(t) for t in texts], _BLOCK_BYTES):
                at, words, sizes = tokenise(texts[start:end])
                hashes = _hashes(words)
                place = np.searchsorted(vocabulary.words[:-1], hashes) if len(vocabulary.words) else None
                known = vocabulary.words[place] == hashes if place is not None else np.zeros(len(words), bool)
                counts, symbols = np.zeros(len(words)), _classes(words)
                if place is not None:
                    counts[known] = vocabulary.counts[place[known]]
                    symbols[known] = vocabulary.symbols[place[known]]
                logs, classed = np.log10(counts + 1), symbols < CLASSES
                ends = np.cumsum(sizes)
                add = lambda values: np.add.reduceat(values[at], ends - sizes)
                rare = np.flatnonzero(~known[at])
                cuts = np.searchsorted(rare, ends[:-1])
                out[0] += sizes.tolist()
                out[1] += add(known.astype(np.int64)).tolist()
                out[2] += add(logs).tolist()
                out[3] += add(np.where(classed, logs - vocabulary.shared[symbols], 0)).tolist()
                out[4] += [s.tobytes() for s in np.split(symbols[at].astype(np.uint16), ends[:-1])]
                out[5] += [h.tolist() for h in np.split(hashes[at[rare]], cuts)]
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.binary(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *(pa.array(o, k) for o, k in zip(out, kinds))],
                                             ["row", "doc_id", "held_out", "n_tokens", "n_known", "counts_log", "classed_log", "symbols", "rare"])
    return of


@dataclass(frozen=True)
class MarkovModel:
    """Probabilities of the first state, of the next state by state, and of states' symbols by symbol."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def normalised(start: np.ndarray, move: np.ndarray, emit: np.ndarray) -> MarkovModel:
    """Model with the given expected counts; every symbol keeps a small probability in every state."""
    emit = emit + _PRIOR * (emit.sum(axis=1, keepdims=True) + 1) / max(emit.sum() + len(emit), 1)
    start, move = start + _PRIOR, move + _PRIOR
    return MarkovModel(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


def _windows(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of up to ``WINDOW`` symbols as rows, the longest first; their sizes, and each row's place among all runs in order."""
    sizes = np.array([len(s) for s in sequences])
    runs = -(-sizes // WINDOW)
    left = sizes.repeat(runs) - WINDOW * (np.arange(runs.sum()) - (np.cumsum(runs) - runs).repeat(runs))
    own = np.minimum(left, WINDOW)
    padded = np.zeros((len(own), WINDOW), np.int64)
    padded[np.arange(WINDOW) < own[:, None]] = np.concatenate(sequences)
    order = np.argsort(-own, kind="stable")
    return padded[order], own[order], order


def expected_counts(sequences: list[np.ndarray], model: MarkovModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Baum-Welch counts of first states, moves and symbols, over windows of the sequences."""
    symbols, sizes, _ = _windows(sequences)
    active = [int((sizes > t).sum()) for t in range(int(sizes.max()))]
    seen = [model.emit[symbols[:n, t]] for t, n in enumerate(active)]
    forward, scale = [], []
    for t, n in enumerate(active):
        now = (forward[-1][:n] @ model.move if t else model.start) * seen[t]
        scale.append(now.sum(axis=1, keepdims=True))
        forward.append(now / scale[-1])
    move, emit = np.zeros_like(model.move), np.zeros_like(model.emit)
    back = np.ones((active[0], len(model.start)))
    states, at = [], []
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        states.append(forward[t] * back[:n])
        at.append(symbols[:n, t])
        if t:
            ahead = seen[t] * back[:n] / scale[t]
            move += forward[t - 1][:n].T @ ahead
            back[:n] = ahead @ model.move.T
    states, at = np.concatenate(states), np.concatenate(at)
    for k in range(emit.shape[1]):
        emit[:, k] = np.bincount(at, states[:, k], len(emit))
    return states[-active[0]:].sum(axis=0), move * model.move, emit


def log_likelihood(sequences: list[np.ndarray], model: MarkovModel) -> np.ndarray:
    """log10 probability of each whole sequence, by the forward recursion.

    The steps of a window multiply into one matrix of states before and after it, for all windows
    at once; the matrices of a sequence are then applied in order. This is the plain
    recursion, only bracketed otherwise, so long texts need no long loop.
    """
    symbols, sizes, order = _windows(sequences)
    runs = -(-np.array([len(s) for s in sequences]) // WINDOW)
    firsts = np.cumsum(runs) - runs
    first = np.isin(order, firsts)
    k = len(model.start)
    moved = np.where(first[:, None, None], np.eye(k), model.move) * model.emit[symbols[:, 0]][:, None, :]
    logs = np.zeros(len(sizes))
    for t in range(1, int(sizes.max())):
        n = int((sizes > t).sum())
        now = (moved[:n].reshape(-1, k) @ model.move).reshape(n, k, k) * model.emit[symbols[:n, t]][:, None, :]
        total = now.sum(axis=(1, 2))
        moved[:n] = now / total[:, None, None]
        logs[:n] += np.log10(total)
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    state, out = np.tile(model.start, (len(sequences), 1)), np.zeros(len(sequences))
    for r in range(int(runs.max())):
        own = np.flatnonzero(runs > r)
        at = place[firsts[own] + r]
        now = np.einsum("ni,nij->nj", state[own], moved[at])
        total = now.sum(axis=1)
        state[own] = now / total[:, None]
        out[own] += np.log10(total) + logs[at]
    return out


def _symbol_blocks(column: pa.Array | pa.ChunkedArray) -> Iterator[list[np.ndarray]]:
    texts = column.to_pylist()
    for start, end in blocks([len(t) for t in texts], 1 << 20):
        yield [np.frombuffer(t, np.uint16) for t in texts[start:end]]


def train_model(encoded: DataFrame, symbols: int, states: int = STATES, passes: int = PASSES) -> MarkovModel:
    """Baum-Welch over the column ``symbols`` of all rows.

    Starts from a model of about ``TRIAL_DOCUMENTS`` texts at most, chosen by a hash of their row numbers.
    """
    one_in = encoded.count() // TRIAL_DOCUMENTS + 1
    few = list(_symbol_blocks(encoded.where(F.pmod(F.xxhash64("row"), F.lit(one_in)) == 0).select("symbols").toArrow()["symbols"]))
    rng = np.random.default_rng(5)
    model = normalised(np.ones(states), np.ones((states, states)) + 40 * np.eye(states), rng.gamma(1.0, size=(symbols, states)))
    for _ in range(TRIAL_PASSES if few else 0):
        model = normalised(*map(sum, zip(*(expected_counts(part, model) for part in few))))

    names = [f"s{k}" for k in range(states)]
    for _ in range(passes if few else 0):
        def gather(batches: Iterator[pa.RecordBatch], model: MarkovModel = model) -> Iterator[pa.RecordBatch]:
            total = np.zeros((1 + states + symbols, states))
            for batch in batches:
                for part in _symbol_blocks(batch.column(0)):
                    start, move, emit = expected_counts(part, model)
                    total += np.vstack([start[None], move, emit])
            at = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(at), *map(pa.array, total[at].T)], ["at", *names])

        sums = (encoded.select("symbols").mapInArrow(gather, "at bigint, " + ", ".join(f"{n} double" for n in names))
                .groupBy("at").agg(*(F.sum(n).alias(n) for n in names)).toArrow())
        total = np.zeros((1 + states + symbols, states))
        total[sums["at"].to_numpy()] = np.column_stack([sums[n].to_numpy() for n in names])
        model = normalised(total[0], total[1:1 + states], total[1 + states:])
    return model


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Probability of every text under a unigram and a hidden Markov model of the rows not held out.

    Returns, for every row of ``docs``, ``doc_id, held_out, n_tokens, n_known, train_tokens``,
    ``base_score`` (log10, unigram counts plus one) and ``score`` (log10, hidden Markov model).
    Words are lower-cased in A-Z and split at ASCII white space, and each text has an end token,
    so null and empty texts have one token. Equal rows are scored alike.
    """
    bounded_batches(docs.sparkSession)
    counts = docs.where(~held_out).select("text").mapInArrow(_count_words, "word bigint, class bigint, n bigint")
    counts = stored(counts.groupBy("word").agg(F.min("class").alias("class"), F.sum("n").alias("n")), "markov-words")
    vocabulary = read_vocabulary(counts)
    encoded = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint"), held_out.alias("held_out"), "text").mapInArrow(
        _encode(vocabulary), "row bigint, doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, counts_log double,"
                             " classed_log double, symbols binary, rare array<bigint>")
    encoded = stored(encoded, "markov-symbols")
    model = train_model(encoded.where("NOT held_out"), len(vocabulary.shared))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [log_likelihood(part, model) for part in _symbol_blocks(batch.column(6))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:6], pa.array(np.concatenate(found) if found else [], pa.float64())],
                                             ["row", "doc_id", "held_out", "n_tokens", "n_known", "logs", "likelihood"])

    scored = encoded.select("row", "doc_id", "held_out", "n_tokens", "n_known", F.struct("counts_log", "classed_log").alias("logs"), "symbols").mapInArrow(
        score, "row bigint, doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint,"
               " logs struct<counts_log:double,classed_log:double>, likelihood double")
    rare = (encoded.select("row", F.explode("rare").alias("word")).join(counts, "word")
            .groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_log")))
    more_log = F.coalesce("more_log", F.lit(0.0))
    types = F.lit(float(np.log10(vocabulary.tokens + vocabulary.distinct + 1)))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("bigint").alias("train_tokens"),
        (F.col("logs.counts_log") + more_log - F.col("n_tokens") * types).alias("base_score"),
        (F.col("likelihood") + F.col("logs.classed_log") + more_log).alias("score"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document, learned from six sevenths of them.

    A document is held out of the training if the CRC-32 of its ``doc_id`` leaves 2 when divided by 7.
    """
    return score_texts(read_table(spark, data_dir, "documents"), in_fold(F.col("doc_id"), 7, 2))
