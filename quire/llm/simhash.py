"""Near duplicates by SimHash fingerprints that differ in a few bits.

A fingerprint has 64 bits; bit *i* is set if more than half of a text's shingle
hashes have it. Fingerprints within ``max_distance`` bits are found by the general
pigeonhole principle: the bits are dealt into parts, correlated bits together, and
part *i* gets a threshold ``t_i`` of its own with ``sum(t_i + 1) = max_distance + 1``.
Two fingerprints within the distance then agree up to ``t_i`` bits in at least one
part, so probing each part within its threshold misses nothing. The thresholds are
those with the fewest expected candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from xxhash import xxh64_digest

from quire.llm.common import as_bytes, bounded_batches, read_table, stored
from quire.llm.components import connected_components

BITS = 64
HASH_SEED = 42
#: Probes that one part value may get before its fingerprints are linked by shared neighbours instead of pairs.
BUCKET_PROBES = 64
_BLOCK = 1 << 16
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.float64)
_BYTE_PLACE = np.arange(8) * 256


def _bit_counts(shingles: list[bytes]) -> np.ndarray:
    """How many shingle hashes have each bit, the highest bit first."""
    octets = np.frombuffer(b"".join([xxh64_digest(s, HASH_SEED) for s in shingles]), np.uint8).reshape(-1, 8)
    if len(octets) < 200:
        return np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
    counts = np.bincount((octets + _BYTE_PLACE).ravel(), minlength=2048).reshape(8, 256)
    return (counts @ _BYTE_BITS).ravel().astype(np.int64)


def text_fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of one UTF-8 text as a signed 64-bit number; 0 if it has no word."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    total = len(words) - size + 1
    counts = np.zeros(BITS, np.int64)
    for start in range(0, total, _BLOCK):
        part = words[start:min(start + _BLOCK, total) + size - 1]
        counts += _bit_counts([b" ".join(s) for s in zip(*(part[i:] for i in range(size)))])
    return int(np.packbits(counts * 2 > total).view(">i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """SimHash of a text column as ``bigint``.

    Lower-cases A-Z, splits at ASCII white space and hashes runs of
    ``shingle_words`` words (all words if there are fewer) with XXH64. Null and
    blank texts give 0.
    """
    @arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t, shingle_words) for t in as_bytes(texts)], pa.int64())

    return of(text)


def _shared_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((BITS, BITS))
    for batch in batches:
        values = batch.column(0).to_numpy(zero_copy_only=False).astype(">i8")
        bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1)[:, ::-1].astype(np.float32)
        total += bits.T @ bits
    i, j = np.indices(total.shape)
    yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel().astype(np.int64))],
                                     ["i", "j", "n"])


def agreement(fingerprints: DataFrame) -> tuple[int, np.ndarray]:
    """Rows, and how likely two random rows agree in bits i and j both. Counts every row; returns 64 x 64 numbers."""
    rows = fingerprints.count()
    both = np.zeros((BITS, BITS))
    for i, j, n in fingerprints.mapInArrow(_shared_bits, "i bigint, j bigint, n bigint").groupBy("i", "j").sum("n").collect():
        both[i, j] = n / max(rows, 1)
    one = np.diag(both)
    only_i, only_j = one[:, None] - both, one[None, :] - both
    return rows, both**2 + only_i**2 + only_j**2 + np.clip(1 - both - only_i - only_j, 0, 1)**2


def group_bits(agree: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bits into ``parts`` groups of like size, each grown from bits that agree together more than by chance."""
    single = np.diag(agree)
    excess = agree - np.outer(single, single)
    left, groups = set(range(BITS)), []
    for part in range(parts):
        size = len(left) // (parts - part)
        group = [min(left, key=lambda b: (-sum(sorted((excess[b, o] for o in left if o != b), reverse=True)[:size]), b))]
        left.discard(group[0])
        while len(group) < size:
            best = max(left, key=lambda b: (max(excess[b, g] for g in group), -b))
            group.append(best)
            left.discard(best)
        groups.append(group)
    return groups


def expected_within(agree: np.ndarray, group: list[int], most: int) -> list[float]:
    """Probability that two random rows differ in at most 0, 1, ... ``most`` bits of a group.

    Each bit is taken to depend on the earlier bit of the group that it agrees with most.
    """
    spread = np.zeros(most + 1)
    spread[0] = 1
    for k, bit in enumerate(group):
        same = max([agree[bit, bit], *(agree[bit, g] / max(agree[g, g], 1e-12) for g in group[:k])])
        moved = np.concatenate([[0], spread[:-1]]) * max(0.0, 1 - same)
        spread = spread * min(1.0, same) + moved
    return list(np.cumsum(spread))


def choose_thresholds(rows: int, agree: np.ndarray, groups: list[list[int]], max_distance: int) -> list[int]:
    """Threshold of each group (-1: not probed) with the least expected work, by dynamic programming.

    The work of a group is its probes plus its candidate pairs. ``sum(t + 1)`` over
    the groups is ``max_distance + 1``, the least for which no pair is missed.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for group in groups:
        within = expected_within(agree, group, max_distance)
        work, probes = [0.0], 0
        for t in range(max_distance + 1):
            probes += comb(len(group), t)
            work.append(rows * probes + rows * rows / 2 * within[t])
        step: dict[int, tuple[float, list[int]]] = {}
        for (used, (cost, chosen)), more in product(best.items(), range(max_distance + 2)):
            if used + more <= max_distance + 1:
                new = (cost + work[more], [*chosen, more - 1])
                step[used + more] = min(step.get(used + more, new), new)
        best = step
    return best[max_distance + 1][1]


def _mask(bits: tuple[int, ...] | list[int]) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _flips(bits: list[int], most: int) -> Column:
    """Masks of all ways to change up to ``most`` of ``bits``."""
    return F.array(*(F.lit(_mask(c)).cast("bigint") for k in range(most + 1) for c in combinations(bits, k)))


def links(fingerprints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Edges ``a, b`` that connect all fingerprints within ``max_distance`` bits, directly or through others.

    ``fingerprints`` has one ``bigint`` column ``fp`` of distinct values. Part values
    with up to ``BUCKET_PROBES`` probes give candidate pairs, which are verified.
    Fingerprints that meet in a fuller part value would give pairs by the square of
    their number. They are linked by shared neighbours instead, which is as exact:
    two values are within the distance if some value lies within its rounded-up half
    of one and its rounded-down half of the other, and at most one ball of
    fingerprints surrounds any value.
    """
    rows, agree = agreement(fingerprints)
    groups = group_bits(agree, max_distance + 1)
    thresholds = choose_thresholds(rows, agree, groups, max_distance)
    used = [(i, g, t) for i, (g, t) in enumerate(zip(groups, thresholds)) if t >= 0]
    index = fingerprints.select("fp", F.explode(F.array(*(
        F.struct(F.lit(i).alias("part"), F.col("fp").bitwiseAND(F.lit(_mask(g))).alias("value"))
        for i, g, _ in used))).alias("at")).select("fp", "at.*")
    if any(t for *_, t in used):
        balls = F.create_map(*(c for i, g, t in used for c in (F.lit(i), _flips(g, t))))
        probes = (index.select("fp", "part", "value", F.explode(balls[F.col("part")]).alias("flip"))
                  .select("fp", "part", F.col("value").bitwiseXOR(F.col("flip")).alias("value")))
    else:
        probes = index
    probes = stored(probes, "simhash-probes")
    full = stored(probes.groupBy("part", "value").count().where(F.col("count") > BUCKET_PROBES).drop("count"), "simhash-full")
    near = lambda x, y: F.bit_count(F.col(x).bitwiseXOR(F.col(y))) <= max_distance
    few = probes.join(full, ["part", "value"], "left_anti")
    pairs = (index.withColumnRenamed("fp", "a").join(few.withColumnRenamed("fp", "b"), ["part", "value"])
             .where((F.col("a") < F.col("b")) & near("a", "b")).select("a", "b"))
    crowd = probes.join(full, ["part", "value"], "left_semi").select("fp").distinct()
    return pairs.union(_links_by_neighbour(crowd, max_distance))


def _links_by_neighbour(crowd: DataFrame, max_distance: int) -> DataFrame:
    wide, narrow = (max_distance + 1) // 2, max_distance // 2
    at = (crowd.select("fp", F.explode(_flips(list(range(BITS)), wide)).alias("flip"))
          .select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("centre"), (F.bit_count("flip") <= narrow).alias("near")))
    # At most one ball of distinct fingerprints surrounds a centre, so these lists are short.
    around = at.groupBy("centre").agg(F.min(F.when(F.col("near"), F.col("fp"))).alias("hub"), F.collect_list("fp").alias("all"))
    return (around.where(F.col("hub").isNotNull() & (F.size("all") > 1))
            .select("hub", F.explode("all").alias("fp")).where("hub <> fp").distinct().toDF("a", "b"))


def fingerprint_groups(rows: DataFrame, max_distance: int = 2) -> DataFrame:
    """Group number of each distinct value of the column ``fp`` of ``rows``: ``fp, root``.

    Only fingerprints with a link to another value are returned; any other is its own group.
    """
    distinct = stored(rows.select("fp").distinct(), "simhash-fingerprints")
    return connected_components(links(distinct, max_distance), "simhash").toDF("fp", "root")


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Near-duplicate group of every document.

    Returns one row per row of ``docs``: ``doc_id, fp, component_id``. Fingerprints link
    at up to ``max_distance`` differing bits, and ``component_id`` is the smallest
    ``doc_id`` that links reach. Null and blank texts have fingerprint 0 and link
    like others; rows with a null ``doc_id`` take part and name no group. Repeated rows
    stay. Other columns are not read.
    """
    bounded_batches(docs.sparkSession)
    rows = stored(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fp")), "simhash-rows")
    groups = stored(fingerprint_groups(rows, max_distance), "simhash-groups")
    rooted = lambda of: of.join(groups, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    least = rooted(rows.groupBy("fp").agg(F.min("doc_id").alias("low"))).groupBy("root").agg(F.min("low").alias("component_id"))
    by_fp = stored(rooted(rows.select("fp").distinct()).join(least, "root").select("fp", "component_id"), "simhash-ids")
    return rows.join(by_fp, "fp").select("doc_id", "fp", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Rows of ``docs`` with one row left of each near-duplicate group, all columns as they were.

    The row with the smallest ``doc_id`` stays, a null one only if the group has no other.
    Of several rows with that id the first one stored stays.
    """
    bounded_batches(docs.sparkSession)
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0)).alias("id"),
                     F.monotonically_increasing_id().alias("row"))
    names = docs.columns
    whole = stored(docs.select(F.struct(*names).alias("doc"), place.alias("place"),
                               fingerprint(F.col("text"), shingle_words).alias("fp")), "simhash-documents")
    firsts = stored(whole.groupBy("fp").agg(F.min("place").alias("place")), "simhash-firsts")
    groups = fingerprint_groups(firsts, max_distance)
    kept = (firsts.join(groups, "fp", "left").groupBy(F.coalesce("root", "fp").alias("root"))
            .agg(F.min("place").alias("place")).select(F.col("place.row").alias("row")))
    return whole.join(kept, F.col("place.row") == F.col("row"), "left_semi").select("doc.*")


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document: three-word shingles, up to two differing bits."""
    found = simhash_groups(read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
