"""Near-duplicate vectors by Euclidean locality-sensitive hashing and exact cosines.

Normalised vectors are projected on random Gaussian directions, shifted and cut into
steps. A few such numbers make a bucket; several tables of buckets make sure that a pair at
the least cosine meets in some table. Vectors that share a bucket are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import ceil, erf, exp, log, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.common import bounded_batches, read_table, stored
from quire.llm.components import connected_components

#: Step of the quantised projections; normalised vectors are at most 2 apart.
STEP = 1.0
#: Chance that a pair at the least cosine meets in no table.
MISS = 1e-4
#: Unrelated vectors that a bucket should hold at most on average, and vectors compared at once. Fuller buckets are split.
BUCKET, CELL = 128, 2048
SEED = 11
#: Vectors and directions are rounded to this part of one before they are multiplied.
_FINE = 1 << 18


def meeting_chance(distance: float, step: float = STEP) -> float:
    """Chance that one quantised projection is equal for two points at a distance."""
    if distance <= 0:
        return 1.0
    r = step / distance
    return erf(r / sqrt(2)) - 2 / (sqrt(2 * pi) * r) * (1 - exp(-r * r / 2))


def table_sizes(rows: int, min_cosine: float) -> tuple[int, int]:
    """Projections in a bucket and number of tables: buckets stay small as rows grow, and pairs are missed with chance ``MISS``."""
    far, near = meeting_chance(sqrt(2)), meeting_chance(sqrt(max(2 - 2 * min_cosine, 1e-12)))
    width = max(1, ceil(log(max(rows, 2) / BUCKET) / -log(far)))
    return width, max(1, ceil(log(MISS) / log(max(1 - near**width, 1e-300)))) if near < 1 else 1


@lru_cache(maxsize=8)
def _directions(size: int, columns: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random directions for vectors of a length, their shifts, and odd numbers that mix the steps of a bucket."""
    rng = np.random.default_rng((SEED, size))
    return (np.rint(rng.normal(size=(size, columns)) * _FINE), rng.uniform(size=columns),
            np.random.default_rng(SEED).integers(1, 1 << 62, columns) | 1)


def bucket_codes(unit: np.ndarray, width: int, tables: int, upto: int | None = None) -> np.ndarray:
    """Bucket of each normalised vector in each table, or in the first ``upto`` tables.

    Vectors and directions are rounded to whole numbers whose products add up exactly, so a vector has the
    same codes wherever and with whatever other vectors they are computed.
    """
    directions, shifts, mix = _directions(unit.shape[1], tables * width)
    columns = (tables if upto is None else upto) * width
    steps = np.floor(np.rint(unit * _FINE) @ directions[:, :columns] / (STEP * _FINE * _FINE) + shifts[:columns])
    codes = (steps.astype(np.int64) * mix[:columns]).reshape(len(unit), -1, width).sum(axis=2) + unit.shape[1]
    return codes ^ (codes >> 31)


def _unit(vectors: list[list[float]]) -> np.ndarray:
    found = np.array(vectors, np.float64)
    found /= np.abs(found).max(axis=1, keepdims=True)  # squares of huge components stay finite
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def _normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = batch.column("vector").to_pylist()
        units = pa.array([_unit([v])[0].tobytes() for v in vectors], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("copies"), units], ["id", "copies", "vector"])


def _bucket(width: int, tables: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors = (c.to_pylist() for c in batch.columns)
            for size in sorted({len(v) for v in vectors}):
                at = [i for i, v in enumerate(vectors) if len(v) == size]
                codes = bucket_codes(np.frombuffer(b"".join([vectors[i] for i in at])).reshape(len(at), -1), width, tables)
                table = np.tile(np.arange(tables), len(at))
                yield pa.RecordBatch.from_arrays([pa.array(codes.ravel() * tables + table), pa.array(np.array([ids[i] for i in at]).repeat(tables)),
                                                  pa.array(table, pa.int32())], ["bucket", "id", "table"])
    return of


def _compare(min_cosine: float, width: int, tables: int):
    def cell(rows: list[tuple]) -> tuple[list[int], list[int], list[int]]:
        ids, copies, side = (np.array([r[i] for r in rows]) for i in (1, 5, 3))
        unit = np.frombuffer(b"".join([r[6] for r in rows])).reshape(len(rows), -1)
        linked = unit @ unit.T >= min_cosine
        np.fill_diagonal(linked, False)
        if rows[0][4]:  # of two parts of a bucket only pairs between them are new
            linked &= side[:, None] != side[None, :]
        if not linked.any():
            return [], [], []
        a, b = np.nonzero(linked)
        touched, table = np.unique(a), rows[0][2]
        codes = np.zeros((len(rows), table), np.int64)
        if table:
            codes[touched] = bucket_codes(unit[touched], width, tables, table)
        first = np.ones(len(a), bool)
        for t in range(table):  # a pair counts in the first table where it meets
            first &= codes[a, t] != codes[b, t]
        links = np.bincount(a[first], copies[b[first]], len(rows)).astype(np.int64)
        label = np.arange(len(rows))
        while True:
            low = label.copy()
            np.minimum.at(low, a, label[b])
            if (low == label).all():
                break
            label = low
        return ids[touched].tolist(), links[touched].tolist(), ids[label[touched]].tolist()

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def runs() -> Iterator[list[tuple]]:
            run: list[tuple] = []
            for batch in batches:
                for row in zip(*(c.to_pylist() for c in batch.columns)):
                    if run and (row[0] != run[0][0] or row[7:] != run[0][7:]):
                        yield run
                        run = []
                    run.append(row)
            if run:
                yield run

        out: tuple[list[int], list[int], list[int]] = ([], [], [])
        for run in runs():
            if len(run) > 1:
                for column, more in zip(out, cell(run)):
                    column += more
            if len(out[0]) > 50_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in out], ["id", "links", "near"])
                out = ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in out], ["id", "links", "near"])
    return of


def cosine_links(vectors: DataFrame, min_cosine: float) -> DataFrame:
    """Links of distinct vectors ``id, copies, vector``: rows ``id, links, near``.

    ``links`` summed over an ``id`` counts the copies of all vectors at ``min_cosine`` or more.
    ``near`` is a vector that links reach, enough to connect each group. Buckets of over
    ``CELL`` vectors are cut into parts, and every two parts meet in a cell of their own.
    """
    bounded_batches(vectors.sparkSession)
    width, tables = table_sizes(vectors.count(), min_cosine)
    units = stored(vectors.select("id", "copies", "vector").mapInArrow(_normalise, "id bigint, copies bigint, vector binary"), "vector-units")
    rows = stored(units.select("id", "vector").mapInArrow(_bucket(width, tables), "bucket bigint, id bigint, table int"), "vector-buckets")
    sizes = stored(rows.groupBy("bucket").count().where("count > 1"), "vector-sizes")
    dealt = (rows.join(sizes, "bucket").withColumn("parts", F.ceil(F.col("count") / CELL).cast("int"))
             .withColumn("part", F.expr("int(pmod(xxhash64(id), parts))")))
    cells = ["bucket", "low", "high", "length"]
    met = (dealt.join(units, "id").withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
           .select("bucket", "id", "table", "part", (F.col("part") != F.col("other")).alias("between"), "copies", "vector",
                   F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), F.length("vector").alias("length")))
    return (met.repartition(*cells).sortWithinPartitions(*cells)
            .mapInArrow(_compare(min_cosine, width, tables), "id bigint, links bigint, near bigint"))


def near_duplicate_vectors(table: DataFrame, min_cosine: float = 0.95) -> DataFrame:
    """Links and group of every row of ``vec_id, embedding``.

    Returns ``vec_id, n_links, component_id, kept``: the number of other vectors at
    ``min_cosine`` or more, the smallest ``vec_id`` that links reach, and whether that is the
    row's own. Vectors that are null, empty, zero or hold null or non-finite components link with
    nothing, nor do vectors of different length with each other. Equal vectors are
    compared once, however many rows hold them.
    """
    sound = ("size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))"
             " AND exists(embedding, x -> x <> 0)")
    rows = table.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).withColumn("sound", F.coalesce(F.expr(sound), F.lit(False)))
    distinct = rows.where("sound").groupBy("embedding").agg(F.count("*").alias("copies"), F.min("vec_id").alias("low"))
    distinct = stored(distinct.select(F.monotonically_increasing_id().alias("id"), "copies", "low", F.col("embedding").alias("vector")), "vectors")
    links = stored(cosine_links(distinct, min_cosine), "vector-links")
    groups = stored(connected_components(links.select("id", "near"), "vector").toDF("id", "root"), "vector-groups")
    placed = distinct.join(groups, "id", "left").withColumn("root", F.coalesce("root", "id"))
    least = placed.groupBy("root").agg(F.min("low").alias("component_id"))
    counted = links.groupBy("id").agg(F.sum("links").alias("links"))
    found = stored(placed.join(least, "root").join(counted, "id", "left").select(
        F.col("vector").alias("embedding"), "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "vector-found")
    alone = rows.where("NOT sound").select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return (rows.where("sound").join(found, "embedding").select("vec_id", "n_links", "component_id").union(alone)
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all rows of ``embeddings``: links at a cosine of 0.95 or more."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"), 0.95)
