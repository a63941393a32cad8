"""Mixing sources to target weights by Poisson replication.

Each source gets a mean repetition rate that brings its text to its share of the
mixture. A document's number of copies is drawn from the Poisson distribution of that
mean by inverting it at a number hashed from the document, so a rerun draws the same.
"""

from __future__ import annotations

from math import lgamma, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, DoubleType

from quire.functions.joins import bounded_broadcast
from quire.llm.common import read_table, stored

#: Exponent that flattens the sources' own shares when no target weights are given.
TEMPERATURE = 0.7
SEED = 20240615
ADDED = ("copy", "shuffle_key")


@pandas_udf(ArrayType(DoubleType()))
def poisson_steps(rate: pd.Series) -> pd.Series:
    """Distribution function of a Poisson variable at 0, 1, ..., until it is 1 as a double."""
    def steps(mean: float) -> list[float]:
        if not mean > 0:
            return [1.0]
        k = np.arange(int(mean + 12 * mean**0.5 + 30))
        return np.minimum(np.cumsum(np.exp(k * log(mean) - mean - np.array([lgamma(i + 1) for i in k]))), 1.0).tolist()

    return rate.map(steps)


def source_rates(docs: DataFrame, weights: DataFrame | None = None, temperature: float = TEMPERATURE,
                 total: float = 1.0) -> DataFrame:
    """Mean repetitions of each source's documents: ``source, rate``.

    ``weights`` (``source, weight``) are the wanted shares of text, of any sum; a source
    without a positive weight gets rate 0. By default a source's weight is its own amount
    of text to the power ``temperature``. The mixture has ``total`` times the text of
    ``docs``. Text is measured in characters plus one a document, so a source of empty
    texts has a rate too. A null source is a source of its own.
    """
    mass = docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0)) + F.lit(1.0)).alias("mass"))
    mass = stored(mass, "mixing-sources")
    if weights is None:
        aimed = mass.withColumn("weight", F.pow("mass", F.lit(temperature)))
    else:
        given = weights.groupBy(F.col("source").alias("named")).agg(F.sum("weight").alias("weight"))
        aimed = mass.join(given, F.col("source").eqNullSafe(F.col("named")), "left").select(
            "source", "mass", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("weight"))
    sums = aimed.agg(F.sum("mass").alias("all"), F.sum("weight").alias("weights"))
    # One row of sums meets each source.
    return aimed.join(F.broadcast(sums)).select("source", F.when(F.col("weights") > 0, F.col("weight") / F.col("weights") * F.col("all")
                                                * total / F.col("mass")).otherwise(0.0).alias("rate"))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, temperature: float = TEMPERATURE,
                total: float = 1.0, seed: int = SEED) -> DataFrame:
    """Documents repeated to their source's rate, in random order.

    Returns the columns of ``docs`` plus ``copy`` (1, 2, ... for each document) and
    ``shuffle_key``; columns of ``docs`` with these two names are replaced. The number of
    copies depends on ``doc_id``, the text and ``seed`` only, so identical rows get
    the same number. Rows are dealt to partitions and ordered inside them by hash, which
    is a random order of the whole.
    """
    rates = stored(source_rates(docs, weights, temperature, total).select("source", poisson_steps("rate").alias("steps")), "mixing-rates")
    rates = bounded_broadcast(rates.withColumnRenamed("source", "of"))
    names = [c for c in docs.columns if c not in ADDED]
    rows = docs.select(F.struct(*names).alias("doc"), F.col("source"), F.xxhash64("doc_id", "text", F.lit(seed)).alias("own"),
                       F.monotonically_increasing_id().alias("row"))
    chance = F.shiftrightunsigned("own", 11) / F.lit(float(1 << 53))
    copies = F.size(F.filter("steps", lambda step: step <= chance))
    repeated = (rows.join(rates, F.col("source").eqNullSafe(F.col("of"))).withColumn("copies", copies).where("copies > 0")
                .select("doc", "own", "row", F.explode(F.expr("sequence(1, copies)")).alias("copy"))
                .withColumn("shuffle_key", F.xxhash64("own", "copy", F.lit(seed + 1))))
    # The row number deals out rows that are equal in everything else.
    return (repeated.repartition(F.col("shuffle_key"), F.col("row") % 1024).sortWithinPartitions("shuffle_key")
            .select("doc.*", *ADDED))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents mixed so that large sources count less and small ones more."""
    return mix_sources(read_table(spark, data_dir, "documents"))
