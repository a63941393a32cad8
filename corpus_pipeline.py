"""Prepares a document corpus for training, from raw texts to a mixed training set.

Each stage takes ``(spark, docs, data_dir)`` and returns documents for the next one.
``run`` writes the result of each stage as Parquet and reads it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.common import read_table, stored
from quire.llm.decontamination import drop_contaminated
from quire.llm.language import keep_identified, train_filter
from quire.llm.lines import drop_repeated_chunks
from quire.llm.mixing import mix_sources
from quire.llm.simhash import keep_one_per_group


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose text fits no language that the corpus is labelled with."""
    return keep_identified(docs, train_filter(docs))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out passages that an earlier document holds, and count the characters that are left."""
    found = drop_repeated_chunks(docs).select("doc.*")
    return found.withColumn("n_chars", F.length("text").cast("bigint"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of fingerprints that links of up to two bits connect."""
    return keep_one_per_group(docs, shingle_words=3, max_distance=2)


def remove_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents by the rate of their source, in random order; adds ``copy`` and ``shuffle_key``."""
    return mix_sources(docs)


STAGES = [
    ("language identification", identify_languages),
    ("line deduplication", remove_repeated_lines),
    ("near-duplicate removal", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_items),
    ("source mixing", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
