"""Manuscript corpus and settings jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.markup import word_count
from quire.operators import covers as cv
from quire.operators import manuscripts as ms
from quire.operators import settings as st
from quire.plans.common import Tables, write_table

#: Divider normalisation applied by ``replace_span``: the first '***' divider
#: followed by a blank line becomes a spaced '* * *' divider.
DIVIDER_PATTERN = "***\n\n"
DIVIDER_REPLACEMENT = "* * *\n\n"


def split_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered typed blocks of every manuscript."""
    return ms.split_blocks(Tables(spark, data_dir).builds)


def build_toc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contents entries: level, title, parent entry (nearest earlier smaller level) and anchor."""
    return ms.build_toc(Tables(spark, data_dir).builds)


def split_chapters(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per chapter: title and body (edge blank lines dropped, LF-joined) and its word count."""
    return ms.split_chapters(Tables(spark, data_dir).builds)


def extract_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bold, italic and underline spans of every line, numbered by opening position."""
    return ms.extract_spans(Tables(spark, data_dir).builds)


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and target of every inline link outside backtick code."""
    return ms.extract_links(Tables(spark, data_dir).builds)


def extract_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of every pipe table with their column headers."""
    return ms.extract_tables(Tables(spark, data_dir).builds)


def extract_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bullet lists (maximal runs of '- ' lines) as numbered items."""
    return ms.extract_lists(Tables(spark, data_dir).builds)


def count_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word-count statistic of each build (null content gives null)."""
    return ms.count_words(Tables(spark, data_dir).builds)


def lint_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Structural issues: skipped_level, deep_heading, section_count, run_on_paragraph."""
    return ms.lint_structure(Tables(spark, data_dir).builds)


def lint_emphasis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words, emphasised words, and whether more than one word in ten is emphasised."""
    return ms.lint_emphasis(Tables(spark, data_dir).builds)


def manuscript_outline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every manuscript into stored block, contents and chapter tables; report structure counts."""
    docs = write_table(ms.parse_lines(Tables(spark, data_dir).builds), "manuscript_lines")
    write_table(ms.blocks_of(docs), "manuscript_blocks")
    write_table(ms.contents_of(docs), "manuscript_contents")
    write_table(ms.chapters_of(docs), "manuscript_chapters")
    return ms.structure_counts(docs)


def render_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn every manuscript into an HTML book; writes and returns the books."""
    return write_table(ms.render_books(Tables(spark, data_dir).builds), "books")


def offload_covers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move cover images out of the build table: (build_id, side, media_type, size, sha256) for each cover.

    Writes each distinct image once, by its hash; the build table with hashes in place of readable covers; and unreadable covers as they are.
    """
    builds = Tables(spark, data_dir).builds
    covers = cv.covers_of(builds).withColumn("sha256", F.sha2("image", 256))
    write_table(covers.where("image IS NOT NULL").select("sha256", "image").dropDuplicates(["sha256"]), "cover_images")
    write_table(covers.where("image IS NULL").select("build_id", "side", "cover"), "cover_quarantine")
    write_table(cv.with_cover_hashes(builds), "builds")
    return write_table(covers.select("build_id", "side", "media_type", F.octet_length("image").cast("bigint").alias("size"), "sha256"), "covers")


def refresh_build_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute word counts and write the build table with them; report old and new values."""
    builds = Tables(spark, data_dir).builds
    counted = write_table(builds.withColumn("word_count", word_count(F.col("content"))), "builds").select("id", "word_count")
    stored = builds.select("id", F.col("word_count").alias("stored_word_count"))
    return counted.join(stored, "id").select(F.col("id").alias("build_id"), "word_count", "stored_word_count",
                                             (~F.col("word_count").eqNullSafe(F.col("stored_word_count"))).alias("changed"))


def replace_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the first '***' divider and blank line of every manuscript to '* * *'."""
    builds = Tables(spark, data_dir).builds.select(F.col("id").alias("build_id"), "content")
    return ms.replace_first(builds, "content", DIVIDER_PATTERN, DIVIDER_REPLACEMENT)


def flatten_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed page, typography and layout columns with the documented defaults."""
    return st.flatten_settings(Tables(spark, data_dir).builds)


def lint_typography(spark: SparkSession, data_dir: str) -> DataFrame:
    """(build_id, issue): body_size, line_height, margins, indent_and_spacing."""
    return st.lint_typography(Tables(spark, data_dir).builds)


def settings_usage_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds and distinct owners per (owner tier, page size, body font)."""
    t = Tables(spark, data_dir)
    return st.settings_usage_by_tier(t.builds, t.accounts)


def style_report_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per owner tier: builds and the share with structure, emphasis or typography findings."""
    t = Tables(spark, data_dir)
    builds = t.builds
    structure = ms.lint_structure(builds).select(F.col("build_id").alias("id")).distinct() \
        .withColumn("_structure", F.lit(True))
    emphasis = ms.lint_emphasis(builds).where("flagged").select(F.col("build_id").alias("id")) \
        .withColumn("_emphasis", F.lit(True))
    typography = st.lint_typography(builds).select(F.col("build_id").alias("id")).distinct() \
        .withColumn("_typography", F.lit(True))
    flagged = (builds.select("id", "user_id")
               .join(structure, "id", "left").join(emphasis, "id", "left").join(typography, "id", "left")
               .join(t.accounts.select("user_id", "tier"), "user_id", "left"))
    counts = flagged.groupBy("tier").agg(
        F.count(F.lit(1)).alias("builds"),
        F.count("_structure").alias("structure_flagged"),
        F.count("_emphasis").alias("emphasis_flagged"),
        F.count("_typography").alias("typography_flagged"))
    return counts.select("tier", "builds", "structure_flagged", "emphasis_flagged", "typography_flagged",
                         *[(F.col(f"{k}_flagged") / F.col("builds")).alias(f"{k}_share")
                           for k in ("structure", "emphasis", "typography")])
