"""Settings documents: typed columns, typography lint, usage by tier, and templates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions import settings_json as sj
from quire.functions.parallel import spread


def _page(doc: Column, key: str) -> Column:
    return sj.typed(doc, key, sj.PAGE_DEFAULTS[key])


def _typo(doc: Column, key: str) -> Column:
    return sj.typed(doc, key, sj.TYPOGRAPHY_DEFAULTS[key])


def flatten_settings(builds: DataFrame) -> DataFrame:
    """Typed page, typography and layout columns with the documented defaults.

    A null or unparsable document reads as ``{}``; absent, null or wrongly
    typed keys take their default; 'same' heading fonts resolve to the body font.
    """
    page = sj.parse(F.col("page_settings"))
    typo = sj.parse(F.col("typography"))
    layout = sj.parse(F.col("layout"))
    body_font = _typo(typo, "body.font")
    docs = spread(builds.select("id", "page_settings", "typography", "layout"), "id")
    return docs.select(
        F.col("id").alias("build_id"),
        _page(page, "pageSize").alias("page_size"),
        _page(page, "orientation").alias("orientation"),
        _page(page, "margins.top").alias("margin_top"),
        _page(page, "margins.bottom").alias("margin_bottom"),
        _page(page, "margins.left").alias("margin_left"),
        _page(page, "margins.right").alias("margin_right"),
        _page(page, "margins.unit").alias("margin_unit"),
        _page(page, "paraSpacing").alias("para_spacing"),
        _page(page, "paraIndent").alias("para_indent"),
        body_font.alias("body_font"),
        _typo(typo, "body.size").alias("body_size"),
        _typo(typo, "body.lineHeight").alias("line_height"),
        _typo(typo, "body.color").alias("body_color"),
        sj.resolve_font(_typo(typo, "chapter.font"), body_font).alias("chapter_font"),
        _typo(typo, "chapter.size").alias("chapter_size"),
        sj.resolve_font(_typo(typo, "h2.font"), body_font).alias("h2_font"),
        sj.resolve_font(_typo(typo, "h3.font"), body_font).alias("h3_font"),
        *[sj.typed(layout, key, default).alias(name) for key, default, name in (
            ("showPageNums", True, "show_page_nums"), ("showToc", True, "show_toc"),
            ("coverPage", True, "cover_page"), ("chapterBreak", True, "chapter_break"))],
    )


# Advisory typography ranges (inclusive): body size in pt, line height, and
# margins in pt for the page sizes that have a recommendation.
BODY_SIZE_RANGE = (10.0, 12.0)
LINE_HEIGHT_RANGE = (1.4, 1.6)
MARGIN_RANGES_PT = {"sixbynine": (54.0, 72.0), "letter": (72.0, 90.0)}


def lint_typography(builds: DataFrame) -> DataFrame:
    """(build_id, issue): body_size, line_height, margins, indent_and_spacing."""
    flat = flatten_settings(builds)
    size, height = F.col("body_size"), F.col("line_height")
    margins = [F.col(c) * 72.0 / 25.4 for c in ("margin_top", "margin_bottom", "margin_left", "margin_right")]
    bad_margin = F.lit(False)
    for size_name, (lo, hi) in MARGIN_RANGES_PT.items():
        outside = F.lit(False)
        for m in margins:
            outside = outside | ~m.between(lo, hi)
        bad_margin = bad_margin | ((F.col("page_size") == size_name) & outside)
    issues = F.array_compact(F.array(
        F.when(~size.between(*BODY_SIZE_RANGE), F.lit("body_size")),
        F.when(~height.between(*LINE_HEIGHT_RANGE), F.lit("line_height")),
        F.when(bad_margin, F.lit("margins")),
        F.when((F.col("para_indent") > 0) & (F.col("para_spacing") > 0), F.lit("indent_and_spacing"))))
    return flat.select("build_id", F.explode(issues).alias("issue"))


def settings_usage_by_tier(builds: DataFrame, accounts: DataFrame) -> DataFrame:
    """Builds and distinct owners per (owner tier, page size, body font)."""
    page = sj.parse(F.col("page_settings"))
    typo = sj.parse(F.col("typography"))
    rows = (builds.select("user_id", _page(page, "pageSize").alias("page_size"),
                          _typo(typo, "body.font").alias("body_font"))
            .join(accounts.select("user_id", "tier"), "user_id", "left"))
    return (rows.groupBy("tier", "page_size", "body_font")
            .agg(F.count(F.lit(1)).alias("builds"), F.count_distinct("user_id").alias("owners")))


def apply_template(builds: DataFrame, templates: DataFrame, choices: DataFrame,
                   as_of: dt.datetime) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Give chosen builds a template's three settings documents and count the uses.

    ``choices(build_id, template_id)``. Returns (changes, builds, templates):
    one row per chosen build with the copied documents; the builds table with
    those documents (content and other columns untouched, updated_at = as_of);
    the templates table with ``use_count`` raised by the number of choices.
    """
    docs = templates.select(F.col("id").alias("template_id"), F.col("page_settings").alias("_ps"),
                            F.col("typography").alias("_ty"), F.col("layout").alias("_ly"))
    chosen = choices.join(docs, "template_id")
    changes = chosen.select("build_id", "template_id", F.col("_ps").alias("page_settings"),
                            F.col("_ty").alias("typography"), F.col("_ly").alias("layout"),
                            F.lit(as_of).alias("updated_at"))
    applied = builds.join(changes.select(F.col("build_id").alias("id"), F.lit(True).alias("_chosen"),
                                         F.col("page_settings").alias("_ps"), F.col("typography").alias("_ty"),
                                         F.col("layout").alias("_ly")), "id", "left")
    pick = F.col("_chosen").isNotNull()
    replaced = {"page_settings": "_ps", "typography": "_ty", "layout": "_ly"}
    new_builds = applied.select(*[
        (F.when(pick, F.col(replaced[c])).otherwise(F.col(c)) if c in replaced
         else F.when(pick, F.lit(as_of)).otherwise(F.col(c)) if c == "updated_at" else F.col(c)).alias(c)
        for c in builds.columns])
    uses = chosen.groupBy(F.col("template_id").alias("id")).agg(F.count(F.lit(1)).alias("_uses"))
    new_templates = templates.join(uses, "id", "left").select(*[
        (F.coalesce(F.col("use_count"), F.lit(0)) + F.coalesce(F.col("_uses"), F.lit(0))).cast("int").alias(c)
        if c == "use_count" else F.col(c) for c in templates.columns])
    return changes, new_builds, new_templates
