"""Plan tiers, their quotas and their feature table.

Caps are written as -1 for unlimited. A tier value outside the four plans
(case and white space count) gets the fallback cap and is never at its limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KNOWN_TIERS = ("free", "starter", "author", "publisher")
PAID_TIERS = ("starter", "author", "publisher")

# Monthly actions (exports) and all-time saved builds per tier; unknown tiers get 3.
EXPORT_CAPS = {"free": 3, "starter": 25, "author": -1, "publisher": -1}
SAVED_BUILD_CAPS = EXPORT_CAPS
# Builds started in the current month per tier; unknown tiers get 3.
MONTHLY_BUILD_CAPS = {"free": 3, "starter": 3, "author": 20, "publisher": 50}
# Saved templates per tier; unknown tiers get 2.
TEMPLATE_CAPS = {"free": 2, "starter": 10, "author": -1, "publisher": -1}

# Plan feature table, one row per tier, in this column order:
# tier, max_pages, watermark, fonts, covers, toc, custom_colours, max_builds, max_templates, trial_days
PLAN_FEATURES = [
    ("free", 20, True, 3, False, False, False, 3, 2, 0),
    ("starter", 100, False, 11, True, False, False, 25, 10, 0),
    ("author", -1, False, 11, True, True, True, -1, -1, 7),
    ("publisher", -1, False, 11, True, True, True, -1, -1, 0),
]
PLAN_FEATURES_DDL = (
    "tier string, max_pages int, watermark boolean, fonts int, covers boolean, toc boolean, "
    "custom_colours boolean, max_builds int, max_templates int, trial_days int"
)

# Fonts the free plan may use.
FREE_FONTS = ("times", "helvetica", "courier")
# Colour every plan may use; any other colour needs a paid author plan or above.
DEFAULT_COLOUR = "#1a1a1a"


def cap_for(tier: Column, caps: dict[str, int], fallback: int) -> Column:
    """The cap of ``tier`` from ``caps``; ``fallback`` for any other value."""
    expr = None
    for name, value in caps.items():
        expr = F.when(tier == name, F.lit(value)) if expr is None else expr.when(tier == name, F.lit(value))
    return expr.otherwise(F.lit(fallback)).cast("int")


def reached(tier: Column, count: Column, caps: dict[str, int]) -> Column:
    """True when ``tier`` is a known plan with a finite cap and ``count`` reached it."""
    expr = F.lit(False)
    for name, value in caps.items():
        if value >= 0:
            expr = F.when(tier == name, count >= F.lit(value)).otherwise(expr)
    return F.coalesce(expr, F.lit(False))


def plan_features(spark: SparkSession) -> DataFrame:
    """The four-row plan feature table."""
    return spark.createDataFrame(PLAN_FEATURES, PLAN_FEATURES_DDL)
