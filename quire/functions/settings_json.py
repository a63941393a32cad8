"""Typed reads of the three JSON settings documents of builds and templates.

Documents are parsed into Spark variants. A value is used only when it has the
expected JSON type: a number given as a string, a string given as a number, or
an object where a scalar belongs all fall back to the documented default. A
null or unparsable document reads as ``{}``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quire.functions.json_text import whole_json

# Documented defaults of the settings documents.
PAGE_DEFAULTS = {
    "pageSize": "letter", "orientation": "portrait",
    "margins.top": 25.0, "margins.bottom": 25.0, "margins.left": 28.0, "margins.right": 28.0,
    "margins.unit": "mm", "paraSpacing": 3.0, "paraIndent": 7.0,
}
TYPOGRAPHY_DEFAULTS = {
    "body.font": "times", "body.size": 11.0, "body.lineHeight": 1.5, "body.color": "#1a1a1a",
    "chapter.font": "same", "chapter.size": 22.0, "chapter.color": "#1a1a1a",
    "h2.font": "same", "h2.size": 16.0, "h2.color": "#1a1a1a",
    "h3.font": "same", "h3.size": 13.0, "h3.color": "#1a1a1a",
}
LAYOUT_DEFAULTS = {"showPageNums": True, "showToc": True, "coverPage": True, "chapterBreak": True}
#: Heading font value meaning "use the body font".
SAME_FONT = "same"

_NUMERIC = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def parse(doc: Column) -> Column:
    """A settings document as a variant; null when null, unparsable or followed by other text."""
    return F.try_variant_get(whole_json(doc), "$[0]", "variant")


def typed(doc: Column, path: str, default: object) -> Column:
    """The value at ``path`` when its JSON type matches ``default``'s, else ``default``."""
    node = F.try_variant_get(doc, f"$.{path}", "variant")
    kind = F.schema_of_variant(node)
    if isinstance(default, bool):
        ok, value = kind == "BOOLEAN", F.try_variant_get(node, "$", "boolean")
    elif isinstance(default, (int, float)):
        ok, value = kind.rlike(_NUMERIC), F.try_variant_get(node, "$", "double")
    else:
        ok, value = kind == "STRING", F.try_variant_get(node, "$", "string")
    return F.when(F.coalesce(ok, F.lit(False)), value).otherwise(F.lit(default))


def resolve_font(font: Column, body_font: Column) -> Column:
    """A heading font, with 'same' meaning the body font."""
    return F.when(font == F.lit(SAME_FONT), body_font).otherwise(font)
