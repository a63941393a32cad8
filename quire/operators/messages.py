"""Bulk merge of account e-mail messages.

Templates hold placeholders ``{{ .Name }}`` (white space, line breaks
included, allowed inside the braces). Each recipient carries a map of values;
every placeholder becomes its HTML-escaped value, or nothing when the
recipient has no value for it. Templates are split once into literal pieces
and placeholder names, then broadcast (there is one per message kind), so
rendering is a per-row expression with no shuffle of the recipients.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.joins import bounded_broadcast

PLACEHOLDER = r"\{\{\s*\.(\w+)\s*\}\}"
#: Message kinds are a small fixed set; more templates than this are not broadcast.
MAX_TEMPLATES = 10_000


def html_escape(value: Column) -> Column:
    """Escape &, <, >, double and single quotes for HTML."""
    out = F.replace(value, F.lit("&"), F.lit("&amp;"))
    for ch, entity in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")):
        out = F.replace(out, F.lit(ch), F.lit(entity))
    return out


def render_messages(recipients: DataFrame, message_templates: DataFrame) -> DataFrame:
    """(message_id, kind, html) for recipients ``(message_id, kind, vars map<string,string>)``."""
    split = message_templates.select(
        "kind", F.split("html", PLACEHOLDER, -1).alias("_pieces"),
        F.regexp_extract_all("html", F.lit(PLACEHOLDER), 1).alias("_names"))
    joined = recipients.join(bounded_broadcast(split, MAX_TEMPLATES), "kind")
    rest = F.slice(F.col("_pieces"), F.lit(2), F.size("_pieces") - 1)
    filled = F.zip_with("_names", rest, lambda name, piece: F.concat(
        F.coalesce(html_escape(F.try_element_at(F.col("vars"), name)), F.lit("")), piece))
    html = F.concat(F.get(F.col("_pieces"), 0), F.array_join(filled, ""))
    return joined.select("message_id", "kind", html.alias("html"))
