"""Manuscript markup as HTML, in column expressions.

Rules for inline markup follow each other: code, links, bold, underline, italic. What an
earlier rule has finished must not be taken for markup by a later one. So markers
in code and link targets are hidden behind tags that no text can hold, since every ``<`` of
the text itself is escaped first, and put back at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quire.functions import markup as mk

_CODE = "`([^`]+)`"
_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;"}
_HIDDEN = {"*": "<1>", "_": "<2>", "[": "<3>", "]": "<4>", ")": "<5>"}
#: Tags around neighbouring lines of one kind, and what stands between two of them.
_GROUPS = {"bullet": ("<ul><li>", "</li></ul>", "</li><li>"), "quote": ("<blockquote>", "</blockquote>", " "),
           "row": ("<table>", "</table>", ""), "text": ("<p>", "</p>", " ")}


def _rewrite(text: Column, pattern: str, groups: int, new) -> Column:
    """``text`` with each match of ``pattern`` replaced by ``new`` of its groups."""
    def of(t: Column) -> Column:
        found = [F.regexp_extract_all(t, F.lit(pattern), F.lit(g + 1)).alias(f"g{g}") for g in range(groups)]
        parts = F.arrays_zip(F.split(t, pattern, -1).alias("gap"), *found)
        return F.array_join(F.transform(parts, lambda x: F.concat(x["gap"], F.coalesce(new(*[x[f"g{g}"] for g in range(groups)]), F.lit("")))), "")
    return mk.once(text, of)


def inline_html(text: Column) -> Column:
    """One line or table cell with its characters escaped and its inline markup turned into elements."""
    def marked(safe: Column) -> Column:
        out = _rewrite(safe, _CODE, 1, lambda code: F.concat(F.lit("<code>"), mk.replace_all(code, _HIDDEN), F.lit("</code>")))
        out = _rewrite(out, mk.LINK, 2, lambda label, url: F.concat(F.lit('<a href="'), mk.replace_all(url, _HIDDEN), F.lit('">'), label, F.lit("</a>")))
        for pattern, tag in ((mk.BOLD, "strong"), (mk.UNDERLINE, "u"), (mk.ITALIC, "em")):
            out = F.regexp_replace(out, pattern, f"<{tag}>$1</{tag}>")
        return F.when(safe.rlike(r"[`*_\[]"), mk.replace_all(out, {tag: mark for mark, tag in _HIDDEN.items()})).otherwise(safe)
    return mk.once(mk.replace_all(text, _ESCAPES), marked)


def marked_lines(content: Column) -> Column:
    """``array<struct<kind, text>>``: the lines of a manuscript with the element they belong to and the text inside it."""
    def of(line: Column) -> Column:
        text = mk.trim_spaces(line)
        hashes = F.when(line.startswith("#") & mk.is_heading(line), mk.heading_level(line))
        kind = (F.when(text == "", F.lit("blank")).when(text == "---", F.lit("rule")).when(text == "***", F.lit("divider"))
                .when(hashes.isNotNull(), F.concat(F.lit("h"), hashes.cast("string")))
                .when(line.startswith("- "), F.lit("bullet")).when(line.startswith("> "), F.lit("quote"))
                .when(text.startswith("|") & text.endswith("|"), F.lit("row")).otherwise(F.lit("text")))
        marker = F.when(hashes.isNotNull(), hashes + 1).when(line.startswith("- ") | line.startswith("> "), F.lit(2)).otherwise(F.lit(0))
        return F.struct(kind.alias("kind"), F.when(kind.isin("row", "text"), text).otherwise(F.substr(text, marker + 1)).alias("text"))
    return F.transform(mk.split_lines(content), of)


def book_html(lines: str) -> Column:
    """The HTML of a column of ``marked_lines``, without anything between elements.

    Neighbouring bullets, quotes, table rows and text lines share an element. A table's second row is left out if
    it only draws a line.
    """
    kinds = lambda i: F.get(F.col(lines), i)["kind"]

    def of(line: Column, i: Column) -> Column:
        kind = line["kind"]
        first, last = ~kind.eqNullSafe(kinds(i - 1)), ~kind.eqNullSafe(kinds(i + 1))
        drawn = ~first & ~kind.eqNullSafe(kinds(i - 2)) & line["text"].rlike(r"^[|\-: ]*$")
        parts = F.split(line["text"], r"\|", -1)
        cells = F.transform(F.slice(parts, F.lit(2), F.greatest(F.size(parts) - 2, F.lit(0))),
                            lambda cell: F.concat(F.lit("<td>"), inline_html(cell), F.lit("</td>")))
        inside = (F.when(kind.isin("blank", "rule", "divider") | (kind == "row") & drawn, F.lit(""))
                  .when(kind == "row", F.concat(F.lit("<tr>"), F.array_join(cells, ""), F.lit("</tr>")))
                  .otherwise(inline_html(line["text"])))
        before = F.when(kind == "rule", F.lit("<hr>")).when(kind == "divider", F.lit('<hr class="divider">')).when(kind == "blank", F.lit(""))
        after = F.when(kind.isin("blank", "rule", "divider"), F.lit(""))
        for name, (opening, closing, between) in _GROUPS.items():
            before = before.when(kind == name, F.when(first, F.lit(opening)).otherwise(F.lit(between)))
            after = after.when(kind == name, F.when(last, F.lit(closing)).otherwise(F.lit("")))
        return F.concat(before.otherwise(F.concat(F.lit("<"), kind, F.lit(">"))), inside,
                        after.otherwise(F.concat(F.lit("</"), kind, F.lit(">"))))

    return F.array_join(F.transform(lines, of), "")
