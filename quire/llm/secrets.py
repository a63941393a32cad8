"""Secrets in texts, weighed by who else has them.

Patterns find candidates in every text. The candidates' hashes are then counted over
the whole corpus by distinct repository and owner: a value that many owners hold is a
copied example, one that a single owner holds looks live. Everything here is built-in
Spark SQL; the regular expressions run inside the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.common import read_table, stored

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kinds of candidates in the order in which they are listed, with the pattern of each.
KINDS = {
    "assign": ASSIGN,
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"[0-9a-f]{16,}",
    "opaque": r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}+",
}
#: Kinds that are reported whoever holds them. Others are reported only if they look live.
ALWAYS = ("assign", "access", "hex")
MIN_ASSIGNED = 12
#: A value that more owners hold is a copied example.
MAX_OWNERS = 2


def _matches(text: Column, pattern: str) -> Column:
    """``array<struct<gap, found>>``: each match and the number of characters since the one before."""
    gaps = F.split(text, pattern, -1)
    found = F.when(F.size(gaps) > 1, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).otherwise(F.array().cast("array<string>"))
    return F.zip_with(F.slice(gaps, 1, F.size(gaps) - 1), found, lambda gap, match: F.struct(
        F.length(gap).alias("gap"), match.alias("found")))


def find_matches(texts: DataFrame) -> DataFrame:
    """The columns of ``texts`` but ``text``, with ``kinds``: the matches of each kind that has any."""
    rest = [c for c in texts.columns if c != "text"]
    kinds = F.array(*(F.struct(F.lit(k).alias("kind"), _matches(F.col("text"), p).alias("matches")) for k, p in KINDS.items()))
    return texts.select(*rest, F.filter(kinds, lambda k: F.size(k["matches"]) > 0).alias("kinds"))


def find_candidates(found: DataFrame) -> DataFrame:
    """Candidates of all kinds: the columns of ``found`` but ``kinds``, with ``kind, start, end, value``.

    ``found`` has a unique ``row`` and ``kinds`` from ``find_matches``. Positions count
    characters, ``end`` is exclusive. Matches of one kind do not overlap.
    """
    rest = [c for c in found.columns if c != "kinds"]
    each = (found.select(*rest, F.explode("kinds").alias("k")).select(*rest, "k.kind", F.posexplode("k.matches").alias("n", "m"))
            .withColumn("end", F.expr("sum(m.gap + length(m.found)) OVER (PARTITION BY row, kind ORDER BY n)")))
    value = F.when(F.col("kind") == "assign", F.regexp_extract("m.found", ASSIGN, 2)).otherwise(F.col("m.found"))
    mixed = F.col("value").rlike("[0-9]") & F.col("value").rlike("[a-z]") & F.col("value").rlike("[A-Z]")
    return (each.select(*rest, "kind", (F.col("end") - F.length("m.found")).alias("start"), "end", value.alias("value"))
            .where(F.when(F.col("kind") == "assign", F.length("value") >= MIN_ASSIGNED)
                   .when(F.col("kind") == "opaque", mixed).otherwise(True)))


def ownership(candidates: DataFrame) -> DataFrame:
    """How many distinct repositories and owners hold each hashed value: ``secret, repositories, owners``."""
    return candidates.groupBy("secret").agg(F.countDistinct("repository").alias("repositories"), F.countDistinct("owner").alias("owners"))


def scan_secrets(docs: DataFrame, repository: str, owner: str, max_owners: int = MAX_OWNERS) -> DataFrame:
    """Secrets of every row of ``docs``.

    Returns ``row``, the columns ``repository`` and ``owner`` name, and ``spans``: an array, in
    order of position, of ``start, rank, end, kind, live, repositories, owners``. ``live`` is true
    if at most ``max_owners`` owners hold the value; a null owner counts as none. Spans of
    kinds outside ``ALWAYS`` are left out unless they are live. Null and empty texts have no
    spans; repeated rows each have theirs. Values leave only as SHA-256 hashes.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(repository).alias("repository"), F.col(owner).alias("owner"),
                       F.coalesce("text", F.lit("")).alias("text"))
    # Row numbers depend on how a scan is split, so they are given once and read back.
    rows = stored(find_matches(rows), "secret-matches")
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    found = stored(find_candidates(rows).withColumn("secret", F.sha2("value", 256)).withColumn("rank", rank).drop("value"), "secret-candidates")
    held = stored(ownership(found), "secret-owners")
    spans = (found.join(held, "secret").withColumn("live", F.col("owners") <= max_owners)
             .where(F.col("kind").isin(*ALWAYS) | F.col("live")).groupBy("row")
             .agg(F.array_sort(F.collect_list(F.struct("start", "rank", "end", "kind", "live", "repositories", "owners"))).alias("spans")))
    none = F.expr("CAST(array() AS array<struct<start:bigint,rank:bigint,end:bigint,kind:string,live:boolean,repositories:bigint,owners:bigint>>)")
    return rows.drop("kinds").join(spans, "row", "left").withColumn("spans", F.coalesce("spans", none))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document; a document is a repository and its source the owner.

    ``n_assign``, ``n_access`` and ``n_hex`` count assigned passwords and keys, access key ids
    and long hexadecimal numbers. ``spans`` lists them as ``kind:start:end`` with the opaque
    strings that look live, ``base_sha256`` is the hash of the list without those.
    ``n_live`` counts spans that at most two sources hold.
    """
    found = scan_secrets(read_table(spark, data_dir, "documents"), "doc_id", "source")
    told = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select(
        F.col("repository").alias("doc_id"), *map(count, ALWAYS),
        F.sha2(told(F.filter("spans", lambda s: s["kind"].isin(*ALWAYS))), 256).alias("base_sha256"), told("spans").alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("bigint").alias("n_live"))
