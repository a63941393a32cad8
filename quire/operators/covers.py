"""Cover images: from data URLs in the build table to a store that keeps each image once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIDES = ("front", "back")
_MARK = ";base64,"


def _payload(cover: Column) -> Column:
    """The encoded image of a data URL without padding; null if there is none that can be decoded."""
    payload = F.rtrim(F.substring_index(cover, _MARK, -1), F.lit("="))
    readable = cover.startswith("data:") & cover.contains(_MARK) & payload.rlike(r"^[A-Za-z0-9+/]+\z") & (F.length(payload) % 4 != 1)
    return F.when(readable, payload)


def cover_image(cover: Column) -> Column:
    """The bytes of a cover; null if it is not readable."""
    return F.unbase64(_payload(cover))


def covers_of(builds: DataFrame) -> DataFrame:
    """(build_id, side, cover, media_type, image) for each non-empty cover; the last two are null if it is not readable."""
    sides = F.array(*[F.struct(F.lit(side).alias("side"), F.col(f"cover_{side}").alias("cover")) for side in SIDES])
    rows = builds.select(F.col("id").alias("build_id"), F.inline(sides)).where("cover <> ''")
    encoded = F.length(F.substring_index("cover", _MARK, -1)) + len(_MARK)
    kind = F.substr("cover", F.lit(len("data:") + 1), F.length("cover") - encoded - len("data:"))
    image = cover_image(F.col("cover"))
    return rows.withColumn("image", image).select("build_id", "side", "cover", F.when(F.col("image").isNotNull(), kind).alias("media_type"), "image")


def with_cover_hashes(builds: DataFrame) -> DataFrame:
    """The build table with the SHA-256 of its image in place of each readable cover."""
    return builds.withColumns({f"cover_{side}": F.coalesce(F.sha2(cover_image(F.col(f"cover_{side}")), 256), F.col(f"cover_{side}")) for side in SIDES})
