"""JSON documents that must be read to their end."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_json(text: Column) -> Column:
    """``text`` as an array of its one JSON value and a mark; null when it is no JSON or anything but white space follows the value.

    Spark's parsers stop after the first value. So the text is read as the first element of an array
    whose second element, a hash of the text, is only reached if nothing stands between them.
    """
    mark = F.xxhash64(text)
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    return F.when(F.try_variant_get(listed, "$[1]", "bigint") == mark, listed)
