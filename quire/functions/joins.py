"""Join helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Largest lookup table broadcast without question.
BROADCAST_ROW_LIMIT = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only after checking that it holds at most ``max_rows`` rows.

    Use it for lookup tables whose size is fixed by design (prices, plan features,
    message templates). A larger table is returned unhinted, so Spark plans a
    shuffle join instead of shipping it to every executor.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def by_shuffle(df: DataFrame) -> DataFrame:
    """Join ``df`` by a shuffle, however small it is.

    Use it where a job joins many tables that grow with its input. Spark would broadcast each of them until it is too large,
    and every broadcast table passes through the driver.
    """
    return df.hint("merge")


def null_apart(key: Column, row: Column) -> Column:
    """Text ``key`` for the left side of a left join; a null becomes a value of its ``row`` that no key equals.

    Null keys match nothing, but Spark would send them all to one task.
    """
    return F.coalesce(key, F.concat(F.lit("\0"), row.cast("string")))
