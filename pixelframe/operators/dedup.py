"""Keeping the current row per key.

Landed tables carry retried writes (exact repeats) and replacements (a later
row for the same key).  The current row of a key is the one with the latest
timestamp.  It is found with one aggregation, ``max(struct(ts, ...))``: the
partial (map-side) aggregate collapses repeats of a hot key before the
shuffle, so a key holding a large share of the rows never lands in one task
as raw rows, and exact repeats collapse for free.  Ties on the timestamp are
broken by the remaining columns, which makes the choice deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order_col: str,
                   tie_col: str | None = None) -> DataFrame:
    """One row per ``keys``: the row with the largest ``order_col``.

    ``tie_col`` (optional) decides between rows sharing the largest
    ``order_col`` before any other column does, and is dropped afterwards.
    """
    others = [c for c in df.columns if c not in keys and c not in (order_col, tie_col)]
    lead = [F.col(order_col).alias("__ord")] + ([F.col(tie_col).alias("__tie")] if tie_col else [])
    packed = F.struct(*lead, *[F.col(c) for c in others]).alias("__row")
    agg = df.groupBy(*keys).agg(F.max(packed).alias("__row"))
    out = agg.select(*keys, *[F.col("__row")[c].alias(c) for c in others],
                     F.col("__row.__ord").alias(order_col))
    return out.select(*[c for c in df.columns if c != tie_col])
