"""The nearest rows by feature distance, exactly.

The images asked about go out in blocks of bounded size; every task compares a
block with its own rows and keeps the nearest ones it has, which are then merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pixelframe.session import cut_lineage

#: Feature values of one block, and distances that a task works out at once.
BLOCK_VALUES = TILE_VALUES = 4_000_000


def _nearest(found: pd.DataFrame, k: int) -> pd.DataFrame:
    """The first ``k`` rows per image asked about, by distance, then id."""
    found = found.sort_values(["asked", "distance", "near_id"], ignore_index=True)
    return found[found.groupby("asked").cumcount() < k]


def nearest_rows(asked: DataFrame, rows: DataFrame, k: int, block_values: int = BLOCK_VALUES) -> DataFrame:
    """For each of ``asked`` (image_id, features), the ``k`` nearest of ``rows`` (image_id, label, features).

    Returns (image_id, rank, near_id, near_label, distance), ranked from 1 by
    Euclidean distance, ties by id; fewer than ``k`` if there are fewer rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    asked, rows = cut_lineage(asked.select("image_id", "features")), cut_lineage(rows.select("image_id", "label", "features"))
    schema = "image_id bigint, near_id bigint, near_label int, distance double"
    values = asked.agg(F.sum(F.size("features"))).first()[0] or 0
    blocks = -(-values // block_values)
    out = asked.sparkSession.createDataFrame([], schema)
    for b in range(blocks):
        block = asked.where(F.pmod(F.xxhash64("image_id"), F.lit(blocks)) == b).collect()  # about block_values values
        if block:
            ids, features = np.array([r["image_id"] for r in block]), np.array([r["features"] for r in block])
            sent = asked.sparkSession.sparkContext.broadcast((ids, features))
            out = out.union(rows.mapInPandas(_search(sent, k), schema))
    order = Window.partitionBy("image_id").orderBy("distance", "near_id")
    return out.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "image_id", "rank", "near_id", "near_label", "distance")


def _search(sent, k: int):
    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, asked = sent.value
        best = pd.DataFrame({"asked": np.zeros(0, np.int64), "near_id": np.zeros(0, np.int64),
                             "near_label": np.zeros(0, np.int32), "distance": np.zeros(0)})
        limit = np.full(len(ids), np.inf)  # the k-th distance so far
        for frame in frames:
            if frame.empty:
                continue
            x, new = np.stack(frame["features"]), [best]
            step = max(1, TILE_VALUES // len(x))
            for start in range(0, len(ids), step):
                part = asked[start:start + step]
                distance = np.sqrt(sum((part[:, c, None] - x[None, :, c]) ** 2 for c in range(x.shape[1])))
                least = limit[start:start + step]
                if len(x) > k:
                    least = np.minimum(least, np.partition(distance, k - 1, axis=1)[:, k - 1])
                i, j = np.nonzero(distance <= least[:, None])
                new.append(pd.DataFrame({"asked": i + start, "near_id": frame["image_id"].to_numpy()[j],
                                         "near_label": frame["label"].to_numpy()[j], "distance": distance[i, j]}))
            best = _nearest(pd.concat(new, ignore_index=True), k)
            full = best[best.groupby("asked").cumcount() == k - 1]
            limit[full["asked"]] = full["distance"]
        yield pd.DataFrame({"image_id": ids[best["asked"]], **{c: best[c] for c in ("near_id", "near_label", "distance")}})
    return search
