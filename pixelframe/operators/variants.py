"""Evaluating one model under several changes of its input or of itself.

Every image is read once: its logits under all changes are worked out in the
same call, and only counts and sums per change are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelframe.functions import network
from pixelframe.functions.columns import argmax, cross_entropy
from pixelframe.functions.jitter import STRENGTHS, apply_step_batch


def compare_variants(images: DataFrame, names: list[str], params: dict[str, np.ndarray],
                     logits: Callable[[np.ndarray, dict], list[np.ndarray]], key: str) -> DataFrame:
    """Accuracy, mean loss and changed predictions of labelled images per variant.

    ``logits`` takes 8-bit images [n, 3, height, width] of one size and the model,
    and gives logits [n, classes] for each of ``names``; the first is what the
    others are compared with.  Every name gets a row, named in column ``key``.
    """
    spark = images.sparkSession
    sent = spark.sparkContext.broadcast(params)

    @F.pandas_udf("array<array<double>>")
    def run(pixels: pd.Series, height: pd.Series, width: pd.Series) -> pd.Series:
        out = [None] * len(pixels)
        for (h, w), at in pd.DataFrame({"h": height, "w": width}).groupby(["h", "w"]).indices.items():
            step = network.chunk_rows(sent.value, int(h), int(w))
            for start in range(0, len(at), step):
                part = at[start:start + step]
                x = np.stack([pixels.iat[i] for i in part]).astype(np.int64).reshape(len(part), 3, int(h), int(w))
                for i, rows in zip(part, np.stack(logits(x, sent.value), axis=1)):
                    out[i] = list(rows)
        return pd.Series(out)

    scored = images.select("label", run("pixels", "height", "width").alias("all"))
    each = scored.select("label", argmax(F.get("all", F.lit(0))).alias("first"), F.posexplode("all").alias("at", "logits"))
    found = each.select("at", "label", "first", argmax("logits").alias("prediction"), cross_entropy().alias("loss")) \
        .groupBy("at").agg(
            F.count("*").alias("images"), F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
            F.avg("loss").alias("mean_loss"), F.count_if(F.col("prediction") != F.col("first")).alias("changed"))
    listed = spark.createDataFrame(list(enumerate(names)), f"at int, {key} string")
    return F.broadcast(listed).join(found, "at", "left").select(
        key, F.coalesce("images", F.lit(0)).alias("images"), "accuracy", "mean_loss",
        F.coalesce("changed", F.lit(0)).alias("changed"))


def branch_ablation(images: DataFrame, params: dict[str, np.ndarray]) -> DataFrame:
    """The model as a whole ('none') and with each branch of its blocks switched off."""
    return compare_variants(images, ["none", *network.branch_names(params)], params,
                            lambda x, p: network.ablated_logits(x / 255.0, p), "removed")


def color_robustness(images: DataFrame, params: dict[str, np.ndarray],
                     strengths: dict[str, float] | None = None) -> DataFrame:
    """The model on images as they are ('none'), mirrored, and with each colour step at both ends of its range.

    ``strengths`` may replace some of STRENGTHS: factors are 1 - s and 1 + s, the hue moves by -s and s turns.
    """
    steps = [(f"{step}_{end}", step, sign * s + (step != "hue"))
             for step, s in {**STRENGTHS, **(strengths or {})}.items() for end, sign in (("low", -1), ("high", 1))]

    def logits(x: np.ndarray, p: dict) -> list[np.ndarray]:
        flat = x.reshape(*x.shape[:2], -1)
        changed = (apply_step_batch(flat, step, np.full(len(x), factor)).reshape(x.shape) for _, step, factor in steps)
        return [network.logits_eval(image / 255.0, p) for image in (x, x[..., ::-1], *changed)]

    return compare_variants(images, ["none", "flip", *(name for name, _, _ in steps)], params, logits, "change")
