"""Blending: one weight per model, so that their class probabilities together predict best.

The loss is convex in the weights.  Each pass over the train images sums its
gradient and Hessian, a few numbers per pair of models; the next weights minimise
the parabola that these describe, among weights that are not negative and add up to 1.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelframe.functions.columns import argmax
from pixelframe.operators.calibration import softmax

#: A class keeps a little probability whatever the models say, so that every loss is finite.
FLOOR, SHARE = 0.000001, 0.99999
PENALTY = 0.001
PRECISION, MAX_PASSES, MAX_MODELS = 1e-9, 100, 200


def stacked(outputs: DataFrame) -> tuple[list[str], DataFrame]:
    """The models' names, and per image that all of them scored: image_id, split, label, p.

    ``outputs`` has (model_id, image_id, split, label, logits), one row per model
    and image; p holds each model's class probabilities, in the order of the names.
    """
    names = sorted(r[0] for r in outputs.select("model_id").distinct().limit(MAX_MODELS + 1).collect())
    if len(names) > MAX_MODELS:
        raise ValueError(f"more than {MAX_MODELS} models to blend")
    rows = outputs.groupBy("image_id", "split", "label").agg(
        F.array_sort(F.collect_list(F.struct("model_id", softmax(F.col("logits")).alias("p")))).alias("each"))
    return names, rows.where(F.size("each") == len(names)).select("image_id", "split", "label", F.col("each.p").alias("p"))


def simplex_minimum(h: np.ndarray, c: np.ndarray) -> np.ndarray:
    """The w >= 0 with sum 1 and the least w h w / 2 + c w, for a positive definite h (active-set method)."""
    w, free = np.full(len(c), 1 / len(c)), np.ones(len(c), bool)
    for _ in range(50 * len(c)):
        k = np.flatnonzero(free)
        system = np.ones((len(k) + 1, len(k) + 1))
        system[:-1, :-1], system[-1, -1] = h[np.ix_(k, k)], 0
        *found, slope = np.linalg.solve(system, np.r_[-c[k], 1])
        goal = np.zeros(len(c))
        goal[k] = found
        below = np.flatnonzero(goal < 0)
        if len(below):  # go as far as no weight turns negative, and hold the first one that would at 0
            share = w[below] / (w[below] - goal[below])
            w = w + share.min() * (goal - w)
            w[below[share.argmin()]], free[below[share.argmin()]] = 0, False
            continue
        w, gain = goal, np.where(free, 0, h @ goal + c + slope)
        if gain.min() >= -1e-12 * np.abs(h).max():
            break
        free[gain.argmin()] = True
    return w


def _sums(own: DataFrame, w: np.ndarray) -> np.ndarray:
    """Sums over rows at weights ``w``: [0, 0] the loss, [0, 1:] its gradient, [1:, 1:] its Hessian, [1:, 0] rows."""
    def sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(w) + 1, len(w) + 1))
        for frame in frames:
            x = np.stack(frame["own"])
            q = FLOOR + SHARE * (x @ w)
            slope = SHARE * x / q[:, None]
            total[0, 0] -= np.log(q).sum()
            total[0, 1:] -= slope.sum(0)
            total[1:, 1:] += slope.T @ slope
            total[1:, 0] += len(x)
        i, j = np.indices(total.shape)
        yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "v": total.ravel()})

    out = np.zeros((len(w) + 1, len(w) + 1))
    for r in own.mapInPandas(sums, "i int, j int, v double").groupBy("i", "j").agg(F.sum("v").alias("v")).collect():
        out[r["i"], r["j"]] = r["v"]
    return out


def fit_weights(train: DataFrame, models: int) -> np.ndarray:
    """Weights with the lowest mean loss on rows of (label, p), plus ``PENALTY`` times their sum of squares.

    All are equal without rows.
    """
    own = train.select(F.transform("p", lambda v: F.get(v, F.col("label"))).alias("own"))
    w, step, least = np.full(models, 1 / models), np.zeros(models), np.inf
    for _ in range(MAX_PASSES):
        total = _sums(own, w)
        n = total[1, 0]
        if not n:
            return w
        loss = total[0, 0] / n + PENALTY * (w @ w)
        if loss > least + 1e-13:  # the step went too far
            step = step / 2
            w = w - step
            continue
        least, h = loss, total[1:, 1:] / n + 2 * PENALTY * np.eye(models)
        step = simplex_minimum(h, total[0, 1:] / n + 2 * PENALTY * w - h @ w) - w
        w = w + step
        if np.abs(step).max() <= PRECISION:
            return w
    raise ArithmeticError(f"the weights still move after {MAX_PASSES} passes")


def blended(weights: np.ndarray) -> Column:
    """Class values of ``p`` under ``weights``."""
    given = F.array(*[F.lit(float(w)) for w in weights])
    weighted = F.zip_with("p", given, lambda p, w: F.transform(p, lambda v: v * w))
    total = F.aggregate(weighted, F.array_repeat(F.lit(0.0), F.size(F.get("p", F.lit(0)))),
                        lambda s, p: F.zip_with(s, p, lambda a, b: a + b))
    return F.transform(total, lambda v: FLOOR + SHARE * v)


def blend_report(rows: DataFrame, names: list[str], weights: np.ndarray) -> DataFrame:
    """Test images, accuracy and mean loss of each model alone and of the blend."""
    variants = [*zip(names, weights.tolist(), np.eye(len(names))), ("blend", None, weights)]
    each = rows.where(F.col("split") == "test").select("label", F.explode(F.array(
        *[F.struct(F.lit(k).alias("k"), blended(w).alias("q")) for k, (_, _, w) in enumerate(variants)])).alias("v"))
    found = each.groupBy("v.k").agg(
        F.count("*").alias("images"), F.avg((argmax(F.col("v.q")) == F.col("label")).cast("int")).alias("accuracy"),
        F.avg(-F.ln(F.get("v.q", F.col("label")))).alias("mean_loss"))
    listed = rows.sparkSession.createDataFrame([(k, *v[:2]) for k, v in enumerate(variants)], "k int, model_id string, weight double")
    return listed.join(found, "k", "left").select(
        "model_id", "weight", F.coalesce("images", F.lit(0)).cast("bigint").alias("images"), "accuracy", "mean_loss")
