"""Fitting a stored model to other images without training its convolutions.

Batch-norm statistics are refreshed block by block, since each block reads what
the refreshed one before it puts out.  The output layer is then the minimum of a
convex function, found by Newton steps: tasks sum gradient and Hessian over
their rows, and only these sums, whose size depends on the model alone, move.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelframe.functions import network

PENALTY = 0.001
#: How far the output layer may be from the minimum, and Newton steps at most.
PRECISION, MAX_STEPS = 1e-8, 100
#: Feature maps that a block reads at once.
MAPS = 64


def _per_size(frames: Iterator[pd.DataFrame], params: dict[str, np.ndarray]) -> Iterator[np.ndarray]:
    """Scaled images of one size at a time, as many as fit, or feature maps if there are some."""
    for frame in frames:
        for (h, w), part in frame.groupby(["height", "width"]):
            if "maps" in part:
                for start in range(0, len(part), MAPS):
                    some = part["maps"].iloc[start:start + MAPS].tolist()
                    yield np.stack(some).reshape(len(some), -1, int(h), int(w))
                continue
            step = network.chunk_rows(params, int(h), int(w))
            for start in range(0, len(part), step):
                yield network.images_to_array(part["pixels"].iloc[start:start + step].tolist(), 3, int(h), int(w))


def block_inputs(images: DataFrame, params: dict[str, np.ndarray], b: int) -> DataFrame:
    """What block ``b`` reads of each image, as (label, height, width, maps), so that earlier blocks run once for all later steps."""
    sent = images.sparkSession.sparkContext.broadcast(params)

    def maps(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for (h, w), part in frame.groupby(["height", "width"]):
                step = network.chunk_rows(sent.value, int(h), int(w))
                for start in range(0, len(part), step):
                    some = part.iloc[start:start + step]
                    x = network.images_to_array(some["pixels"].tolist(), 3, int(h), int(w))
                    y = network.features_eval(x, sent.value, b - 1)
                    yield pd.DataFrame({"label": some["label"].to_numpy(), "height": y.shape[2], "width": y.shape[3],
                                        "maps": list(y.reshape(len(y), -1))})

    return images.select("label", "height", "width", "pixels").mapInPandas(
        maps, "label int, height int, width int, maps array<double>")


def block_means(inputs: DataFrame, params: dict[str, np.ndarray], b: int) -> DataFrame:
    """Channel means of block ``b``'s output from its ``block_inputs``, as (label, features)."""
    sent = inputs.sparkSession.sparkContext.broadcast(params)

    def means(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for (h, w), part in frame.groupby(["height", "width"]):
                for start in range(0, len(part), MAPS):
                    some = part.iloc[start:start + MAPS]
                    x = np.stack(some["maps"].tolist()).reshape(len(some), -1, int(h), int(w))
                    yield pd.DataFrame({"label": some["label"].to_numpy(),
                                        "features": list(network.block_eval(x, sent.value, b).mean(axis=(2, 3)))})

    return inputs.mapInPandas(means, "label int, features array<double>")


def refresh_block(images: DataFrame, params: dict[str, np.ndarray], b: int) -> dict[str, np.ndarray]:
    """The model with block ``b``'s batch-norm mean and sample variance taken over all ``images``.

    Both stay where there are fewer than two values.  ``images`` may be the
    ``block_inputs`` of the block.
    """
    column = "maps" if "maps" in images.columns else "pixels"
    sent = images.sparkSession.sparkContext.broadcast(params)

    def sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        p = sent.value
        for x in _per_size(frames, p):
            for l, y in enumerate(network.pooled_branches(x if column == "maps" else network.features_eval(x, p, b - 1), p, b)):
                # Taken from the stored mean, so that squares don't swallow a small variance.
                y = y - p[f"block{b}.branch{l}.bn.running_mean"][:, None, None]
                count = np.full(y.shape[1], y[:, 0].size)
                total[l] = total.get(l, 0) + np.stack([count, y.sum(axis=(0, 2, 3)), np.square(y).sum(axis=(0, 2, 3))], axis=1)
        yield pd.DataFrame([(l, c, *value) for l, values in total.items() for c, value in enumerate(values)],
                           columns=["branch", "channel", "n", "s", "q"])

    rows = images.select("height", "width", column).mapInPandas(
        sums, "branch int, channel int, n double, s double, q double").groupBy("branch", "channel").agg(
        F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum("q").alias("q")).collect()  # a row per channel of the block
    out = {name: value.copy() if name.startswith(f"block{b}.") else value for name, value in params.items()}
    for r in rows:
        if r["n"] > 1:
            p = f"block{b}.branch{r['branch']}.bn."
            out[p + "running_mean"][r["channel"]] += r["s"] / r["n"]
            out[p + "running_var"][r["channel"]] = max(0.0, r["q"] - r["s"] ** 2 / r["n"]) / (r["n"] - 1)
    return out


def _head_sums(features: DataFrame, theta: np.ndarray) -> tuple[float, float, np.ndarray, np.ndarray]:
    """Rows, summed cross-entropy, its gradient and Hessian for the output layer ``theta`` [classes, inputs + 1]."""
    classes, inputs = theta.shape

    def sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((theta.size + 1, theta.size + 1))
        for frame in frames:
            x = np.c_[np.stack(frame["features"]), np.ones(len(frame))]
            label = frame["label"].to_numpy(np.int64)
            z = x @ theta.T
            z -= z.max(1, keepdims=True)
            p = np.exp(z)
            norm = p.sum(1)
            total[0, 0] += (np.log(norm) - z[np.arange(len(x)), label]).sum()
            p /= norm[:, None]
            error = p.copy()
            error[np.arange(len(x)), label] -= 1
            total[0, 1:] += (error.T @ x).ravel()
            for k in range(classes):
                for j in range(k, classes):
                    block = (x * (p[:, k] * ((k == j) - p[:, j]))[:, None]).T @ x
                    for a, c in {(k, j), (j, k)}:
                        total[1 + a * inputs:1 + (a + 1) * inputs, 1 + c * inputs:1 + (c + 1) * inputs] += block
            total[1:, 0] += len(x)
        yield pd.DataFrame({"row": range(len(total)), "sums": list(total)})

    def add(frame: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"row": frame["row"].iloc[:1], "sums": [np.sum(frame["sums"].tolist(), axis=0)]})

    rows = features.select("label", "features").mapInPandas(sums, "row int, sums array<double>") \
        .groupBy("row").applyInPandas(add, "row int, sums array<double>").collect()
    total = np.array([r["sums"] for r in sorted(rows, key=lambda r: r["row"])])
    if not len(total):
        return 0, 0.0, np.zeros(theta.size), np.zeros((theta.size, theta.size))
    return total[1, 0], total[0, 0], total[0, 1:], total[1:, 1:]


def solve_head(features: DataFrame, classes: int, inputs: int, penalty: float = PENALTY,
               precision: float = PRECISION) -> np.ndarray | None:
    """Output layer [classes, inputs + 1] (bias last) that fits (features, label) best.

    It minimises the mean cross-entropy plus ``penalty`` times the sum of squares of
    all its values.  That function curves by at least twice the penalty, so the
    gradient tells how far the minimum is; None without rows.
    """
    theta = step = np.zeros((classes, inputs + 1))
    least = np.inf
    for _ in range(MAX_STEPS):
        n, loss, gradient, hessian = _head_sums(features, theta)
        if not n:
            return None
        loss = loss / n + penalty * np.square(theta).sum()
        if loss > least + 1e-12:  # the step went too far
            step = step / 2
            theta = theta - step
            continue
        gradient = gradient / n + 2 * penalty * theta.ravel()
        if np.linalg.norm(gradient) <= 2 * penalty * precision:
            return theta
        least = loss
        step = -np.linalg.solve(hessian / n + 2 * penalty * np.eye(theta.size), gradient).reshape(theta.shape)
        theta = theta + step
    raise ArithmeticError(f"the output layer is still not within {precision} of its minimum after {MAX_STEPS} steps")
