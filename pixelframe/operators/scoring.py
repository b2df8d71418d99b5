"""Feature extraction and scoring with a stored model.

Weights come from the ``model_params`` table.  Before they are pulled to the
driver and broadcast, their total size is checked against a limit: a model is
bounded by its architecture, not by the data, and a model too large to
broadcast is refused with a clear error instead of being shipped.

Head-only models and the block gates are plain linear maps of the channel
means, so they are built-in column expressions with the weights as literals.
Convolution blocks run as an Arrow-batched pandas UDF over NumPy, one chunk of
same-shape images at a time; rows never leave their partition, so scoring
adds no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from uuid import uuid4

import numpy as np
import pandas as pd
from pyspark.ml.model_cache import ModelCache
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pixelframe.functions import network
from pixelframe.functions.columns import argmax, cross_entropy
from pixelframe.operators.images import MIN_SIDE, means_of

MAX_MODEL_VALUES = 64 * 1024 * 1024  # 512 MB of float64 weights


class ModelError(ValueError):
    """A stored model is missing, malformed or too large to broadcast."""


def model_rows(model_params: DataFrame, model_id: str) -> DataFrame:
    """The parameter rows of one model; rows equal in (model_id, name) are copies."""
    return (model_params.where(F.col("model_id") == model_id)
            .dropDuplicates(["model_id", "name"]))


def load_model(model_params: DataFrame, model_id: str,
               max_values: int = MAX_MODEL_VALUES) -> dict[str, np.ndarray]:
    """Fetch one model's parameters as NumPy arrays, after checking their size."""
    rows = model_rows(model_params, model_id)
    size = rows.agg(F.count("*").alias("arrays"),
                    F.sum(F.size("values")).alias("values")).first()
    if not size["arrays"]:
        raise ModelError(f"model {model_id!r} has no parameters")
    if size["values"] > max_values:
        raise ModelError(f"model {model_id!r} has {size['values']} values, over the "
                         f"broadcast limit of {max_values}")
    params = {}
    for r in rows.select("name", "shape", "values").collect():
        shape = tuple(int(s) for s in r["shape"])
        values = np.asarray(r["values"], dtype=np.float64)
        if values.size != int(np.prod(shape)):
            raise ModelError(f"{model_id}:{r['name']} has {values.size} values for shape {shape}")
        params[r["name"]] = values.reshape(shape)
    if "head.weight" not in params or "head.bias" not in params:
        raise ModelError(f"model {model_id!r} has no head")
    return params


def _linear_over_means(means: Column, weight: np.ndarray, bias: np.ndarray) -> Column:
    """Column array: weight @ means + bias, with the weights inlined as literals."""
    outs = []
    for k in range(weight.shape[0]):
        terms = [F.get(means, c) * F.lit(float(weight[k, c])) for c in range(weight.shape[1])]
        outs.append(reduce(lambda a, b: a + b, terms) + F.lit(float(bias[k])))
    return F.array(*outs)


def branch_gates(valid: DataFrame, params: dict[str, np.ndarray]) -> DataFrame:
    """Per image, one sigmoid gate per branch of the first block."""
    w, b = params["block1.gate.weight"], params["block1.gate.bias"]
    z = _linear_over_means(F.col("__m"), w, b)
    return (valid.select("image_id", means_of(valid).alias("__m"))
            .select("image_id", F.transform(z, lambda v: F.lit(1.0) / (F.lit(1.0) + F.exp(-v)))
                    .alias("gates")))


def head_logits(valid: DataFrame, params: dict[str, np.ndarray]) -> DataFrame:
    """Class logits of a model's linear head applied to the image's channel means."""
    if network.block_numbers(params):
        raise ModelError("head_logits needs a model without blocks")
    return valid.select("image_id", _logits_col(valid, params).alias("logits"))


def _logits_col(valid: DataFrame, params: dict[str, np.ndarray]) -> Column:
    return _linear_over_means(means_of(valid), params["head.weight"], params["head.bias"])


def _network_udf(params: dict[str, np.ndarray], spark, mode: str):
    """pandas UDF (pixels, height, width) -> array<double> for one model (null without pixels)."""
    handle = spark.sparkContext.broadcast(params)

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def run(pixels: pd.Series, height: pd.Series, width: pd.Series) -> pd.Series:
        p = handle.value
        out = [None] * len(pixels)
        given = np.flatnonzero(pixels.notna())
        shapes = pd.DataFrame({"h": height.to_numpy()[given], "w": width.to_numpy()[given]})
        for (h, w), found in shapes.groupby(["h", "w"]).indices.items():
            idx = given[found]
            step = network.chunk_rows(p, int(h), int(w))
            for start in range(0, len(idx), step):
                part = idx[start:start + step]
                x = network.images_to_array([pixels.iat[i] for i in part], 3, int(h), int(w))
                if mode == "logits":
                    y = network.logits_eval(x, p)
                else:
                    y = network.features_eval(x, p).mean(axis=(2, 3))
                for j, i in enumerate(part):
                    out[i] = y[j]
        return pd.Series(out)

    return run


def block_features(valid: DataFrame, params: dict[str, np.ndarray]) -> DataFrame:
    """Feature map of the first block, in evaluation mode, per image.

    A map is several times as large as its image, so tasks hand on a few at a time.
    """
    if not network.block_numbers(params):
        raise ModelError("block_features needs a model with blocks")
    sent = valid.sparkSession.sparkContext.broadcast(params)

    def maps(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for (h, w), same in frame.groupby(["height", "width"]):
                step = network.chunk_rows(sent.value, int(h), int(w))
                for start in range(0, len(same), step):
                    part = same.iloc[start:start + step]
                    x = network.images_to_array(part["pixels"].tolist(), 3, int(h), int(w))
                    y = network.features_eval(x, sent.value, 1)
                    yield pd.DataFrame({"image_id": part["image_id"].to_numpy(), "channels": y.shape[1], "height": y.shape[2],
                                        "width": y.shape[3], "features": list(y.reshape(len(part), -1))})

    return valid.select("image_id", "height", "width", "pixels").mapInPandas(
        maps, "image_id bigint, channels int, height int, width int, features array<double>")


def check_sides(valid: DataFrame, params: dict[str, np.ndarray]) -> None:
    """Refuse images too small for the model: each of its blocks halves a side."""
    side = network.min_side(params)
    if side > MIN_SIDE:  # every valid image has sides of MIN_SIDE
        small = valid.where(F.least("height", "width") < side).count()
        if small:
            raise ModelError(f"{small} images have a side under {side}, too small for the model's blocks")


def score_images(valid: DataFrame, params: dict[str, np.ndarray],
                 extra: tuple[str, ...] = ()) -> DataFrame:
    """Logits and predicted class of every image under the full network.

    ``extra`` names input columns to carry through to the output.
    """
    if network.block_numbers(params):
        run = _network_udf(params, valid.sparkSession, "logits")
        logits = run("pixels", "height", "width")
    else:
        logits = _logits_col(valid, params)
    scored = valid.select("image_id", "split", "label", *extra, logits.alias("logits"))
    return scored.withColumn("prediction", argmax("logits"))


def image_features(valid: DataFrame, params: dict[str, np.ndarray], extra: tuple[str, ...] = ()) -> DataFrame:
    """Channel means of the last block's output: one feature vector per image, with the columns in ``extra``."""
    if network.block_numbers(params):
        run = _network_udf(params, valid.sparkSession, "means")
        feats = run("pixels", "height", "width")
    else:
        feats = means_of(valid)
    return valid.select("image_id", *extra, feats.alias("features"))


def evaluate_scored(scored: DataFrame) -> DataFrame:
    """Accuracy and mean cross-entropy per split; both splits always appear."""
    labelled = scored.where(F.col("label").isNotNull())
    agg = labelled.groupBy("split").agg(
        F.count("*").alias("images"),
        F.count_if(F.col("prediction") == F.col("label")).alias("correct"),
        F.avg(cross_entropy()).alias("mean_loss"))
    spark = scored.sparkSession
    splits = spark.createDataFrame([("train",), ("test",)], "split string")
    out = F.broadcast(splits).join(agg, "split", "left")
    images = F.coalesce("images", F.lit(0)).cast("bigint")
    correct = F.coalesce("correct", F.lit(0)).cast("bigint")
    return out.select("split", images.alias("images"), correct.alias("correct"),
                      F.try_divide(correct.cast("double"), images).alias("accuracy"),
                      "mean_loss")


def count_parameters(model_params: DataFrame) -> DataFrame:
    """Arrays, parameters, trainable parameters and blocks per stored model."""
    rows = model_params.dropDuplicates(["model_id", "name"])
    n = F.size("values").cast("bigint")
    running = F.col("name").endswith("running_mean") | F.col("name").endswith("running_var")
    block = F.regexp_extract("name", r"^block(\d+)\.", 1)
    return rows.groupBy("model_id").agg(
        F.count("*").alias("arrays"),
        F.sum(n).alias("parameters"),
        F.sum(F.when(~running, n).otherwise(0)).cast("bigint").alias("trainable"),
        F.count_distinct(F.when(block != "", block)).cast("int").alias("blocks"))


def invalid_parameter_arrays(model_params: DataFrame) -> DataFrame:
    """Rows whose values length differs from the product of their shape."""
    product = F.aggregate("shape", F.lit(1).cast("bigint"), lambda acc, s: acc * s)
    return model_params.where(F.size("values") != product).select(
        "model_id", "name", "shape", F.size("values").alias("values_length"))


def score_with(valid: DataFrame, make_predict_fn, num_classes: int = 10, batch_size: int = 64) -> DataFrame:
    """Score images of any size with a user's own model.

    ``make_predict_fn`` returns a function from a float array [n, 3, height,
    width] (scaled pixels) to logits [n, num_classes].  It is called once per
    executor Python worker; its function then gets up to ``batch_size`` images
    of one height and width at a time.
    """
    key = uuid4()

    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def run(pixels: pd.Series, height: pd.Series, width: pd.Series) -> pd.Series:
        predict = ModelCache.get(key)
        if predict is None:
            predict = make_predict_fn()
            ModelCache.add(key, predict)
        out = [None] * len(pixels)
        shapes = pd.DataFrame({"h": height.to_numpy(), "w": width.to_numpy()})
        for (h, w), idx in shapes.groupby(["h", "w"]).indices.items():
            for start in range(0, len(idx), batch_size):
                part = idx[start:start + batch_size]
                x = network.images_to_array([pixels.iat[i] for i in part], 3, int(h), int(w))
                y = np.asarray(predict(x.astype(np.float32)), np.float32)
                if len(y) != len(part):
                    raise ModelError(f"the model gave {len(y)} rows of logits for {len(part)} images")
                for j, i in enumerate(part):
                    out[i] = y[j]
        return pd.Series(out)

    scored = valid.select("image_id", "split", "label", run("pixels", "height", "width").alias("__out"))
    return scored.select("image_id", "split", "label",
                         F.transform("__out", lambda v: v.cast("double")).alias("logits")
                         ).withColumn("prediction", argmax("logits"))
