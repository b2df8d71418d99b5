"""Evaluating models and metrics that the caller brings.

A model is a function that takes labelled images and gives them a ``logits``
column; ``python_model`` makes one from plain Python code.  A metric is a column
expression of an image's logits and label, so any number of them is computed in
one pass and only their sums are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelframe.functions.columns import NUM_CLASSES, argmax, cross_entropy
from pixelframe.operators.images import IMAGE_CHANNELS, means_of
from pixelframe.operators.scoring import score_with

Model = Callable[[DataFrame], DataFrame]
Metric = Callable[[Column, Column], Column]

METRICS: dict[str, Metric] = {
    "correct": lambda logits, label: (argmax(logits) == label).cast("double"),
    "cross_entropy": cross_entropy,
}


def python_model(make_predict_fn, **options) -> Model:
    """A model from a function that returns a predict function (see ``scoring.score_with``)."""
    return lambda images: score_with(images, make_predict_fn, **options)


def nearest_colour(train: DataFrame) -> Model:
    """Logits are minus the squared distances from an image's mean colour to each class's average one.

    Classes without images in ``train`` stand for mid-grey.
    """
    means = F.array(*[F.avg(F.get(means_of(train), F.lit(c))) for c in range(IMAGE_CHANNELS)])
    # At most one row per class.
    found = {r["label"]: r["centre"] for r in train.groupBy("label").agg(means.alias("centre")).collect()}
    centres = [found.get(k) or [0.5] * IMAGE_CHANNELS for k in range(NUM_CLASSES)]

    def model(images: DataFrame) -> DataFrame:
        colour = images.withColumn("__colour", means_of(images))
        logits = [-sum((F.get("__colour", F.lit(c)) - F.lit(v)) ** 2 for c, v in enumerate(centre)) for centre in centres]
        return colour.withColumn("logits", F.array(*logits)).drop("__colour")

    return model


def evaluate_own_model(images: DataFrame, model: Model, metrics: dict[str, Metric] | None = None) -> DataFrame:
    """Total and average of each metric on the labelled train and test images; every pair has a row."""
    metrics = METRICS if metrics is None else metrics
    names = [(split, name) for split in ("train", "test") for name in metrics]
    scored = model(images.where(F.col("label").isNotNull()))
    values = F.array(*[F.struct(F.lit(name).alias("metric"), metric(F.col("logits"), F.col("label")).cast("double").alias("value"))
                       for name, metric in metrics.items()])
    sums = scored.select("split", F.inline(values)).groupBy("split", "metric").agg(
        F.count("*").alias("images"), F.sum("value").alias("total"))
    listed = images.sparkSession.createDataFrame(names, "split string, metric string")
    images_seen = F.coalesce("images", F.lit(0))
    return F.broadcast(listed).join(sums, ["split", "metric"], "left").select(
        "split", "metric", images_seen.alias("images"), F.coalesce("total", F.lit(0.0)).alias("total"),
        F.try_divide("total", images_seen).alias("average"))
