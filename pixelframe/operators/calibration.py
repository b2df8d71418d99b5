"""Temperature scaling: make a model's confidence match its accuracy.

Dividing logits by a temperature changes how sure a model is, not what it
predicts.  The mean cross-entropy is convex in the inverse temperature, so the
best one lies where its slope changes sign.  Each pass over the rows evaluates
the slope at several points per model and keeps the interval with the sign
change; only one small row per model goes from pass to pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelframe.functions.columns import cross_entropy
from pixelframe.session import cut_lineage

LOWEST, HIGHEST = 0.1, 10.0
#: Each pass narrows the interval to one of PARTS; six passes leave a relative width below 3e-7.
PARTS, PASSES = 16, 6
BINS = 15


def _slope(scale: Column) -> Column:
    """Slope of a row's cross-entropy at inverse temperature ``scale``.

    ``below`` holds the logits less their largest, ``own`` the label's entry of it.
    """
    total = F.aggregate(
        "below", F.struct(F.lit(0.0).alias("w"), F.lit(0.0).alias("wz")),
        lambda s, z: F.struct((s["w"] + F.exp(scale * z)).alias("w"), (s["wz"] + z * F.exp(scale * z)).alias("wz")),
        lambda s: s["wz"] / s["w"])
    return total - F.col("own")


def fit_temperatures(outputs: DataFrame) -> DataFrame:
    """The temperature per model with the lowest mean cross-entropy on its train rows.

    ``outputs`` has model_id, split, logits and label.  Returns (model_id,
    temperature) for every model; it is 1 for a model without train rows, or
    whose rows have ten equal logits each, so that any temperature does.
    """
    below = F.transform("logits", lambda z: z - F.array_max("logits"))
    train = cut_lineage(outputs.where(F.col("split") == "train").select("model_id", below.alias("below"), "label")
                        .select("model_id", "below", F.get("below", F.col("label")).alias("own")))
    found = cut_lineage(train.groupBy("model_id").agg(F.min(F.array_min("below")).alias("least"))
                        .where("least < 0").select("model_id", F.lit(1 / HIGHEST).alias("low"),
                                                   F.lit(1 / LOWEST).alias("high")))
    for _ in range(PASSES):
        points = [F.col("low") * F.pow(F.col("high") / F.col("low"), F.lit(i / PARTS)) for i in range(PARTS + 1)]
        slopes = train.join(found, "model_id").groupBy("model_id", "low", "high").agg(
            *[F.sum(_slope(p)).alias(f"slope{i}") for i, p in enumerate(points[1:-1], 1)])
        falling = sum(F.when(F.col(f"slope{i}") < 0, 1).otherwise(0) for i in range(1, PARTS))
        found = cut_lineage(slopes.select("model_id", F.array(*points).alias("at"), falling.alias("k")).select(
            "model_id", F.get("at", F.col("k")).alias("low"), F.get("at", F.col("k") + 1).alias("high")))
    best = found.select("model_id", (1 / F.sqrt(F.col("low") * F.col("high"))).alias("temperature"))
    return outputs.select("model_id").distinct().join(best, "model_id", "left").select(
        "model_id", F.coalesce("temperature", F.lit(1.0)).alias("temperature"))


def softmax(logits: Column) -> Column:
    """Class probabilities of logits, without overflow."""
    weights = F.transform(logits, lambda z: F.exp(z - F.array_max(logits)))
    return F.transform(weights, lambda w: w / F.aggregate(weights, F.lit(0.0), lambda s, x: s + x))


def calibrated(outputs: DataFrame, temperatures: DataFrame) -> DataFrame:
    """``outputs`` with their model's ``temperature`` and the calibrated ``probabilities``."""
    scaled = F.transform("logits", lambda z: z / F.col("temperature"))
    return outputs.join(temperatures, "model_id").withColumn("probabilities", softmax(scaled))


def calibration_report(rows: DataFrame) -> DataFrame:
    """Loss and calibration error on the test rows of ``calibrated``, before and after.

    The calibration error adds up, over equal bins of the largest probability,
    how far the correct rows are from what the probabilities promise, per row.
    """
    def variant(name: str, logits: Column) -> Column:
        return F.struct(F.lit(name).alias("name"), cross_entropy(logits).alias("loss"),
                        F.array_max(softmax(logits)).alias("top"))

    test = rows.where(F.col("split") == "test").select(
        "model_id", (F.col("prediction") == F.col("label")).cast("int").alias("hit"), F.explode(F.array(
            variant("before", F.col("logits")),
            variant("after", F.transform("logits", lambda z: z / F.col("temperature"))))).alias("v"))
    bins = test.groupBy("model_id", "v.name", F.least(F.floor(F.col("v.top") * BINS), F.lit(BINS - 1)).alias("bin")).agg(
        F.count("*").alias("n"), F.sum("v.loss").alias("loss"), F.abs(F.sum("hit") - F.sum("v.top")).alias("gap"))

    def share(column: str, name: str) -> Column:
        here = F.col("name") == name
        return F.sum(F.when(here, F.col(column))) / F.sum(F.when(here, F.col("n")))

    report = bins.groupBy("model_id").agg(
        F.sum(F.when(F.col("name") == "before", F.col("n"))).alias("rows"),
        share("loss", "before").alias("loss_before"), share("loss", "after").alias("loss_after"),
        share("gap", "before").alias("error_before"), share("gap", "after").alias("error_after"))
    return rows.select("model_id", "temperature").distinct().join(report, "model_id", "left").select(
        "model_id", "temperature", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        "loss_before", "loss_after", "error_before", "error_after")
