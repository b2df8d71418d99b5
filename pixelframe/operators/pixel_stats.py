"""Pixel statistics: per-batch channel moments, running statistics, histograms.

Per-image work is a fixed-size array expression (a channel's integer sum and
sum of squares); only those few numbers per image reach the shuffle.  Sums
of 8-bit integers are exact, so means and variances do not depend on the
order rows are combined in.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixelframe.functions.columns import channel_pixel_sums
from pixelframe.session import cut_lineage

MOMENTUM = 0.1
EMA_CHUNK = 1024  # batches that one window folds


def channel_sum_columns() -> dict[str, Column]:
    """Per image: values per channel, integer sum and sum of squares per channel."""
    return {"__hw": (F.col("height") * F.col("width")).cast("bigint"),
            "__s1": channel_pixel_sums(), "__s2": channel_pixel_sums(square=True)}


def image_channel_sums(df: DataFrame) -> DataFrame:
    return df.select("*", *[c.alias(name) for name, c in channel_sum_columns().items()])


def channel_stats(batched: DataFrame) -> DataFrame:
    """Mean, population and sample variance of scaled values per batch and channel.

    ``batched`` has ``batch_id`` and either the image columns or the
    per-image sums of :func:`image_channel_sums`.  Variances use
    n*S2 - S1^2 on exact integers and one final division.
    """
    if "__s1" not in batched.columns:
        batched = image_channel_sums(batched)
    sums = batched.select(
        "batch_id", "__hw",
        F.posexplode(F.arrays_zip(F.col("__s1").alias("s1"), F.col("__s2").alias("s2")))
        .alias("channel", "__z"))
    agg = sums.groupBy("batch_id", "channel").agg(
        F.sum("__hw").alias("n_values"),
        F.sum("__z.s1").cast("decimal(38,0)").alias("__s1"),
        F.sum("__z.s2").cast("decimal(38,0)").alias("__s2"))
    n = F.col("n_values").cast("decimal(38,0)")
    centred = n * F.col("__s2") - F.col("__s1") * F.col("__s1")
    scale = 255.0 * 255.0
    return agg.select(
        "batch_id", F.col("channel").cast("int").alias("channel"),
        F.col("n_values").cast("bigint").alias("n_values"),
        (F.col("__s1").cast("double") / (F.col("n_values") * F.lit(255.0))).alias("mean"),
        (centred.cast("double") / (F.col("n_values").cast("double") ** 2 * scale)).alias("var_pop"),
        F.when(F.col("n_values") > 1,
               centred.cast("double")
               / (F.col("n_values").cast("double") * (F.col("n_values") - 1) * scale))
        .alias("var_samp"))


def _chunk_length(keep: float) -> int:
    """Batches per chunk: keep^-n must stay within a double's range."""
    if keep <= 0:
        return 1
    return EMA_CHUNK if keep >= 1 else max(1, min(EMA_CHUNK, int(-600 / math.log(keep))))


def running_channel_stats(stats: DataFrame, momentum: float = MOMENTUM) -> DataFrame:
    """Fold per-batch statistics in batch order into running mean and variance.

    running = (1 - momentum) * running + momentum * batch_value, from mean 0
    and variance 1; a null sample variance leaves the running variance as is.

    The fold is a linear recurrence.  Each chunk of at most ``EMA_CHUNK``
    batches is folded from zero with window sums; the exact state is then
    carried from chunk to chunk over one small row per chunk, and every batch
    adds what is left of the state its chunk started from.
    """
    keep, m = 1.0 - momentum, F.lit(momentum)
    order = Window.partitionBy("channel", "__chunk").orderBy("batch_id")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    valid_var = F.col("var_samp").isNotNull()

    def power(exponent):
        return F.pow(F.lit(keep), exponent)

    rows = (stats.select("batch_id", "channel", "mean", "var_samp",
                         F.floor(F.col("batch_id") / _chunk_length(keep)).alias("__chunk"))
            .withColumn("__cm", F.row_number().over(order))
            .withColumn("__cv", F.sum(valid_var.cast("int")).over(upto))
            # x_t scaled by keep^(1 - count) so that a running sum gives the fold.
            .withColumn("__sm", F.sum(F.col("mean") * power(1 - F.col("__cm"))).over(upto))
            .withColumn("__sv", F.sum(F.when(valid_var, F.col("var_samp") * power(1 - F.col("__cv")))
                                      .otherwise(0.0)).over(upto)))
    rows = cut_lineage(rows.select(  # read twice
        "batch_id", "channel", "__chunk",
        (m * F.col("__sm") * power(F.col("__cm") - 1)).alias("__mean"), power(F.col("__cm")).alias("__left_mean"),
        (m * F.col("__sv") * power(F.greatest(F.col("__cv") - 1, F.lit(0)))).alias("__var"),
        power(F.col("__cv")).alias("__left_var")))
    ends = rows.groupBy("channel", "__chunk").agg(
        F.max_by(F.struct("__mean", "__left_mean", "__var", "__left_var"), "batch_id").alias("end")).select(
        "channel", "__chunk", "end.*")

    def carry(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("__chunk")
        mean, var, starts = 0.0, 1.0, []
        for end in pdf[["__mean", "__left_mean", "__var", "__left_var"]].itertuples(index=False, name=None):
            starts.append((mean, var))
            mean, var = end[0] + end[1] * mean, end[2] + end[3] * var
        return pdf[["channel", "__chunk"]].assign(__mean0=[s[0] for s in starts], __var0=[s[1] for s in starts])

    starts = ends.groupBy("channel").applyInPandas(
        carry, f"channel {dict(rows.dtypes)['channel']}, __chunk bigint, __mean0 double, __var0 double")
    return rows.join(starts, ["channel", "__chunk"]).select(
        "batch_id", "channel", (F.col("__mean") + F.col("__left_mean") * F.col("__mean0")).alias("running_mean"),
        (F.col("__var") + F.col("__left_var") * F.col("__var0")).alias("running_var"))


def pixel_histogram(valid: DataFrame) -> DataFrame:
    """Occurrences of each 8-bit value per channel over all images.

    Exploding to one row per value is fused with the partial aggregate in the
    same stage, so at most channels*256 rows per task reach the shuffle.
    """
    exploded = valid.select(
        (F.col("height") * F.col("width")).alias("__hw"),
        F.posexplode("pixels").alias("__pos", "value"))
    return exploded.groupBy(
        F.floor(F.col("__pos") / F.col("__hw")).cast("int").alias("channel"),
        F.col("value").cast("int").alias("value")).agg(F.count("*").alias("pixels"))


def quantiles_from_histogram(hist: DataFrame,
                             quantiles=(0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)) -> DataFrame:
    """Per channel and q, the smallest value with at least q*n values at or below it.

    Exact from the (at most 256 rows per channel) histogram, which satisfies
    any rank-error bound.
    """
    per_channel = Window.partitionBy("channel")
    upto = Window.partitionBy("channel").orderBy("value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    cum = hist.select("channel", "value",
                      F.sum("pixels").over(upto).alias("__cum"),
                      F.sum("pixels").over(per_channel).alias("__n"))
    qs = cum.select("*", F.explode(F.array(*[F.lit(float(q)) for q in quantiles])).alias("q"))
    return (qs.where(F.col("__cum") >= F.col("q") * F.col("__n"))
            .groupBy("channel", "q").agg(F.min("value").cast("int").alias("value")))
