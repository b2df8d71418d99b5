"""Colour drift: how far the colours of landed files are from those of the train images.

An image's level in a channel is the average of its raw pixel values.  Per file
and channel, the distance is the largest difference between the shares of the
file's and of the train images at or below any level (two-sample
Kolmogorov-Smirnov).  Both shares are steps, so it is enough to look at and just
below the file's own levels; the train images are reduced to one count per level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixelframe.functions.columns import channel_pixel_sums
from pixelframe.session import cut_lineage

#: Chance alone passes the limit in about 1% of cases.
LIMIT = 1.63


def channel_levels() -> Column:
    """Average raw value of each channel of an image."""
    sums = channel_pixel_sums("pixels", "channels", "height", "width")
    return F.transform(sums, lambda s: s.cast("double") / (F.col("height") * F.col("width")))


def color_drift(uploads: DataFrame, train: DataFrame) -> DataFrame:
    """Distance and verdict per file and channel.

    ``uploads`` has (path, levels), ``train`` has (levels).  Returns (path,
    channel, records, distance, drifted); the last two are null without train images.
    """
    own = cut_lineage(uploads.select("path", F.posexplode("levels").alias("channel", "level"))
                      .groupBy("path", "channel", "level").agg(F.count("*").alias("n")))
    counted = train.select(F.posexplode("levels").alias("channel", "level")).groupBy("channel", "level").agg(
        F.count("*").alias("n"))
    # Running counts of the train images at every level that occurs, in pieces one level wide.
    piece = F.floor("level").alias("piece")
    steps = cut_lineage(counted.unionByName(own.select("channel", "level", F.lit(0).alias("n")).distinct())
                        .groupBy("channel", piece, "level").agg(F.sum("n").alias("n")))
    channel = Window.partitionBy("channel")
    before = steps.groupBy("channel", "piece").agg(F.sum("n").alias("n")).select(
        "channel", "piece", (F.sum("n").over(channel.orderBy("piece")) - F.col("n")).alias("before"),
        F.nullif(F.sum("n").over(channel), F.lit(0)).alias("images"))  # 256 rows a channel
    reached = F.col("before") + F.sum("n").over(Window.partitionBy("channel", "piece").orderBy("level"))
    known = steps.join(F.broadcast(before), ["channel", "piece"]).select(
        "channel", "level", "images", (reached / F.col("images")).alias("upto"),
        ((reached - F.col("n")) / F.col("images")).alias("below"))
    file = Window.partitionBy("path", "channel")
    mine, records = F.sum("n").over(file.orderBy("level")), F.sum("n").over(file)
    gaps = own.join(known, ["channel", "level"]).select("path", "channel", "n", "images", F.greatest(
        F.abs(mine / records - F.col("upto")), F.abs((mine - F.col("n")) / records - F.col("below"))).alias("gap"))
    return gaps.groupBy("path", "channel").agg(
        F.sum("n").alias("records"), F.max("gap").alias("distance"), F.max("images").alias("images")).select(
        "path", "channel", "records", "distance", (F.col("distance") > LIMIT * F.sqrt(
            (F.col("records") + F.col("images")) / (F.col("records").cast("double") * F.col("images")))).alias("drifted"))
