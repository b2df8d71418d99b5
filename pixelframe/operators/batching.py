"""Mini-batch assignment: shuffled batches for training, ordered for evaluation.

A batch number needs an exact global rank.  A window without a partition
would move every row into one task, so the rank is built in two levels:

1. rows get a *bucket* that is monotone in the sort order (the top bits of
   the shuffle hash, or a range bucket of the id from approximate quantiles);
2. a small per-bucket count table gives each bucket its offset (the number
   of rows in earlier buckets), and ``row_number`` runs inside each bucket.

The offsets table has at most one row per bucket, a constant that does not
grow with the data, so broadcasting it is safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixelframe.functions.columns import draw_bits
from pixelframe.session import cut_lineage

HASH_BUCKET_BITS = 16
ID_BUCKETS = 1024
DEFAULT_SIZE = 50


def rank_within_buckets(df: DataFrame, bucket: Column, order: list[Column],
                        materialize: bool = True) -> DataFrame:
    """Add ``__rank``: exact 0-based rank of each row by ``order``.

    ``bucket`` must be non-decreasing in ``order``.  The input feeds two
    branches (bucket counts and in-bucket row numbers); with ``materialize``
    it is checkpointed once so an expensive input (a dedup, a join) is not
    computed twice.  Pass False when the input is already materialised.
    """
    with_bucket = df.withColumn("__bucket", bucket)
    if materialize:
        with_bucket = cut_lineage(with_bucket)
    counts = with_bucket.groupBy("__bucket").agg(F.count("*").alias("__n"))
    before = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__bucket", F.coalesce(F.sum("__n").over(before), F.lit(0))
                            .alias("__offset"))
    inside = Window.partitionBy("__bucket").orderBy(*order)
    ranked = with_bucket.withColumn("__pos", F.row_number().over(inside) - 1)
    return (ranked.join(F.broadcast(offsets), "__bucket")
            .withColumn("__rank", (F.col("__offset") + F.col("__pos")).cast("bigint"))
            .drop("__bucket", "__offset", "__pos"))


def with_batches(ranked: DataFrame, size: int) -> DataFrame:
    if size < 1:
        raise ValueError("batch size must be at least 1")
    return (ranked.withColumn("batch_id", F.floor(F.col("__rank") / size).cast("bigint"))
            .withColumn("batch_pos", F.pmod(F.col("__rank"), F.lit(size)).cast("int"))
            .drop("__rank"))


def shuffle_key(seed: int, epoch: int) -> Column:
    return draw_bits(seed, epoch, F.col("image_id"), "shuffle")


def shuffled_batches(train: DataFrame, seed: int = 42, epoch: int = 1,
                     size: int = DEFAULT_SIZE) -> DataFrame:
    """Shuffle rows by their ``u('shuffle')`` draw and cut them into batches.

    Ranks by (draw, image_id); every row lands in exactly one batch and only
    the last batch may be short.  All input columns are kept.
    """
    key = shuffle_key(seed, epoch)
    keyed = train.withColumn("__key", key)
    bucket = F.shiftright(F.col("__key"), 32 - HASH_BUCKET_BITS)
    ranked = rank_within_buckets(keyed, bucket, [F.col("__key"), F.col("image_id")])
    return with_batches(ranked.drop("__key"), size)


def with_id_range_bucket(df: DataFrame, col: str = "image_id", buckets: int = ID_BUCKETS,
                         out: str = "__bucket") -> DataFrame:
    """Add a bucket number monotone in ``col``, from its approximate quantiles.

    The boundaries are computed once (one aggregation pass) and fixed in the
    plan, so recomputation after a lost executor buckets rows identically.
    Rows are placed by binary search (``Bucketizer``) on the value cast to
    double; the cast is monotone, so bucket order follows ``col`` order and
    the exact rank inside a bucket still uses ``col`` itself.
    """
    from pyspark.ml.feature import Bucketizer

    probs = [i / buckets for i in range(1, buckets)]
    row = df.agg(F.percentile_approx(col, probs, 10 * buckets).alias("b")).first()
    # Bucketizer needs three splits at least; one middle split serves empty input.
    bounds = sorted({float(b) for b in (row["b"] or [])}) or [0.0]
    splits = [float("-inf")] + bounds + [float("inf")]
    keyed = df.withColumn("__as_double", F.col(col).cast("double"))
    placed = Bucketizer(splits=splits, inputCol="__as_double", outputCol=out,
                        handleInvalid="keep").transform(keyed)
    return placed.drop("__as_double")


def ordered_batches(rows: DataFrame, size: int = DEFAULT_SIZE) -> DataFrame:
    """Cut rows into batches in ``image_id`` order.  All input columns are kept."""
    rows = cut_lineage(rows)  # read by the quantile pass and by both ranking branches
    placed = with_id_range_bucket(rows, out="__range")
    ranked = rank_within_buckets(placed, F.col("__range"), [F.col("image_id")],
                                 materialize=False).drop("__range")
    return with_batches(ranked, size)


def with_images(batched: DataFrame, images: DataFrame) -> DataFrame:
    """``images`` with the batches that their ids were given, so that ranking moves no pixels.

    Current images are already spread by id, so the join doesn't shuffle them again.
    """
    return images.join(batched.select("image_id", "batch_id", "batch_pos"), "image_id")


def first_batch(train: DataFrame, seed: int = 42, epoch: int = 1,
                size: int = DEFAULT_SIZE) -> DataFrame:
    """The first shuffled batch: a top-``size`` by (draw, image_id).

    Planned as a take-ordered (map-side top-k), so no full sort happens.
    """
    key = shuffle_key(seed, epoch)
    top = train.withColumn("__key", key).orderBy("__key", "image_id").limit(size)
    order = Window.orderBy("__key", "image_id")
    return top.withColumn("batch_pos", (F.row_number().over(order) - 1).cast("int")).drop("__key")
