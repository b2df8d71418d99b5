"""Named jobs over the image table: cleaning, preparation, batching, statistics.

Each job takes a session and the folder holding the tables and returns a
DataFrame.  Jobs whose result is a table other jobs read (validated images,
merged images) also write it, under the session's shared checkpoint folder
unless an output folder is given.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelframe.operators import augment, batching, pixel_stats
from pixelframe.operators import images as image_ops
from pixelframe.plans.common import DRAW_SQL, VALID_IMAGES_SQL, image_means, labelled_train, valid_images
from pixelframe.session import cut_lineage, shared_dir
from pixelframe.sources import keyed_table, tables

UPSERT_CUT = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def validate_images(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the current valid images and the quarantine; return the valid table.

    Quarantined ids carry the first failed check as ``reason``.
    """
    out_dir = out_dir or shared_dir(spark, "validate_images", unique=True)
    checked = image_ops.checked_images(tables.images(spark, tables_dir))
    # One pass writes both outcomes; the status folder tells them apart.
    split = F.when(F.col("reason").isNull(), image_ops.normalised_split("split")).otherwise(F.col("split"))
    checked = checked.withColumn("split", split).withColumn(
        "status", F.when(F.col("reason").isNull(), "valid").otherwise("quarantine"))
    checked.write.partitionBy("status").parquet(out_dir)
    # Read from the top: with no valid image there is no folder status=valid.
    return (spark.read.schema(checked.schema).parquet(out_dir)
            .where(F.col("status") == "valid").select(*image_ops.IMAGE_COLUMNS))


VALIDATE_IMAGES_SQL = f"WITH {VALID_IMAGES_SQL} SELECT * FROM valid"


def select_split(spark: SparkSession, tables_dir: str, split: str = "train") -> DataFrame:
    return image_ops.select_split(valid_images(spark, tables_dir), split)


SELECT_SPLIT_SQL = f"WITH {VALID_IMAGES_SQL} SELECT * FROM valid WHERE split = 'train'"


def profile_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ["split", "label", "channels", "height", "width"]
    return image_ops.profile_images(valid_images(spark, tables_dir, cols))


PROFILE_IMAGES_SQL = f"""WITH {VALID_IMAGES_SQL}
SELECT split, label, channels, height, width, count(*)::BIGINT AS images
FROM valid GROUP BY ALL"""


def to_tensor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return image_ops.to_tensor(valid_images(spark, tables_dir))


TO_TENSOR_SQL = f"""WITH {VALID_IMAGES_SQL}
SELECT image_id, channels, height, width,
       list_transform(pixels, lambda v: (v / 255.0::DOUBLE)::FLOAT) AS tensor
FROM valid"""


def channel_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return image_ops.channel_means(image_means(spark, tables_dir))


CHANNEL_MEANS_SQL = f"""WITH {VALID_IMAGES_SQL}
SELECT image_id,
       list_transform(range(channels), lambda c:          list_sum(list_slice(pixels, c * height * width + 1, (c + 1) * height * width))::DOUBLE
         / (height * width * 255.0)) AS means
FROM valid"""


def random_hflip(spark: SparkSession, tables_dir: str, seed: int = 42, epoch: int = 1,
                 p: float = 0.5) -> DataFrame:
    train = image_ops.select_split(valid_images(spark, tables_dir), "train")
    return augment.random_hflip(train, seed, epoch, p).select("image_id", "flipped", "pixels")


RANDOM_HFLIP_SQL = f"""WITH {VALID_IMAGES_SQL},
drawn AS (
  SELECT *, {DRAW_SQL.format(seed=42, epoch=1, tag='flip')} / 4294967296.0 < 0.5 AS flipped
  FROM valid WHERE split = 'train'
)
SELECT image_id, flipped,
       CASE WHEN flipped THEN list_transform(range(len(pixels)), lambda i:               pixels[i + width - 1 - 2 * (i % width) + 1])
            ELSE pixels END AS pixels
FROM drawn"""


def color_jitter(spark: SparkSession, tables_dir: str, seed: int = 42, epoch: int = 1,
                 strengths: dict[str, float] | None = None) -> DataFrame:
    train = image_ops.select_split(valid_images(spark, tables_dir), "train")
    return augment.color_jitter(train, seed, epoch, strengths=strengths).select("image_id", "pixels")


def prepare_images(spark: SparkSession, tables_dir: str, seed: int = 42, epoch: int = 1, p: float = 0.5,
                   strengths: dict[str, float] | None = None) -> DataFrame:
    prepared = augment.prepare_images(valid_images(spark, tables_dir), seed, epoch, p, strengths)
    return prepared.select("image_id", "split", "tensor")


def pixel_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pixel_stats.pixel_histogram(valid_images(spark, tables_dir))


PIXEL_HISTOGRAM_SQL = f"""WITH {VALID_IMAGES_SQL},
px AS (
  SELECT (g.i // (height * width))::INTEGER AS channel, pixels[g.i + 1]::INTEGER AS value
  FROM valid, LATERAL (SELECT unnest(range(len(pixels))) AS i) g
)
SELECT channel, value, count(*)::BIGINT AS pixels FROM px GROUP BY ALL"""


def approx_pixel_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    hist = pixel_stats.pixel_histogram(valid_images(spark, tables_dir))
    return pixel_stats.quantiles_from_histogram(hist)


APPROX_PIXEL_QUANTILES_SQL = f"""WITH {VALID_IMAGES_SQL},
px AS (
  SELECT (g.i // (height * width))::INTEGER AS channel, pixels[g.i + 1]::INTEGER AS value
  FROM valid, LATERAL (SELECT unnest(range(len(pixels))) AS i) g
),
hist AS (SELECT channel, value, count(*)::BIGINT AS pixels FROM px GROUP BY ALL),
cum AS (
  SELECT channel, value,
         sum(pixels) OVER (PARTITION BY channel ORDER BY value) AS c,
         sum(pixels) OVER (PARTITION BY channel) AS n
  FROM hist
),
qs AS (SELECT unnest([0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]::DOUBLE[]) AS q)
SELECT channel, q, min(value)::INTEGER AS value
FROM cum, qs WHERE c >= q * n GROUP BY channel, q"""


def shuffled_batches(spark: SparkSession, tables_dir: str, seed: int = 42, epoch: int = 1,
                     size: int = 50) -> DataFrame:
    train = labelled_train(spark, tables_dir, []).select("image_id")
    return batching.shuffled_batches(train, seed, epoch, size).select(
        "image_id", "batch_id", "batch_pos")


SHUFFLED_ORDER_SQL = f"""WITH {VALID_IMAGES_SQL},
ranked AS (
  SELECT *, row_number() OVER (ORDER BY {DRAW_SQL.format(seed=42, epoch=1, tag='shuffle')},
                               image_id) - 1 AS r
  FROM valid WHERE split = 'train' AND label IS NOT NULL
)"""

SHUFFLED_BATCHES_SQL = f"""{SHUFFLED_ORDER_SQL}
SELECT image_id, (r // 50)::BIGINT AS batch_id, (r % 50)::INTEGER AS batch_pos FROM ranked"""


def ordered_batches(spark: SparkSession, tables_dir: str, split: str = "test",
                    size: int = 50) -> DataFrame:
    rows = image_ops.select_split(valid_images(spark, tables_dir, ["split"]), split).select("image_id")
    return batching.ordered_batches(rows, size).select("image_id", "batch_id", "batch_pos")


ORDERED_BATCHES_SQL = f"""WITH {VALID_IMAGES_SQL},
ranked AS (SELECT image_id, row_number() OVER (ORDER BY image_id) - 1 AS r
           FROM valid WHERE split = 'test')
SELECT image_id, (r // 50)::BIGINT AS batch_id, (r % 50)::INTEGER AS batch_pos FROM ranked"""


def first_batch(spark: SparkSession, tables_dir: str, seed: int = 42, epoch: int = 1,
                size: int = 50) -> DataFrame:
    cols = ["label", "channels", "height", "width"]
    train = labelled_train(spark, tables_dir, cols).select("image_id", *cols)
    return batching.first_batch(train, seed, epoch, size).select(
        "image_id", "batch_pos", "label", "channels", "height", "width")


FIRST_BATCH_SQL = f"""{SHUFFLED_ORDER_SQL}
SELECT image_id, r::INTEGER AS batch_pos, label, channels, height, width FROM ranked WHERE r < 50"""


def channel_stats(spark: SparkSession, tables_dir: str, seed: int = 42, epoch: int = 1,
                  size: int = 50) -> DataFrame:
    sums = labelled_train(spark, tables_dir, [], pixel_stats.channel_sum_columns())
    batched = batching.shuffled_batches(sums, seed, epoch, size)
    return pixel_stats.channel_stats(batched)


CHANNEL_STATS_CTE = f"""{SHUFFLED_ORDER_SQL},
px AS (
  SELECT (r // 50)::BIGINT AS batch_id, (g.i // (height * width))::INTEGER AS channel,
         pixels[g.i + 1] / 255.0 AS x
  FROM ranked, LATERAL (SELECT unnest(range(len(pixels))) AS i) g
),
stats AS (
  SELECT batch_id, channel, count(*)::BIGINT AS n_values, avg(x) AS mean,
         var_pop(x) AS var_pop, var_samp(x) AS var_samp
  FROM px GROUP BY ALL
)"""

CHANNEL_STATS_SQL = f"{CHANNEL_STATS_CTE} SELECT * FROM stats"


def running_channel_stats(spark: SparkSession, tables_dir: str, seed: int = 42, epoch: int = 1,
                          size: int = 50) -> DataFrame:
    stats = channel_stats(spark, tables_dir, seed, epoch, size)
    return pixel_stats.running_channel_stats(stats)


RUNNING_CHANNEL_STATS_SQL = f"""{CHANNEL_STATS_CTE.replace('WITH ', 'WITH RECURSIVE ', 1)},
fold(batch_id, channel, running_mean, running_var) AS (
  SELECT batch_id, channel, 0.1 * mean,
         CASE WHEN var_samp IS NULL THEN 1.0 ELSE 0.9 + 0.1 * var_samp END
  FROM stats WHERE batch_id = 0
  UNION ALL
  SELECT s.batch_id, s.channel, 0.9 * f.running_mean + 0.1 * s.mean,
         CASE WHEN s.var_samp IS NULL THEN f.running_var ELSE 0.9 * f.running_var + 0.1 * s.var_samp END
  FROM fold f JOIN stats s ON s.batch_id = f.batch_id + 1 AND s.channel = f.channel
)
SELECT * FROM fold"""


def load_epoch_batches(spark: SparkSession, tables_dir: str, seed: int = 42, epoch: int = 1,
                       size: int = 50) -> DataFrame:
    """One epoch of training input: augmented shuffled train batches, ordered test batches."""
    ids = cut_lineage(valid_images(spark, tables_dir, ["split", "label"]))  # feeds the train and test branches
    train = batching.shuffled_batches(ids.where((F.col("split") == "train") & F.col("label").isNotNull()), seed, epoch, size)
    test = batching.ordered_batches(ids.where(F.col("split") == "test"), size)
    both = batching.with_images(train.unionByName(test), valid_images(spark, tables_dir))
    return augment.prepare_images(both, seed, epoch).select(
        "image_id", "split", F.lit(epoch).alias("epoch"), "batch_id", "batch_pos", "label", "channels", "height", "width",
        "tensor")


def merge_images(batch: DataFrame, table_dir: str) -> None:
    """Merge new image rows into the keyed table in ``table_dir``, later rows winning.

    Only the batch's current rows are checked; an invalid one leaves the table's
    row untouched and goes to ``table_dir/quarantine``.  Parts of the table that
    the batch doesn't touch are not rewritten.
    """
    number = keyed_table.last_merge(batch.sparkSession, table_dir) + 1
    checked = cut_lineage(image_ops.checked_images(batch))  # read for the quarantine and twice by the merge
    image_ops.quarantined_rows(checked).write.parquet(
        posixpath.join(table_dir, "quarantine", f"before={number}", uuid.uuid4().hex))
    keyed_table.merge(table_dir, number, image_ops.valid_rows(checked).select(*image_ops.IMAGE_COLUMNS),
                      "image_id", "ingested_at")


def upsert_images(spark: SparkSession, tables_dir: str, cut: dt.datetime = UPSERT_CUT,
                  table_dir: str | None = None) -> DataFrame:
    """Build the table in ``table_dir`` from rows before ``cut`` and merge the later rows into it."""
    table_dir = table_dir or shared_dir(spark, "upsert_images", unique=True)
    raw = tables.images(spark, tables_dir)
    for batch in (raw.where(F.col("ingested_at") < F.lit(cut)), raw.where(F.col("ingested_at") >= F.lit(cut))):
        merge_images(batch, table_dir)
    return keyed_table.read(spark, table_dir, raw.select(*image_ops.IMAGE_COLUMNS).schema)


UPSERT_IMAGES_SQL = f"""WITH {VALID_IMAGES_SQL.replace('FROM images', "FROM images WHERE ingested_at < TIMESTAMPTZ '2026-05-01 00:00:00+00'").replace('cur AS', 'old_cur AS').replace('FROM cur', 'FROM old_cur').replace('valid AS', 'target AS')},
{VALID_IMAGES_SQL.replace('FROM images', "FROM images WHERE ingested_at >= TIMESTAMPTZ '2026-05-01 00:00:00+00'").replace('cur AS', 'new_cur AS').replace('FROM cur', 'FROM new_cur').replace('valid AS', 'fresh AS')}
SELECT * FROM fresh
UNION ALL
SELECT * FROM target WHERE image_id NOT IN (SELECT image_id FROM fresh)"""
