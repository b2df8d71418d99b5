"""Shared building blocks of the named jobs, in Spark and in reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelframe.functions.columns import channel_means
from pixelframe.operators import images as image_ops
from pixelframe.sources import tables


def valid_images(spark: SparkSession, tables_dir: str, columns=None, computed=None) -> DataFrame:
    """Current valid images of the image table in ``tables_dir``.

    ``columns`` names the image columns the caller needs (default: all);
    ``computed`` maps names to expressions over the whole image row.
    """
    return image_ops.current_valid_images(tables.images(spark, tables_dir), columns, computed)


def image_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current valid images as (image_id, split, label, ingested_at, means), without pixels."""
    return valid_images(spark, tables_dir, ["split", "label"], {"means": channel_means()})


def labelled_train(spark: SparkSession, tables_dir: str, columns=None, computed=None) -> DataFrame:
    cols = None if columns is None else list(dict.fromkeys([*columns, "split", "label"]))
    v = valid_images(spark, tables_dir, cols, computed)
    return v.where((F.col("split") == "train") & F.col("label").isNotNull())


# Reference SQL (DuckDB dialect) for the current valid images; other reference
# queries build on it.  It states the rule row by row: latest row per id,
# then the schema checks.
VALID_IMAGES_SQL = """
cur AS (
  SELECT * FROM images
  QUALIFY row_number() OVER (PARTITION BY image_id ORDER BY ingested_at DESC) = 1
),
valid AS (
  SELECT image_id, lower(trim(split, ' ' || chr(9))) AS split, label, channels, height, width,
         pixels, source, ingested_at
  FROM cur
  WHERE pixels IS NOT NULL AND channels = 3 AND height >= 8 AND width >= 8
    AND len(pixels) = channels * height * width
    AND len(list_filter(pixels, lambda v: v IS NULL OR v < 0 OR v > 255)) = 0
    AND (label IS NULL OR label BETWEEN 0 AND 9)
    AND lower(trim(split, ' ' || chr(9))) IN ('train', 'test')
)"""

# Reference SQL for u(tag): the first 8 hex digits of an MD5 as an integer.
DRAW_SQL = ("('0x' || substr(md5(concat_ws(':', {seed}, {epoch}, image_id, '{tag}')), 1, 8))"
            "::UBIGINT")
