"""Named jobs over landed binary upload files."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelframe.functions.columns import cross_entropy
from pixelframe.operators import drift, scoring
from pixelframe.operators.images import current_valid_images
from pixelframe.plans.common import VALID_IMAGES_SQL, valid_images
from pixelframe.session import cut_lineage, shared_dir
from pixelframe.sources import record_files as rf
from pixelframe.sources import tables
from pixelframe.sources.record_ranges import RECORDS_PER_TASK, RecordFiles

INGEST_COLUMNS = ["path", "record_index", "image_id", "label", "channels", "height", "width",
                  "pixels"]


def ingest_record_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cut every landed .bin file into image rows and write them as an image table.

    Also writes the quarantined records (label byte 10-255) and the per-file
    status report (truncated and empty files yield no rows).
    """
    out_dir = out_dir or shared_dir(spark, "ingest_record_files", unique=True)
    return _ingest(tables.record_files(spark, tables_dir), out_dir)


def _ingest(listing: DataFrame, out_dir: str) -> DataFrame:
    rf.record_file_status(listing).select("path", "modification_time", "length", "status").write.parquet(
        posixpath.join(out_dir, "files"))
    # Accepted and quarantined records come from one pass over the files.
    records, path = rf.cut_with_status(listing), posixpath.join(out_dir, "records")
    records.write.partitionBy("status").parquet(path)
    return (listing.sparkSession.read.schema(records.schema).parquet(path)
            .where(F.col("status") == "accepted").select(*INGEST_COLUMNS))


def add_uploads(spark: SparkSession, tables_dir: str, split: str = "train", images: DataFrame | None = None,
                out_dir: str | None = None) -> DataFrame:
    """Merge the images of landed upload files into the image table; return the merged table.

    ``images`` is the table to merge into (default: the one in ``tables_dir``);
    its current valid rows stay as they are.  A record becomes an image of
    ``split`` with its file's path as ``source`` and the file's modification
    time.  A file whose images ``images`` has already, from an earlier merge, is
    not added again.  Writes the merged table to ``out_dir/images``, and the file
    report and all records with their status to ``out_dir/uploads``.
    """
    if split not in ("train", "test"):
        raise ValueError("split must be 'train' or 'test'")
    out_dir = out_dir or shared_dir(spark, "add_uploads", unique=True)
    images = tables.images(spark, tables_dir) if images is None else images
    listing = tables.record_files(spark, tables_dir)
    landed = listing.select("path", "modification_time")
    # Only names and times are compared, so that file contents are not shuffled for it.
    merged = cut_lineage(landed.join(images.select(
        F.col("source").alias("path"), F.col("ingested_at").alias("modification_time")),
        ["path", "modification_time"], "left_semi"))
    records = _ingest(listing.join(merged, ["path", "modification_time"], "left_anti"),
                      posixpath.join(out_dir, "uploads"))
    # Records are numbered from 0; they move past the ids that are taken.
    taken = images.agg(F.min("image_id").alias("low"), F.max("image_id").alias("high")).first()
    numbers = records.agg(F.max("image_id")).first()[0] or 0
    if max(taken.high or 0, 0) + numbers + 1 < 1 << 63:
        image_id = F.col("image_id") + F.lit(max(taken.high or 0, 0) + 1)
    elif min(taken.low, 0) - numbers - 1 >= -(1 << 63):
        image_id = F.lit(min(taken.low, 0) - 1) - F.col("image_id")
    else:
        raise ValueError("the image table leaves no range of ids for the uploads")
    uploads = records.join(landed, "path").select(
        image_id.alias("image_id"), F.lit(split).alias("split"), "label", "channels", "height", "width", "pixels",
        F.col("path").alias("source"), F.col("modification_time").alias("ingested_at"))
    table = current_valid_images(images).unionByName(uploads)
    path = posixpath.join(out_dir, "images")
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def export_record_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write labelled 3x32x32 images as record files; return the record layout."""
    out_dir = out_dir or shared_dir(spark, "export_record_files", unique=True)
    records = rf.export_records(valid_images(spark, tables_dir), outlines=valid_images(
        spark, tables_dir, ["split", "label", "channels", "height", "width"]))
    records.write.mode("overwrite").parquet(posixpath.join(out_dir, "records"))
    laid_out = spark.read.parquet(posixpath.join(out_dir, "records"))
    # The per-file report (name, records, bytes) is itself written as a table.
    rf.write_record_files(laid_out, posixpath.join(out_dir, "files")).write.parquet(
        posixpath.join(out_dir, "written"))
    return laid_out


def evaluate_uploads(spark: SparkSession, tables_dir: str, model_id: str = "mdl-head-rgb") -> DataFrame:
    """Records, accuracy and mean loss of a stored model per landed upload file."""
    params = scoring.load_model(tables.model_params(spark, tables_dir), model_id)
    # Results are per path, so the images need no ids of their own.
    images = rf.ingest_records(tables.record_files(spark, tables_dir), file_key=F.lit(0))["images"]
    scored = scoring.score_images(images.withColumn("split", F.lit(None).cast("string")),
                                  params, extra=("path",))
    return scoring_per_file(scored)


def upload_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed upload files whose colours differ from those of the train images."""
    uploads = rf.ingest_records(tables.record_files(spark, tables_dir), file_key=F.lit(0))["images"]
    train = valid_images(spark, tables_dir, ["split"], {"levels": drift.channel_levels()}).where("split = 'train'")
    return drift.color_drift(uploads.select("path", drift.channel_levels().alias("levels")), train)


def scoring_per_file(scored: DataFrame) -> DataFrame:
    """Records, correct predictions, accuracy and mean loss per file."""
    return scored.groupBy("path").agg(
        F.count("*").alias("records"),
        F.count_if(F.col("prediction") == F.col("label")).alias("correct"),
        F.avg(cross_entropy()).alias("mean_loss")).select(
        "path", "records", "correct", (F.col("correct") / F.col("records")).alias("accuracy"),
        "mean_loss")


def scan_folder(spark: SparkSession, folder: str, records_per_task: int = RECORDS_PER_TASK) -> DataFrame:
    """Image rows of the record files in ``folder``, several tasks reading one large file.

    Returns the columns of ``scan_images``.  Files are numbered by path, so an
    ``image_id`` stays as long as no file comes before it.
    """
    spark.dataSource.register(RecordFiles)
    return spark.read.format("image_records").option("recordsPerTask", records_per_task).load(folder)


def scan_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read landed record files as image rows, without writing anything.

    The read side of ingest: every record of every complete .bin file with a
    label byte of 0-9, as (image_id, path, record_index, label, channels,
    height, width, pixels).
    """
    images = rf.ingest_records(tables.record_files(spark, tables_dir))["images"]
    return images.select("image_id", "path", "record_index", "label", "channels", "height",
                         "width", "pixels")


# Reference SQL (DuckDB dialect) for evaluate_uploads with the head-only model:
# records are read from each accepted file's hex text (label byte, then three
# 1,024-byte planes), channel means feed the stored head, and accuracy and
# mean cross-entropy are taken per file.
EVALUATE_UPLOADS_SQL = """WITH
files AS (
  SELECT path, hex(content) AS hx, length // 3073 AS n FROM record_files
  WHERE path LIKE '%.bin' AND length > 0 AND length % 3073 = 0
),
recs AS (
  SELECT path, regexp_extract_all(substr(hx, r.k * 6146 + 1, 6146), '..') AS pairs
  FROM files, LATERAL (SELECT unnest(range(n)) AS k) r
),
decoded AS (
  SELECT path, ('0x' || pairs[1])::INTEGER AS label,
         list_transform(range(3), lambda c: list_sum(list_transform(
           list_slice(pairs, 2 + c * 1024, 1 + (c + 1) * 1024), lambda p: ('0x' || p)::INTEGER))
           / (1024 * 255.0)) AS m
  FROM recs
),
w AS (SELECT values AS hw FROM model_params WHERE model_id = 'mdl-head-rgb' AND name = 'head.weight' LIMIT 1),
b AS (SELECT values AS hb FROM model_params WHERE model_id = 'mdl-head-rgb' AND name = 'head.bias' LIMIT 1),
lg AS (
  SELECT path, label,
         list_transform(range(10), lambda q:
           hw[3 * q + 1] * m[1] + hw[3 * q + 2] * m[2] + hw[3 * q + 3] * m[3] + hb[q + 1]) AS z
  FROM decoded, w, b WHERE label BETWEEN 0 AND 9
),
sc AS (
  SELECT path, label, (list_position(z, list_max(z)) - 1) AS prediction,
         list_max(z) + ln(list_sum(list_transform(z, lambda v: exp(v - list_max(z))))) - z[label + 1] AS loss
  FROM lg
)
SELECT path, count(*)::BIGINT AS records,
       count(*) FILTER (WHERE prediction = label)::BIGINT AS correct,
       count(*) FILTER (WHERE prediction = label) / count(*) AS accuracy,
       avg(loss) AS mean_loss
FROM sc GROUP BY path"""

# Reference SQL for upload_drift: shares of both sides at every level that occurs.
UPLOAD_DRIFT_SQL = f"""WITH {VALID_IMAGES_SQL},
t AS (
  SELECT c::INTEGER AS channel, list_sum(list_slice(pixels, c * height * width + 1, (c + 1) * height * width))::DOUBLE
         / (height * width) AS level
  FROM valid, range(3) r(c) WHERE split = 'train'
),
files AS (
  SELECT path, hex(content) AS hx, length // 3073 AS n FROM record_files
  WHERE path LIKE '%.bin' AND length > 0 AND length % 3073 = 0
),
recs AS (
  SELECT path, regexp_extract_all(substr(hx, r.k * 6146 + 1, 6146), '..') AS pairs
  FROM files, LATERAL (SELECT unnest(range(n)) AS k) r
),
u AS (
  SELECT path, c::INTEGER AS channel, list_sum(list_transform(
           list_slice(pairs, 2 + c * 1024, 1 + (c + 1) * 1024), lambda p: ('0x' || p)::INTEGER))::DOUBLE / 1024 AS level
  FROM recs, range(3) r(c) WHERE ('0x' || pairs[1])::INTEGER BETWEEN 0 AND 9
),
x AS (SELECT channel, level FROM t UNION SELECT channel, level FROM u),
tx AS (SELECT x.channel, x.level, count(t.level) AS k FROM x LEFT JOIN t ON t.channel = x.channel AND t.level <= x.level
       GROUP BY ALL),
n AS (SELECT path, channel, count(*) AS n FROM u GROUP BY ALL),
ux AS (SELECT n.path, n.channel, n.n, x.level, count(u.level) AS k
       FROM n JOIN x USING (channel) LEFT JOIN u ON u.path = n.path AND u.channel = n.channel AND u.level <= x.level
       GROUP BY ALL),
m AS (SELECT nullif(count(*), 0) AS m FROM valid WHERE split = 'train'),
d AS (SELECT ux.path, ux.channel, ux.n AS records, m.m, max(abs(ux.k / ux.n - tx.k / m.m)) AS distance
      FROM ux JOIN tx USING (channel, level), m GROUP BY ALL)
SELECT path, channel, records, distance, distance > 1.63 * sqrt((records + m) / (records * m)) AS drifted FROM d"""
