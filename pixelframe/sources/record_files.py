"""Binary record files: ingest landed uploads into image rows, export images back.

A record file holds fixed-size records: one label byte followed by the red,
green and blue planes of a 32x32 image in row order (3,073 bytes).  Records
carry no id.

The input is a file listing as Spark's ``binaryFile`` source produces it
(path, modification time, length, content).  A file is cut into its records
with a built-in ``transform`` over record offsets, and the content column is
dropped before the records are exploded, so a large file is never copied
once per record.  Bytes become pixel arrays in a vectorised Arrow UDF.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pixelframe.functions.columns import NUM_CLASSES
from pixelframe.session import cut_lineage

SIDE = 32
CHANNELS = 3
PIXEL_BYTES = CHANNELS * SIDE * SIDE
RECORD_BYTES = 1 + PIXEL_BYTES
RECORDS_PER_FILE = 10_000
# record_index occupies the low bits of a generated image_id; a file source
# reads files of at most 2 GB, which hold fewer than 2^20 records.
RECORD_BITS = 20
FILE_HASH_BITS = 16
# File numbers are sent to every task while the files' paths stay below this size.
BROADCAST_PATH_BYTES = 32 << 20


@F.arrow_udf(T.ArrayType(T.ShortType()))
def _bytes_to_pixels(records: pa.Array) -> pa.Array:
    """Pixels of whole records, read from where Arrow keeps them: no Python object per record."""
    at = np.frombuffer(records.buffers()[1], np.int32)[records.offset:][:len(records) + 1] if len(records) else [0, 0]
    flat = np.frombuffer(records.buffers()[2] or b"", np.uint8)[at[0]:at[-1]] if len(records) else np.empty(0, np.uint8)
    pixels = flat.reshape(len(records), RECORD_BYTES)[:, 1:].astype(np.int16)
    return pa.ListArray.from_arrays(np.arange(len(records) + 1, dtype=np.int32) * PIXEL_BYTES, pixels.reshape(-1))


@F.pandas_udf(T.BinaryType())
def _pixels_to_record(labels: pd.Series, pixels: pd.Series) -> pd.Series:
    out = []
    for label, px in zip(labels.tolist(), pixels.tolist()):
        body = np.asarray(px, dtype=np.int64)
        if body.size != PIXEL_BYTES or body.min() < 0 or body.max() > 255:
            raise ValueError("a record needs 3,072 pixel values in 0..255")
        out.append(bytes([int(label)]) + body.astype(np.uint8).tobytes())
    return pd.Series(out)


def listing(files: DataFrame) -> DataFrame:
    """A listing with Spark's ``binaryFile`` column names normalised (extra columns kept)."""
    if "modificationTime" in files.columns:
        files = files.withColumnRenamed("modificationTime", "modification_time")
    return files


def record_file_status(files: DataFrame) -> DataFrame:
    """Classify each listed file: ``skipped`` (not .bin), ``empty``, ``truncated`` or ``ok``."""
    status = (F.when(~F.col("path").endswith(".bin"), "skipped")
              .when(F.col("length") == 0, "empty")
              .when(F.pmod(F.col("length"), F.lit(RECORD_BYTES)) != 0, "truncated")
              .otherwise("ok"))
    return listing(files).select("*", status.alias("status"))


def cut_records(accepted: DataFrame, file_key: Column) -> DataFrame:
    """One row per record of accepted files: path, record_index, image_id, label byte, bytes.

    ``file_key`` is a per-file bigint unique among the files being ingested;
    the image id is ``file_key * 2^20 + record_index``.
    """
    n = (F.col("length") / RECORD_BYTES).cast("int")
    chunks = F.transform(F.sequence(F.lit(0), n - 1),
                         lambda i: F.substring(F.col("content"), i * RECORD_BYTES + 1, RECORD_BYTES))
    per_file = accepted.select("path", file_key.alias("__file"), chunks.alias("__records"))
    records = per_file.select("path", "__file",
                              F.posexplode("__records").alias("record_index", "__rec"))
    label = F.conv(F.hex(F.substring(F.col("__rec"), 1, 1)), 16, 10).cast("int")
    image_id = F.shiftleft(F.col("__file").cast("bigint"), RECORD_BITS) + F.col("record_index")
    return records.select("path", F.col("record_index").cast("int").alias("record_index"),
                          image_id.alias("image_id"), label.alias("label"), "__rec")


def file_ranks(accepted: DataFrame) -> DataFrame:
    """Give every accepted file a dense, deterministic number (rank by hash of path).

    Uses the bucketed global rank, so no single task sees every file.
    """
    from pixelframe.operators.batching import rank_within_buckets

    # Rank a path-only projection (small, materialised once), then attach the
    # ranks.  Contents are shuffled for it only where there are too many paths to broadcast.
    paths = accepted.select("path").withColumn("__h", F.xxhash64("path"))
    bucket = F.shiftright(F.col("__h"), 64 - FILE_HASH_BITS)
    ranks = cut_lineage(rank_within_buckets(paths, bucket, [F.col("__h"), F.col("path")]).drop("__h"))
    size = ranks.agg(F.sum(F.octet_length("path") + 8)).first()[0] or 0
    return accepted.join(F.broadcast(ranks) if size <= BROADCAST_PATH_BYTES else ranks, "path")


def ingest_records(files: DataFrame, file_key: Column | None = None) -> dict[str, DataFrame]:
    """Cut a file listing into image rows.

    Returns ``images`` (accepted records, label 0-9), ``quarantine`` (records
    whose label byte is 10-255) and ``files`` (status per listed file).
    """
    status = record_file_status(files)
    accepted = status.where(F.col("status") == "ok")
    if file_key is None:
        accepted = file_ranks(accepted)
        file_key = F.col("__rank")
    records = cut_records(accepted, file_key)
    good = F.col("label") < NUM_CLASSES
    images = records.where(good).select(
        "path", "record_index", "image_id", "label",
        F.lit(CHANNELS).alias("channels"), F.lit(SIDE).alias("height"), F.lit(SIDE).alias("width"),
        _bytes_to_pixels("__rec").alias("pixels"))
    quarantine = records.where(~good).select(
        "path", "record_index", "label", F.lit("label_byte").alias("reason"))
    files_report = status.select("path", "modification_time", "length", "status")
    return {"images": images, "quarantine": quarantine, "files": files_report}


def cut_with_status(files: DataFrame, file_key: Column | None = None) -> DataFrame:
    """Every record of every accepted file with ``status`` ``accepted`` or ``label_byte``.

    Quarantined records keep their label byte and carry no pixels.
    """
    accepted = record_file_status(files).where(F.col("status") == "ok").drop("status")
    if file_key is None:
        accepted = file_ranks(accepted)
        file_key = F.col("__rank")
    records = cut_records(accepted, file_key)
    good = F.col("label") < NUM_CLASSES
    return records.select(
        "path", "record_index", "image_id", "label",
        F.lit(CHANNELS).alias("channels"), F.lit(SIDE).alias("height"), F.lit(SIDE).alias("width"),
        F.when(good, _bytes_to_pixels("__rec")).alias("pixels"),
        F.when(good, "accepted").otherwise("label_byte").alias("status"))


def export_records(valid: DataFrame, records_per_file: int = RECORDS_PER_FILE,
                   outlines: DataFrame | None = None) -> DataFrame:
    """Lay labelled 3x32x32 images out as records of per-split numbered files.

    Ids are ranked within each split with the bucketed global rank; file k of a
    split holds ranks k*records_per_file onwards.  ``outlines`` are the same
    images without pixels, if the caller can read them for less.
    """
    from pixelframe.operators.batching import rank_within_buckets, with_id_range_bucket

    fitting = ((F.col("channels") == CHANNELS) & (F.col("height") == SIDE)
               & (F.col("width") == SIDE) & F.col("label").isNotNull())
    # Read by the quantile passes and the ranking branches.
    rows = cut_lineage((valid if outlines is None else outlines).where(fitting).select("image_id", "split"))
    parts = []
    for split in ("train", "test"):
        part = with_id_range_bucket(rows.where(F.col("split") == split), out="__range")
        ranked = rank_within_buckets(part, F.col("__range"), [F.col("image_id")],
                                     materialize=False).drop("__range")
        parts.append(ranked)
    ranked = valid.join(parts[0].unionByName(parts[1]).drop("split"), "image_id")
    k = F.floor(F.col("__rank") / records_per_file).cast("int")
    return ranked.select(
        "image_id", "split",
        F.format_string("%s_%04d.bin", F.col("split"), k).alias("file_name"),
        F.pmod(F.col("__rank"), F.lit(records_per_file)).cast("int").alias("record_index"),
        _pixels_to_record("label", "pixels").alias("record"))


def filesystem_for(path: str):
    """A pyarrow filesystem client and the path inside it, from a Spark-style path."""
    if path.startswith("file:"):
        local = "/" + path[len("file:"):].lstrip("/")
        return pafs.LocalFileSystem(), local
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), path


def write_record_files(records: DataFrame, out_dir: str) -> DataFrame:
    """Write each file's records, in record_index order, as ``out_dir/<file_name>``.

    One group per file (bounded by ``records_per_file`` records) is written by
    the task that holds it, through a filesystem client for the folder's
    scheme.  Returns one row per written file with its size.
    """
    base = out_dir.rstrip("/")

    def write(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("record_index")
        name = pdf["file_name"].iat[0]
        fs, root = filesystem_for(base)
        fs.create_dir(root, recursive=True)
        payload = b"".join(pdf["record"].tolist())
        with fs.open_output_stream(f"{root}/{name}") as fh:
            fh.write(payload)
        return pd.DataFrame({"file_name": [name], "records": [len(pdf)], "length": [len(payload)]})

    return (records.select("file_name", "record_index", "record")
            .groupBy("file_name")
            .applyInPandas(write, "file_name string, records long, length long"))
