"""A table with one current row per key, in parts that are rewritten one by one.

Rows lie in buckets by a hash of their key.  A merge reads and writes only the
buckets that its rows fall in, into a folder of its own:

    <root>/merge=<n>/<attempt>/bucket=<b>/*.parquet

The newest finished merge that has a bucket holds its current rows.  Nothing is
ever overwritten, so readers aren't disturbed, a failed attempt counts for
nothing, and a merge that is repeated under its number changes nothing.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelframe.operators.dedup import latest_per_key
from pixelframe.sources import folders

#: A task rewrites one bucket at a time: take more where a table's share of 1/64 is too much.
BUCKETS = 64


def last_merge(spark: SparkSession, root: str) -> int:
    """Number of the newest finished merge (-1 if there is none)."""
    return max(folders.committed(spark, root, "_SUCCESS"), default=-1)


def _bucket_paths(spark: SparkSession, root: str) -> dict[int, str]:
    """The folder with each bucket's current rows."""
    paths = {}
    for _, attempt in sorted(folders.committed(spark, root, "_SUCCESS").items()):
        for name in folders.children(spark, attempt, "bucket="):
            paths[int(name.split("=", 1)[1])] = posixpath.join(attempt, name)
    return paths


def read(spark: SparkSession, root: str, schema, buckets: set[int] | None = None) -> DataFrame:
    """The current rows, or those of some ``buckets``."""
    paths = [path for bucket, path in _bucket_paths(spark, root).items() if buckets is None or bucket in buckets]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def merge(root: str, number: int, rows: DataFrame, key: str, order_col: str, buckets: int = BUCKETS) -> bool:
    """Merge ``rows`` into the table: per ``key`` the row with the latest ``order_col`` stays.

    ``buckets`` must be the same for all merges of a table.  ``rows`` is read
    twice.  Returns whether this merge was still to be done.
    """
    spark = rows.sparkSession
    if number in folders.committed(spark, root, "_SUCCESS"):
        return False
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
    touched = {r[0] for r in rows.select(bucket).distinct().collect()}  # at most ``buckets``
    both = rows.unionByName(read(spark, root, rows.schema, touched)).withColumn("bucket", bucket)
    # Shuffled once, by bucket: the rows of a key are then together as well.
    merged = latest_per_key(both.repartition("bucket"), ["bucket", key], order_col)
    merged.write.partitionBy("bucket").parquet(posixpath.join(root, f"merge={number}", uuid.uuid4().hex))
    return True
