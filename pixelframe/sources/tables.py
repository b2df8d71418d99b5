"""Readers for the platform's tables.

Every table is one Parquet dataset named after the table inside a folder of
tables.  Readers only declare the scan: column pruning and predicate pushdown
are left to Catalyst, so callers should select and filter right after reading.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "images", "record_files", "class_names", "model_params", "model_outputs",
    "runs", "loss_history", "accuracy_history",
)


def table_path(tables_dir: str, name: str) -> str:
    return posixpath.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Lazily scan table ``name`` in ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def images(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "images")


def record_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "record_files")


def class_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "class_names")


def model_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_params")


def model_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_outputs")


def runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "runs")


def loss_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "loss_history")


def accuracy_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "accuracy_history")
