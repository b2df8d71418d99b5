"""Named streaming jobs.

Each job reads a table, one file or a folder of files, as a file stream (oldest
first, ``files_per_trigger`` files per micro-batch), keeps its progress and state under ``work_dir`` and returns the
current result table once everything available has been processed.  Calling
a job again with the same ``work_dir`` resumes where it stopped.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from pixelframe.operators import scoring
from pixelframe.session import shared_dir
from pixelframe.sources import folders, tables
from pixelframe.streaming import jobs


FILES_PER_TRIGGER = 100


def file_stream(spark: SparkSession, folder: str, name_glob: str = "*.parquet",
                files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """A Parquet file stream over the files of ``folder`` whose names match ``name_glob``.

    The schema is taken from the files already there.
    """
    schema = spark.read.option("pathGlobFilter", name_glob).parquet(folder).schema
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
            .option("pathGlobFilter", name_glob).parquet(folder))


def _table_files(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str]:
    """Folder and name pattern of a table's files."""
    path = tables.table_path(tables_dir, name)
    return (path, "*.parquet") if folders.is_folder(spark, path) else (tables_dir, posixpath.basename(path))


def _start(stream: DataFrame, sink, work_dir: str, mode: str = "update"):
    return (stream.writeStream.outputMode(mode).foreachBatch(sink)
            .option("checkpointLocation", posixpath.join(work_dir, "_checkpoint"))
            .trigger(availableNow=True).start())


def run_epoch_loss(spark: SparkSession, folder: str, work_dir: str,
                   name_glob: str = "*.parquet",
                   files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    q = _start(jobs.epoch_loss_stream(file_stream(spark, folder, name_glob, files_per_trigger)), jobs.append_sink(work_dir), work_dir)
    jobs.run_to_end(q)
    return jobs.current_summaries(spark, work_dir)


def stream_epoch_loss(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                      files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Per-epoch loss summaries maintained from the loss log read as a stream."""
    work_dir = work_dir or shared_dir(spark, "stream_epoch_loss", unique=True)
    folder, names = _table_files(spark, tables_dir, "loss_history")
    return run_epoch_loss(spark, folder, work_dir, names, files_per_trigger)


def run_peak_accuracy(spark: SparkSession, folder: str, work_dir: str,
                      name_glob: str = "*.parquet",
                      files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    q = _start(jobs.peak_accuracy_stream(file_stream(spark, folder, name_glob, files_per_trigger)), jobs.append_sink(work_dir), work_dir)
    jobs.run_to_end(q)
    return jobs.current_peaks(spark, work_dir)


def stream_peak_accuracy(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                         files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Per-run peak test accuracy maintained from the accuracy log read as a stream."""
    work_dir = work_dir or shared_dir(spark, "stream_peak_accuracy", unique=True)
    folder, names = _table_files(spark, tables_dir, "accuracy_history")
    return run_peak_accuracy(spark, folder, work_dir, names, files_per_trigger)


def run_ingest(spark: SparkSession, listing: DataFrame, work_dir: str) -> DataFrame:
    """Ingest a streaming file listing; a path already seen is never ingested again."""
    new_files = listing.dropDuplicates(["path"])
    q = _start(new_files, jobs.ingest_sink(work_dir), work_dir, mode="append")
    jobs.run_to_end(q)
    return jobs.ingested_images(spark, work_dir)


def stream_ingest_record_files(spark: SparkSession, tables_dir: str,
                               work_dir: str | None = None,
                               files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Image rows cut from landed record files, ingested as the listing streams in."""
    work_dir = work_dir or shared_dir(spark, "stream_ingest_record_files", unique=True)
    listing = file_stream(spark, *_table_files(spark, tables_dir, "record_files"), files_per_trigger)
    return run_ingest(spark, listing, work_dir)


def landing_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int = 100) -> DataFrame:
    """A stream of files as they land in ``landing_dir``, oldest first."""
    return (spark.readStream.format("binaryFile").option("maxFilesPerTrigger", files_per_trigger)
            .option("recursiveFileLookup", "true").load(landing_dir)
            .withColumnRenamed("modificationTime", "modification_time"))


def run_scoring(spark: SparkSession, folder: str, params, work_dir: str,
                name_glob: str = "*.parquet",
                files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    q = _start(file_stream(spark, folder, name_glob, files_per_trigger), jobs.scoring_sink(work_dir, params), work_dir,
               mode="append")
    jobs.run_to_end(q)
    if q.lastProgress:
        jobs.merge_predictions(spark, work_dir, q.lastProgress["batchId"])
    return jobs.current_predictions(spark, work_dir)


def stream_score_images(spark: SparkSession, tables_dir: str, model_id: str = "mdl-narrow-16",
                        work_dir: str | None = None,
                        files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """A predictions table kept current per image id while images are ingested."""
    work_dir = work_dir or shared_dir(spark, "stream_score_images", unique=True)
    params = scoring.load_model(tables.model_params(spark, tables_dir), model_id)
    folder, names = _table_files(spark, tables_dir, "images")
    return run_scoring(spark, folder, params, work_dir, names, files_per_trigger)
