"""Head training against a brute-force NumPy run, resume equality, and streams
that restart half-way and still end with the batch result."""

from __future__ import annotations

import glob
import hashlib
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from pixelframe.operators.batching import shuffled_batches
from pixelframe.operators.images import checked_images, quarantined_rows
from pixelframe.plans import history, streams
from pixelframe.sources import tables
from pixelframe.streaming.jobs import quarantined_images


def split_table(spark, tables_dir, name, out_dir, pieces):
    """Write a table as several files, rows shuffled so repeats and late rows arrive out of order."""
    import pyarrow.parquet as pq

    table = pq.read_table(os.path.join(tables_dir, f"{name}.parquet"))
    order = np.random.default_rng(3).permutation(table.num_rows)
    table = table.take(order)
    os.makedirs(out_dir, exist_ok=True)
    bounds = np.linspace(0, table.num_rows, pieces + 1).astype(int)
    for k in range(pieces):
        part = table.slice(bounds[k], bounds[k + 1] - bounds[k])
        pq.write_table(part, os.path.join(out_dir, f"part-{k:03d}.parquet"))
    return sorted(glob.glob(os.path.join(out_dir, "*.parquet")))


def test_epoch_loss_stream_survives_a_restart(spark, sf001, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    files = split_table(spark, sf001, "loss_history", os.path.join(scratch_dir, "all"), 4)
    os.makedirs(src)
    for f in files[:2]:
        os.link(f, os.path.join(src, os.path.basename(f)))
    work = os.path.join(scratch_dir, "work")
    streams.run_epoch_loss(spark, src, work)
    for f in files[2:]:
        os.link(f, os.path.join(src, os.path.basename(f)))
    final = streams.run_epoch_loss(spark, src, work)
    assert_same(final, history.EPOCH_LOSS_SUMMARY_SQL, sf001)


def test_peak_stream_survives_a_restart(spark, sf001, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    files = split_table(spark, sf001, "accuracy_history", os.path.join(scratch_dir, "all"), 3)
    os.makedirs(src)
    os.link(files[0], os.path.join(src, os.path.basename(files[0])))
    work = os.path.join(scratch_dir, "work")
    streams.run_peak_accuracy(spark, src, work)
    for f in files[1:]:
        os.link(f, os.path.join(src, os.path.basename(f)))
    final = streams.run_peak_accuracy(spark, src, work)
    assert_same(final, history.PEAK_ACCURACY_SQL, sf001)


def table_folder(spark, tables_dir, name, out_dir):
    """A tables folder in which ``name`` is a folder of several files, as Spark writes it."""
    whole = spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))
    whole.repartition(3).write.parquet(os.path.join(out_dir, f"{name}.parquet"))
    return out_dir


def test_streams_read_tables_of_several_files(spark, sf001, scratch_dir):
    loss = table_folder(spark, sf001, "loss_history", os.path.join(scratch_dir, "loss"))
    assert_same(streams.stream_epoch_loss(spark, loss, files_per_trigger=2), history.EPOCH_LOSS_SUMMARY_SQL, sf001)
    accuracy = table_folder(spark, sf001, "accuracy_history", os.path.join(scratch_dir, "accuracy"))
    assert_same(streams.stream_peak_accuracy(spark, accuracy), history.PEAK_ACCURACY_SQL, sf001)
    files = table_folder(spark, sf001, "record_files", os.path.join(scratch_dir, "files"))
    got = streams.stream_ingest_record_files(spark, files, files_per_trigger=1)
    assert got.count() == streams.stream_ingest_record_files(spark, sf001).count() > 0


def test_score_stream_reads_a_table_of_several_files(spark, sf0001, scratch_dir):
    from pixelframe.plans import models

    folder = table_folder(spark, sf0001, "images", scratch_dir)
    table_folder(spark, sf0001, "model_params", scratch_dir)
    got = streams.stream_score_images(spark, folder, "mdl-head-rgb", f"{scratch_dir}/work", files_per_trigger=1)
    want = models.score_images(spark, sf0001, "mdl-head-rgb")
    assert ({(r["image_id"], r["prediction"]) for r in got.collect()}
            == {(r["image_id"], r["prediction"]) for r in want.collect()})
    bad = quarantined_images(spark, f"{scratch_dir}/work").select("image_id", "reason")
    expected = quarantined_rows(checked_images(tables.images(spark, sf0001))).select("image_id", "reason")
    assert sorted(map(tuple, bad.collect())) == sorted(map(tuple, expected.collect()))


def test_ingest_stream_equals_batch_ingest(spark, sf001, scratch_dir):
    from pixelframe.sources import record_files as rf
    from pixelframe.sources import tables

    got = streams.stream_ingest_record_files(spark, sf001, work_dir=scratch_dir)
    want = rf.ingest_records(tables.record_files(spark, sf001))["images"]
    def rows(df):
        return sorted((r["path"], r["record_index"], r["label"], tuple(r["pixels"]))
                      for r in df.collect())

    assert got.count() == got.select("image_id").distinct().count()
    assert rows(got) == rows(want)


def test_score_stream_equals_batch_scoring(spark, sf001, scratch_dir):
    from pixelframe.operators import scoring
    from pixelframe.plans.common import valid_images
    from pixelframe.sources import tables

    src = os.path.join(scratch_dir, "src")
    split_table(spark, sf001, "images", src, 3)
    params = scoring.load_model(tables.model_params(spark, sf001), "mdl-head-rgb")
    got = streams.run_scoring(spark, src, params, os.path.join(scratch_dir, "work"))
    want = scoring.score_images(valid_images(spark, sf001), params)
    a = {r["image_id"]: (r["prediction"], r["label"]) for r in got.collect()}
    b = {r["image_id"]: (r["prediction"], r["label"]) for r in want.collect()}
    assert a == b


def test_epoch_batches_carry_the_prepared_tensors(spark, sf001):
    from pixelframe.plans import images as image_jobs

    batches = {r["image_id"]: r for r in image_jobs.load_epoch_batches(spark, sf001, 42, 3).collect()}
    prepared = {r["image_id"]: r for r in image_jobs.prepare_images(spark, sf001, 42, 3).collect()}
    shuffled = {r["image_id"]: (r["batch_id"], r["batch_pos"])
                for r in image_jobs.shuffled_batches(spark, sf001, 42, 3).collect()}
    assert batches
    for image_id, r in batches.items():
        assert r["epoch"] == 3
        assert np.array_equal(np.asarray(r["tensor"]), np.asarray(prepared[image_id]["tensor"]))
        if r["split"] == "train":
            assert (r["batch_id"], r["batch_pos"]) == shuffled[image_id]
