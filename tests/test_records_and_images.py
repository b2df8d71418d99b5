"""Record files round trip, cleaning rules and laws of the image jobs."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from pixelframe.operators import images as image_ops
from pixelframe.plans import images as image_jobs
from pixelframe.plans import models, outputs, records, streams
from pixelframe.sources import folders, keyed_table
from pixelframe.sources import record_files as rf


def write_bin(folder, name, records):
    path = os.path.join(folder, name)
    with open(path, "wb") as fh:
        for label, pixels in records:
            fh.write(bytes([label]) + np.asarray(pixels, dtype=np.uint8).tobytes())
    return path


def test_ingest_cuts_records_and_rejects_bad_files(spark, scratch_dir):
    rng = np.random.default_rng(0)
    recs = [(i % 10, rng.integers(0, 256, 3072)) for i in range(5)]
    write_bin(scratch_dir, "a.bin", recs)
    write_bin(scratch_dir, "copy.bin", recs)                       # same bytes, other path
    write_bin(scratch_dir, "bad_label.bin", [(200, recs[0][1]), (3, recs[1][1])])
    with open(os.path.join(scratch_dir, "cut.bin"), "wb") as fh:   # truncated
        fh.write(b"\x01" * 4000)
    open(os.path.join(scratch_dir, "empty.bin"), "wb").close()
    with open(os.path.join(scratch_dir, "manifest-1.json"), "w") as fh:
        fh.write("{}")
    listing = spark.read.format("binaryFile").load(scratch_dir)
    parts = rf.ingest_records(listing)
    rows = parts["images"].collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(os.path.basename(r["path"]), []).append(r)
    assert sorted(by_file) == ["a.bin", "bad_label.bin", "copy.bin"]
    assert len(by_file["a.bin"]) == 5 and len(by_file["copy.bin"]) == 5
    assert [r["record_index"] for r in by_file["bad_label.bin"]] == [1]
    a0 = [r for r in by_file["a.bin"] if r["record_index"] == 2][0]
    assert a0["label"] == 2 and list(a0["pixels"]) == recs[2][1].tolist()
    assert len({r["image_id"] for r in rows}) == len(rows)
    status = {os.path.basename(r["path"]): r["status"] for r in parts["files"].collect()}
    # Spark's file listing leaves zero-length files out; a listing that has one marks it empty.
    assert status["cut.bin"] == "truncated" and status.get("empty.bin", "empty") == "empty"
    assert status["manifest-1.json"] == "skipped"
    assert parts["quarantine"].count() == 1


def test_export_then_ingest_round_trip(spark, sf001, scratch_dir):
    laid_out = records.export_record_files(spark, sf001, out_dir=scratch_dir)
    files = os.listdir(os.path.join(scratch_dir, "files"))
    assert "train_0000.bin" in files and "test_0000.bin" in files
    listing = spark.read.format("binaryFile").load(os.path.join(scratch_dir, "files"))
    back = rf.ingest_records(listing)["images"].select(
        F.regexp_extract("path", r"([a-z]+_\d{4}\.bin)$", 1).alias("file_name"),
        "record_index", "label", "pixels")
    joined = laid_out.join(back, ["file_name", "record_index"])
    valid = image_jobs.valid_images(spark, sf001).select(
        "image_id", F.col("label").alias("want_label"), F.col("pixels").alias("want_pixels"))
    checked = joined.join(valid, "image_id")
    assert checked.count() == laid_out.count() > 0
    assert checked.where((F.col("label") != F.col("want_label"))
                         | (F.col("pixels") != F.col("want_pixels"))).count() == 0


def test_validate_images_quarantines_the_current_row_only(spark):
    rows = [  # made-up rows: id 1 is replaced by a broken row, id 2 by a fixed one
        (1, "train", 3, 3, 8, 8, [0] * 192, "s", 1),
        (1, "train", 3, 3, 8, 8, [0] * 191, "s", 2),
        (2, " TEST\t", 4, 3, 8, 8, [300] * 192, "s", 1),
        (2, "Test ", None, 3, 8, 8, [7] * 192, "s", 2),
        (3, "train", 99, 3, 8, 8, [0] * 192, "s", 1),
        (4, "train", 1, 1, 8, 8, [0] * 64, "s", 1),
        (5, "valid", 1, 3, 8, 8, [0] * 192, "s", 1),
        (6, "train", 1, 3, 8, 8, None, "s", 1),
        (7, "train", 1, 3, 4, 4, [0] * 48, "s", 1),
    ]
    df = spark.createDataFrame(rows, "image_id bigint, split string, label int, channels int, height int, "
                                     "width int, pixels array<smallint>, source string, t int") \
        .withColumn("ingested_at", F.timestamp_seconds("t")).drop("t")
    valid, quarantine = image_ops.validate_images(df)
    assert {r["image_id"]: r["split"] for r in valid.collect()} == {2: "test"}
    reasons = {r["image_id"]: r["reason"] for r in quarantine.collect()}
    assert reasons == {1: "wrong_length", 3: "bad_label", 4: "channels", 5: "bad_split",
                       6: "null_pixels", 7: "too_small"}


def test_jitter_is_reproducible_and_epoch_dependent(spark, sf001):
    a = image_jobs.color_jitter(spark, sf001, 42, 1).orderBy("image_id").collect()
    b = image_jobs.color_jitter(spark, sf001, 42, 1).orderBy("image_id").collect()
    c = image_jobs.color_jitter(spark, sf001, 42, 2).orderBy("image_id").collect()
    assert [list(r["pixels"]) for r in a] == [list(r["pixels"]) for r in b]
    assert [list(r["pixels"]) for r in a] != [list(r["pixels"]) for r in c]
    assert all(0 <= v <= 255 for r in a[:20] for v in r["pixels"])


def test_upsert_twice_changes_nothing(spark, sf001, scratch_dir):
    first = image_jobs.upsert_images(spark, sf001, table_dir=scratch_dir)
    before = sorted((r["image_id"], r["ingested_at"]) for r in first.collect())
    raw = image_jobs.tables.images(spark, sf001)
    image_jobs.merge_images(raw.where(F.col("ingested_at") >= F.lit(image_jobs.UPSERT_CUT)), scratch_dir)
    again = keyed_table.read(spark, scratch_dir, first.schema)
    after = sorted((r["image_id"], r["ingested_at"]) for r in again.collect())
    assert before == after


def test_a_merge_rewrites_only_the_buckets_it_touches(spark, scratch_dir):
    def put(number, rows):
        return keyed_table.merge(scratch_dir, number, spark.createDataFrame(rows, "id bigint, at int, text string"), "id", "at", 8)

    def current():
        return sorted(map(tuple, keyed_table.read(spark, scratch_dir, "id bigint, at int, text string").collect()))

    assert put(0, [(i, 5, "old") for i in range(100)])
    assert put(1, [(7, 6, "new"), (7, 4, "late"), (7, 6, "new")])
    attempt = folders.committed(spark, scratch_dir, "_SUCCESS")[1]
    assert len(folders.children(spark, attempt, "bucket=")) == 1
    want = [(i, 6, "new") if i == 7 else (i, 5, "old") for i in range(100)]
    assert current() == want
    assert not put(1, [(8, 9, "again")]) and current() == want
    assert put(2, []) and current() == want


def test_profile_counts_every_valid_image(spark, odd):
    valid = image_jobs.valid_images(spark, odd)
    prof = image_ops.profile_images(valid)
    assert prof.agg(F.sum("images")).first()[0] == valid.count()


def test_prepare_images_scales_test_rows_only(spark, sf001):
    prepared = {r["image_id"]: r for r in image_jobs.prepare_images(spark, sf001).collect()}
    valid = {r["image_id"]: r for r in image_jobs.valid_images(spark, sf001).collect()}
    assert set(prepared) == set(valid)
    some_test = [i for i, r in valid.items() if r["split"] == "test"][:5]
    for i in some_test:
        assert np.allclose(prepared[i]["tensor"], np.asarray(valid[i]["pixels"]) / 255.0, atol=1e-7)


@pytest.mark.parametrize("job", ["load_epoch_batches"])
def test_epoch_batches_cover_each_image_once(spark, sf001, job):
    df = getattr(image_jobs, job)(spark, sf001)
    valid = image_jobs.valid_images(spark, sf001)
    want = valid.where((F.col("split") == "test") | F.col("label").isNotNull()).count()
    assert df.count() == want == df.select("image_id").distinct().count()
    sizes = df.groupBy("split", "batch_id").count().collect()
    for split in ("train", "test"):
        counts = sorted((r["batch_id"], r["count"]) for r in sizes if r["split"] == split)
        assert all(c == 50 for _, c in counts[:-1])


@pytest.mark.parametrize("given", ["train", " TRAIN\t", "Train "])
def test_select_split_normalises_its_parameter(spark, sf001, given):
    got = image_jobs.select_split(spark, sf001, given)
    valid = image_jobs.valid_images(spark, sf001)
    assert got.count() == valid.where(F.col("split") == "train").count() > 0
    assert {r["split"] for r in got.select("split").distinct().collect()} == {"train"}


def test_split_outputs_are_disjoint_and_complete(spark, odd):
    train = {r["image_id"] for r in image_jobs.select_split(spark, odd, "train").collect()}
    test = {r["image_id"] for r in image_jobs.select_split(spark, odd, "test").collect()}
    valid = {r["image_id"] for r in image_jobs.valid_images(spark, odd, []).collect()}
    assert not train & test and train | test == valid


def test_ordered_batches_of_the_train_split(spark, sf001):
    got = image_jobs.ordered_batches(spark, sf001, split="train", size=7).collect()
    ids = sorted(r["image_id"] for r in image_jobs.select_split(spark, sf001, "train").collect())
    by_id = {r["image_id"]: (r["batch_id"], r["batch_pos"]) for r in got}
    assert [by_id[i] for i in ids] == [(k // 7, k % 7) for k in range(len(ids))]


def test_jobs_with_nothing_valid_return_empty_tables(spark, sf0001, scratch_dir):
    """Made-up input: images without pixels, and files cut off within a record."""
    spark.read.parquet(os.path.join(sf0001, "images.parquet")).withColumn(
        "pixels", F.lit(None).cast("array<smallint>")).write.parquet(os.path.join(scratch_dir, "images.parquet"))
    spark.read.parquet(os.path.join(sf0001, "record_files.parquet")).withColumn(
        "length", F.lit(5).cast("bigint")).write.parquet(os.path.join(scratch_dir, "record_files.parquet"))
    for job in (image_jobs.validate_images, records.ingest_record_files, streams.stream_ingest_record_files):
        empty, full = job(spark, scratch_dir), job(spark, sf0001)
        assert empty.count() == 0 < full.count()
        assert empty.dtypes == full.dtypes


def test_invalid_model_outputs_are_set_aside(spark, odd, scratch_dir):
    outputs.validate_model_outputs(spark, odd, out_dir=scratch_dir)
    aside = spark.read.parquet(os.path.join(scratch_dir, "quarantine")).groupBy("model_id", "reason").count()
    counted = outputs.validate_model_outputs(spark, odd).where(
        "problem in ('null_logits', 'wrong_length', 'not_finite', 'bad_label')")
    assert sorted(map(tuple, aside.collect())) == sorted(map(tuple, counted.collect())) != []


@pytest.mark.parametrize("job, moves_pixels", [
    (image_jobs.to_tensor, True), (image_jobs.channel_means, False), (models.head_logits, False),
    (models.branch_gates, False), (models.evaluate_model, False)])
def test_only_jobs_that_return_pixels_shuffle_them(spark, sf0001, job, moves_pixels):
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    aggregates = [line.split("functions=")[-1] for line in plan.splitlines() if "Aggregate" in line]
    assert any("pixels#" in functions for functions in aggregates) == moves_pixels


def test_several_tasks_read_one_record_file(spark, scratch_dir):
    """Made-up files: one of 40 records, one with a label that is no class, one cut off, one of another kind."""
    rng = np.random.default_rng(1)
    write_bin(scratch_dir, "b.bin", [(i % 10, rng.integers(0, 256, 3072)) for i in range(40)])
    write_bin(scratch_dir, "a.bin", [(200, rng.integers(0, 256, 3072)), (3, rng.integers(0, 256, 3072))])
    for name, size in (("cut.bin", 4000), ("empty.bin", 0), ("c.txt", 3073)):
        with open(os.path.join(scratch_dir, name), "wb") as fh:
            fh.write(b"\x01" * size)
    columns = [F.element_at(F.split("path", "/"), -1).alias("file"), "record_index", "label", "height", "pixels"]
    found = records.scan_folder(spark, scratch_dir, records_per_task=16)
    whole = rf.ingest_records(spark.read.format("binaryFile").load(scratch_dir))["images"]
    assert sorted(found.select(*columns).collect()) == sorted(whole.select(*columns).collect())
    assert found.select("image_id").distinct().count() == 41
    assert found.where("path LIKE '%b.bin'").select(F.spark_partition_id()).distinct().count() == 3
    os.mkdir(os.path.join(scratch_dir, "none"))
    assert records.scan_folder(spark, os.path.join(scratch_dir, "none")).count() == 0
