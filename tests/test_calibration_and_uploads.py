"""Temperature scaling against a plain search, and merges of uploads into the image table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from pixelframe.operators.calibration import calibrated, calibration_report, fit_temperatures
from pixelframe.plans import images, outputs, records


def _loss(z, y, t):
    z = z / t
    top = z.max(1)
    return float(np.mean(top + np.log(np.exp(z - top[:, None]).sum(1)) - z[np.arange(len(y)), y]))


def _error(z, y, t):
    p = np.exp(z / t - (z / t).max(1)[:, None])
    top = (p / p.sum(1)[:, None]).max(1)
    bins, hit = np.minimum((top * 15).astype(int), 14), z.argmax(1) == y
    return sum(abs(hit[bins == b].sum() - top[bins == b].sum()) for b in range(15)) / len(y)


def test_temperatures_match_a_plain_search(spark, sf001, scratch_dir):
    found = {r.model_id: r for r in outputs.calibrate_outputs(spark, sf001, f"{scratch_dir}/out").collect()}
    written = spark.read.parquet(f"{scratch_dir}/out")
    counted = {(r.model_id, r.split): r.rows for r in outputs.evaluate_metric(spark, sf001).collect()}
    assert found and set(found) == {m for m, _ in counted}
    for model, row in found.items():
        rows = written.where(F.col("model_id") == model).collect()
        part = {s: (np.array([r.logits for r in rows if r.split == s]), np.array([r.label for r in rows if r.split == s]))
                for s in ("train", "test")}
        low, high = np.log(0.1), np.log(10)
        for _ in range(80):  # ternary search
            a, b = low + (high - low) / 3, high - (high - low) / 3
            low, high = (low, b) if _loss(*part["train"], np.exp(a)) < _loss(*part["train"], np.exp(b)) else (a, high)
        assert abs(row.temperature / np.exp(low) - 1) < 1e-5
        assert row.rows == len(part["test"][1]) == counted[model, "test"]
        assert np.isclose(row.loss_before, _loss(*part["test"], 1)) and np.isclose(row.error_before, _error(*part["test"], 1))
        assert np.isclose(row.loss_after, _loss(*part["test"], row.temperature))
        assert np.isclose(row.error_after, _error(*part["test"], row.temperature))
        assert all(abs(sum(r.probabilities) - 1) < 1e-9 for r in rows)


def test_temperature_limits_and_models_without_train_rows(spark):
    sure, flat = [5.0] + [0.0] * 9, [1.0] * 10
    rows = spark.createDataFrame(
        [("right", "train", sure, 0, 0), ("wrong", "train", sure, 3, 0), ("flat", "train", flat, 2, 0),
         ("untrained", "test", sure, 0, 0)], "model_id string, split string, logits array<double>, label int, prediction int")
    found = calibration_report(calibrated(rows, fit_temperatures(rows))).collect()
    temperature = {r.model_id: r.temperature for r in found}
    assert abs(temperature["right"] - 0.1) < 1e-6 and abs(temperature["wrong"] - 10) < 1e-4
    assert temperature["flat"] == temperature["untrained"] == 1
    assert {r.model_id: (r.rows, r.loss_before is None) for r in found} == {
        "right": (0, True), "wrong": (0, True), "flat": (0, True), "untrained": (1, False)}


def test_uploads_join_the_image_table_once(spark, sf0001, scratch_dir):
    before = images.validate_images(spark, sf0001)
    accepted = records.ingest_record_files(spark, sf0001)
    merged = records.add_uploads(spark, sf0001, "test", out_dir=f"{scratch_dir}/first")
    assert accepted.count() > 0
    assert merged.count() == before.count() + accepted.count() == merged.select("image_id").distinct().count()
    taken = spark.read.parquet(f"{sf0001}/images.parquet").select("image_id")
    new = merged.join(before.select("image_id"), "image_id", "left_anti")
    assert new.join(taken, "image_id").count() == 0
    digest = F.xxhash64("path", "label", "pixels").alias("d")
    assert sorted(r.d for r in new.withColumn("path", F.col("source")).select(digest).collect()) == sorted(
        r.d for r in accepted.select(digest).collect())
    assert [r.split for r in new.select("split").distinct().collect()] == ["test"]
    again = records.add_uploads(spark, sf0001, "test", images=merged, out_dir=f"{scratch_dir}/second")
    row = F.xxhash64(*merged.columns).alias("d")
    assert sorted(r.d for r in again.select(row).collect()) == sorted(r.d for r in merged.select(row).collect())
