"""Hot keys: one key holding a third of all rows is collapsed map-side and still
gives exact results."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from pixelframe.operators import history as h
from pixelframe.operators import images as image_ops


def test_hot_image_id_keeps_the_latest_valid_row(spark):
    rows = []
    for t in range(600):  # made-up re-uploads of one image: a third of the table
        pixels = [t % 256] * 192 if t % 7 else [0] * 191
        rows.append((7, "train", t % 10, 3, 8, 8, pixels, "bulk-upload", t))
    for i in range(1200):
        rows.append((1000 + i, "test", i % 10, 3, 8, 8, [i % 256] * 192, "cam", i))
    df = spark.createDataFrame(rows, "image_id bigint, split string, label int, channels int, "
                                     "height int, width int, pixels array<smallint>, source string, t int") \
        .withColumn("ingested_at", F.timestamp_seconds("t")).drop("t").repartition(6)
    valid = image_ops.current_valid_images(df)
    hot = valid.where("image_id = 7").collect()
    assert len(hot) == 1 and hot[0]["label"] == 599 % 10 and hot[0]["pixels"][0] == 599 % 256
    assert valid.count() == 1201
    plan = valid._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan


def test_hot_run_steps_are_exact(spark):
    rows = [("hot", e, b, 50, float(b), e * 1000 + b) for e in range(1, 4) for b in range(300)]
    rows += [("hot", 2, 5, 50, 9.0, 1)]  # an older duplicate key that must lose
    rows += [(f"r{i}", 1, b, 50, 1.0, b) for i in range(6) for b in range(50)]
    df = spark.createDataFrame(rows, "run_id string, epoch int, batch_id bigint, n bigint, loss double, t int") \
        .withColumn("logged_at", F.timestamp_seconds("t")).drop("t")
    got = h.loss_history(h.clean_losses(df)).toPandas()
    pdf = pd.DataFrame(rows, columns=["run_id", "epoch", "batch_id", "n", "loss", "t"])
    pdf = pdf.sort_values("t").groupby(["run_id", "epoch", "batch_id"]).tail(1)
    pdf = pdf.sort_values(["run_id", "epoch", "batch_id"])
    pdf["step"] = pdf.groupby("run_id").cumcount()
    merged = got.merge(pdf, on=["run_id", "epoch", "batch_id"], suffixes=("", "_want"))
    assert len(merged) == len(pdf) == len(got)
    assert (merged["step"] == merged["step_want"]).all()
    assert (merged["loss"] == merged["loss_want"]).all()


def test_loss_curve_across_chunks_equals_a_plain_moving_average(spark):
    import math

    n = 2 * h.CURVE_CHUNK + 123
    rows = [("hot", 1, b, 50, (float("nan") if b % 311 == 7 else math.sin(b) + 2.0), b) for b in range(n)]
    rows += [("small", 1, b, 50, float(b), b) for b in range(30)]
    df = spark.createDataFrame(rows, "run_id string, epoch int, batch_id bigint, n bigint, loss double, t int") \
        .withColumn("logged_at", F.timestamp_seconds("t")).drop("t")
    got = {(r["run_id"], r["step"]): r["smoothed_loss"]
           for r in h.loss_curve(h.loss_history(h.clean_losses(df)), 50).collect()}
    for run in ("hot", "small"):
        losses = [r[4] for r in rows if r[0] == run]
        for step in range(len(losses)):
            window = [x for x in losses[max(0, step - 49):step + 1] if not math.isnan(x)]
            want = sum(window) / len(window) if window else None
            assert got[(run, step)] == (None if want is None else pytest_approx(want))


def pytest_approx(x):
    import pytest

    return pytest.approx(x, rel=1e-12, abs=1e-12)
