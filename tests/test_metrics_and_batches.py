"""Metric edge cases on hand-built outputs, and batching laws against brute force."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pixelframe.operators import batching, outputs
from pixelframe.functions.columns import uniform_draw

HAND_ROWS = [  # logits, label, prediction, cross-entropy
    ([2.0, 1.0, 0.0], 0, 0, 0.407606),
    ([1.0, 3.0, 3.0], 2, 1, 0.758624),
    ([0.0, 0.0, 0.0], 0, 0, 1.098612),
    ([1000.0, 0.0, -1000.0], 1, 0, 1000.0),
]


def hand_outputs(spark, partitions):
    rows = [("m", i, lg, lb) for i, (lg, lb, _, _) in enumerate(HAND_ROWS)]
    df = spark.createDataFrame(rows, "model_id string, image_id bigint, logits array<double>, label int")
    return df.repartition(partitions).withColumn("prediction", F.expr(
        "CAST(array_position(logits, array_max(logits)) - 1 AS INT)"))


@pytest.mark.parametrize("partitions", [1, 3])
def test_metric_edge_cases(spark, partitions):
    df = hand_outputs(spark, partitions)
    preds = {r["image_id"]: r["prediction"] for r in df.collect()}
    assert [preds[i] for i in range(4)] == [r[2] for r in HAND_ROWS]
    ce = outputs.cross_entropy_by_model(df).first()
    assert ce["rows"] == 4
    assert ce["mean_loss"] == pytest.approx(250.566210, abs=1e-6)
    cc = outputs.count_correct(df).first()
    assert (cc["scored"], cc["correct"]) == (4, 2)
    losses = {r["image_id"]: r["loss"] for r in outputs.misclassified_images(df, 10).collect()}
    assert losses[1] == pytest.approx(0.758624, abs=1e-6)
    assert losses[3] == pytest.approx(1000.0, abs=1e-9)


def test_top_k_ties_favour_the_label(spark):
    df = hand_outputs(spark, 2)
    got = {r["k"]: r["hits"] for r in outputs.top_k_accuracy(df, (1, 2)).collect()}
    # [1, 3, 3] with label 2: one logit is above? no -- 3 is not > 3, so a hit at k=1.
    assert got == {1: 3, 2: 4}


def test_uniform_draw_matches_md5(spark):
    row = spark.range(1).select(uniform_draw(42, 1, F.lit(0).cast("bigint"), "flip").alias("u")).first()
    assert row["u"] == pytest.approx(950778719 / 2 ** 32, abs=0)


def brute_shuffle(ids, seed, epoch):
    def key(i):
        h = hashlib.md5(f"{seed}:{epoch}:{i}:shuffle".encode()).hexdigest()[:8]
        return (int(h, 16), i)
    return sorted(ids, key=key)


@pytest.mark.parametrize("size", [1, 7, 50])
def test_shuffled_batches_equal_brute_force(spark, size):
    ids = list(range(0, 3000, 7)) + [10 ** 12 + 5, -4]  # includes odd ids
    df = spark.createDataFrame([(i,) for i in ids], "image_id bigint").repartition(5)
    got = {r["image_id"]: (r["batch_id"], r["batch_pos"])
           for r in batching.shuffled_batches(df, 42, 3, size).collect()}
    order = brute_shuffle(ids, 42, 3)
    assert len(got) == len(ids)
    for rank, i in enumerate(order):
        assert got[i] == (rank // size, rank % size)


def test_ordered_batches_and_first_batch(spark):
    ids = [5, 1, 99, 42, 7, 1000, 3]
    df = spark.createDataFrame([(i,) for i in ids], "image_id bigint").repartition(3)
    got = {r["image_id"]: (r["batch_id"], r["batch_pos"])
           for r in batching.ordered_batches(df, 3).collect()}
    for rank, i in enumerate(sorted(ids)):
        assert got[i] == (rank // 3, rank % 3)
    first = batching.first_batch(df, 42, 1, 4).collect()
    want = brute_shuffle(ids, 42, 1)[:4]
    assert sorted((r["batch_pos"], r["image_id"]) for r in first) == list(enumerate(want))


def test_empty_input_gives_no_batches(spark):
    df = spark.createDataFrame([], "image_id bigint")
    assert batching.shuffled_batches(df).count() == 0
    assert batching.ordered_batches(df).count() == 0


def test_channel_stats_small_values(spark):
    from pixelframe.operators import pixel_stats

    # One 3-channel 2x2 image whose red plane holds 1, 2, 3, 6 in 8-bit units.
    df = spark.createDataFrame([(0, [1, 2, 3, 6, 0, 0, 0, 0, 0, 0, 0, 0], 3, 2, 2)],
                               "batch_id bigint, pixels array<smallint>, channels int, height int, width int")
    red = [r for r in pixel_stats.channel_stats(df).collect() if r["channel"] == 0][0]
    assert red["mean"] * 255 == pytest.approx(3)
    assert red["var_pop"] * 255 ** 2 == pytest.approx(3.5)
    assert red["var_samp"] * 255 ** 2 == pytest.approx(14 / 3)
    stats = spark.createDataFrame([(0, 0, 3.0, 14 / 3)], "batch_id bigint, channel int, mean double, var_samp double")
    run = pixel_stats.running_channel_stats(stats).first()
    assert run["running_mean"] == pytest.approx(0.3)
    assert run["running_var"] == pytest.approx(1.366667, abs=1e-6)


@pytest.mark.parametrize("momentum", [0.001, 0.1, 0.5, 1.0])
def test_running_stats_many_batches_match_the_fold(spark, momentum):
    from pixelframe.operators import pixel_stats

    n = 3 * pixel_stats.EMA_CHUNK + 17
    rows = [(b, 0, math.sin(b) + 2, None if b % 97 == 5 else 1 + math.cos(b) ** 2) for b in range(n)]
    stats = spark.createDataFrame(rows, "batch_id bigint, channel int, mean double, var_samp double")
    got = {r["batch_id"]: (r["running_mean"], r["running_var"])
           for r in pixel_stats.running_channel_stats(stats, momentum).collect()}
    rm, rv = 0.0, 1.0
    for b, _, m, v in rows:
        rm = (1 - momentum) * rm + momentum * m
        rv = rv if v is None else (1 - momentum) * rv + momentum * v
        assert got[b][0] == pytest.approx(rm, rel=1e-9, abs=1e-12)
        assert got[b][1] == pytest.approx(rv, rel=1e-9, abs=1e-12)


def test_loss_percentiles_respect_the_rank_bound(spark, odd):
    from pixelframe.plans import history

    got = history.approx_loss_percentiles(spark, odd).collect()
    clean = history.h.clean_losses(history.tables.loss_history(spark, odd)).toPandas()
    finite = clean[np.isfinite(clean["loss"].astype(float))]
    assert got
    for r in got:
        values = finite.loc[finite["run_id"] == r["run_id"], "loss"].to_numpy(dtype=float)
        n = len(values)
        assert (values <= r["loss"]).sum() >= (r["q"] - 0.01) * n
        assert (values >= r["loss"]).sum() >= (1 - r["q"] - 0.01) * n
    runs_with_values = set(finite["run_id"])
    assert {r["run_id"] for r in got} == runs_with_values
    assert len(got) == 3 * len(runs_with_values)


def test_pixel_quantiles_respect_the_rank_bound(spark, sf001):
    from pixelframe.plans import images

    got = images.approx_pixel_quantiles(spark, sf001).collect()
    valid = images.valid_images(spark, sf001).toPandas()
    for r in got:
        vals = np.concatenate([np.asarray(p).reshape(3, -1)[r["channel"]] for p in valid["pixels"]])
        n = len(vals)
        assert (vals <= r["value"]).sum() >= (r["q"] - 0.01) * n
        assert (vals >= r["value"]).sum() >= (1 - r["q"] - 0.01) * n
