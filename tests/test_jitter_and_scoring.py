"""Colour jitter against a plain per-pixel implementation, and network scoring
against the NumPy forward pass."""

from __future__ import annotations

import colorsys
import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pixelframe.functions import network
from pixelframe.operators import scoring
from pixelframe.plans import images as image_jobs
from pixelframe.plans import models
from pixelframe.sources import tables


def draw(seed, epoch, image_id, tag):
    return int(hashlib.md5(f"{seed}:{epoch}:{image_id}:{tag}".encode()).hexdigest()[:8], 16) / 2 ** 32


def jitter_by_hand(pixels, height, width, image_id, seed=42, epoch=1):
    """One pixel at a time: blend, grey and colorsys hue rotation."""
    n = height * width
    rgb = [[int(v) for v in pixels[c * n:(c + 1) * n]] for c in range(3)]
    steps = ["brightness", "contrast", "saturation", "hue"]
    factor = {s: 0.8 + 0.4 * draw(seed, epoch, image_id, s) for s in steps[:3]}
    factor["hue"] = -0.1 + 0.2 * draw(seed, epoch, image_id, "hue")
    order = sorted(steps, key=lambda s: draw(seed, epoch, image_id, "order_" + s))

    def grey(i):
        return (19595 * rgb[0][i] + 38470 * rgb[1][i] + 7471 * rgb[2][i] + 32768) >> 16

    def blend(d, f, v):
        return min(255, max(0, math.floor(d + f * (v - d))))

    for s in order:
        f = factor[s]
        if s == "brightness":
            rgb = [[blend(0, f, v) for v in ch] for ch in rgb]
        elif s == "contrast":
            d = math.floor(sum(grey(i) for i in range(n)) / n + 0.5)
            rgb = [[blend(d, f, v) for v in ch] for ch in rgb]
        elif s == "saturation":
            greys = [grey(i) for i in range(n)]
            rgb = [[blend(greys[i], f, ch[i]) for i in range(n)] for ch in rgb]
        else:
            out = [[0] * n for _ in range(3)]
            for i in range(n):
                h, sat, v = colorsys.rgb_to_hsv(rgb[0][i], rgb[1][i], rgb[2][i])
                r, g, b = colorsys.hsv_to_rgb((h + f) % 1.0, sat, v)
                for c, x in enumerate((r, g, b)):
                    out[c][i] = min(255, max(0, math.floor(x + 0.5)))
            rgb = out
    return [v for ch in rgb for v in ch]


def test_color_jitter_equals_per_pixel_implementation(spark, sf001):
    got = image_jobs.color_jitter(spark, sf001).orderBy("image_id").limit(12).collect()
    valid = {r["image_id"]: r for r in image_jobs.valid_images(spark, sf001).collect()}
    assert got
    for r in got:
        src = valid[r["image_id"]]
        want = jitter_by_hand(src["pixels"], src["height"], src["width"], r["image_id"])
        assert list(r["pixels"]) == want


def test_score_images_equals_numpy_forward_pass(spark, sf001, scratch_dir):
    params = scoring.load_model(tables.model_params(spark, sf001), "mdl-narrow-16")
    got = {r["image_id"]: r for r in models.score_images(spark, sf001, out_dir=scratch_dir).collect()}
    valid = image_jobs.valid_images(spark, sf001).orderBy("image_id").limit(40).collect()
    for r in valid:
        x = np.asarray(r["pixels"], dtype=np.float64).reshape(1, 3, r["height"], r["width"]) / 255.0
        want = network.logits_eval(x, params)[0]
        assert np.allclose(got[r["image_id"]]["logits"], want, atol=1e-9)
        assert got[r["image_id"]]["prediction"] == int(np.argmax(want))


def test_image_features_have_the_last_block_width(spark, sf001, scratch_dir):
    feats = models.image_features(spark, sf001, out_dir=scratch_dir)
    widths = {len(r["features"]) for r in feats.collect()}
    assert widths == {16}


def test_model_size_is_checked_before_broadcast(spark, sf001):
    with pytest.raises(scoring.ModelError):
        scoring.load_model(tables.model_params(spark, sf001), "mdl-narrow-16", max_values=1000)
    with pytest.raises(scoring.ModelError):
        scoring.load_model(tables.model_params(spark, sf001), "no-such-model")


def test_count_parameters_reports_shape_mismatches(spark):
    rows = [("m", "head.weight", [10, 3], [0.0] * 30), ("m", "head.bias", [10], [0.0] * 9),
            ("m", "block1.branch0.bn.running_mean", [2], [0.0, 0.0])]
    df = spark.createDataFrame(rows, "model_id string, name string, shape array<int>, values array<double>")
    out = scoring.count_parameters(df).first()
    assert (out["arrays"], out["parameters"], out["trainable"], out["blocks"]) == (3, 41, 39, 1)
    bad = scoring.invalid_parameter_arrays(df).collect()
    assert [r["name"] for r in bad] == ["head.bias"]
    assert df.where(F.col("model_id") == "m").count() == 3


def test_user_model_scoring_matches_the_builtin_head(spark, sf001):
    params = scoring.load_model(tables.model_params(spark, sf001), "mdl-head-rgb")
    w, b = params["head.weight"], params["head.bias"]

    def make_predict_fn():
        def predict(x):
            means = x.reshape(len(x), 3, -1).mean(axis=2)
            return (means @ w.T + b).astype(np.float32)
        return predict

    valid = image_jobs.valid_images(spark, sf001)
    got = {r["image_id"]: r for r in scoring.score_with(valid, make_predict_fn).collect()}
    want = {r["image_id"]: r for r in scoring.score_images(valid, params).collect()}
    assert set(got) == set(want) and got
    assert valid.select("height", "width").distinct().count() > 1  # images of every size are scored
    for i in want:
        assert np.allclose(got[i]["logits"], want[i]["logits"], atol=1e-5)


def test_preparation_without_flips_and_strength_only_scales(spark, sf0001):
    off = dict.fromkeys(("brightness", "contrast", "saturation", "hue"), 0.0)
    prepared = {r["image_id"]: r["tensor"] for r in image_jobs.prepare_images(spark, sf0001, p=0, strengths=off).collect()}
    scaled = {r["image_id"]: r["tensor"] for r in image_jobs.to_tensor(spark, sf0001).collect()}
    assert prepared == scaled


def test_ranking_for_an_epoch_checkpoints_no_pixels(spark, sf0001):
    """Batches are given to ids alone, which are read from a checkpoint; images come from the table."""
    plan = image_jobs.load_epoch_batches(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    checkpoints = [line for line in plan.splitlines() if "LogicalRDD" in line]
    assert checkpoints and not any("pixels" in line for line in checkpoints)
