"""Evaluating callers' models, switching off branches, changed colours, and adapting stored models."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from pixelframe.functions import network
from pixelframe.operators import adaptation, evaluation
from pixelframe.plans import common, models
from pixelframe.sources import tables


def rows_by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


@pytest.fixture(scope="module")
def test_images(spark, sf0001):
    images = common.valid_images(spark, sf0001).where("split = 'test' AND label IS NOT NULL").collect()
    return [(np.array(r["pixels"]).reshape(1, 3, r["height"], r["width"]), r["label"]) for r in images]


def measured(logits, labels):
    """Accuracy and mean loss, one image at a time."""
    losses = [np.log(np.exp(z - z.max()).sum()) + z.max() - z[k] for z, k in zip(logits, labels)]
    return np.mean([z.argmax() == k for z, k in zip(logits, labels)]), np.mean(losses)


def load(spark, folder, model_id):
    return {r["name"]: np.array(r["values"]).reshape(r["shape"])
            for r in tables.model_params(spark, folder).where(F.col("model_id") == model_id).collect()}


def test_default_model_equals_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same(models.evaluate_own_model(spark, folder), models.EVALUATE_OWN_MODEL_SQL, folder)


def test_callers_model_and_metrics(spark, sf0001, test_images):
    def make():
        weight = np.arange(30.0).reshape(3, 10) % 7

        def predict(x):
            return x.max(axis=(2, 3)) @ weight

        return predict

    found = models.evaluate_own_model(
        spark, sf0001, evaluation.python_model(make),
        {"top": lambda logits, label: F.array_max(logits), "ones": lambda logits, label: F.lit(1)})
    rows = {(r["split"], r["metric"]): r for r in found.collect()}
    assert set(rows) == {(s, m) for s in ("train", "test") for m in ("top", "ones")}
    want = sum((make()(x / 255).max() for x, _ in test_images))
    assert rows["test", "top"]["total"] == pytest.approx(want, rel=1e-5)
    assert rows["test", "ones"]["total"] == rows["test", "ones"]["images"] == len(test_images)


def test_no_images_still_give_every_row(spark, sf0001):
    none = common.valid_images(spark, sf0001).where("false")
    rows = evaluation.evaluate_own_model(none, evaluation.nearest_colour(none)).collect()
    assert len(rows) == 4 and all(r["images"] == r["total"] == 0 and r["average"] is None for r in rows)


@pytest.mark.parametrize("model_id", ["mdl-tiny-4", "mdl-head-rgb"])
def test_ablation_equals_models_with_closed_gates(spark, sf0001, test_images, model_id):
    params, labels = load(spark, sf0001, model_id), [k for _, k in test_images]
    found = rows_by(models.branch_ablation(spark, sf0001, model_id), "removed")
    names = sorted({n.rsplit(".", 2)[0] for n in params if ".branch" in n})
    assert sorted(found) == sorted(["none", *names])
    whole = [network.logits_eval(x / 255, params)[0] for x, _ in test_images]
    for name in found:
        changed = dict(params)
        if name != "none":  # a bias so low that the gate is 0
            block, branch = name.split(".branch")
            changed[f"{block}.gate.bias"] = params[f"{block}.gate.bias"].copy()
            changed[f"{block}.gate.bias"][int(branch)] = -1e9
        logits = [network.logits_eval(x / 255, changed)[0] for x, _ in test_images]
        accuracy, loss = measured(logits, labels)
        assert found[name]["accuracy"] == pytest.approx(accuracy)
        assert found[name]["mean_loss"] == pytest.approx(loss)
        assert found[name]["changed"] == sum(a.argmax() != b.argmax() for a, b in zip(logits, whole))
    stored = rows_by(models.evaluate_model(spark, sf0001, model_id), "split")["test"]
    assert found["none"]["images"] == stored["images"]
    assert found["none"]["mean_loss"] == pytest.approx(stored["mean_loss"])


def test_robustness_without_strength_changes_nothing(spark, sf0001):
    found = rows_by(models.color_robustness(spark, sf0001, "mdl-tiny-4", dict.fromkeys(
        ("brightness", "contrast", "saturation", "hue"), 0)), "change")
    for name, row in found.items():
        if name != "flip":
            assert {**row, "change": "none"} == found["none"], name


def test_adapted_statistics_and_output_layer(spark, sf0001):
    """Statistics against one pass over all images; the head against plain gradient descent's stop condition."""
    before = load(spark, sf0001, "mdl-tiny-4")
    after = {r["name"]: np.array(r["values"]).reshape(r["shape"])
             for r in models.adapt_model(spark, sf0001, "mdl-tiny-4").collect()}
    assert set(after) == set(before)
    rows = common.labelled_train(spark, sf0001).collect()
    images = [np.array(r["pixels"]).reshape(1, 3, r["height"], r["width"]) / 255 for r in rows]
    for b in network.block_numbers(before):
        inputs = [network.features_eval(x, after, b - 1) for x in images]
        for l in range(2):
            name = f"block{b}.branch{l}."
            pooled = [network.maxpool(network.conv2d(x, before[name + "conv.weight"], before[name + "conv.bias"]))
                      for x in inputs]
            values = np.concatenate([y[0].reshape(y.shape[1], -1) for y in pooled], axis=1)
            np.testing.assert_allclose(after[name + "bn.running_mean"], values.mean(1), atol=1e-9)
            np.testing.assert_allclose(after[name + "bn.running_var"], values.var(1, ddof=1), atol=1e-9)
    f = np.stack([network.features_eval(x, after).mean(axis=(2, 3))[0] for x in images])
    label = np.array([r["label"] for r in rows])
    z = f @ after["head.weight"].T + after["head.bias"]
    p = np.exp(z - z.max(1, keepdims=True))
    p = p / p.sum(1, keepdims=True) - np.eye(10)[label]
    slope = np.r_[(p.T @ f / len(f) + 0.002 * after["head.weight"]).ravel(), p.mean(0) + 0.002 * after["head.bias"]]
    assert np.linalg.norm(slope) / 0.002 < 1e-6  # bounds the distance to the minimum
    same = [n for n in before if "running" not in n and not n.startswith("head")]
    assert all((before[n] == after[n]).all() for n in same)


def test_nothing_changes_without_images(spark, sf0001):
    params = load(spark, sf0001, "mdl-tiny-4")
    none = common.valid_images(spark, sf0001).where("false")
    again = adaptation.refresh_block(none, params, 1)
    assert all((again[n] == params[n]).all() for n in params)
    assert adaptation.solve_head(none.selectExpr("label", "array(1d) AS features"), 10, 1) is None
