"""Blend weights against a fine search, their limits, and tables without anything to blend."""

from __future__ import annotations

import numpy as np
import pytest

from pixelframe.operators import blending
from pixelframe.plans import outputs


@pytest.mark.parametrize("seed", range(20))
def test_parabola_minimum_on_the_simplex(seed):
    draw = np.random.default_rng(seed)
    n = int(draw.integers(1, 6))
    a = draw.normal(size=(n, n))
    h, c = a @ a.T + 0.01 * np.eye(n), 3 * draw.normal(size=n)
    w = blending.simplex_minimum(h, c)
    assert np.isclose(w.sum(), 1) and w.min() >= 0
    slope = h @ w + c  # at the minimum, no weight could move to a place with a lower slope
    assert slope[w > 1e-9].max() <= slope.min() + 1e-8


def test_weights_match_a_fine_search(spark, sf001, scratch_dir):
    found = {r.model_id: r for r in outputs.blend_outputs(spark, sf001, f"{scratch_dir}/out").collect()}
    a, b = sorted(set(found) - {"blend"})
    names, rows = blending.stacked(outputs.o.scored_outputs(outputs._outputs(spark, sf001)).select(
        "model_id", "image_id", "logits").join(outputs.valid_images(spark, sf001, ["label", "split"]).dropna(subset="label"), "image_id"))
    rows = rows.collect()
    own = np.array([[p[r.label] for p in r.p] for r in rows if r.split == "train"])
    grid = np.linspace(0, 1, 100_001)
    loss = sum(-np.log(1e-6 + 0.99999 * (grid * x + (1 - grid) * y)) for x, y in own) / len(own) + 0.001 * (grid**2 + (1 - grid)**2)
    assert names == [a, b] and abs(found[a].weight - grid[loss.argmin()]) < 2e-5
    assert np.isclose(found[a].weight + found[b].weight, 1) and found["blend"].weight is None
    test = [r for r in rows if r.split == "test"]
    q = np.array([1e-6 + 0.99999 * (found[a].weight * np.array(r.p[0]) + found[b].weight * np.array(r.p[1])) for r in test])
    label = np.array([r.label for r in test])
    assert found["blend"].images == len(test) and np.isclose(found["blend"].accuracy, np.mean(q.argmax(1) == label))
    assert np.isclose(found["blend"].mean_loss, -np.log(q[np.arange(len(q)), label]).mean())
    assert spark.read.parquet(f"{scratch_dir}/out").count() == len(rows)


def test_nothing_to_fit_or_to_blend(spark):
    """Made-up outputs: two models that never scored the same image, and images of the test split only."""
    schema = "model_id string, image_id int, split string, label int, logits array<double>"
    logits = [3.0] + [0.0] * 9
    names, rows = blending.stacked(spark.createDataFrame([("a", 1, "train", 0, logits), ("b", 2, "train", 0, logits)], schema))
    assert names == ["a", "b"] and rows.count() == 0
    names, rows = blending.stacked(spark.createDataFrame([(m, 1, "test", 0, logits) for m in "abc"], schema))
    assert blending.fit_weights(rows.where("split = 'train'"), 3).tolist() == [1 / 3] * 3
