"""Nearest images against sorting all of them, and models refreshed with uploads."""

from __future__ import annotations

import numpy as np
from pixelframe.operators import neighbours
from pixelframe.plans import models


def test_nearest_rows_match_sorting_all(spark):
    """Made-up features on a coarse grid, so that many distances are equal."""
    draw = np.random.default_rng(3)
    rows = [(i, i % 10, v) for i, v in enumerate(draw.integers(0, 4, (400, 3)).astype(float).tolist())]
    asked = [(i, v) for i, v in enumerate(draw.integers(0, 4, (30, 3)).astype(float).tolist())]
    table = spark.createDataFrame(rows, "image_id bigint, label int, features array<double>").repartition(5)
    found = neighbours.nearest_rows(spark.createDataFrame(asked, "image_id bigint, features array<double>"), table, 7, 20)
    want = {(a, r + 1, i) for a, v in asked for r, (_, i) in enumerate(
        sorted((float(np.linalg.norm(np.subtract(v, x))), i) for i, _, x in rows)[:7])}
    assert {(r.image_id, r["rank"], r.near_id) for r in found.collect()} == want
    assert neighbours.nearest_rows(table.where("false"), table, 7).count() == 0


def test_refreshed_model_is_published_only_if_better(spark, sf0001, scratch_dir):
    found = {r.version: r for r in models.refresh_model(spark, sf0001, "mdl-head-rgb", f"{scratch_dir}/new").collect()}
    old = models.evaluate_model(spark, sf0001, "mdl-head-rgb").where("split = 'test'").first()
    assert (found["stored"].accuracy, found["stored"].test_images) == (old.accuracy, old.images)
    assert np.isclose(found["stored"].mean_loss, old.mean_loss)
    better = found["candidate"].accuracy > found["stored"].accuracy
    assert (found["candidate"].published, found["stored"].published) == (better, not better)
    published = spark.read.parquet(f"{scratch_dir}/new/published").first().model_id
    assert published == ("mdl-head-rgb-new" if better else "mdl-head-rgb")
    assert {r.model_id for r in spark.read.parquet(f"{scratch_dir}/new/model").collect()} == {"mdl-head-rgb-new"}
