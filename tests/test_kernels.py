"""Hand-sized checks of the per-image arithmetic: jitter, channel means, one block.

The block check builds 3x8x8 images from the ``embeddings`` table with a
planted class colour and applies one narrow block whose weights follow a
closed-form rule; the expected totals were computed independently.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from conftest import data_root
from pixelframe.functions import network

# Four pixels: red, green, blue and (100, 150, 200), as (3, 4) planes.
SMALL = np.array([[255, 0, 0, 100], [0, 255, 0, 150], [0, 0, 255, 200]])


def f2_images(tables_dir: str) -> pd.DataFrame:
    """3x8x8 images from embeddings with a planted class colour (one in five mislabelled)."""
    emb = pd.read_parquet(os.path.join(tables_dir, "embeddings.parquet")).sort_values("vec_id")
    rows = []
    for vec_id, e, label in zip(emb["vec_id"], emb["embedding"], emb["label"]):
        e = np.asarray(e, dtype=np.float64)
        shown = (label + 1) % 10 if vec_id % 5 == 0 else label
        px = np.empty((3, 64), dtype=np.int64)
        for c in range(3):
            base = 64 + 14 * ((shown * [1, 3, 7][c]) % 10)
            idx = (np.arange(64) + 21 * c) % 64
            px[c] = np.clip(base + np.floor(256 * e[idx]), 0, 255)
        rows.append({"image_id": int(vec_id), "split": "test" if vec_id % 6 == 5 else "train",
                     "label": int(label), "pixels": px.reshape(-1)})
    return pd.DataFrame(rows)


def narrow_block_params() -> dict[str, np.ndarray]:
    """One block, 3 -> 2 channels, 3 branches; element i of each array is f(i, s)."""
    def f(shape, s):
        i = np.arange(int(np.prod(shape)))
        return (((37 * i + s) % 17 - 8) / 32).reshape(shape)

    conv_w, conv_b = f((3, 2, 3, 6, 6), 1), f((3, 2), 2)
    gamma, beta = 4 * f((3, 2), 5), f((3, 2), 6)
    mean, var = f((3, 2), 7), 1 + f((3, 2), 8)
    p = {"block1.gate.weight": f((3, 3), 3), "block1.gate.bias": f((3,), 4),
         "head.weight": np.zeros((10, 2)), "head.bias": np.zeros(10)}
    for l in range(3):
        p[f"block1.branch{l}.conv.weight"] = conv_w[l]
        p[f"block1.branch{l}.conv.bias"] = conv_b[l]
        p[f"block1.branch{l}.bn.weight"] = gamma[l]
        p[f"block1.branch{l}.bn.bias"] = beta[l]
        p[f"block1.branch{l}.bn.running_mean"] = mean[l]
        p[f"block1.branch{l}.bn.running_var"] = var[l]
    return p


def test_one_narrow_block_matches_closed_form_totals():
    imgs = f2_images(os.path.join(data_root(), "sf0.01"))
    assert imgs.loc[0, "pixels"][:4].tolist() == [119, 133, 96, 41]
    x = np.stack(imgs["pixels"].to_list()).reshape(-1, 3, 8, 8) / 255.0
    params = narrow_block_params()
    out = network.block_eval(x, params, 1)
    assert out.shape == (len(imgs), 2, 4, 4)
    assert out.sum() == pytest.approx(2192.580719, abs=1e-5)
    g = network.gates(x[:1], params["block1.gate.weight"], params["block1.gate.bias"])
    assert g[0] == pytest.approx([0.443654, 0.529024, 0.501670], abs=1e-6)
    assert out[0].mean(axis=(1, 2)) == pytest.approx([0.077503, 0.151652], abs=1e-6)


def test_block_features_on_spark_equal_the_kernel(spark):
    from pyspark.sql import functions as F

    from pixelframe.operators import scoring

    imgs = f2_images(os.path.join(data_root(), "sf0.01")).head(60)
    df = spark.createDataFrame(
        [(int(r.image_id), [int(v) for v in r.pixels], 3, 8, 8) for r in imgs.itertuples()],
        "image_id bigint, pixels array<smallint>, channels int, height int, width int"
    ).repartition(7)
    params = narrow_block_params()
    got = {r["image_id"]: np.asarray(r["features"])
           for r in scoring.block_features(df, params).collect()}
    x = np.stack(imgs["pixels"].to_list()).reshape(-1, 3, 8, 8) / 255.0
    want = network.block_eval(x, params, 1).reshape(len(imgs), -1)
    for i, image_id in enumerate(imgs["image_id"]):
        assert np.allclose(got[int(image_id)], want[i], atol=1e-12)
    assert df.where(F.col("image_id") < 0).count() == 0


def test_conv_against_direct_loops():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(2, 3, 9, 7))
    w = rng.normal(size=(4, 3, 6, 6))
    b = rng.normal(size=4)
    got = network.conv2d(x, w, b)
    xp = np.pad(x, ((0, 0), (0, 0), (2, 2), (2, 2)))
    want = np.zeros((2, 4, 8, 6))
    for n in range(2):
        for o in range(4):
            for i in range(8):
                for j in range(6):
                    want[n, o, i, j] = (xp[n, :, i:i + 6, j:j + 6] * w[o]).sum() + b[o]
    assert np.allclose(got, want)


def test_maxpool_against_direct_loops():
    rng = np.random.default_rng(4)
    x = rng.normal(size=(1, 2, 7, 5))
    got = network.maxpool(x)
    assert got.shape == (1, 2, 4, 3)
    for c in range(2):
        for i in range(4):
            for j in range(3):
                ys = range(max(0, 2 * i - 1), min(7, 2 * i + 2))
                xs = range(max(0, 2 * j - 1), min(5, 2 * j + 2))
                assert got[0, c, i, j] == max(x[0, c, y, xx] for y in ys for xx in xs)
