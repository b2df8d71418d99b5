"""What image functions hold at once stays small however many rows an Arrow batch has."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa

from pixelframe.functions import network
from pixelframe.sources import record_files


def peak_mb(call):
    tracemalloc.start()
    try:
        out = call()
        return out, tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_convolution_needs_little_besides_its_result():
    draw = np.random.default_rng(2)
    x, weight = draw.random((40, 3, 32, 32)), draw.random((16, 3, 6, 6))
    out, peak = peak_mb(lambda: network.conv2d(x, weight, np.zeros(16)))
    assert peak < 2 * out.nbytes / 1e6
    padded = np.pad(x, ((0, 0), (0, 0), (2, 2), (2, 2)))
    assert np.allclose(out[7, :, 30, 4], (weight * padded[7, :, 30:36, 4:10]).sum(axis=(1, 2, 3)))


def test_pixels_of_a_slice_of_records():
    records = [bytes([k]) + bytes([k, 255 - k]) * 1536 for k in range(5)]
    pixels = record_files._bytes_to_pixels.func(pa.array(records, pa.binary())[2:4])
    assert pixels.to_pylist() == [list(r[1:]) for r in records[2:4]]
    assert not len(record_files._bytes_to_pixels.func(pa.array([], pa.binary())))
