"""NumPy kernels of the gated multi-branch convolutional classifier.

These run inside Spark tasks on chunks of images of one shape.  A model is a
dict of parameter arrays named as in the ``model_params`` table:

* ``block{b}.branch{l}.conv.weight`` [out, in, 6, 6] and ``.conv.bias`` [out]
* ``block{b}.branch{l}.bn.weight|bias|running_mean|running_var`` [out]
* ``block{b}.gate.weight`` [branches, in] and ``block{b}.gate.bias`` [branches]
* ``head.weight`` [classes, in] and ``head.bias`` [classes]

A block maps x to sum_l sigmoid(gate_l . mean(x)) * relu(bn_l(maxpool(conv_l(x)))),
with a 6x6 convolution (padding 2, so each side shrinks by one) and a 3x3
max-pool of stride 2 and padding 1 (each side halves).  Evaluation mode uses
the stored running statistics and no dropout.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

KERNEL = 6
CONV_PAD = 2
POOL = 3
POOL_STRIDE = 2
POOL_PAD = 1
BN_EPS = 1e-5
MAX_CHUNK = 32

_BLOCK_RE = re.compile(r"^block(\d+)\.")
_BRANCH_RE = re.compile(r"^block(\d+)\.branch(\d+)\.")


def architecture(params: dict[str, np.ndarray]) -> list[int]:
    """Branch count of each block, in block order (empty for a head-only model)."""
    blocks: dict[int, set[int]] = {}
    for name in params:
        m = _BRANCH_RE.match(name)
        if m:
            blocks.setdefault(int(m.group(1)), set()).add(int(m.group(2)))
    return [len(blocks[b]) for b in sorted(blocks)]


def block_numbers(names) -> list[int]:
    return sorted({int(m.group(1)) for n in names if (m := _BLOCK_RE.match(n))})


def sigmoid(z: np.ndarray) -> np.ndarray:
    out = np.empty_like(z)
    pos = z >= 0
    out[pos] = 1.0 / (1.0 + np.exp(-z[pos]))
    ez = np.exp(z[~pos])
    out[~pos] = ez / (1.0 + ez)
    return out


def unfolded_rows(x: np.ndarray) -> Iterator[np.ndarray]:
    """For each row of a convolution's output, what the kernel reads: [B * W', k * k * C].

    One row of all images at a time stays in the processor's cache.  The array is
    used again for the next row.
    """
    (n, c, h, w), pad = x.shape, CONV_PAD
    padded = np.zeros((h + 2 * pad, n, w + 2 * pad, c))
    padded[pad:pad + h, :, pad:pad + w] = x.transpose(2, 0, 3, 1)
    windows = sliding_window_view(padded.reshape(h + 2 * pad, n, -1), KERNEL * c, axis=2)[:, :, ::c]
    out = np.empty((n, windows.shape[2], KERNEL, KERNEL * c))
    for i in range(h + 2 * pad - KERNEL + 1):
        out[:] = windows[i:i + KERNEL].transpose(1, 2, 0, 3)
        yield out.reshape(-1, KERNEL * KERNEL * c)


def conv2d(x: np.ndarray, weight: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Cross-correlation, stride 1, zero padding 2: [B, C, H, W] -> [B, O, H-1, W-1].

    In memory the result's image rows come first and its channels last.
    """
    n, _, h, w = x.shape
    kernel = np.ascontiguousarray(weight.transpose(2, 3, 1, 0)).reshape(-1, len(bias))
    out = np.empty((h - 1, n * (w - 1), len(bias)))
    for row, read in zip(out, unfolded_rows(x)):
        np.matmul(read, kernel, out=row)
        row += bias
    return out.reshape(h - 1, n, w - 1, len(bias)).transpose(1, 3, 0, 2)


def maxpool(x: np.ndarray) -> np.ndarray:
    """3x3 max-pool, stride 2, padding 1 (padded cells never win)."""
    n, c, h, w = x.shape
    rows, out = x.transpose(2, 0, 3, 1), np.empty(((h + 1) // 2, n, (w + 1) // 2, c))
    for i, best in enumerate(out):
        tall = rows[max(0, 2 * i - 1):2 * i + 2].max(axis=0)
        odd = tall[:, 1::2]
        best[:] = tall[:, ::2]
        np.maximum(best[:, 1:], odd[:, :best.shape[1] - 1], out=best[:, 1:])
        np.maximum(best[:, :odd.shape[1]], odd, out=best[:, :odd.shape[1]])
    return np.ascontiguousarray(out.transpose(1, 3, 0, 2))


def batch_norm_eval(x: np.ndarray, gamma, beta, mean, var) -> np.ndarray:
    scale = gamma / np.sqrt(var + BN_EPS)
    return (x - mean[None, :, None, None]) * scale[None, :, None, None] + beta[None, :, None, None]


def gates(x: np.ndarray, weight: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """sigmoid(W . channel_means(x) + b): one weight per branch, [B, branches]."""
    m = x.mean(axis=(2, 3))
    return sigmoid(m @ weight.T + bias)


def stacked_branches(params: dict[str, np.ndarray], b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A block's convolutions as one, which reads the input once: weight, bias, and where each branch's channels end."""
    names = [f"block{b}.branch{l}.conv." for l in range(len(params[f"block{b}.gate.bias"]))]
    biases = [params[name + "bias"] for name in names]
    return np.concatenate([params[name + "weight"] for name in names]), np.concatenate(biases), np.cumsum([len(v) for v in biases])


def pooled_branches(x: np.ndarray, params: dict[str, np.ndarray], b: int) -> Iterator[np.ndarray]:
    """Max-pooled convolution of each branch of a block, before its batch norm."""
    weight, bias, ends = stacked_branches(params, b)
    yield from np.split(maxpool(conv2d(x, weight, bias)), ends[:-1], axis=1)


def branch_outputs(x: np.ndarray, params: dict[str, np.ndarray], b: int) -> Iterator[np.ndarray]:
    """What each branch adds to a block's output in evaluation mode."""
    g = gates(x, params[f"block{b}.gate.weight"], params[f"block{b}.gate.bias"])
    for l, y in enumerate(pooled_branches(x, params, b)):
        p = f"block{b}.branch{l}.bn."
        y = batch_norm_eval(y, params[p + "weight"], params[p + "bias"],
                            params[p + "running_mean"], params[p + "running_var"])
        yield np.maximum(y, 0.0) * g[:, l][:, None, None, None]


def block_eval(x: np.ndarray, params: dict[str, np.ndarray], b: int) -> np.ndarray:
    """One block in evaluation mode."""
    return reduce(np.add, branch_outputs(x, params, b))


def branch_names(params: dict[str, np.ndarray]) -> list[str]:
    """The branches of all blocks, in the order of ``ablated_logits``."""
    return [f"block{b}.branch{l}" for b in block_numbers(params) for l in range(len(params[f"block{b}.gate.bias"]))]


def ablated_logits(x: np.ndarray, params: dict[str, np.ndarray]) -> list[np.ndarray]:
    """Logits of the whole model, then with each branch's gate set to 0.

    What comes before a branch is computed once, so only later blocks run again.
    """
    out, numbers = [], block_numbers(params)
    for at, b in enumerate(numbers):
        parts = list(branch_outputs(x, params, b))
        for l in range(len(parts)):
            left = reduce(np.add, parts[:l] + parts[l + 1:], np.zeros_like(parts[l]))
            for later in numbers[at + 1:]:
                left = block_eval(left, params, later)
            out.append(head(left, params))
        x = reduce(np.add, parts)
    return [head(x, params), *out]


def features_eval(x: np.ndarray, params: dict[str, np.ndarray], upto: int | None = None) -> np.ndarray:
    """Apply blocks 1..upto (all blocks by default) in evaluation mode."""
    for b in block_numbers(params):
        if upto is not None and b > upto:
            break
        x = block_eval(x, params, b)
    return x


def head(x: np.ndarray, params: dict[str, np.ndarray]) -> np.ndarray:
    """Linear layer on the channel means of the last feature map: [B, classes]."""
    return x.mean(axis=(2, 3)) @ params["head.weight"].T + params["head.bias"]


def logits_eval(x: np.ndarray, params: dict[str, np.ndarray]) -> np.ndarray:
    return head(features_eval(x, params), params)


def min_side(params: dict[str, np.ndarray]) -> int:
    """Smallest image side the model's blocks accept (each block halves a side)."""
    return 2 ** len(block_numbers(params))


def chunk_rows(params: dict[str, np.ndarray], height: int, width: int,
               budget_bytes: int = 32 * 1024 * 1024) -> int:
    """Images per NumPy call so that what a block computes at once fits the budget.

    More than MAX_CHUNK at a time only push each other out of the processor's cache.
    """
    worst = 1
    h, w, c = height, width, 3
    for b in block_numbers(params):
        outputs = params[f"block{b}.branch0.conv.weight"].shape[0]
        # One unfolded row, and the convolutions of all branches.
        worst = max(worst, 8 * (w - 1) * (KERNEL * KERNEL * c + (h - 1) * outputs * len(params[f"block{b}.gate.bias"])))
        c = outputs
        h, w = h // 2, w // 2
    return max(1, min(MAX_CHUNK, budget_bytes // worst))


def images_to_array(pixels, channels: int, height: int, width: int) -> np.ndarray:
    """Stack flat (c, y, x) 8-bit images into a scaled [B, C, H, W] float64 array."""
    arr = np.asarray(np.stack([np.asarray(p, dtype=np.float64) for p in pixels]))
    return arr.reshape(len(pixels), channels, height, width) / 255.0
