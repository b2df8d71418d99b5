"""Column expressions shared by the operators.

All of these are built-in Spark SQL expressions, so they stay inside the JVM
and (outside array lambdas) inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUM_CLASSES = 10
PIXEL_MAX = 255
TWO_POW_32 = 4294967296.0


def uniform_draw(seed, epoch, image_id: Column | str, tag: str | Column) -> Column:
    """Reproducible uniform draw in [0, 1) for one image and purpose.

    The first 8 hex digits of MD5('<seed>:<epoch>:<image_id>:<tag>') read as an
    unsigned integer and divided by 2^32.  Unlike ``rand(seed)`` it does not
    depend on partitioning, task retries or row order.
    """
    return draw_bits(seed, epoch, image_id, tag) / F.lit(TWO_POW_32)


def draw_bits(seed, epoch, image_id: Column | str, tag: str | Column) -> Column:
    """The 32-bit integer behind :func:`uniform_draw` (exact, for ordering)."""
    tag_col = tag if isinstance(tag, Column) else F.lit(tag)
    image_col = F.col(image_id) if isinstance(image_id, str) else image_id
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(str(epoch)),
                       image_col.cast("string"), tag_col)
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def normalised_split(col: Column | str = "split") -> Column:
    """Split name with surrounding spaces and tabs removed, lower-cased."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.regexp_replace(c, r"^[ \t]+|[ \t]+$", ""))


def channel_pixel_sums(pixels="pixels", channels="channels", height="height",
                       width="width", square: bool = False) -> Column:
    """Per-channel integer sum (or sum of squares) of a flat (c, y, x) image."""
    px, ch, h, w = (F.col(c) if isinstance(c, str) else c
                    for c in (pixels, channels, height, width))
    hw = h * w

    def one_channel(c):
        part = F.slice(px, c * hw + 1, hw)
        if square:
            return F.aggregate(part, F.lit(0).cast("bigint"),
                               lambda acc, v: acc + v.cast("bigint") * v.cast("bigint"))
        return F.aggregate(part, F.lit(0).cast("bigint"),
                           lambda acc, v: acc + v.cast("bigint"))

    return F.transform(F.sequence(F.lit(0), ch - 1), one_channel)


def channel_means(pixels="pixels", channels="channels", height="height",
                  width="width") -> Column:
    """Mean of each channel of the image scaled to [0, 1] (global average pool).

    Sums the 8-bit integers exactly and divides once, so the result does not
    depend on summation order.
    """
    h = F.col(height) if isinstance(height, str) else height
    w = F.col(width) if isinstance(width, str) else width
    sums = channel_pixel_sums(pixels, channels, height, width)
    return F.transform(sums, lambda s: s.cast("double") / (h * w * F.lit(255.0)))


def scaled_tensor(pixels="pixels") -> Column:
    """8-bit values scaled to [0, 1] as float, order unchanged."""
    px = F.col(pixels) if isinstance(pixels, str) else pixels
    return F.transform(px, lambda v: (v.cast("double") / F.lit(255.0)).cast("float"))


def argmax(logits="logits") -> Column:
    """0-based index of the largest element; the first one wins a tie."""
    lg = F.col(logits) if isinstance(logits, str) else logits
    return (F.array_position(lg, F.array_max(lg)) - 1).cast("int")


def log_sum_exp(logits="logits") -> Column:
    """ln(sum(exp(z))) computed as m + ln(sum(exp(z - m))), m = max(z)."""
    lg = F.col(logits) if isinstance(logits, str) else logits
    m = F.array_max(lg)
    return m + F.log(F.aggregate(lg, F.lit(0.0), lambda s, z: s + F.exp(z - m)))


def cross_entropy(logits="logits", label="label") -> Column:
    """Row cross-entropy of logits against an integer class label."""
    lg = F.col(logits) if isinstance(logits, str) else logits
    lb = F.col(label) if isinstance(label, str) else label
    return log_sum_exp(lg) - F.get(lg, lb)


def all_finite(arr="logits") -> Column:
    a = F.col(arr) if isinstance(arr, str) else arr
    return F.forall(a, lambda z: z.isNotNull() & ~F.isnan(z)
                    & (z != F.lit(float("inf"))) & (z != F.lit(float("-inf"))))


def is_finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
