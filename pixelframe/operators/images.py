"""Image table cleaning and per-image projections.

The image table is append-only: an image may be landed again (a retried
write) or replaced later (a relabel).  ``validate_images`` keeps the current
row per ``image_id`` and checks it against the image schema; every other
image operator works on its output, the *current valid images*.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelframe.functions.columns import (
    NUM_CLASSES, PIXEL_MAX, channel_means as channel_means_col, normalised_split, scaled_tensor)
from pixelframe.operators.dedup import latest_per_key

IMAGE_COLUMNS = ["image_id", "split", "label", "channels", "height", "width",
                 "pixels", "source", "ingested_at"]
MIN_SIDE = 8
IMAGE_CHANNELS = 3


def invalid_reason() -> Column:
    """Why an image row breaks the image schema, or null when it is valid.

    The first failing check names the reason.
    """
    px = F.col("pixels")
    expected = F.col("channels") * F.col("height") * F.col("width")
    split = normalised_split("split")
    # Whole-array functions are compiled; a lambda called per pixel takes most of a scan's time.
    # Looking for a value that isn't there gives null if the array has nulls.
    has_null = F.array_contains(px, F.lit(-1).cast("smallint")).isNull()
    # A lambda, over two names only, keeps all these checks from being fused into one
    # method, in which the loops over pixels run three times as long.
    known_split = F.exists(F.array(F.lit("train"), F.lit("test")), lambda name: name == split)
    return (
        F.when(px.isNull(), F.lit("null_pixels"))
        .when(F.col("channels") != IMAGE_CHANNELS, F.lit("channels"))
        .when((F.col("height") < MIN_SIDE) | (F.col("width") < MIN_SIDE), F.lit("too_small"))
        .when(F.size(px) != expected, F.lit("wrong_length"))
        .when((F.array_min(px) < 0) | (F.array_max(px) > PIXEL_MAX) | has_null, F.lit("pixel_range"))
        .when(F.col("label").isNotNull()
              & ~F.col("label").between(0, NUM_CLASSES - 1), F.lit("bad_label"))
        .when(split.isNull() | ~known_split, F.lit("bad_split"))
    )


def checked_images(images: DataFrame, columns=None, computed: dict[str, Column] | None = None) -> DataFrame:
    """Current rows with a ``reason`` column (null when valid).

    Validity is a property of a single row, so ``reason`` is computed before
    the shuffle, and only ``columns`` (default: all image columns) travel
    through it.  A job that does not need pixels therefore never shuffles
    them.  ``computed`` adds columns worked out from the whole row (null when
    it is invalid), also before the shuffle: a few numbers move, not the pixels.
    """
    chosen = IMAGE_COLUMNS if columns is None else columns
    wanted = [c for c in chosen if c not in ("image_id", "ingested_at")]
    # A hash of the whole row breaks ties on ingested_at the same way whichever
    # columns a job carries.
    tie = F.xxhash64(*[F.col(c) for c in IMAGE_COLUMNS]).alias("__tie")
    pre = images.select(*IMAGE_COLUMNS, invalid_reason().alias("reason"), tie).select(
        "image_id", "ingested_at", *wanted, "reason", "__tie",
        *[F.when(F.col("reason").isNull(), c).alias(name) for name, c in (computed or {}).items()])
    return latest_per_key(pre, ["image_id"], "ingested_at", tie_col="__tie")


def valid_rows(checked: DataFrame) -> DataFrame:
    out = checked.where(F.col("reason").isNull()).drop("reason")
    if "split" in out.columns:
        out = out.withColumn("split", normalised_split("split"))
    return out


def quarantined_rows(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNotNull())


def current_valid_images(images: DataFrame, columns=None, computed: dict[str, Column] | None = None) -> DataFrame:
    """One row per image id whose current row passes the schema checks.

    ``split`` is normalised to ``train`` or ``test``; all other columns are as
    stored.  Older rows never make an image valid.  ``columns`` limits the
    output (and the shuffle) to the columns a job needs; ``image_id`` and
    ``ingested_at`` are always kept.  ``computed`` adds columns (see
    ``checked_images``).
    """
    out = valid_rows(checked_images(images, columns, computed))
    order = ["image_id"] + [c for c in IMAGE_COLUMNS if c in out.columns and c != "image_id"]
    return out.select(*order, *(computed or {}))


def validate_images(images: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(current valid images, quarantine with a reason per rejected id)."""
    checked = checked_images(images)
    return valid_rows(checked).select(*IMAGE_COLUMNS), quarantined_rows(checked)


def select_split(valid: DataFrame, split: str = "train") -> DataFrame:
    """Rows of one split; the parameter is trimmed and lower-cased first."""
    wanted = split.strip(" \t").lower()
    return valid.where(F.col("split") == F.lit(wanted))


def profile_images(valid: DataFrame) -> DataFrame:
    """Image counts per split, label and shape (null label is its own group)."""
    return (valid.groupBy("split", "label", "channels", "height", "width")
            .agg(F.count("*").alias("images")))


def to_tensor(valid: DataFrame) -> DataFrame:
    """Pixels scaled to [0, 1] as float, channel-first order kept."""
    return valid.select("image_id", "channels", "height", "width",
                        scaled_tensor("pixels").alias("tensor"))


def means_of(valid: DataFrame) -> Column:
    """The channel means of ``valid``'s images: its ``means`` column if it has one, else from the pixels."""
    return F.col("means") if "means" in valid.columns else channel_means_col()


def channel_means(valid: DataFrame) -> DataFrame:
    """Average of each scaled channel over all positions of the image."""
    return valid.select("image_id", means_of(valid).alias("means"))
