"""Checks and metrics over logits exported by scoring jobs.

``model_outputs`` holds one row per (model, image) scoring, with repeats and
rescorings.  The *current* output of a (model, image) pair is its latest
``scored_at`` row.  A current output is *valid* when it has exactly ten
finite logits and a label in 0..9.

Every metric is a per-row expression (prediction, hit, loss) summed by a
grouped aggregate, so results are exact and independent of partitioning, and
the partial aggregate keeps a hot model from concentrating raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pixelframe.functions.columns import (
    NUM_CLASSES, all_finite, argmax, cross_entropy, log_sum_exp)
from pixelframe.operators.dedup import latest_per_key

OUTPUT_COLUMNS = ["model_id", "image_id", "logits", "label", "scored_at"]
PROBLEMS = ["repeat", "superseded", "null_logits", "wrong_length", "not_finite",
            "bad_label", "orphan", "ok"]


def logits_ok() -> F.Column:
    lg = F.col("logits")
    return lg.isNotNull() & (F.size(lg) == NUM_CLASSES) & all_finite(lg)


def label_ok(label: str = "label") -> F.Column:
    return F.col(label).isNotNull() & F.col(label).between(0, NUM_CLASSES - 1)


def current_outputs(outputs: DataFrame) -> DataFrame:
    """The latest row of every (model_id, image_id)."""
    return latest_per_key(outputs.select(*OUTPUT_COLUMNS), ["model_id", "image_id"], "scored_at")


def scored_outputs(outputs: DataFrame) -> DataFrame:
    """Current outputs with ten finite logits (label unchecked), plus ``prediction``."""
    return (current_outputs(outputs).where(logits_ok())
            .withColumn("prediction", argmax("logits")))


def valid_outputs(outputs: DataFrame) -> DataFrame:
    """Current valid outputs: ten finite logits and a label in 0..9, plus ``prediction``."""
    return scored_outputs(outputs).where(label_ok())


def validate_model_outputs(outputs: DataFrame, image_ids: DataFrame) -> DataFrame:
    """Problem counts per model, each row counted under its first problem.

    ``image_ids`` is any DataFrame with an ``image_id`` column listing the
    images that exist.  Exact repeats collapse in one aggregation over whole
    rows; a second, over the distinct rows, finds the current row per key and
    carries the repeat counts, so every input is read once.
    """
    rows = outputs.select(*OUTPUT_COLUMNS)
    distinct = rows.groupBy(*OUTPUT_COLUMNS).agg(F.count("*").alias("__copies"))
    packed = F.struct("scored_at", "logits", "label")
    per_key = distinct.groupBy("model_id", "image_id").agg(
        F.count("*").alias("__versions"), F.sum(F.col("__copies") - 1).alias("__repeats"),
        F.max(packed).alias("__cur"))
    current = per_key.select(
        "model_id", "image_id", (F.col("__versions") - 1).alias("__superseded"), "__repeats",
        F.col("__cur.logits").alias("logits"), F.col("__cur.label").alias("label"))
    known = image_ids.select("image_id").distinct().withColumn("__exists", F.lit(True))
    current = current.join(known, "image_id", "left")
    lg = F.col("logits")
    problem = (F.when(lg.isNull(), "null_logits")
               .when(F.size(lg) != NUM_CLASSES, "wrong_length")
               .when(~all_finite(lg), "not_finite")
               .when(~label_ok(), "bad_label")
               .when(F.col("__exists").isNull(), "orphan")
               .otherwise("ok"))
    wide = current.groupBy("model_id").agg(
        F.sum("__repeats").alias("repeat"), F.sum("__superseded").alias("superseded"),
        *[F.count_if(problem == p).alias(p) for p in PROBLEMS[2:]])
    stacked = wide.select("model_id", F.explode(F.array(*[
        F.struct(F.lit(p).alias("problem"), F.coalesce(F.col(p), F.lit(0)).cast("bigint").alias("rows"))
        for p in PROBLEMS])).alias("__p"))
    return stacked.select("model_id", "__p.problem", "__p.rows").where(F.col("rows") > 0)


def quarantined_outputs(outputs: DataFrame) -> DataFrame:
    """Current rows with invalid logits or label, with the reason."""
    lg = F.col("logits")
    reason = (F.when(lg.isNull(), "null_logits")
              .when(F.size(lg) != NUM_CLASSES, "wrong_length")
              .when(~all_finite(lg), "not_finite")
              .when(~label_ok(), "bad_label"))
    return current_outputs(outputs).withColumn("reason", reason).where(F.col("reason").isNotNull())


def predict_class(scored: DataFrame) -> DataFrame:
    return scored.select("model_id", "image_id", "prediction")


def count_correct(valid: DataFrame) -> DataFrame:
    return valid.groupBy("model_id").agg(
        F.count("*").alias("scored"),
        F.count_if(F.col("prediction") == F.col("label")).alias("correct"))


def cross_entropy_by_model(valid: DataFrame) -> DataFrame:
    return valid.groupBy("model_id").agg(
        F.count("*").alias("rows"), F.avg(cross_entropy()).alias("mean_loss"))


def evaluate_metric(valid: DataFrame, images: DataFrame) -> DataFrame:
    """Accuracy and mean loss per model and split; both splits always appear.

    One aggregation per model computes both splits side by side, so the join
    of outputs and images is evaluated once.
    """
    joined = valid.join(images.select("image_id", "split"), "image_id")
    hit = F.col("prediction") == F.col("label")
    loss = cross_entropy()
    aggs = []
    for split in ("train", "test"):
        here = F.col("split") == split
        aggs += [F.count_if(here).alias(f"__rows_{split}"),
                 F.count_if(here & hit).alias(f"__correct_{split}"),
                 F.avg(F.when(here, loss)).alias(f"__loss_{split}")]
    wide = joined.groupBy("model_id").agg(*aggs)
    stacked = wide.select("model_id", F.explode(F.array(*[
        F.struct(F.lit(split).alias("split"),
                 F.col(f"__rows_{split}").cast("bigint").alias("rows"),
                 F.col(f"__correct_{split}").cast("bigint").alias("correct"),
                 F.col(f"__loss_{split}").alias("mean_loss"))
        for split in ("train", "test")])).alias("__s"))
    return stacked.select(
        "model_id", "__s.split", "__s.rows", "__s.correct",
        F.try_divide(F.col("__s.correct").cast("double"), F.col("__s.rows")).alias("accuracy"),
        "__s.mean_loss")


def per_class_accuracy(valid: DataFrame, class_names: DataFrame) -> DataFrame:
    agg = valid.groupBy("model_id", "label").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("prediction") == F.col("label")).alias("correct"))
    names = class_names.select(F.col("class_id").alias("label"), "name")
    return agg.join(names, "label", "left").select(
        "model_id", "label", "name", "rows", "correct",
        (F.col("correct") / F.col("rows")).alias("accuracy"))


def confusion_matrix(valid: DataFrame) -> DataFrame:
    return valid.groupBy("model_id", "label", "prediction").agg(F.count("*").alias("rows"))


def top_k_accuracy(valid: DataFrame, ks=(1, 3, 5)) -> DataFrame:
    """Share of rows whose label is among the k highest logits (ties favour the label)."""
    above = F.size(F.filter("logits", lambda z: z > F.get(F.col("logits"), F.col("label"))))
    ranked = valid.select("model_id", above.alias("__above"))
    agg = ranked.groupBy("model_id").agg(
        F.count("*").alias("rows"),
        *[F.count_if(F.col("__above") < k).alias(f"__hits{k}") for k in ks])
    stacked = agg.select("model_id", "rows", F.explode(F.array(*[
        F.struct(F.lit(k).alias("k"), F.col(f"__hits{k}").alias("hits")) for k in ks])).alias("__k"))
    return stacked.select("model_id", F.col("__k.k").alias("k"), "rows",
                          F.col("__k.hits").alias("hits"),
                          (F.col("__k.hits") / F.col("rows")).alias("accuracy"))


def misclassified_images(valid: DataFrame, n: int = 20) -> DataFrame:
    """Each model's n wrongly predicted images with the highest loss.

    The ``row_number() <= n`` filter lets Spark insert a map-side group limit
    before the shuffle, so only n candidates per model and partition move.
    """
    wrong = valid.where(F.col("prediction") != F.col("label")).select(
        "model_id", "image_id", "label", "prediction", cross_entropy().alias("loss"))
    order = Window.partitionBy("model_id").orderBy(F.col("loss").desc(), F.col("image_id").asc())
    ranked = wrong.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return ranked.select("model_id", F.col("rank").cast("int").alias("rank"), "image_id",
                         "label", "prediction", "loss")


def model_agreement(valid: DataFrame, model_a: str = "ext-a", model_b: str = "ext-b") -> DataFrame:
    """Agreement and correctness of two models on the images both scored.

    One grouping by image puts both models' outputs side by side, so the
    current outputs are computed once.
    """
    pair = valid.where(F.col("model_id").isin(model_a, model_b))
    out = F.struct("prediction", "label")
    both = pair.groupBy("image_id").agg(
        F.max(F.when(F.col("model_id") == model_a, out)).alias("__a"),
        F.max(F.when(F.col("model_id") == model_b, out)).alias("__b"))
    both = both.where(F.col("__a").isNotNull() & F.col("__b").isNotNull()).select(
        F.col("__a.prediction").alias("pa"), F.col("__a.label").alias("la"),
        F.col("__b.prediction").alias("pb"), F.col("__b.label").alias("lb"))
    same_label = F.col("la") == F.col("lb")
    ca = F.col("pa") == F.col("la")
    cb = F.col("pb") == F.col("la")
    agg = both.agg(
        F.count("*").alias("images"),
        F.count_if(F.col("pa") == F.col("pb")).alias("agree"),
        F.count_if(same_label).alias("labelled"),
        F.count_if(same_label & ca & cb).alias("both_correct"),
        F.count_if(same_label & ca & ~cb).alias("only_a_correct"),
        F.count_if(same_label & ~ca & cb).alias("only_b_correct"),
        F.count_if(same_label & ~ca & ~cb).alias("neither_correct"))
    return agg.select(F.lit(model_a).alias("model_a"), F.lit(model_b).alias("model_b"), "*")


def against_current_labels(scored: DataFrame, images: DataFrame) -> DataFrame:
    """Scored outputs joined to current valid labelled images."""
    labelled = images.where(F.col("label").isNotNull()).select(
        "image_id", F.col("label").alias("image_label"), "source")
    return scored.join(labelled, "image_id")


def evaluate_with_current_labels(scored: DataFrame, images: DataFrame) -> DataFrame:
    joined = against_current_labels(scored, images)
    agg = joined.groupBy("model_id").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("label").isNull() | (F.col("label") != F.col("image_label")))
        .alias("relabelled"),
        F.count_if(F.col("prediction") == F.col("image_label")).alias("correct"))
    return agg.withColumn("accuracy", F.col("correct") / F.col("rows"))


def accuracy_by_source(scored: DataFrame, images: DataFrame) -> DataFrame:
    joined = against_current_labels(scored, images)
    agg = joined.groupBy("model_id", "source").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("prediction") == F.col("image_label")).alias("correct"))
    return agg.withColumn("accuracy", F.col("correct") / F.col("rows"))


def rescore_drift(outputs: DataFrame) -> DataFrame:
    """How much a model's output moves when the same image is scored again.

    Among rows with ten finite logits (exact repeats once), every (model,
    image) scored at least twice compares its earliest and latest scoring.
    Per model: rescored images, prediction flips, and the mean and largest
    absolute logit shift (mean over the ten logits of |latest - earliest|).
    """
    rows = outputs.select(*OUTPUT_COLUMNS).where(logits_ok()).dropDuplicates(
        ["model_id", "image_id", "scored_at", "logits"])
    packed = F.struct("scored_at", "logits")
    pairs = rows.groupBy("model_id", "image_id").agg(
        F.count("*").alias("__n"), F.min(packed).alias("__first"), F.max(packed).alias("__last"))
    pairs = pairs.where(F.col("__n") >= 2).select(
        "model_id",
        (argmax("__first.logits") != argmax("__last.logits")).alias("__flip"),
        (F.aggregate(F.zip_with("__first.logits", "__last.logits", lambda a, b: F.abs(b - a)),
                     F.lit(0.0), lambda s, d: s + d) / NUM_CLASSES).alias("__shift"))
    return pairs.groupBy("model_id").agg(
        F.count("*").alias("rescored_images"),
        F.count_if("__flip").alias("prediction_flips"),
        F.avg("__shift").alias("mean_abs_logit_shift"),
        F.max("__shift").alias("max_abs_logit_shift"))


def suspect_labels(scored: DataFrame, images: DataFrame, confidence: float = 0.5) -> DataFrame:
    """Per upload source: labelled images whose label the models confidently dispute.

    An image is a suspect when at least two models scored it (current outputs
    with ten finite logits) and all of them predict the same class, different
    from the image's current label, each with softmax probability of at least
    ``confidence`` (by default 0.5: the predicted class outweighs all others
    together).
    """
    prob = F.exp(F.array_max("logits") - log_sum_exp("logits"))
    per_output = scored.select("image_id", "prediction", prob.alias("__p"))
    labelled = images.where(F.col("label").isNotNull()).select("image_id", "label", "source")
    per_image = per_output.join(labelled, "image_id").groupBy("image_id", "source", "label").agg(
        F.count("*").alias("__models"), F.min("prediction").alias("__lo"),
        F.max("prediction").alias("__hi"), F.min("__p").alias("__conf"))
    suspect = ((F.col("__models") >= 2) & (F.col("__lo") == F.col("__hi"))
               & (F.col("__lo") != F.col("label")) & (F.col("__conf") >= confidence))
    return per_image.groupBy("source").agg(
        F.count("*").alias("images"), F.count_if(suspect).alias("suspects")).withColumn(
        "suspect_share", F.col("suspects") / F.col("images"))
