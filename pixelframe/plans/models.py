"""Named jobs that apply stored models to the image table."""

from __future__ import annotations

import posixpath

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelframe.functions import network
from pixelframe.operators import adaptation, evaluation, neighbours, scoring, variants
from pixelframe.plans.common import VALID_IMAGES_SQL, image_means, labelled_train, valid_images
from pixelframe.plans.records import add_uploads
from pixelframe.session import cut_lineage, shared_dir
from pixelframe.sources import tables


def _model(spark, tables_dir, model_id):
    return scoring.load_model(tables.model_params(spark, tables_dir), model_id)


def _model_inputs(spark, tables_dir, params):
    """Images as the model needs them: a model without blocks only reads channel means."""
    return (valid_images if network.block_numbers(params) else image_means)(spark, tables_dir)


def branch_gates(spark: SparkSession, tables_dir: str, model_id: str = "mdl-narrow-16") -> DataFrame:
    return scoring.branch_gates(image_means(spark, tables_dir), _model(spark, tables_dir, model_id))


def head_logits(spark: SparkSession, tables_dir: str, model_id: str = "mdl-head-rgb") -> DataFrame:
    return scoring.head_logits(image_means(spark, tables_dir), _model(spark, tables_dir, model_id))


def block_features(spark: SparkSession, tables_dir: str, model_id: str = "mdl-narrow-16") -> DataFrame:
    return scoring.block_features(valid_images(spark, tables_dir), _model(spark, tables_dir, model_id))


def score_images(spark: SparkSession, tables_dir: str, model_id: str = "mdl-narrow-16",
                 out_dir: str | None = None) -> DataFrame:
    """Score every current valid image and write the predictions table."""
    out_dir = out_dir or shared_dir(spark, "score_images", unique=True)
    params = _model(spark, tables_dir, model_id)
    scored = scoring.score_images(_model_inputs(spark, tables_dir, params), params)
    path = posixpath.join(out_dir, "predictions")
    scored.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def image_features(spark: SparkSession, tables_dir: str, model_id: str = "mdl-narrow-16",
                   out_dir: str | None = None) -> DataFrame:
    """Extract a feature vector per image and write the feature table."""
    out_dir = out_dir or shared_dir(spark, "image_features", unique=True)
    params = _model(spark, tables_dir, model_id)
    feats = scoring.image_features(_model_inputs(spark, tables_dir, params), params)
    path = posixpath.join(out_dir, "features")
    feats.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def evaluate_model(spark: SparkSession, tables_dir: str, model_id: str = "mdl-head-rgb") -> DataFrame:
    params = _model(spark, tables_dir, model_id)
    return scoring.evaluate_scored(scoring.score_images(_model_inputs(spark, tables_dir, params), params))


def evaluate_own_model(spark: SparkSession, tables_dir: str, model: evaluation.Model | None = None,
                       metrics: dict[str, evaluation.Metric] | None = None) -> DataFrame:
    """Evaluate the caller's model and metrics on the labelled images of both splits.

    See ``operators.evaluation`` for what they look like.  The default model
    compares an image's mean colour with each class's, the default metrics are
    correct predictions and cross-entropy.
    """
    if model is not None:
        return evaluation.evaluate_own_model(valid_images(spark, tables_dir), model, metrics)
    means = cut_lineage(image_means(spark, tables_dir))  # a few numbers per image, for the centres and the evaluation
    train = means.where((F.col("split") == "train") & F.col("label").isNotNull())
    return evaluation.evaluate_own_model(means, evaluation.nearest_colour(train), metrics)


def _labelled_test(spark: SparkSession, tables_dir: str, params: dict[str, np.ndarray]) -> DataFrame:
    images = valid_images(spark, tables_dir, ["split", "label", "height", "width", "pixels"]).where(
        (F.col("split") == "test") & F.col("label").isNotNull())
    scoring.check_sides(images, params)
    return images


def branch_ablation(spark: SparkSession, tables_dir: str, model_id: str = "mdl-narrow-16") -> DataFrame:
    """How a stored model does on the test images with each branch switched off."""
    params = _model(spark, tables_dir, model_id)
    return variants.branch_ablation(_labelled_test(spark, tables_dir, params), params)


def color_robustness(spark: SparkSession, tables_dir: str, model_id: str = "mdl-head-rgb",
                     strengths: dict[str, float] | None = None) -> DataFrame:
    """How a stored model does on test images changed as far as training may change them."""
    params = _model(spark, tables_dir, model_id)
    return variants.color_robustness(_labelled_test(spark, tables_dir, params), params, strengths)


def adapt_model(spark: SparkSession, tables_dir: str, model_id: str = "mdl-narrow-16", out_dir: str | None = None,
                new_id: str | None = None) -> DataFrame:
    """Fit a stored model to the current train images; its convolutions and gates stay.

    Batch-norm statistics are refreshed, then the output layer is fitted anew.  The
    result is written to ``out_dir/model`` as ``model_params`` rows under ``new_id``
    (by default the folder's name behind the old id).
    """
    out_dir = out_dir or shared_dir(spark, "adapt_model", unique=True)
    new_id = new_id or f"{model_id}-{posixpath.basename(out_dir.rstrip('/'))}"
    params = _model(spark, tables_dir, model_id)
    if network.block_numbers(params):
        train = cut_lineage(labelled_train(spark, tables_dir, ["height", "width", "pixels"]))  # each block reads it again
    else:
        train = image_means(spark, tables_dir).where((F.col("split") == "train") & F.col("label").isNotNull())
    return _written(spark, adapted(params, train), new_id, posixpath.join(out_dir, "model")).select("name", "shape", "values")


def _written(spark: SparkSession, params: dict[str, np.ndarray], model_id: str, path: str) -> DataFrame:
    """Write ``params`` as ``model_params`` rows."""
    rows = [(model_id, name, list(value.shape), value.ravel().tolist()) for name, value in params.items()]
    spark.createDataFrame(rows, "model_id string, name string, shape array<int>, values array<double>").write.parquet(path)
    return spark.read.parquet(path)


def adapted(params: dict[str, np.ndarray], train: DataFrame) -> dict[str, np.ndarray]:
    """``params`` fitted to the labelled images ``train``."""
    blocks = network.block_numbers(params)
    if blocks:
        scoring.check_sides(train, params)
    for b in blocks[:-1]:
        params = adaptation.refresh_block(train, params, b)
    if blocks:  # the last block's input is small, and read twice
        inputs = cut_lineage(adaptation.block_inputs(train, params, blocks[-1])) if len(blocks) > 1 else train
        params = adaptation.refresh_block(inputs, params, blocks[-1])
    if len(blocks) > 1:
        features = cut_lineage(adaptation.block_means(inputs, params, blocks[-1]))
    else:
        features = cut_lineage(scoring.image_features(train, params, ("label",)))
    head = adaptation.solve_head(features, *params["head.weight"].shape)
    return params if head is None else {**params, "head.weight": head[:, :-1], "head.bias": head[:, -1]}


def refresh_model(spark: SparkSession, tables_dir: str, model_id: str = "mdl-narrow-16", out_dir: str | None = None) -> DataFrame:
    """Fit a stored model to the train images and the landed uploads; publish it only if it gets better.

    Writes the merged image table (``images``), the candidate's parameters under a
    new id (``model``) and the id that is published (``published``) to ``out_dir``.
    The stored model stays as it is, and stays published unless the candidate is
    right on more of the labelled test images.
    """
    out_dir = out_dir or shared_dir(spark, "refresh_model", unique=True)
    new_id = f"{model_id}-{posixpath.basename(out_dir.rstrip('/'))}"
    labelled = add_uploads(spark, tables_dir, "train", out_dir=out_dir).where(F.col("label").isNotNull())
    train, test = (labelled.where(F.col("split") == split) for split in ("train", "test"))
    stored = _model(spark, tables_dir, model_id)
    scoring.check_sides(test, stored)
    candidate = adapted(stored, train)
    _written(spark, candidate, new_id, posixpath.join(out_dir, "model"))
    images = train.count()
    results = [scoring.evaluate_scored(scoring.score_images(test, params)).where("split = 'test'").first()
               for params in (stored, candidate)]
    better = results[1].correct > results[0].correct
    spark.createDataFrame([(new_id if better else model_id,)], "model_id string").write.parquet(posixpath.join(out_dir, "published"))
    return spark.createDataFrame(
        [(version, images, r.images, r.accuracy, r.mean_loss, better == (version == "candidate"))
         for version, r in zip(("stored", "candidate"), results)],
        "version string, train_images bigint, test_images bigint, accuracy double, mean_loss double, published boolean")


def explain_mistakes(spark: SparkSession, tables_dir: str, model_id: str = "mdl-head-rgb", k: int = 5) -> DataFrame:
    """For each wrongly classified test image, the ``k`` train images that look most alike to the model."""
    params = _model(spark, tables_dir, model_id)
    images = _model_inputs(spark, tables_dir, params).where(F.col("label").isNotNull())
    seen = ("height", "width", "pixels") if network.block_numbers(params) else ("means",)
    scoring.check_sides(images, params)
    wrong = cut_lineage(scoring.score_images(images.where(F.col("split") == "test"), params, seen).where(
        F.col("prediction") != F.col("label")).drop("logits"))
    near = neighbours.nearest_rows(scoring.image_features(wrong, params), scoring.image_features(
        images.where(F.col("split") == "train"), params, ("label",)), k)
    return near.join(wrong.select("image_id", "label", "prediction"), "image_id").select(
        "image_id", "label", "prediction", "rank", F.col("near_id").alias("train_image_id"),
        F.col("near_label").alias("train_label"), "distance")


def count_parameters(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Arrays, parameters, trainable parameters and blocks per stored model.

    Arrays whose values length differs from the product of their shape are
    written to ``out_dir/invalid_arrays`` (and still counted by length).
    """
    out_dir = out_dir or shared_dir(spark, "count_parameters", unique=True)
    params = tables.model_params(spark, tables_dir)
    scoring.invalid_parameter_arrays(params).write.parquet(posixpath.join(out_dir, "invalid_arrays"))
    return scoring.count_parameters(params)


# Reference SQL (DuckDB dialect).  Weights are read from model_params.

MEANS_SQL = f"""{VALID_IMAGES_SQL},
means AS (
  SELECT image_id, split, label,
         list_transform(range(3), lambda c:
           list_sum(list_slice(pixels, c * height * width + 1, (c + 1) * height * width))::DOUBLE
           / (height * width * 255.0)) AS m
  FROM valid
)"""

HEAD_LOGITS_SQL = f"""WITH {MEANS_SQL},
w AS (SELECT values AS hw FROM model_params WHERE model_id = 'mdl-head-rgb' AND name = 'head.weight' LIMIT 1),
b AS (SELECT values AS hb FROM model_params WHERE model_id = 'mdl-head-rgb' AND name = 'head.bias' LIMIT 1)
SELECT image_id,
       list_transform(range(10), lambda k:
         hw[3 * k + 1] * m[1] + hw[3 * k + 2] * m[2] + hw[3 * k + 3] * m[3] + hb[k + 1]) AS logits
FROM means, w, b"""

BRANCH_GATES_SQL = f"""WITH {MEANS_SQL},
w AS (SELECT values AS gw FROM model_params WHERE model_id = 'mdl-narrow-16' AND name = 'block1.gate.weight' LIMIT 1),
b AS (SELECT values AS gb FROM model_params WHERE model_id = 'mdl-narrow-16' AND name = 'block1.gate.bias' LIMIT 1)
SELECT image_id,
       list_transform(range(len(gb)), lambda l:
         1.0 / (1.0 + exp(-(gw[3 * l + 1] * m[1] + gw[3 * l + 2] * m[2] + gw[3 * l + 3] * m[3] + gb[l + 1])))) AS gates
FROM means, w, b"""

EVALUATE_MODEL_SQL = f"""WITH {MEANS_SQL},
w AS (SELECT values AS hw FROM model_params WHERE model_id = 'mdl-head-rgb' AND name = 'head.weight' LIMIT 1),
b AS (SELECT values AS hb FROM model_params WHERE model_id = 'mdl-head-rgb' AND name = 'head.bias' LIMIT 1),
lg AS (
  SELECT split, label,
         list_transform(range(10), lambda k:
           hw[3 * k + 1] * m[1] + hw[3 * k + 2] * m[2] + hw[3 * k + 3] * m[3] + hb[k + 1]) AS logits
  FROM means, w, b
),
sc AS (
  SELECT split, label, logits,
         (list_position(logits, list_max(logits)) - 1) AS prediction,
         list_max(logits) + ln(list_sum(list_transform(logits, lambda z: exp(z - list_max(logits)))))
           - logits[label + 1] AS loss
  FROM lg WHERE label IS NOT NULL
),
s AS (SELECT unnest(['train', 'test']) AS split),
agg AS (SELECT split, count(*) AS images, count(*) FILTER (WHERE prediction = label) AS correct,
               avg(loss) AS mean_loss FROM sc GROUP BY split)
SELECT s.split, coalesce(a.images, 0)::BIGINT AS images, coalesce(a.correct, 0)::BIGINT AS correct,
       a.correct / a.images AS accuracy, a.mean_loss
FROM s LEFT JOIN agg a USING (split)"""

EVALUATE_OWN_MODEL_SQL = f"""WITH {MEANS_SQL},
c AS (SELECT label AS k, avg(m[1]) AS r, avg(m[2]) AS g, avg(m[3]) AS b
      FROM means WHERE split = 'train' AND label IS NOT NULL GROUP BY label),
centres AS (SELECT list([coalesce(r, 0.5), coalesce(g, 0.5), coalesce(b, 0.5)] ORDER BY t.k) AS cs
            FROM range(10) t(k) LEFT JOIN c USING (k)),
lg AS (
  SELECT split, label, list_transform(cs, lambda c:
           -((m[1] - c[1]) ** 2 + (m[2] - c[2]) ** 2 + (m[3] - c[3]) ** 2)) AS z
  FROM means, centres WHERE label IS NOT NULL
),
v AS (
  SELECT split, unnest([
    {{'metric': 'correct', 'value': (list_position(z, list_max(z)) - 1 = label)::INTEGER::DOUBLE}},
    {{'metric': 'cross_entropy', 'value': ln(list_sum(list_transform(z, lambda x: exp(x)))) - z[label + 1]}}], recursive := true)
  FROM lg
),
s AS (SELECT * FROM (VALUES ('train'), ('test')) a(split), (VALUES ('correct'), ('cross_entropy')) b(metric)),
agg AS (SELECT split, metric, count(*) AS images, sum(value) AS total FROM v GROUP BY ALL)
SELECT split, metric, coalesce(images, 0)::BIGINT AS images, coalesce(total, 0)::DOUBLE AS total, total / images AS average
FROM s LEFT JOIN agg USING (split, metric)"""

COUNT_PARAMETERS_SQL = """WITH p AS (SELECT DISTINCT ON (model_id, name) * FROM model_params)
SELECT model_id, count(*)::BIGINT AS arrays, sum(len(values))::BIGINT AS parameters,
       sum(CASE WHEN name LIKE '%running_mean' OR name LIKE '%running_var' THEN 0
                ELSE len(values) END)::BIGINT AS trainable,
       count(DISTINCT regexp_extract(name, '^block(\\d+)\\.', 1))
         FILTER (WHERE regexp_extract(name, '^block(\\d+)\\.', 1) <> '')::INTEGER AS blocks
FROM p GROUP BY model_id"""

# For the default model, whose features are the channel means.
EXPLAIN_MISTAKES_SQL = f"""WITH {MEANS_SQL},
w AS (SELECT values AS hw FROM model_params WHERE model_id = 'mdl-head-rgb' AND name = 'head.weight' LIMIT 1),
b AS (SELECT values AS hb FROM model_params WHERE model_id = 'mdl-head-rgb' AND name = 'head.bias' LIMIT 1),
lg AS (
  SELECT image_id, label, m, list_transform(range(10), lambda k:
           hw[3 * k + 1] * m[1] + hw[3 * k + 2] * m[2] + hw[3 * k + 3] * m[3] + hb[k + 1]) AS z
  FROM means, w, b WHERE split = 'test' AND label IS NOT NULL
),
wrong AS (SELECT image_id, label, m, (list_position(z, list_max(z)) - 1)::INTEGER AS prediction FROM lg
          WHERE list_position(z, list_max(z)) - 1 <> label),
pairs AS (
  SELECT a.image_id, a.label, a.prediction, t.image_id AS train_image_id, t.label AS train_label,
         sqrt((a.m[1] - t.m[1]) ** 2 + (a.m[2] - t.m[2]) ** 2 + (a.m[3] - t.m[3]) ** 2) AS distance
  FROM wrong a, means t WHERE t.split = 'train' AND t.label IS NOT NULL
)
SELECT image_id, label, prediction, row_number() OVER (PARTITION BY image_id ORDER BY distance, train_image_id)::INTEGER AS rank,
       train_image_id, train_label, distance
FROM pairs QUALIFY rank <= 5"""
