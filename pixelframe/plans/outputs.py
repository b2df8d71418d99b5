"""Named jobs over exported logits (``model_outputs``)."""

from __future__ import annotations

import posixpath

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from pixelframe.operators import blending, calibration
from pixelframe.operators import outputs as o
from pixelframe.plans.common import VALID_IMAGES_SQL, valid_images
from pixelframe.session import cut_lineage, shared_dir
from pixelframe.sources import tables


def _outputs(spark, tables_dir):
    return tables.model_outputs(spark, tables_dir)


def validate_model_outputs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count problems per model; write current rows that are invalid to ``out_dir/quarantine``."""
    out_dir = out_dir or shared_dir(spark, "validate_model_outputs", unique=True)
    o.quarantined_outputs(_outputs(spark, tables_dir)).write.parquet(posixpath.join(out_dir, "quarantine"))
    return o.validate_model_outputs(_outputs(spark, tables_dir),
                                    tables.images(spark, tables_dir).select("image_id"))


def predict_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    return o.predict_class(o.scored_outputs(_outputs(spark, tables_dir)))


def count_correct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return o.count_correct(o.valid_outputs(_outputs(spark, tables_dir)))


def cross_entropy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return o.cross_entropy_by_model(o.valid_outputs(_outputs(spark, tables_dir)))


def evaluate_metric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return o.evaluate_metric(o.valid_outputs(_outputs(spark, tables_dir)),
                             valid_images(spark, tables_dir, ["split"]))


def calibrate_outputs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit a temperature per model on train images and report its effect on test images.

    Also writes every counted output with its calibrated class probabilities to ``out_dir``.
    """
    out_dir = out_dir or shared_dir(spark, "calibrate_outputs", unique=True)
    rows = cut_lineage(o.valid_outputs(_outputs(spark, tables_dir)).join(
        valid_images(spark, tables_dir, ["split"]).select("image_id", "split"), "image_id"))
    done = calibration.calibrated(rows, calibration.fit_temperatures(rows))
    done.write.parquet(out_dir)
    return calibration.calibration_report(spark.read.schema(done.schema).parquet(out_dir))


def blend_outputs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit a weight per model on train images and report the blend on test images.

    Counts labelled images that every model scored.  Also writes the blended class
    values of each of them to ``out_dir``.  Returns no rows without such images.
    """
    out_dir = out_dir or shared_dir(spark, "blend_outputs", unique=True)
    labelled = valid_images(spark, tables_dir, ["label", "split"]).where("label IS NOT NULL")
    names, rows = blending.stacked(o.scored_outputs(_outputs(spark, tables_dir)).select(
        "model_id", "image_id", "logits").join(labelled, "image_id"))
    rows = cut_lineage(rows)
    weights = blending.fit_weights(rows.where("split = 'train'"), len(names)) if names else np.ones(1)
    rows.select("image_id", "split", "label", blending.blended(weights).alias("values")).write.parquet(out_dir)
    report = blending.blend_report(rows, names or ["none"], weights)
    return report.where("false") if rows.isEmpty() else report


def per_class_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return o.per_class_accuracy(o.valid_outputs(_outputs(spark, tables_dir)),
                                tables.class_names(spark, tables_dir))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return o.confusion_matrix(o.valid_outputs(_outputs(spark, tables_dir)))


def top_k_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return o.top_k_accuracy(o.valid_outputs(_outputs(spark, tables_dir)))


def misclassified_images(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    return o.misclassified_images(o.valid_outputs(_outputs(spark, tables_dir)), n)


def model_agreement(spark: SparkSession, tables_dir: str, model_a: str = "ext-a",
                    model_b: str = "ext-b") -> DataFrame:
    return o.model_agreement(o.valid_outputs(_outputs(spark, tables_dir)), model_a, model_b)


def evaluate_with_current_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return o.evaluate_with_current_labels(o.scored_outputs(_outputs(spark, tables_dir)),
                                          valid_images(spark, tables_dir, ["label", "source"]))


def accuracy_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return o.accuracy_by_source(o.scored_outputs(_outputs(spark, tables_dir)),
                                valid_images(spark, tables_dir, ["label", "source"]))


# Reference SQL (DuckDB dialect).

CURRENT_OUTPUTS_SQL = """
cur_out AS (
  SELECT model_id, image_id, logits, label, scored_at FROM model_outputs
  QUALIFY row_number() OVER (PARTITION BY model_id, image_id ORDER BY scored_at DESC) = 1
),
scored AS (
  SELECT *, (list_position(logits, list_max(logits)) - 1)::INTEGER AS prediction
  FROM cur_out
  WHERE logits IS NOT NULL AND len(logits) = 10
    AND len(list_filter(logits, lambda z: z IS NULL OR isnan(z) OR isinf(z))) = 0
),
vout AS (SELECT * FROM scored WHERE label BETWEEN 0 AND 9),
lossy AS (
  SELECT *, list_max(logits) + ln(list_sum(list_transform(logits, lambda z: exp(z - list_max(logits)))))
            - logits[label + 1] AS loss
  FROM vout
)"""

VALIDATE_MODEL_OUTPUTS_SQL = """WITH
d AS (SELECT model_id, image_id, logits, label, scored_at, count(*) AS copies
      FROM model_outputs GROUP BY ALL),
rep AS (SELECT model_id, sum(copies - 1) AS n FROM d GROUP BY model_id),
k AS (
  SELECT model_id, image_id, logits, label, count(*) OVER (PARTITION BY model_id, image_id) - 1 AS sup
  FROM d QUALIFY row_number() OVER (PARTITION BY model_id, image_id ORDER BY scored_at DESC) = 1
),
p AS (
  SELECT model_id, sup,
         CASE WHEN logits IS NULL THEN 'null_logits'
              WHEN len(logits) <> 10 THEN 'wrong_length'
              WHEN len(list_filter(logits, lambda z: z IS NULL OR isnan(z) OR isinf(z))) > 0 THEN 'not_finite'
              WHEN label IS NULL OR label NOT BETWEEN 0 AND 9 THEN 'bad_label'
              WHEN image_id NOT IN (SELECT image_id FROM images) THEN 'orphan'
              ELSE 'ok' END AS problem
  FROM k
),
counts AS (
  SELECT model_id, 'repeat' AS problem, n AS rows FROM rep
  UNION ALL SELECT model_id, 'superseded', sum(sup) FROM p GROUP BY model_id
  UNION ALL SELECT model_id, problem, count(*) FROM p GROUP BY model_id, problem
)
SELECT model_id, problem, rows::BIGINT AS rows FROM counts WHERE rows > 0"""

PREDICT_CLASS_SQL = f"WITH {CURRENT_OUTPUTS_SQL} SELECT model_id, image_id, prediction FROM scored"

COUNT_CORRECT_SQL = f"""WITH {CURRENT_OUTPUTS_SQL}
SELECT model_id, count(*)::BIGINT AS scored,
       count(*) FILTER (WHERE prediction = label)::BIGINT AS correct
FROM vout GROUP BY model_id"""

CROSS_ENTROPY_SQL = f"""WITH {CURRENT_OUTPUTS_SQL}
SELECT model_id, count(*)::BIGINT AS rows, avg(loss) AS mean_loss FROM lossy GROUP BY model_id"""

EVALUATE_METRIC_SQL = f"""WITH {VALID_IMAGES_SQL}, {CURRENT_OUTPUTS_SQL},
j AS (SELECT l.*, v.split FROM lossy l JOIN valid v USING (image_id)),
grid AS (SELECT DISTINCT model_id, s.split FROM j,
         (SELECT unnest(['train', 'test']) AS split) s),
agg AS (SELECT model_id, split, count(*) AS rows,
               count(*) FILTER (WHERE prediction = label) AS correct, avg(loss) AS mean_loss
        FROM j GROUP BY ALL)
SELECT g.model_id, g.split, coalesce(a.rows, 0)::BIGINT AS rows,
       coalesce(a.correct, 0)::BIGINT AS correct, a.correct / a.rows AS accuracy, a.mean_loss
FROM grid g LEFT JOIN agg a USING (model_id, split)"""

PER_CLASS_ACCURACY_SQL = f"""WITH {CURRENT_OUTPUTS_SQL}
SELECT v.model_id, v.label, c.name, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE prediction = label)::BIGINT AS correct,
       count(*) FILTER (WHERE prediction = label) / count(*) AS accuracy
FROM vout v LEFT JOIN class_names c ON c.class_id = v.label
GROUP BY v.model_id, v.label, c.name"""

CONFUSION_MATRIX_SQL = f"""WITH {CURRENT_OUTPUTS_SQL}
SELECT model_id, label, prediction, count(*)::BIGINT AS rows FROM vout GROUP BY ALL"""

TOP_K_ACCURACY_SQL = f"""WITH {CURRENT_OUTPUTS_SQL},
a AS (SELECT model_id, len(list_filter(logits, lambda z: z > logits[label + 1])) AS above FROM vout),
ks AS (SELECT unnest([1, 3, 5]) AS k)
SELECT model_id, k::INTEGER AS k, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE above < k)::BIGINT AS hits,
       count(*) FILTER (WHERE above < k) / count(*) AS accuracy
FROM a, ks GROUP BY model_id, k"""

MISCLASSIFIED_IMAGES_SQL = f"""WITH {CURRENT_OUTPUTS_SQL},
r AS (SELECT model_id, image_id, label, prediction, loss,
             row_number() OVER (PARTITION BY model_id ORDER BY loss DESC, image_id) AS rank
      FROM lossy WHERE prediction <> label)
SELECT model_id, rank::INTEGER AS rank, image_id, label, prediction, loss FROM r WHERE rank <= 20"""

MODEL_AGREEMENT_SQL = f"""WITH {CURRENT_OUTPUTS_SQL},
j AS (SELECT a.prediction AS pa, a.label AS la, b.prediction AS pb, b.label AS lb
      FROM vout a JOIN vout b ON a.image_id = b.image_id
      WHERE a.model_id = 'ext-a' AND b.model_id = 'ext-b')
SELECT 'ext-a' AS model_a, 'ext-b' AS model_b, count(*)::BIGINT AS images,
       count(*) FILTER (WHERE pa = pb)::BIGINT AS agree,
       count(*) FILTER (WHERE la = lb)::BIGINT AS labelled,
       count(*) FILTER (WHERE la = lb AND pa = la AND pb = la)::BIGINT AS both_correct,
       count(*) FILTER (WHERE la = lb AND pa = la AND pb <> la)::BIGINT AS only_a_correct,
       count(*) FILTER (WHERE la = lb AND pa <> la AND pb = la)::BIGINT AS only_b_correct,
       count(*) FILTER (WHERE la = lb AND pa <> la AND pb <> la)::BIGINT AS neither_correct
FROM j"""

EVALUATE_WITH_CURRENT_LABELS_SQL = f"""WITH {VALID_IMAGES_SQL}, {CURRENT_OUTPUTS_SQL}
SELECT s.model_id, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE s.label IS NULL OR s.label <> v.label)::BIGINT AS relabelled,
       count(*) FILTER (WHERE s.prediction = v.label)::BIGINT AS correct,
       count(*) FILTER (WHERE s.prediction = v.label) / count(*) AS accuracy
FROM scored s JOIN valid v USING (image_id) WHERE v.label IS NOT NULL
GROUP BY s.model_id"""

ACCURACY_BY_SOURCE_SQL = f"""WITH {VALID_IMAGES_SQL}, {CURRENT_OUTPUTS_SQL}
SELECT s.model_id, v.source, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE s.prediction = v.label)::BIGINT AS correct,
       count(*) FILTER (WHERE s.prediction = v.label) / count(*) AS accuracy
FROM scored s JOIN valid v USING (image_id) WHERE v.label IS NOT NULL
GROUP BY s.model_id, v.source"""


def rescore_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model: images scored more than once, prediction flips and logit shift."""
    return o.rescore_drift(_outputs(spark, tables_dir))


RESCORE_DRIFT_SQL = """WITH
ok AS (
  SELECT DISTINCT model_id, image_id, scored_at, logits FROM model_outputs
  WHERE logits IS NOT NULL AND len(logits) = 10
    AND len(list_filter(logits, lambda z: z IS NULL OR isnan(z) OR isinf(z))) = 0
),
pairs AS (
  SELECT model_id, image_id, count(*) AS n,
         arg_min(logits, scored_at) AS first_logits, arg_max(logits, scored_at) AS last_logits
  FROM ok GROUP BY model_id, image_id HAVING count(*) >= 2
),
d AS (
  SELECT model_id,
         list_position(first_logits, list_max(first_logits))
           <> list_position(last_logits, list_max(last_logits)) AS flip,
         list_sum(list_transform(range(10), lambda k: abs(last_logits[k + 1] - first_logits[k + 1]))) / 10.0 AS shift
  FROM pairs
)
SELECT model_id, count(*)::BIGINT AS rescored_images, count(*) FILTER (WHERE flip)::BIGINT AS prediction_flips,
       avg(shift) AS mean_abs_logit_shift, max(shift) AS max_abs_logit_shift
FROM d GROUP BY model_id"""


def suspect_labels(spark: SparkSession, tables_dir: str, confidence: float = 0.5) -> DataFrame:
    """Per upload source: labelled images the models confidently agree are mislabelled."""
    return o.suspect_labels(o.scored_outputs(_outputs(spark, tables_dir)),
                            valid_images(spark, tables_dir, ["label", "source"]), confidence)


SUSPECT_LABELS_SQL = f"""WITH {VALID_IMAGES_SQL}, {CURRENT_OUTPUTS_SQL},
per_output AS (
  SELECT image_id, prediction,
         exp(list_max(logits) - (list_max(logits) + ln(list_sum(list_transform(logits,
             lambda z: exp(z - list_max(logits))))))) AS p
  FROM scored
),
per_image AS (
  SELECT v.image_id, v.source, v.label, count(*) AS models, min(o.prediction) AS lo,
         max(o.prediction) AS hi, min(o.p) AS conf
  FROM per_output o JOIN valid v USING (image_id)
  WHERE v.label IS NOT NULL
  GROUP BY v.image_id, v.source, v.label
)
SELECT source, count(*)::BIGINT AS images,
       count(*) FILTER (WHERE models >= 2 AND lo = hi AND lo <> label AND conf >= 0.5)::BIGINT AS suspects,
       count(*) FILTER (WHERE models >= 2 AND lo = hi AND lo <> label AND conf >= 0.5) / count(*) AS suspect_share
FROM per_image GROUP BY source"""
