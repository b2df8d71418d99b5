"""Named jobs over the training logs (runs, batch losses, epoch accuracy)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pixelframe.operators import history as h
from pixelframe.sources import tables


def _losses(spark, tables_dir):
    return h.clean_losses(tables.loss_history(spark, tables_dir))


def _accuracy(spark, tables_dir):
    return h.clean_accuracy(tables.accuracy_history(spark, tables_dir))


def loss_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return h.loss_history(_losses(spark, tables_dir))


def accuracy_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return h.accuracy_history(_accuracy(spark, tables_dir))


def peak_accuracy(spark: SparkSession, tables_dir: str, split: str = "test") -> DataFrame:
    return h.peak_accuracy(_accuracy(spark, tables_dir), split)


def sweep_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    peaks = h.peak_accuracy(_accuracy(spark, tables_dir), "test")
    return h.sweep_leaderboard(tables.runs(spark, tables_dir), peaks)


def epoch_loss_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return h.epoch_loss_summary(_losses(spark, tables_dir))


def approx_loss_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return h.approx_loss_percentiles(_losses(spark, tables_dir))


def stitch_resumed_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return h.stitch_resumed_history(tables.runs(spark, tables_dir), _accuracy(spark, tables_dir))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return h.run_summary(tables.runs(spark, tables_dir), _accuracy(spark, tables_dir),
                         _losses(spark, tables_dir))


def epoch_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    return h.epoch_throughput(_accuracy(spark, tables_dir), _losses(spark, tables_dir))


def schedule_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return h.schedule_mismatches(tables.runs(spark, tables_dir), _accuracy(spark, tables_dir))


# Reference SQL (DuckDB dialect) for the jobs above, over the raw tables.

CLEAN_LOSSES_SQL = """
cl AS (
  SELECT run_id, epoch, batch_id, n, loss, logged_at FROM loss_history
  QUALIFY row_number() OVER (PARTITION BY run_id, epoch, batch_id ORDER BY logged_at DESC) = 1
)"""

CLEAN_ACCURACY_SQL = """
ca AS (
  SELECT run_id, epoch, learning_rate, train_accuracy, test_accuracy, duration_s, logged_at
  FROM accuracy_history
  QUALIFY row_number() OVER (PARTITION BY run_id, epoch ORDER BY logged_at DESC) = 1
)"""

LOSS_HISTORY_SQL = f"""WITH {CLEAN_LOSSES_SQL}
SELECT run_id, epoch, batch_id,
       (row_number() OVER (PARTITION BY run_id ORDER BY epoch, batch_id) - 1)::BIGINT AS step,
       n, loss
FROM cl"""

ACCURACY_HISTORY_SQL = f"""WITH {CLEAN_ACCURACY_SQL}
SELECT run_id, epoch, learning_rate, train_accuracy, test_accuracy, duration_s,
       sum(coalesce(duration_s, 0)) OVER (PARTITION BY run_id ORDER BY epoch
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS elapsed_s
FROM ca"""

PEAK_SQL = """
peak AS (
  SELECT run_id,
         max(test_accuracy) AS peak_accuracy,
         min(epoch) FILTER (WHERE test_accuracy = m)::INTEGER AS peak_epoch,
         max(epoch)::INTEGER AS last_epoch
  FROM (SELECT *, max(test_accuracy) OVER (PARTITION BY run_id) AS m FROM ca)
  GROUP BY run_id
)"""

PEAK_ACCURACY_SQL = f"WITH {CLEAN_ACCURACY_SQL}, {PEAK_SQL} SELECT * FROM peak"

SWEEP_LEADERBOARD_SQL = f"""WITH {CLEAN_ACCURACY_SQL}, {PEAK_SQL}
SELECT r.sweep_id, r.run_id, r.learning_rate, p.peak_accuracy, p.peak_epoch,
       row_number() OVER (PARTITION BY r.sweep_id
                          ORDER BY p.peak_accuracy DESC NULLS LAST, r.run_id)::INTEGER AS rank
FROM runs r LEFT JOIN peak p USING (run_id)
WHERE r.sweep_id IS NOT NULL"""

EPOCH_LOSS_SUMMARY_SQL = f"""WITH {CLEAN_LOSSES_SQL},
flag AS (SELECT *, loss IS NOT NULL AND NOT isnan(loss) AND NOT isinf(loss) AS good FROM cl)
SELECT run_id, epoch, count(*)::BIGINT AS batches, sum(n)::BIGINT AS images,
       count(*) FILTER (WHERE NOT good)::BIGINT AS bad_batches,
       sum(n * loss) FILTER (WHERE good) / sum(n) FILTER (WHERE good) AS mean_loss,
       max(loss) FILTER (WHERE good) AS max_loss
FROM flag GROUP BY run_id, epoch"""

RUN_SUMMARY_SQL = f"""WITH {CLEAN_ACCURACY_SQL}, {CLEAN_LOSSES_SQL},
a AS (
  SELECT run_id, max(epoch)::INTEGER AS last_epoch, (array_agg(test_accuracy ORDER BY epoch DESC))[1] AS final_test_accuracy,
         sum(coalesce(duration_s, 0)) AS total_duration_s
  FROM ca GROUP BY run_id
),
l AS (
  SELECT run_id, count(*)::BIGINT AS logged_batches,
         bool_or(isnan(loss) OR isinf(loss)) AS diverged
  FROM cl GROUP BY run_id
)
SELECT r.run_id, r.status, r.epochs, a.last_epoch, a.final_test_accuracy,
       coalesce(a.total_duration_s, 0.0) AS total_duration_s,
       coalesce(l.logged_batches, 0)::BIGINT AS logged_batches,
       coalesce(l.diverged, false) AS diverged
FROM runs r LEFT JOIN a USING (run_id) LEFT JOIN l USING (run_id)"""

EPOCH_THROUGHPUT_SQL = f"""WITH {CLEAN_ACCURACY_SQL}, {CLEAN_LOSSES_SQL},
imgs AS (SELECT run_id, epoch, sum(n) AS images FROM cl GROUP BY ALL)
SELECT a.run_id, a.epoch, coalesce(i.images, 0)::BIGINT AS images, a.duration_s,
       coalesce(i.images, 0) / a.duration_s AS images_per_s
FROM ca a LEFT JOIN imgs i USING (run_id, epoch)
WHERE a.epoch >= 1 AND a.duration_s > 0"""

SCHEDULE_MISMATCHES_SQL = f"""WITH {CLEAN_ACCURACY_SQL},
j AS (
  SELECT a.run_id, a.epoch, a.learning_rate AS logged_rate,
         CASE WHEN a.epoch <= 0 THEN r.learning_rate
              ELSE r.learning_rate * pow(r.gamma, len(list_filter(r.milestones, lambda m: m < a.epoch)))
         END AS expected_rate
  FROM ca a JOIN runs r USING (run_id)
)
SELECT * FROM j
WHERE logged_rate IS NULL OR abs(logged_rate - expected_rate) > 1e-9 * expected_rate"""

STITCH_RESUMED_HISTORY_SQL = f"""WITH RECURSIVE {CLEAN_ACCURACY_SQL},
walk(run_id, cur, depth) AS (
  SELECT run_id, run_id, 0 FROM runs
  UNION ALL
  SELECT w.run_id, r.parent_run_id, w.depth + 1
  FROM walk w JOIN runs r ON r.run_id = w.cur
  WHERE r.parent_run_id IN (SELECT run_id FROM runs) AND w.depth < (SELECT count(*) FROM runs)
),
roots AS (
  SELECT w.run_id, w.cur AS root_run_id, w.depth
  FROM walk w JOIN runs r ON r.run_id = w.cur
  WHERE r.parent_run_id IS NULL OR r.parent_run_id NOT IN (SELECT run_id FROM runs)
),
acc AS (
  SELECT coalesce(ro.root_run_id, a.run_id) AS root_run_id, coalesce(ro.depth, 0) AS depth, a.*
  FROM ca a LEFT JOIN roots ro USING (run_id)
  WHERE ro.run_id IS NOT NULL OR a.run_id NOT IN (SELECT run_id FROM runs)
)
SELECT root_run_id, epoch, run_id, learning_rate, train_accuracy, test_accuracy
FROM acc
QUALIFY row_number() OVER (PARTITION BY root_run_id, epoch ORDER BY depth DESC, logged_at DESC) = 1"""


def epoch_loss_curve(spark: SparkSession, tables_dir: str, window: int = 50) -> DataFrame:
    """Per run and training step: batch loss and its moving average over ``window`` steps."""
    return h.loss_curve(h.loss_history(_losses(spark, tables_dir)), window)


EPOCH_LOSS_CURVE_SQL = f"""WITH {CLEAN_LOSSES_SQL},
st AS (
  SELECT run_id, epoch, batch_id, loss,
         (row_number() OVER (PARTITION BY run_id ORDER BY epoch, batch_id) - 1)::BIGINT AS step
  FROM cl
)
SELECT run_id, step, epoch, batch_id, loss,
       avg(CASE WHEN loss IS NOT NULL AND NOT isnan(loss) AND NOT isinf(loss) THEN loss END)
         OVER (PARTITION BY run_id ORDER BY step ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS smoothed_loss
FROM st"""
