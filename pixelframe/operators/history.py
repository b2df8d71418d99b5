"""Reports over training logs: batch losses and per-epoch accuracy.

Both logs are append-only and written by retrying clients, so every report
starts from the *clean* rows: the latest ``logged_at`` per key, with exact
repeats collapsing (see :mod:`pixelframe.operators.dedup`).

Scale notes.  Window functions here are partitioned by ranges of batches or by
``run_id`` over a row per epoch or range, never over a run's raw batch rows, so
a run or epoch holding a large share of all batches still spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pixelframe.functions.columns import is_finite
from pixelframe.operators.dedup import latest_per_key
from pixelframe.session import cut_lineage

LOSS_KEY = ["run_id", "epoch", "batch_id"]
ACCURACY_KEY = ["run_id", "epoch"]
#: Batch ids of an epoch that are numbered in one task.
RANGE_BATCHES = 4096


def clean_losses(loss_log: DataFrame) -> DataFrame:
    """One row per (run_id, epoch, batch_id): the latest logged row."""
    cols = ["run_id", "epoch", "batch_id", "n", "loss", "logged_at"]
    return latest_per_key(loss_log.select(*cols), LOSS_KEY, "logged_at")


def clean_accuracy(accuracy_log: DataFrame) -> DataFrame:
    """One row per (run_id, epoch): the latest logged row."""
    cols = ["run_id", "epoch", "learning_rate", "train_accuracy", "test_accuracy",
            "duration_s", "logged_at"]
    return latest_per_key(accuracy_log.select(*cols), ACCURACY_KEY, "logged_at")


def loss_history(clean: DataFrame) -> DataFrame:
    """Every clean batch loss with its 0-based training step within the run.

    The step is a global rank by (epoch, batch_id) inside a run, computed as
    the number of batches before a range of RANGE_BATCHES ids (a table with a
    row per range) plus the row number inside the range, so no window spans
    the batches of a whole run, or of a long epoch.
    """
    # Read by the counts and the row numbers.
    clean = cut_lineage(clean.withColumn("__range", F.floor(F.col("batch_id") / RANGE_BATCHES)))
    ranges = clean.groupBy("run_id", "epoch", "__range").agg(F.count("*").alias("__rows"))
    run_order = Window.partitionBy("run_id").orderBy("epoch", "__range").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = ranges.select(
        "run_id", "epoch", "__range",
        F.coalesce(F.sum("__rows").over(run_order), F.lit(0)).alias("__offset"))
    in_range = Window.partitionBy("run_id", "epoch", "__range").orderBy("batch_id")
    ranked = clean.withColumn("__pos", F.row_number().over(in_range) - 1)
    return (ranked.join(offsets, ["run_id", "epoch", "__range"])
            .select("run_id", "epoch", "batch_id",
                    (F.col("__offset") + F.col("__pos")).cast("bigint").alias("step"),
                    "n", "loss"))


def accuracy_history(clean: DataFrame) -> DataFrame:
    """Clean epoch rows plus the run's elapsed seconds up to each epoch."""
    upto = Window.partitionBy("run_id").orderBy("epoch").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return clean.select(
        "run_id", "epoch", "learning_rate", "train_accuracy", "test_accuracy",
        "duration_s",
        F.sum(F.coalesce(F.col("duration_s"), F.lit(0.0))).over(upto).alias("elapsed_s"))


def peak_accuracy(clean: DataFrame, split: str = "test") -> DataFrame:
    """Best accuracy of each run on ``split`` and the first epoch reaching it."""
    if split not in ("test", "train"):
        raise ValueError(f"split must be 'test' or 'train', not {split!r}")
    col = F.col(f"{split}_accuracy")
    best = F.max(F.when(col.isNotNull(), F.struct(col.alias("acc"), (-F.col("epoch")).alias("neg"))))
    agg = clean.groupBy("run_id").agg(best.alias("__best"), F.max("epoch").alias("last_epoch"))
    return agg.select(
        "run_id",
        F.col("__best.acc").alias("peak_accuracy"),
        (-F.col("__best.neg")).cast("int").alias("peak_epoch"),
        F.col("last_epoch").cast("int").alias("last_epoch"))


def sweep_leaderboard(runs: DataFrame, peaks: DataFrame) -> DataFrame:
    """Runs of every learning-rate sweep ranked by peak test accuracy."""
    swept = runs.where(F.col("sweep_id").isNotNull()).select("sweep_id", "run_id", "learning_rate")
    joined = swept.join(peaks.select("run_id", "peak_accuracy", "peak_epoch"), "run_id", "left")
    order = Window.partitionBy("sweep_id").orderBy(
        F.col("peak_accuracy").desc_nulls_last(), F.col("run_id").asc())
    return joined.select("sweep_id", "run_id", "learning_rate", "peak_accuracy", "peak_epoch",
                         F.row_number().over(order).cast("int").alias("rank"))


def epoch_loss_summary(clean: DataFrame) -> DataFrame:
    """Per run and epoch: batches, images, bad batches, weighted mean and max loss."""
    good = is_finite(F.col("loss"))
    return clean.groupBy("run_id", "epoch").agg(
        F.count("*").alias("batches"),
        F.sum("n").cast("bigint").alias("images"),
        F.count_if(~good).alias("bad_batches"),
        F.try_divide(F.sum(F.when(good, F.col("n") * F.col("loss"))),
                     F.sum(F.when(good, F.col("n"))).cast("double")).alias("mean_loss"),
        F.max(F.when(good, F.col("loss"))).alias("max_loss"))


def approx_loss_percentiles(clean: DataFrame, quantiles=(0.5, 0.9, 0.99),
                            accuracy: int = 10000) -> DataFrame:
    """Median and upper percentiles of each run's finite batch losses.

    ``percentile_approx`` keeps a mergeable quantile sketch per run, so a run
    with a large share of the rows is summarised map-side before the shuffle.
    Its rank error is at most 1/accuracy of the run's row count.
    """
    finite = clean.where(is_finite(F.col("loss")))
    agg = finite.groupBy("run_id").agg(
        F.percentile_approx("loss", list(quantiles), accuracy).alias("__v"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return agg.select("run_id", F.posexplode(F.arrays_zip(qs.alias("q"), F.col("__v").alias("loss"))).alias("__i", "__z")) \
        .select("run_id", F.col("__z.q").alias("q"), F.col("__z.loss").alias("loss"))


def run_roots(runs: DataFrame) -> DataFrame:
    """Root run and depth of every run on a resume chain.

    Follows ``parent_run_id`` by pointer doubling: each round replaces a
    run's pointer by its pointer's pointer, so a chain of length L resolves in
    about log2(L) self-joins of the runs table.  Each round's result is
    checkpointed to cut the lineage, which otherwise doubles per round.
    Runs whose chain never reaches a root (a cycle) are dropped.
    """
    ids = runs.select(F.col("run_id").alias("__id")).distinct()
    state = (runs.select("run_id", "parent_run_id")
             .join(ids, F.col("parent_run_id") == F.col("__id"), "left")
             .select("run_id",
                     F.when(F.col("__id").isNotNull(), F.col("parent_run_id")).alias("ptr"),
                     F.when(F.col("__id").isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("depth")))
    # ptr is null for a root, else the furthest ancestor found so far;
    # depth counts the links between the run and ptr.
    state = cut_lineage(state)
    rounds = max(1, int(state.count()).bit_length() + 1)
    for _ in range(rounds):
        a, b = state.alias("a"), state.alias("b")
        step = a.join(b, F.col("a.ptr") == F.col("b.run_id"), "left")
        moving = F.col("a.ptr").isNotNull() & F.col("b.ptr").isNotNull()
        state = cut_lineage(step.select(
            F.col("a.run_id").alias("run_id"),
            F.when(moving, F.col("b.ptr")).otherwise(F.col("a.ptr")).alias("ptr"),
            (F.col("a.depth") + F.when(moving, F.col("b.depth")).otherwise(F.lit(0))).alias("depth"),
            moving.alias("__moved")))
        if state.where("__moved").limit(1).count() == 0:
            break
        state = state.drop("__moved")
    state = state.drop("__moved")
    a, b = state.alias("a"), state.alias("b")
    done = a.join(b, F.col("a.ptr") == F.col("b.run_id"), "left").where(
        F.col("a.ptr").isNull() | F.col("b.ptr").isNull())
    return done.select(
        F.col("a.run_id").alias("run_id"),
        F.coalesce(F.col("a.ptr"), F.col("a.run_id")).alias("root_run_id"),
        F.col("a.depth").cast("int").alias("depth"))


def stitch_resumed_history(runs: DataFrame, clean: DataFrame) -> DataFrame:
    """One accuracy history per original run, taking each epoch from the deepest resume."""
    roots = run_roots(runs)
    known = runs.select("run_id")
    acc = clean.join(roots, "run_id", "left").join(
        known.withColumn("__known", F.lit(True)), "run_id", "left")
    # Runs missing from ``runs`` are their own root; runs on a cycle are dropped.
    acc = acc.where(F.col("root_run_id").isNotNull() | F.col("__known").isNull()).select(
        F.coalesce("root_run_id", "run_id").alias("root_run_id"),
        F.coalesce("depth", F.lit(0)).alias("depth"), "run_id", "epoch", "logged_at",
        "learning_rate", "train_accuracy", "test_accuracy")
    best = F.max(F.struct("depth", "logged_at", "run_id", "learning_rate",
                          "train_accuracy", "test_accuracy"))
    agg = acc.groupBy("root_run_id", "epoch").agg(best.alias("__b"))
    return agg.select("root_run_id", "epoch", F.col("__b.run_id").alias("run_id"),
                      F.col("__b.learning_rate").alias("learning_rate"),
                      F.col("__b.train_accuracy").alias("train_accuracy"),
                      F.col("__b.test_accuracy").alias("test_accuracy"))


def run_summary(runs: DataFrame, clean_acc: DataFrame, clean_loss: DataFrame) -> DataFrame:
    """One line per run: status, progress, final accuracy, time and divergence."""
    acc = clean_acc.groupBy("run_id").agg(
        F.max("epoch").alias("last_epoch"),
        F.max(F.struct("epoch", "test_accuracy")).alias("__last"),
        F.sum(F.coalesce("duration_s", F.lit(0.0))).alias("__dur"))
    loss = clean_loss.groupBy("run_id").agg(
        F.count("*").alias("logged_batches"),
        F.max(F.isnan("loss") | (F.abs("loss") == F.lit(float("inf")))).alias("__div"))
    out = runs.select("run_id", "status", "epochs").join(acc, "run_id", "left").join(loss, "run_id", "left")
    return out.select(
        "run_id", "status", "epochs", F.col("last_epoch").cast("int").alias("last_epoch"),
        F.col("__last.test_accuracy").alias("final_test_accuracy"),
        F.coalesce("__dur", F.lit(0.0)).alias("total_duration_s"),
        F.coalesce("logged_batches", F.lit(0)).cast("bigint").alias("logged_batches"),
        F.coalesce("__div", F.lit(False)).alias("diverged"))


def epoch_throughput(clean_acc: DataFrame, clean_loss: DataFrame) -> DataFrame:
    """Images trained on per second of logged epoch time."""
    timed = clean_acc.where((F.col("epoch") >= 1) & (F.col("duration_s") > 0)).select(
        "run_id", "epoch", "duration_s")
    images = clean_loss.groupBy("run_id", "epoch").agg(F.sum("n").alias("__images"))
    out = timed.join(images, ["run_id", "epoch"], "left")
    imgs = F.coalesce("__images", F.lit(0)).cast("bigint")
    return out.select("run_id", "epoch", imgs.alias("images"), "duration_s",
                      (imgs / F.col("duration_s")).alias("images_per_s"))


def scheduled_rate(base: str = "learning_rate", gamma: str = "gamma",
                   milestones: str = "milestones", epoch: str = "epoch"):
    """Step schedule: base * gamma^(number of milestones below the epoch)."""
    passed = F.size(F.filter(F.col(milestones), lambda m: m < F.col(epoch)))
    return F.when(F.col(epoch) <= 0, F.col(base)).otherwise(
        F.col(base) * F.pow(F.col(gamma), passed))


def schedule_mismatches(runs: DataFrame, clean_acc: DataFrame) -> DataFrame:
    """Logged epoch learning rates that differ from the configured schedule."""
    cfg = runs.select("run_id", F.col("learning_rate").alias("__base"), "gamma", "milestones")
    joined = clean_acc.select("run_id", "epoch", F.col("learning_rate").alias("logged_rate")) \
        .join(cfg, "run_id")
    expected = scheduled_rate("__base", "gamma", "milestones", "epoch")
    out = joined.withColumn("expected_rate", expected)
    bad = (F.col("logged_rate").isNull()
           | (F.abs(F.col("logged_rate") - F.col("expected_rate"))
              > F.lit(1e-9) * F.col("expected_rate")))
    return out.where(bad).select("run_id", "epoch", "logged_rate", "expected_rate")


CURVE_CHUNK = 4096


def loss_curve(steps: DataFrame, window: int = 50) -> DataFrame:
    """Per run and step: the batch loss and its moving average over the last ``window`` steps.

    ``steps`` is the output of :func:`loss_history`.  Non-finite losses are
    left out of the average (null when none remain).  Steps are cut into
    chunks, and each chunk also receives the ``window - 1`` steps before it,
    so the moving window never needs more than one chunk of one run in a
    task, however many steps a run has.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    chunk = max(CURVE_CHUNK, window - 1)
    steps = cut_lineage(steps.select("run_id", "step", "epoch", "batch_id", "loss"))
    base = steps.select("run_id", "step", "epoch", "batch_id", "loss",
                        F.floor(F.col("step") / chunk).alias("__chunk"))
    halo = (base.where(F.pmod(F.col("step"), F.lit(chunk)) >= chunk - (window - 1))
            .withColumn("__chunk", F.col("__chunk") + 1))
    rows = base.withColumn("__own", F.lit(True)).unionByName(halo.withColumn("__own", F.lit(False)))
    frame = Window.partitionBy("run_id", "__chunk").orderBy("step").rowsBetween(-(window - 1), 0)
    smoothed = F.avg(F.when(is_finite(F.col("loss")), F.col("loss"))).over(frame)
    return (rows.withColumn("smoothed_loss", smoothed).where("__own")
            .select("run_id", "step", "epoch", "batch_id", "loss", "smoothed_loss"))
