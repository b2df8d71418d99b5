"""Structured Streaming versions of the incremental jobs.

Common pattern: a file source feeds a streaming query whose checkpoint
(offsets and state store) lives in the shared checkpoint folder, and a
``foreachBatch`` sink appends each micro-batch's output to
``<out>/updates/micro_batch=<id>/attempt=<uuid>``.  A micro-batch replayed
after a restart produces the same rows again under a new attempt folder, so
nothing is ever overwritten, and readers keep the latest row per key (by
micro-batch, then by the row's own timestamp), which makes replays harmless.

* Epoch loss summaries and per-run peak accuracy keep their per-key state in
  ``applyInPandasWithState``: the latest row per (run, epoch, batch) or per
  (run, epoch), whatever order rows arrive in and however late.
* Record-file ingest drops listing rows whose path was already seen (state
  store of paths) and cuts each micro-batch's files into image rows with ids
  derived from the micro-batch id, unique across the whole stream.
* Image scoring needs no streaming state: every micro-batch appends the
  newest row per image id it saw, scored or flagged invalid.  Every so many
  micro-batches these rows are merged into a table with one row per image, of
  which only the parts with changes are rewritten.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pixelframe.functions.columns import normalised_split
from pixelframe.operators import images as image_ops
from pixelframe.operators.dedup import latest_per_key
from pixelframe.operators import scoring
from pixelframe.sources import folders, keyed_table
from pixelframe.sources import record_files as rf

# ---------------------------------------------------------------- sinks ----


def append_sink(out_dir: str):
    """A foreachBatch function appending each micro-batch under a fresh attempt folder."""
    def write(df: DataFrame, micro_batch: int) -> None:
        path = posixpath.join(out_dir, "updates", f"micro_batch={micro_batch}",
                              f"attempt={uuid.uuid4().hex}")
        df.withColumn("micro_batch", F.lit(micro_batch).cast("bigint")).write.parquet(path)
    return write


def read_updates(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """All committed micro-batch outputs of a stream (replays included)."""
    path = posixpath.join(out_dir, "updates")
    full = f"{schema}, micro_batch bigint"
    if not folders.exists(spark, path):
        return spark.createDataFrame([], full)
    return (spark.read.schema(full).option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet").parquet(path))


def run_to_end(query) -> None:
    """Block until an available-now query has processed everything, then stop it."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------- epoch loss summaries ----

LOSS_STATE_SCHEMA = ("batch_ids array<bigint>, logged array<bigint>, n array<bigint>, "
                     "loss array<double>")
#: Batch ids whose latest rows are one state entry: what an update rewrites at most.
STATE_BATCHES = 1024
SUMMARY_SCHEMA = ("run_id string, epoch int, range bigint, batches bigint, images bigint, bad_batches bigint, "
                  "loss_sum double, loss_images double, max_loss double")


def _summarise(run_id, epoch, part, ids, n, loss) -> pd.DataFrame:
    good = np.isfinite(loss)
    return pd.DataFrame({
        "run_id": [run_id], "epoch": [int(epoch)], "range": [int(part)], "batches": [len(ids)], "images": [int(n.sum())],
        "bad_batches": [int((~good).sum())],
        "loss_sum": [float((n[good] * loss[good]).sum()) if good.any() else None],
        "loss_images": [float(n[good].sum())],
        "max_loss": [float(loss[good].max()) if good.any() else None]})


def _merge_latest(ids, logged, values, new_ids, new_logged, new_values):
    """Per id, keep the entry with the largest logged time (old entries first on ties)."""
    all_ids = np.concatenate([ids, new_ids])
    all_logged = np.concatenate([logged, new_logged])
    cols = [np.concatenate([a, b]) for a, b in zip(values, new_values)]
    order = np.lexsort((all_logged, all_ids))
    last = np.ones(len(order), dtype=bool)
    last[:-1] = all_ids[order][1:] != all_ids[order][:-1]
    keep = order[last]
    return all_ids[keep], all_logged[keep], [c[keep] for c in cols]


def _epoch_loss_state(key, batches: Iterator[pd.DataFrame], state: GroupState):
    if state.exists:
        s = state.get
        ids, logged = np.asarray(s[0], dtype=np.int64), np.asarray(s[1], dtype=np.int64)
        n, loss = np.asarray(s[2], dtype=np.int64), np.asarray(s[3], dtype=np.float64)
    else:
        ids = logged = n = np.zeros(0, dtype=np.int64)
        loss = np.zeros(0, dtype=np.float64)
    for pdf in batches:
        loss_col = pd.to_numeric(pdf["loss"], errors="coerce").to_numpy(dtype=np.float64, na_value=np.nan)
        ids, logged, (n, loss) = _merge_latest(
            ids, logged, [n, loss],
            pdf["batch_id"].to_numpy(dtype=np.int64), pdf["logged_us"].to_numpy(dtype=np.int64),
            [pdf["n"].to_numpy(dtype=np.int64), loss_col])
    state.update((ids.tolist(), logged.tolist(), n.tolist(), loss.tolist()))
    yield _summarise(*key, ids, n, loss)


def epoch_loss_stream(loss_rows: DataFrame) -> DataFrame:
    """Streaming loss summaries per run, epoch and range of batches (update mode).

    Ranges keep the state of a long epoch apart, so an update rewrites only its own.
    """
    rows = loss_rows.select("run_id", "epoch", "batch_id", "n", "loss",
                            F.unix_micros("logged_at").alias("logged_us"),
                            F.floor(F.col("batch_id") / STATE_BATCHES).alias("range"))
    return rows.groupBy("run_id", "epoch", "range").applyInPandasWithState(
        _epoch_loss_state, SUMMARY_SCHEMA, LOSS_STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)


def current_summaries(spark: SparkSession, out_dir: str) -> DataFrame:
    """Summaries per (run, epoch) from the latest ones per range written by :func:`epoch_loss_stream`."""
    updates = read_updates(spark, out_dir, SUMMARY_SCHEMA)
    columns = ["batches", "images", "bad_batches", "loss_sum", "loss_images", "max_loss"]
    latest = updates.groupBy("run_id", "epoch", "range").agg(F.max(F.struct("micro_batch", *columns)).alias("__s"))
    return latest.select("run_id", "epoch", *[f"__s.{c}" for c in columns]).groupBy("run_id", "epoch").agg(
        *[F.sum(c).alias(c) for c in columns[:3]], F.try_divide(F.sum("loss_sum"), F.sum("loss_images")).alias("mean_loss"),
        F.max("max_loss").alias("max_loss"))


# ------------------------------------------------------ peak test accuracy ----

ACC_STATE_SCHEMA = "epochs array<int>, logged array<bigint>, acc array<double>"
PEAK_SCHEMA = "run_id string, peak_accuracy double, peak_epoch int, last_epoch int"


def _peak_state(key, batches: Iterator[pd.DataFrame], state: GroupState):
    (run_id,) = key
    if state.exists:
        s = state.get
        ep, logged = np.asarray(s[0], dtype=np.int64), np.asarray(s[1], dtype=np.int64)
        acc = np.asarray([np.nan if a is None else a for a in s[2]], dtype=np.float64)
    else:
        ep = logged = np.zeros(0, dtype=np.int64)
        acc = np.zeros(0, dtype=np.float64)
    for pdf in batches:
        new_acc = pd.to_numeric(pdf["test_accuracy"], errors="coerce").to_numpy(
            dtype=np.float64, na_value=np.nan)
        ep, logged, (acc,) = _merge_latest(
            ep, logged, [acc], pdf["epoch"].to_numpy(dtype=np.int64),
            pdf["logged_us"].to_numpy(dtype=np.int64), [new_acc])
    state.update((ep.tolist(), logged.tolist(), [None if np.isnan(a) else float(a) for a in acc]))
    has = ~np.isnan(acc)
    if has.any():
        peak = float(acc[has].max())
        peak_epoch = int(ep[has & (acc == peak)].min())
    else:
        peak, peak_epoch = None, None
    yield pd.DataFrame({"run_id": [run_id], "peak_accuracy": [peak], "peak_epoch": [peak_epoch],
                        "last_epoch": [int(ep.max())]})


def peak_accuracy_stream(accuracy_rows: DataFrame) -> DataFrame:
    """Streaming per-run peak test accuracy from a stream of accuracy log rows."""
    rows = accuracy_rows.select("run_id", "epoch", "test_accuracy",
                                F.unix_micros("logged_at").alias("logged_us"))
    return rows.groupBy("run_id").applyInPandasWithState(
        _peak_state, PEAK_SCHEMA, ACC_STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)


def current_peaks(spark: SparkSession, out_dir: str) -> DataFrame:
    updates = read_updates(spark, out_dir, PEAK_SCHEMA)
    latest = F.max(F.struct("micro_batch", "peak_accuracy", "peak_epoch", "last_epoch")).alias("__s")
    return updates.groupBy("run_id").agg(latest).select(
        "run_id", "__s.peak_accuracy", "__s.peak_epoch", "__s.last_epoch")


# ---------------------------------------------------- record-file ingest ----

INGEST_SCHEMA = ("path string, record_index int, image_id bigint, label int, channels int, "
                 "height int, width int, pixels array<smallint>")
MICRO_BATCH_FILE_BITS = 20
MAX_MICRO_BATCHES = 1 << (63 - MICRO_BATCH_FILE_BITS - rf.RECORD_BITS)


def ingest_sink(out_dir: str):
    """foreachBatch: cut the micro-batch's new files into image rows and append them.

    File keys are ``micro_batch * 2^20 + rank of the file in the batch``, the
    rank coming from the distributed bucketed rank (file contents never meet
    in one task), so image ids are unique over the whole stream and identical
    on replay.
    """
    def write(files: DataFrame, micro_batch: int) -> None:
        if micro_batch >= MAX_MICRO_BATCHES:
            raise ValueError(f"image ids of a stream last for {MAX_MICRO_BATCHES} micro-batches; start a new one")
        ranked = rf.file_ranks(rf.record_file_status(files).where(F.col("status") == "ok")
                               .drop("status")).persist()
        most = ranked.agg(F.max("__rank")).first()[0]
        if most is not None and most >= 1 << MICRO_BATCH_FILE_BITS:
            raise ValueError(f"a micro-batch may hold at most {1 << MICRO_BATCH_FILE_BITS} files; "
                             "lower maxFilesPerTrigger")
        key = (F.lit(micro_batch).cast("bigint") * F.lit(1 << MICRO_BATCH_FILE_BITS)
               + F.col("__rank"))
        status = rf.record_file_status(files)
        attempt = f"attempt={uuid.uuid4().hex}"
        base = posixpath.join(out_dir, "{}", f"micro_batch={micro_batch}", attempt)
        status.select("path", "modification_time", "length", "status").write.parquet(base.format("files"))
        records = rf.cut_with_status(ranked, key)
        (records.withColumn("micro_batch", F.lit(micro_batch).cast("bigint"))
         .write.partitionBy("status").parquet(base.format("records")))
        ranked.unpersist()
    return write


def ingested_images(spark: SparkSession, out_dir: str) -> DataFrame:
    """All accepted image rows appended by the ingest stream, one per (path, record_index)."""
    if not folders.exists(spark, posixpath.join(out_dir, "records")):
        return spark.createDataFrame([], INGEST_SCHEMA)
    rows = (spark.read.schema(f"{INGEST_SCHEMA}, micro_batch bigint, attempt string, status string")
            .parquet(posixpath.join(out_dir, "records")).where(F.col("status") == "accepted"))
    return rows.dropDuplicates(["path", "record_index"]).drop("micro_batch", "attempt", "status")


# ----------------------------------------------------------- image scoring ----

PREDICTION_SCHEMA = ("image_id bigint, ingested_at timestamp, valid boolean, split string, "
                     "label int, logits array<double>, prediction int, reason string")


#: Micro-batches whose predictions are merged into the table together.
MERGE_EVERY = 16


def scored_or_flagged(checked: DataFrame, params: dict[str, np.ndarray]) -> DataFrame:
    """Checked images as prediction rows: valid ones scored, the others with their reason only.

    Both kinds go through in one pass, so the images are shuffled and read once.
    """
    valid = F.col("reason").isNull()
    emptied = checked.select(
        "image_id", "ingested_at", "reason", valid.alias("valid"), F.when(valid, normalised_split("split")).alias("split"),
        *[F.when(valid, F.col(c)).alias(c) for c in ("label", "channels", "height", "width", "pixels")])
    scored = scoring.score_images(emptied, params, extra=("ingested_at", "valid", "reason"))
    return scored.select("image_id", "ingested_at", "valid", "split", "label",
                         F.when(F.col("valid"), F.col("logits")).alias("logits"), "prediction", "reason")


def scoring_sink(out_dir: str, params: dict[str, np.ndarray]):
    """foreachBatch: score the newest row per image id of the micro-batch.

    Results are appended, and every MERGE_EVERY micro-batches merged into a table.
    """
    def write(rows: DataFrame, micro_batch: int) -> None:
        append_sink(out_dir)(scored_or_flagged(image_ops.checked_images(rows), params), micro_batch)
        if micro_batch % MERGE_EVERY == MERGE_EVERY - 1:
            merge_predictions(rows.sparkSession, out_dir, micro_batch)
    return write


def _unmerged(spark: SparkSession, out_dir: str) -> DataFrame:
    merged = keyed_table.last_merge(spark, posixpath.join(out_dir, "table"))
    return read_updates(spark, out_dir, PREDICTION_SCHEMA).where(F.col("micro_batch") > merged)


def merge_predictions(spark: SparkSession, out_dir: str, micro_batch: int) -> None:
    """Merge what was appended up to ``micro_batch`` into the table of predictions."""
    rows = _unmerged(spark, out_dir).where(F.col("micro_batch") <= micro_batch).drop("micro_batch")
    keyed_table.merge(posixpath.join(out_dir, "table"), micro_batch, rows, "image_id", "ingested_at")


def _latest_predictions(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest row per image id from the table and what isn't merged yet."""
    table = keyed_table.read(spark, posixpath.join(out_dir, "table"), PREDICTION_SCHEMA)
    return latest_per_key(table.unionByName(_unmerged(spark, out_dir).drop("micro_batch")), ["image_id"], "ingested_at")


def current_predictions(spark: SparkSession, out_dir: str) -> DataFrame:
    """Predictions from the latest row seen per image id; ids whose latest row is invalid drop out."""
    return _latest_predictions(spark, out_dir).where("valid").select("image_id", "split", "label", "logits", "prediction")


def quarantined_images(spark: SparkSession, out_dir: str) -> DataFrame:
    """Images whose latest row seen is invalid, with the reason."""
    return _latest_predictions(spark, out_dir).where("NOT valid").select(
        "image_id", "ingested_at", "reason")
