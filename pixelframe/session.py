"""Session construction and the shared working folder.

Jobs that must survive executor loss or a restart (training state, streaming
progress, lineage cuts) write into the cluster's shared checkpoint folder,
named by ``spark.checkpoint.dir``.  The folder is read from the session; the
library never picks a machine-local folder on its own.
"""

from __future__ import annotations

import os
import posixpath
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # An image row is several kilobytes; smaller Arrow batches bound the
    # memory a Python worker needs for one batch of images.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2048",
    "spark.ui.enabled": "false",
    # Every task runs its own Python worker; one BLAS thread each avoids
    # oversubscribing the cores when NumPy kernels run in all of them.
    "spark.executorEnv.OPENBLAS_NUM_THREADS": "1",
    "spark.executorEnv.OMP_NUM_THREADS": "1",
    "spark.executorEnv.MKL_NUM_THREADS": "1",
}


def build_session(app_name: str = "pixelframe", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the operators assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    It comes from ``spark.checkpoint.dir`` (or an earlier
    ``SparkContext.setCheckpointDir``).  A missing setting is an error: state
    written to a machine-local folder would not survive losing that machine.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor and the driver can reach")
    return root


def shared_dir(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A path under the shared checkpoint folder.

    With ``unique=True`` a fresh sub-folder name is appended, so concurrent or
    repeated runs never share state by accident.
    """
    path = posixpath.join(checkpoint_root(spark), "pixelframe", *parts)
    if unique:
        path = posixpath.join(path, uuid.uuid4().hex)
    return path


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and return it.

    Used between long iterative stages so that a lost executor recomputes
    from the written files rather than from the whole lineage.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers.

    Equivalent to submitting with ``--py-files``: zips the installed package
    once per session and registers it with ``addPyFile``.  Not needed where
    the package is installed on every executor.
    """
    sc = spark.sparkContext
    if getattr(sc, "_pixelframe_shipped", False):
        return
    root = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="pixelframe-pkg-")
    archive = os.path.join(folder, "pixelframe.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.join("pixelframe", os.path.relpath(full, root)))
    sc.addPyFile(archive)
    sc._pixelframe_shipped = True
