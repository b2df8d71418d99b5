"""pixelframe: image-classification data work as Spark jobs.

The package treats a labelled image collection, the files it lands in, stored
model weights, exported logits and training logs as DataFrames.  Operators are
plain functions from DataFrames to DataFrames; the heavy numeric kernels (the
convolutional network and colour jitter) run as Arrow-batched NumPy inside
Spark tasks, everything else is built-in Spark SQL expressions.

Layout:

* ``sources``    -- table readers, binary record files (ingest and export)
* ``functions``  -- column expressions and the NumPy kernels used inside tasks
* ``operators``  -- DataFrame operators (cleaning, augmentation, batching,
                    statistics, scoring, metrics, history reports, training)
* ``plans``      -- named jobs that read a folder of tables and return results
* ``streaming``  -- Structured Streaming versions of the incremental jobs
"""

from pixelframe.session import build_session, shared_dir

__all__ = ["build_session", "shared_dir"]
