"""Run one named job from the command line and write its result as Parquet.

    spark-submit --py-files pixelframe.zip -m pixelframe JOB TABLES_DIR OUT_DIR

JOB is a job name from ``pixelframe.plans`` (for example ``run_summary`` or
``score_images``).  The session's ``spark.checkpoint.dir`` must name a shared
folder for jobs that keep state.
"""

from __future__ import annotations

import argparse
import importlib

from pixelframe.session import build_session

PLAN_MODULES = ("images", "outputs", "history", "models", "records", "training", "streams")


def find_job(name: str):
    for module in PLAN_MODULES:
        mod = importlib.import_module(f"pixelframe.plans.{module}")
        fn = getattr(mod, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="pixelframe", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("out_dir")
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"pixelframe-{args.job}")
    result = find_job(args.job)(spark, args.tables_dir)
    result.write.mode("errorifexists").parquet(args.out_dir)


if __name__ == "__main__":
    main()
