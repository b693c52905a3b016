"""Run one job from the command line.

    python -m civitas usage_summary /data/admin/current --shared-dir hdfs:///shared/civitas --out /reports/x

Without ``--out`` the first rows are shown. The session gets the cluster
settings of ``civitas.settings``; ``--shared-dir`` sets spark.checkpoint.dir
when the cluster does not already name one.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from civitas import jobs, settings


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == jobs.__name__}


def main(argv=None) -> None:
    registry = available_jobs()
    p = argparse.ArgumentParser(prog="python -m civitas", description="Run one civitas job.")
    p.add_argument("job", choices=sorted(registry))
    p.add_argument("tables_dir", help="folder holding <table>.parquet for every table the job reads")
    p.add_argument("--shared-dir", help="shared folder for outputs and checkpoints, if the cluster names none")
    p.add_argument("--out", help="write the result as Parquet to this new folder")
    p.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = p.parse_args(argv)

    spark = settings.apply(SparkSession.builder.appName(f"civitas-{args.job}")).getOrCreate()
    if args.shared_dir and not (spark.conf.get("spark.checkpoint.dir", None)
                                or spark.sparkContext.getCheckpointDir()):
        spark.sparkContext.setCheckpointDir(args.shared_dir)
    result = registry[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
