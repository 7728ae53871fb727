"""Run a mart job from the command line.

    python -m starmart daily_order_summary --source /data/exports --output /data/reports/daily
    python -m starmart refresh_mart --source /data/exports --store /data/mart
    python -m starmart refresh_mart --source /data/csv --format csv --store /data/mart --output /data/reports/daily
    python -m starmart --list

With ``--output`` the result is written as Parquet (replacing the folder);
without it the first rows are shown. ``refresh_mart`` with ``--store``
rebuilds the three layers under that folder and prints the tables written; its
``--output`` is the order quantity and value per purchase day, from the new mart.
Under ``spark-submit`` the session and its settings come from the cluster.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession


def _jobs() -> dict:
    from starmart.plans import building_blocks, jobs
    from starmart.streaming import jobs as streaming

    found = {}
    for module in (building_blocks, jobs, streaming):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "source_dir"]:
                found.setdefault(name, fn)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m starmart", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, e.g. daily_order_summary")
    parser.add_argument("--source", help="folder holding the raw exports")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--store", help="storage root for refresh_mart")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet", help="format of the exports, for refresh_mart with --store")
    parser.add_argument("--single-line", nargs="*", default=[], metavar="DATASET", help="CSV datasets without line breaks inside fields; their files are split across tasks")
    parser.add_argument("--rows", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--ui", action="store_true", help="start Spark's web UI (off by default)")
    args = parser.parse_args(argv)

    jobs = _jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.source is None:
        parser.error("--source is required")
    if args.format != "parquet" and not (args.job == "refresh_mart" and args.store):
        parser.error("other formats than parquet are read by refresh_mart with --store")

    spark = (
        SparkSession.builder.appName(f"starmart-{args.job}")
        .config("spark.ui.enabled", "true" if args.ui else "false")
        .getOrCreate()
    )
    if args.job == "refresh_mart" and args.store:
        from starmart.plans import refresh, summaries
        from starmart.sources.store import LayerStore

        store = LayerStore(spark, args.store)
        results = refresh.refresh_mart(spark, args.source, store, fmt=args.format, single_line=args.single_line)
        refresh.write_report(spark, results).show(len(results), truncate=False)
        if args.output:
            summaries.daily_order_summary(store.read("dm", "fact_orders")).write.mode("overwrite").parquet(args.output)
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see --list")
    result = jobs[args.job](spark, args.source)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
