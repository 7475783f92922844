"""Command-line runner for the ready-made jobs.

    python -m keyrank list
    python -m keyrank run points.secondary_sort_rows --tables /data/tables --show 20
    python -m keyrank run items.top_n --tables /data/tables --output /data/out/top_n
    python -m keyrank text series_sort --input /landing/series --output /data/out/sorted

``run`` calls ``keyrank.plans.<module>.<function>(spark, tables)``; with
``--output`` the result is written as Parquet (the folder must not exist),
otherwise the first ``--show`` rows are printed.  Spark settings come from the
usual ``spark-submit`` / ``spark-defaults.conf`` mechanisms.

``text`` runs a file job over a folder of text files and writes its text outputs and
quarantine below ``--output``, which must not exist.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

from keyrank.plans.jobs import TEXT_JOBS, run_text_job

PLAN_MODULES = ("points", "items", "lines", "jobs", "text", "timelines", "day_summaries", "history", "spellings")


def _plans() -> dict[str, object]:
    found = {}
    for module_name in PLAN_MODULES:
        module = importlib.import_module(f"keyrank.plans.{module_name}")
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[f"{module_name}.{name}"] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m keyrank", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the runnable jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", help="module.function, as printed by 'list'")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    run.add_argument("--output", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    text = sub.add_parser("text", help="run a file job over a folder of text files")
    text.add_argument("job", choices=sorted(TEXT_JOBS))
    text.add_argument("--input", required=True, help="folder of text files")
    text.add_argument("--output", required=True, help="folder for the job's outputs")
    args = parser.parse_args(argv)
    if args.command == "text":
        from pyspark.sql import SparkSession

        run_text_job(SparkSession.builder.appName(f"keyrank {args.job}").getOrCreate(), args.job, args.input, args.output)
        return 0

    plans = _plans()
    if args.command == "list":
        for name, fn in sorted(plans.items()):
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:45s} {doc}")
        return 0
    if args.job not in plans:
        parser.error(f"unknown job {args.job!r}; see 'list'")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"keyrank {args.job}").getOrCreate()
    result = plans[args.job](spark, args.tables)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
