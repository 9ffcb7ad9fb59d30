"""Command-line runner: ``python -m barwright <job> <tables_dir> [options]``.

Jobs are the public functions of ``barwright.plans`` that take
``(spark, tables_dir)``; ``python -m barwright list`` shows them. The result
is written as Parquet to ``--out`` (or shown with ``--show N``).
"""

from __future__ import annotations

import argparse
import inspect

from barwright.plans import bars, evaluation, ingest, models, reports

MODULES = {"bars": bars, "ingest": ingest, "reports": reports, "evaluation": evaluation, "models": models}


def available_jobs() -> dict:
    """Public ``(spark, tables_dir)`` functions of the plan modules, by ``module.function`` name."""
    jobs = {}
    for module_name, module in MODULES.items():
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                jobs[f"{module_name}.{name}"] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run one job and write or show its result."""
    parser = argparse.ArgumentParser(prog="python -m barwright", description=__doc__)
    parser.add_argument("job", help="job name such as bars.next_day_feature_table, or 'list'")
    parser.add_argument("tables_dir", nargs="?", help="folder of <table>.parquet datasets")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.job == "list":
        for name, fn in sorted(jobs.items()):
            summary = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:55s} {summary[0] if summary else ''}")
        return
    if args.job not in jobs or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; try 'list'")
    from barwright.session import build_session

    spark = build_session(args.master)
    result = jobs[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
