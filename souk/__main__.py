"""Run one job from the command line (works under spark-submit).

    python -m souk JOB TABLES_DIR [--output PATH] [--master URL] [--param NAME=VALUE ...]

JOB is any function of ``souk.jobs`` (e.g. daily_top_resources,
usage_for_month); ``--param`` passes its optional arguments (day, month,
run_date, ...). With ``--output`` the result is written there as Parquet,
otherwise its first rows are shown; a job that returns a folder
(compact_events) prints it.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame

from souk import jobs
from souk.session import build_session


def runnable_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")
            and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]}


def main(argv: list[str] | None = None) -> int:
    available = runnable_jobs()
    parser = argparse.ArgumentParser(prog="python -m souk", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("tables_dir")
    parser.add_argument("--output")
    parser.add_argument("--master")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    for name, value in params.items():
        annotation = inspect.signature(available[args.job]).parameters[name].annotation
        if "int" in str(annotation):
            params[name] = int(value)
    spark = build_session(args.master, app_name=f"souk-{args.job}")
    result = available[args.job](spark, args.tables_dir, **params)
    if not isinstance(result, DataFrame):
        print(result)
    elif args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
