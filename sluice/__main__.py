"""Run one job from the command line.

    python -m sluice list
    python -m sluice run monthly_rain_cases --data-dir /data/lake --out /data/out/report
    python -m sluice run partner_entries_per_year --data-dir /data/lake --param from_year=2015 --show 20

A job is any ``<name>_job(spark, data_dir, ...)`` function of the ``sluice.plans``
modules; ``--param key=value`` passes keyword arguments (integers are converted).
The result is written as Parquet to ``--out`` or printed with ``--show``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

MODULES = ["monthly", "outbreaks", "registry", "social", "hashtags", "accounts", "sales", "sales_reports", "catalog", "listings", "operations",
           "access_log"]


def jobs() -> dict:
    found = {}
    for name in MODULES:
        module = importlib.import_module(f"sluice.plans.{name}")
        for attr, fn in inspect.getmembers(module, inspect.isfunction):
            if attr.endswith("_job") and fn.__module__ == module.__name__:
                found[attr[:-4]] = fn
    return found


def _value(text: str):
    try:
        return int(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m sluice")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("--data-dir", required=True)
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=0)
    run.add_argument("--master", default=None)
    run.add_argument("--param", action="append", default=[])
    args = parser.parse_args(argv)
    available = jobs()
    if args.command == "list":
        for name in sorted(available):
            doc = (inspect.getdoc(available[name]) or "").split("\n")[0]
            print(f"{name:40s} {doc}")
        return
    from pyspark.sql import SparkSession

    from sluice.session import build_session
    spark = build_session(args.master) if args.master else SparkSession.builder.getOrCreate()
    params = dict(p.split("=", 1) for p in args.param)
    df = available[args.job](spark, args.data_dir, **{k: _value(v) for k, v in params.items()})
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    if args.show or not args.out:
        df.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
