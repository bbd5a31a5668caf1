"""Run one named job and write its result: ``python -m tessera JOB TABLES_DIR OUTPUT``.

Works under ``spark-submit`` as well.  JOB is a job function of a module in
:mod:`tessera.plans`, written ``module.function`` (for example
``sales.discount_savings_report``); ``--list`` prints them all.  The result is
written as Parquet to OUTPUT, which must not exist yet.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

from pyspark.sql import SparkSession

import tessera.plans


def available_jobs() -> dict:
    jobs = {}
    for info in pkgutil.iter_modules(tessera.plans.__path__):
        module = importlib.import_module(f"tessera.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                if list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]:
                    jobs[f"{info.name}.{name}"] = fn
    return jobs


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="tessera", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the available jobs")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(jobs.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    if args.job not in jobs or not args.tables_dir or not args.output:
        parser.error("give a listed JOB, a TABLES_DIR and a new OUTPUT folder")
    spark = SparkSession.builder.appName(f"tessera {args.job}").getOrCreate()
    jobs[args.job](spark, args.tables_dir).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
