"""Run one job from the command line.

    python -m formtally JOB SOURCE_DIR [--out PATH] [--show N] [--master local[8]] [--set NAME=VALUE ...]

SOURCE_DIR holds the input tables as ``<name>.parquet``.  With ``--out`` the
result is written as Parquet to PATH; otherwise the first N rows are shown.
``--set`` gives a job its parameters, such as the dataset to browse:

    python -m formtally browse_dataset /data/farm --set name=Revenue --set text=tilapia --set sort=-Sales_Date
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from formtally import jobs


def available_jobs() -> dict:
    return {name: fn for name, fn in vars(jobs).items()
            if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")}


def parameters(job, given: list[str]) -> dict:
    """``NAME=VALUE`` texts as keyword arguments of ``job``, whole numbers where its default is one."""
    known = dict(list(inspect.signature(job).parameters.items())[2:])
    out = {}
    for text in given:
        name, _, value = text.partition("=")
        if name not in known:
            raise ValueError(f"unknown parameter {name!r}; choose from {', '.join(known) or 'none'}")
        out[name] = int(value) if isinstance(known[name].default, int) else value
    return out


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="formtally", description="Run a formtally job.")
    parser.add_argument("job", choices=sorted(available_jobs()))
    parser.add_argument("source_dir")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", help="Spark master; omit to use the cluster's default")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job")
    args = parser.parse_args(argv)
    try:
        chosen = parameters(available_jobs()[args.job], args.set)
    except ValueError as problem:
        parser.error(str(problem))
    builder = SparkSession.builder.appName(f"formtally-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    result = available_jobs()[args.job](spark, args.source_dir, **chosen)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
