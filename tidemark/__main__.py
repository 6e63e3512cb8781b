"""Run one named job from the command line.

    python -m tidemark JOB TABLES_FOLDER [--set NAME=VALUE ...] [--out PATH] [--show N]

With ``--out`` the result is written as Parquet (the folder must not exist yet);
otherwise its row count and first rows are printed. The Spark session comes from the
environment (``spark-submit`` settings or defaults); the job does not change it.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tidemark.plans import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tidemark", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables", help="folder holding the input tables as Parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job, such as ticker=ABC or block=true")
    args = parser.parse_args(argv)
    given = dict(pair.split("=", 1) for pair in args.set)
    given = {k: {"true": True, "false": False}.get(v.lower(), v) for k, v in given.items()}

    spark = SparkSession.builder.appName(f"tidemark-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.tables, **given)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
