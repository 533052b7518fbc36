"""Command line: run the whole job, or one named job, over a data folder.

    spark-submit --py-files ratingscope.zip ratingscope/__main__.py run DATA_DIR OUT_DIR
    python -m ratingscope run DATA_DIR OUT_DIR --ratings FILES
    python -m ratingscope compare DATA_DIR 2014 2024
    python -m ratingscope query class_ranking DATA_DIR [--out PATH]

Session settings (master, memory, ``spark.checkpoint.dir``) come from spark-submit or
the environment; defaults are filled in only for keys nobody set.
"""

from __future__ import annotations

import argparse
import inspect

from ratingscope.operators.cleaning import clean_table
from ratingscope.operators.comparison import paired_comparison
from ratingscope.plans import jobs
from ratingscope.plans.full_run import full_run
from ratingscope.session import build_session
from ratingscope.sources.delimited import csv_scan
from ratingscope.sources.tables import read_table


def _job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ratingscope")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="clean, store, report, chart and summarise")
    run.add_argument("data_dir")
    run.add_argument("out_dir")
    run.add_argument("--ratings", help="delimited text files to read the ratings from, instead of DATA_DIR")
    pair = sub.add_parser("compare", help="compare two named model years")
    pair.add_argument("data_dir")
    pair.add_argument("years", type=int, nargs=2)
    one = sub.add_parser("query", help="run one named job")
    one.add_argument("name", choices=_job_names())
    one.add_argument("data_dir")
    one.add_argument("--out", help="write the result here as Parquet instead of showing it")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "run":
        raw = csv_scan(spark, args.ratings) if args.ratings else read_table(spark, args.data_dir, jobs.RATINGS)
        statements = read_table(spark, args.data_dir, jobs.STATEMENTS)
        full_run(spark, raw, statements, args.out_dir).show(vertical=True, truncate=False)
    elif args.command == "compare":
        clean = clean_table(read_table(spark, args.data_dir, jobs.RATINGS))
        paired_comparison(clean, periods=tuple(args.years)).show(vertical=True, truncate=False)
    else:
        result = getattr(jobs, args.name)(spark, args.data_dir)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        else:
            result.show(50, truncate=False)


if __name__ == "__main__":
    main()
