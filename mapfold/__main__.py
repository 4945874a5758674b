"""Command line: run one named job over a folder of tables and save its result.

    python -m mapfold JOB DATA_DIR OUTPUT_DIR [--db-url URL --db-driver CLASS ...]
    python -m mapfold --list

DATA_DIR holds the tables as ``<name>.parquet``. The result is written to
OUTPUT_DIR as Parquet (the folder must not exist). Jobs with several results,
such as pair counts and rejected lines, write each to a folder of its own in OUTPUT_DIR. Jobs that store results in
a database take ``--db-url`` and connection options; without them they use an
embedded database, which only works in a local session.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from mapfold.plans import flows, graphs, meshes, netlog, readings
from mapfold.session import job_session
from mapfold.sources.database import Database
from mapfold.sources.files import write_files

JOBS = {
    name: fn
    for module in (netlog, flows, readings, graphs, meshes)
    for name, fn in vars(module).items()
    if inspect.isfunction(fn) and fn.__module__ == module.__name__ and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "base"]
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m mapfold", description="Run a mapfold job over a folder of tables.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("output_dir", nargs="?", help="new folder for the result (Parquet)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--db-url", help="JDBC URL for jobs that store results in a database")
    parser.add_argument("--db-driver", help="JDBC driver class")
    parser.add_argument("--db-user")
    parser.add_argument("--db-password")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:45s} {doc[0] if doc else ''}")
        return
    if args.job not in JOBS or not args.data_dir or not args.output_dir:
        parser.error("give a known JOB, DATA_DIR and OUTPUT_DIR (see --list)")
    job = JOBS[args.job]
    kwargs = {}
    if args.db_url and "db" in inspect.signature(job).parameters:
        props = {k: v for k, v in (("driver", args.db_driver), ("user", args.db_user),
                                   ("password", args.db_password)) if v}
        kwargs["db"] = Database(args.db_url, props)
    spark = SparkSession.getActiveSession() or job_session()
    if "output_dir" in inspect.signature(job).parameters:
        result = job(spark, args.data_dir, output_dir=args.output_dir, **kwargs)
    else:
        write_files(job(spark, args.data_dir, **kwargs), args.output_dir)
        result = spark.read.parquet(args.output_dir)
    print(f"{args.job}: {result.count()} rows written to {args.output_dir}")


if __name__ == "__main__":
    main()
