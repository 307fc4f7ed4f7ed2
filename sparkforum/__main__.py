"""Command-line runner for the named batch queries and write jobs.

    python -m sparkforum list
    python -m sparkforum run QUERY --data DIR [--out PATH] [--show N]
    python -m sparkforum job JOB VALUE...

``run`` builds the query over the Parquet tables in DIR and either writes
the result to PATH as Parquet (replacing earlier output) or shows N rows.
``job`` runs a job that writes files; ``list`` says which paths and other
values it takes. Several months are separated by commas.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from sparkforum.plans.catalog import batch_queries, write_jobs


#: How values of other kinds than text are read.
_READ = {"int": int, "int | None": int, "float": float, "list[str]": lambda value: value.split(",")}


def _values(job) -> dict[str, str]:
    """The parameters of a job that have no default, with their kinds."""
    return {name: p.annotation for name, p in inspect.signature(job).parameters.items() if name != "spark" and p.default is p.empty}


def _session(name: str):
    from pyspark.sql import SparkSession

    return SparkSession.builder.appName(f"sparkforum-{name}").getOrCreate()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m sparkforum")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named queries")
    run = sub.add_parser("run", help="run one named query")
    run.add_argument("query")
    run.add_argument("--data", required=True, help="folder of the Parquet tables")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    job = sub.add_parser("job", help="run one job that writes files")
    job.add_argument("job")
    job.add_argument("values", nargs="*", help="its paths and other values, in order")
    args = parser.parse_args(argv)
    queries, jobs = batch_queries(), write_jobs()
    if args.command == "list":
        for name, fn in queries.items():
            doc = (inspect.getdoc(fn) or "").split("\n\n")[0].replace("\n", " ")
            print(f"{name}\t{doc}")
        for name, fn in jobs.items():
            print(f"job {name} {' '.join(p.upper() for p in _values(fn))}")
        return 0
    if args.command == "job":
        if args.job not in jobs or len(args.values) != len(kinds := _values(jobs[args.job])):
            print(f"no job {args.job!r} that takes {len(args.values)} values; try: python -m sparkforum list", file=sys.stderr)
            return 2
        jobs[args.job](_session(args.job), *(_READ.get(kind, str)(value) for kind, value in zip(kinds.values(), args.values)))
        return 0
    if args.query not in queries:
        print(f"unknown query {args.query!r}; try: python -m sparkforum list", file=sys.stderr)
        return 2
    df = queries[args.query](_session(args.query), args.data)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
