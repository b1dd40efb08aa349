"""Command line: run one job over a table folder and write its result.

    python -m gridflow list
    python -m gridflow run daily_emissions /data/grid /data/out/emissions --format parquet

The result is written with ``day`` partitions when it has a ``day`` column.
Settings such as the master, shuffle partitions or ``spark.checkpoint.dir``
come from ``spark-submit`` or ``--conf key=value``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from gridflow import jobs


def job_names() -> list[str]:
    """Jobs that take only a session and a table folder."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters.values())
        required = [p for p in params if p.default is inspect.Parameter.empty]
        if [p.name for p in required] == ["spark", "base"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="gridflow", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job", choices=job_names())
    run.add_argument("folder", help="folder holding the tables")
    run.add_argument("output", help="where to write the result")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--master", default=None, help="Spark master; leave unset under spark-submit")
    run.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0

    from gridflow.session import build_session

    extra = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(args.master, shuffle_partitions=None, extra=extra)
    result = getattr(jobs, args.job)(spark, args.folder)
    writer = result.write.mode("overwrite")
    if "day" in result.columns:
        writer = writer.partitionBy("day")
    if args.format == "csv":
        writer = writer.option("header", True).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
    writer.format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
