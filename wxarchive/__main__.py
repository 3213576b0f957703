"""Run a named job from the command line.

    python -m wxarchive list
    python -m wxarchive rainfall_by_country_year /data/archive --show 20
    python -m wxarchive years_covered /data/published --format text
    python -m wxarchive station_catalog /data/archive --save /out/catalog.parquet

The job's result is shown (`--show`) or stored as Parquet (`--save`, at a path that must not exist yet).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from wxarchive.plans import queries


def job_names() -> list[str]:
    names = []
    for name in queries.__all__:
        fn = getattr(queries, name)
        if inspect.isfunction(fn) and fn.__module__ == queries.__name__:
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                names.append(name)
    return sorted(names)


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="wxarchive", description="Run a named weather-archive job.")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("root", nargs="?", help="folder holding the archive's tables")
    parser.add_argument("--format", choices=("parquet", "text"), default="parquet", help="Parquet tables, or the published yearly CSV and text files")
    parser.add_argument("--master", default=None, help="Spark master, such as local[8]; default: from the environment")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not saving")
    parser.add_argument("--save", default=None, help="store the result as Parquet at this new path")
    args = parser.parse_args(argv)

    if args.job == "list":
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; try 'list'")
    if not args.root:
        parser.error("the archive folder is required")

    from wxarchive.session import build_session
    from wxarchive.sources.archive import open_archive

    spark = build_session(args.master)
    result = getattr(queries, args.job)(spark, open_archive(spark, args.root, args.format))
    if args.save:
        result.write.mode("errorifexists").parquet(args.save)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
