"""Command-line runner: ``python -m cadence <job> <data_dir> [--out PATH]``.

Runs one job over a data folder.  With ``--out`` the result is written
there as Parquet (the folder must not exist); otherwise the row count and
the first rows are printed.  ``python -m cadence --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from cadence.plans import accounts, library, matching, streams, taste, tempos


def jobs() -> dict:
    found = {}
    for module in (matching, accounts, library, streams, taste, tempos):
        for name, fn in vars(module).items():
            if name.startswith("_") or not callable(fn) or inspect.isclass(fn):
                continue
            if getattr(fn, "__module__", "") != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m cadence", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    parser.add_argument("--master", help="Spark master for a local run, e.g. local[8]")
    args = parser.parse_args(argv)

    available = jobs()
    if args.list or not args.job:
        for name, fn in available.items():
            print(f"{name:40s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; see --list")

    from pyspark.sql import SparkSession

    from cadence.session import configure, local_session

    if args.master:
        cores = args.master.removeprefix("local[").removesuffix("]")
        spark = local_session(cores=int(cores) if cores.isdigit() else 8)
    else:
        spark = configure(SparkSession.builder.getOrCreate())
    result = available[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
        print(f"wrote {args.out}")
    else:
        print(f"{result.count()} rows")
        result.show(20, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
