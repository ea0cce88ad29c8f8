"""Run one job from the command line.

    python -m epiframe QUERY FOLDER [--out PATH] [--format parquet] [--show N]

``FOLDER`` holds the input tables. With ``--out`` the result is written
there in ``--format``; otherwise ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from epiframe.plans import jobs
from epiframe.session import local_session


def available() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="epiframe", description="Run one epiframe job.")
    parser.add_argument("query", choices=available())
    parser.add_argument("folder")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--cores", type=int, default=8)
    args = parser.parse_args(argv)
    spark = local_session(cores=args.cores)
    result = getattr(jobs, args.query)(spark, args.folder)
    if args.out:
        result.write.format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
