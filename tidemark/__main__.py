"""Run one job over a lake root: ``python -m tidemark JOB ROOT [--out PATH] [--show N]``.

The result is written as Parquet to ``--out`` or shown; job names are the
functions of the modules in ``tidemark.plans``.
"""

from __future__ import annotations

import argparse
import sys

from tidemark.plans import dashboard, fills, flow, markets, pipeline, positions, quality, traders
from tidemark.session import get_session

MODULES = (traders, fills, flow, markets, positions, dashboard, quality, pipeline)


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_") and name.islower():
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidemark", description=__doc__)
    parser.add_argument("job")
    parser.add_argument("root")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)
    spark = get_session()
    result = find_job(args.job)(spark, args.root)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
