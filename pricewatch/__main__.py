"""Command line: ``python -m pricewatch <job> <tables folder> [--show N]``."""

from __future__ import annotations

import argparse

from pricewatch.jobs import JOBS
from pricewatch.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(prog="pricewatch", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables", help="folder holding the landed <table>.parquet files")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--output", help="write the result as Parquet to this folder instead of printing")
    args = parser.parse_args()
    spark = build_session()
    result = JOBS[args.job](spark, args.tables)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
