"""Run a named job from the command line.

    python -m barsmith JOB TABLES_DIR [--output PATH] [--show N] [--master URL]
    python -m barsmith ingest_market_bars TABLES_DIR --store PATH [--floor DATE] [--end DATE]

Without ``--output`` the first rows are printed; with it the result is
written as Parquet.  On a cluster, submit with spark-submit and leave
``--master`` out.  With ``--store`` the ingest loads the lasting table at that
path instead of a copy, with bars from ``--floor`` up to the day before ``--end`` (today, in
UTC, if not given); if a rule fails, the command names it and exits with 1.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from barsmith import jobs
from barsmith.operators.quality import ValidationError
from barsmith.session import build_session


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="barsmith", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables_dir")
    parser.add_argument("--output")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--store", help="lasting bar table that ingest_market_bars loads")
    parser.add_argument("--floor", type=dt.date.fromisoformat, default=jobs.FLOOR, help="first date that --store loads")
    parser.add_argument("--end", type=dt.date.fromisoformat, help="first date that --store no longer loads")
    args = parser.parse_args(argv)
    if args.store and args.job != "ingest_market_bars":
        parser.error("--store goes with ingest_market_bars")
    spark = build_session(args.master) if args.master else build_session()
    if args.store:
        try:
            df = jobs.ingest_into(spark, args.tables_dir, args.store, args.floor, args.end)
        except ValidationError as error:
            print(error, file=sys.stderr)
            return 1
    else:
        df = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
