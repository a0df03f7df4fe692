"""Run one job from the command line.

    python -m chainrisk plans.chain_stats.chain_daily_transaction_stats --tables DIR [--out PATH]

``--tables`` is the folder holding ``<table>.parquet`` inputs.  Without
``--out`` the first rows are printed; with it the result is written as Parquet.
"""

from __future__ import annotations

import argparse
import importlib

from chainrisk.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(prog="chainrisk")
    parser.add_argument("job", help="module.function under chainrisk, e.g. plans.risk.flag_risky_contracts")
    parser.add_argument("--tables", required=True)
    parser.add_argument("--out")
    parser.add_argument("--master")
    parser.add_argument("--rows", type=int, default=20)
    args = parser.parse_args()
    module, function = args.job.rsplit(".", 1)
    job = getattr(importlib.import_module(f"chainrisk.{module}"), function)
    spark = build_session(args.master, app_name=f"chainrisk {function}")
    df = job(spark, args.tables)
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
