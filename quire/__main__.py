"""Run one job from the command line.

    python -m quire quotas.quota_monthly_exports /data/service --out /data/reports/exports
    python -m quire billing.sync_accounts_from_billing /data/service --show 20

The job is ``<module>.<function>`` in ``quire.plans``; it receives the session
and the data folder. ``--out`` writes the result as Parquet, otherwise the
first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib

from quire.session import build_session


def main(argv: list[str] | None = None) -> None:
    """Parse arguments, run the job and write or show its result."""
    parser = argparse.ArgumentParser(prog="python -m quire", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="<module>.<function> in quire.plans, e.g. quotas.quota_monthly_exports")
    parser.add_argument("data_dir", help="folder holding the <table>.parquet tables")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"quire.plans.{module_name}"), function_name)
    spark = build_session(args.master)
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
