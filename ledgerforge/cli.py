"""Command-line runner: ``python -m ledgerforge.cli <job> <dataset root> [--out folder]``.

Runs one job over a dataset root and writes its result as Parquet to
``--out`` (which must not exist), or prints the first rows when no folder is
given. The Spark session comes from the environment (``spark-submit`` or a
local default).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from ledgerforge.plans import (
    accounts, alerts, balances, banking, basics, casefiles, columns, drift, flows, history, investigation, loading, model,
    network, peers, quality, rarity, reports, returns, sampling, storage, trail, usage,
)
from ledgerforge.streaming import jobs as streaming
from ledgerforge.streaming import runs

MODULES = [accounts, alerts, balances, banking, basics, casefiles, columns, drift, flows, history, investigation, loading,
           model, network, peers, quality, rarity, reports, returns, sampling, storage, trail, usage, streaming, runs]


def jobs() -> dict:
    """Every ``run_<job>(spark, root)`` function of the library, by job name."""
    found = {}
    for module in MODULES:
        for attr in dir(module):
            fn = getattr(module, attr)
            if attr.startswith("run_") and getattr(fn, "__module__", None) == module.__name__:
                found[attr[len("run_"):]] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    known = jobs()
    parser = argparse.ArgumentParser(prog="ledgerforge", description="Run one ledgerforge job over a dataset root.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("root", help="dataset root holding account, corporate, retail, trx, str (and platform)")
    parser.add_argument("--out", help="Parquet folder for the result; must not exist")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no --out is given")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"ledgerforge-{args.job}").getOrCreate()
    result = known[args.job](spark, args.root)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
