"""Run one analysis from the command line.

    python -m orderlens recommend /data/tables --out /data/results/recommend
    python -m orderlens category_kpis /data/tables --show 20

Without ``--out`` the first rows are printed; with it the result is written
as Parquet, replacing any previous version at that path.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from orderlens import jobs
from orderlens.session import build_session


def available_jobs() -> dict:
    """Job functions of ``orderlens.jobs`` taking (spark, tables_dir)."""
    found = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "tables_dir"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    choices = available_jobs()
    listing = "\n".join(f"  {name:<26} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}"
                        for name, fn in sorted(choices.items()))
    parser = argparse.ArgumentParser(prog="python -m orderlens", description=__doc__,
                                     epilog="jobs:\n" + listing,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(choices))
    parser.add_argument("tables_dir", help="folder with order_lines.parquet and the other tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master, e.g. local[*]; default from the environment")
    args = parser.parse_args(argv)
    spark = build_session(f"orderlens-{args.job}", args.master)
    result = choices[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
