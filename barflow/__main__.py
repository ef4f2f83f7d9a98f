"""Command line: ``python -m barflow JOB DATA_DIR OUTPUT [--master M] [--partitions N] [--set NAME=VALUE]...``.

Runs one job over the stored tables in ``DATA_DIR`` and writes its result
table to ``OUTPUT`` as Parquet.  ``python -m barflow --list`` names the jobs.
``--set`` changes a job's keyword arguments: values are read as JSON, else as text.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from barflow import jobs
from barflow.plans import model_signals, monitor_loop, promotion, training
from barflow.streaming import candles as streams


def available_jobs() -> dict:
    """Job name -> callable taking ``(spark, data_dir)``."""
    found = {name: fn for name, fn in vars(jobs).items()
             if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")}
    for module in (training, promotion, model_signals, monitor_loop, streams):
        for name, fn in vars(module).items():
            if name.startswith("run_") and inspect.isfunction(fn):
                found[name[len("run_"):]] = fn
    return dict(sorted(found.items()))


def setting(text: str) -> tuple[str, object]:
    """``name=value`` with the value as JSON (``0.3``, ``["high", "ultra"]``) or, failing that, as text."""
    name, found, value = text.partition("=")
    if not (found and name.isidentifier()):
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m barflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--master", default=None, help="Spark master; omit under spark-submit")
    parser.add_argument("--partitions", type=int, default=200, help="spark.sql.shuffle.partitions")
    parser.add_argument("--set", action="append", default=[], type=setting, metavar="NAME=VALUE", help="a keyword argument of the job")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    table = available_jobs()
    if args.list or not args.job:
        print("\n".join(table))
        return 0
    if args.job not in table or not args.data_dir or not args.output:
        parser.error("give a known JOB, DATA_DIR and OUTPUT (see --list)")
    from barflow.session import build_session

    spark = build_session(args.master, args.partitions, app=f"barflow-{args.job}")
    table[args.job](spark, args.data_dir, **dict(args.set)).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
