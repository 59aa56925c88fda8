"""Command line: run one job over a folder of input tables.

    python -m docmart JOB FOLDER [--master local[8]] [--show 20] [--write PATH]

Without --write the result is shown; with it, the result is written as Parquet to PATH.
"""

from __future__ import annotations

import argparse

from docmart.jobs import changes, cycle, generate, inbox, loads, moderation, raw, streams, stores
from docmart.session import build_session

MODULES = (stores, inbox, loads, changes, cycle, raw, generate, streams, moderation)


def available_jobs() -> dict:
    """Every public job function of the job modules, by name."""
    jobs = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", None) == module.__name__:
                code = getattr(fn, "__code__", None)
                required = code.co_argcount - len(fn.__defaults__ or ()) if code is not None else -1
                if required == 2 and code.co_varnames[:2] == ("spark", "folder"):
                    jobs[name] = fn
    return jobs


def main(argv=None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="docmart", description="Run a docmart job over a folder of Parquet tables.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("folder", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from spark-submit")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--write", default=None, help="write the result as Parquet to this path")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = jobs[args.job](spark, args.folder)
    if args.write:
        result.write.mode("errorifexists").parquet(args.write)
    else:
        result.show(args.show, truncate=False)
