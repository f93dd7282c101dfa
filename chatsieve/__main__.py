"""Run one job over an archive folder from the command line.

    python -m chatsieve list
    python -m chatsieve moderated /data/archive --out /shared/moderated
    python -m chatsieve moderation_counts_per_recipient /data/archive --show 20

    python -m chatsieve serve --topics /topics --state /shared/service
    python -m chatsieve serve --servers broker:9092 --state /shared/service

With ``--out`` the result is written as parquet (overwriting nothing: the
folder must not exist); with ``--show`` the first rows are printed.
``serve`` moderates live topics until it is stopped, and goes on where it was
when started again with the same state folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from chatsieve import jobs
from chatsieve.session import build_session
from chatsieve.streaming import service


def _jobs() -> dict:
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters.values())
        names = [p.name for p in params]
        extra_required = [p for p in params[2:] if p.default is inspect.Parameter.empty]
        if names[:2] == ["spark", "archive_dir"] and not extra_required:
            found[name] = fn
    return found


def _serve(argv: list[str]) -> int:
    parser = argparse.ArgumentParser(prog="chatsieve serve", description="Moderate live topics.")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--topics", help="folder with a folder of records per topic")
    source.add_argument("--servers", help="addresses of a broker; needs Spark's Kafka connector")
    parser.add_argument("--state", required=True, help="shared folder for checkpoint, rules and outputs")
    parser.add_argument("--interval", default="10 seconds", help="time between micro-batches")
    parser.add_argument("--once", action="store_true", help="stop when all records there are have been moderated")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from spark-submit")
    args = parser.parse_args(argv)
    service.serve(build_session(args.master), args.state, args.topics, args.servers, args.interval, args.once)
    return 0


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    if argv[:1] == ["serve"]:
        return _serve(argv[1:])
    parser = argparse.ArgumentParser(prog="chatsieve", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("archive_dir", nargs="?", help="folder holding the three topic archives")
    parser.add_argument("--out", help="write the result here as parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from spark-submit")
    args = parser.parse_args(argv)
    available = _jobs()
    if args.job == "list":
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.archive_dir:
        parser.error(f"unknown job {args.job!r} or missing archive_dir; try 'list'")
    spark = build_session(args.master)
    result = available[args.job](spark, args.archive_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
