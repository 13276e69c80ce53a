"""Command line: run a batch job into a table, or start a stream.

    python -m helixline list
    python -m helixline run item_result_distribution --tables s3a://bucket/tables --out s3a://bucket/out/dist
    python -m helixline stream report_log_stream --events s3a://bucket/landing/events \\
        --table s3a://bucket/tables/log_documents --checkpoint s3a://bucket/ckpt/log_documents

The same module runs under ``spark-submit`` (ship the package with ``--py-files``).
"""

from __future__ import annotations

import argparse
import sys

from helixline.plans import cells, checks, keyed, lasting, logs, relational, reports
from helixline.session import build_session
from helixline.streaming import jobs as streaming_jobs
from helixline.streaming.sources import decoded_events, event_stream

BATCH_MODULES = (reports, cells, logs, lasting, checks, keyed, relational)

# Streaming jobs: how each is started, and the trigger it runs with in service.
STREAMS = {
    "report_log_stream": (streaming_jobs.stream_logs, streaming_jobs.LOG_TRIGGER),
    "removal_summary_stream": (streaming_jobs.stream_removals, streaming_jobs.REMOVAL_TRIGGER),
    "removal_stream_cumulative": (streaming_jobs.stream_cumulative_removals, streaming_jobs.REMOVAL_TRIGGER),
    "removals_by_hour": (streaming_jobs.stream_hourly_removals, streaming_jobs.REMOVAL_TRIGGER),
    "log_stream_type_counts": (streaming_jobs.stream_type_counts, streaming_jobs.LOG_TRIGGER),
}


def batch_jobs() -> dict:
    """Every batch job: public functions of the plan modules taking ``(spark, tables_dir)``."""
    found = {}
    for module in BATCH_MODULES:
        for name in getattr(module, "__all__", None) or dir(module):
            fn = getattr(module, name)
            code = getattr(fn, "__code__", None)
            if (
                callable(fn)
                and not name.startswith("_")
                and getattr(fn, "__module__", None) == module.__name__
                and code is not None
                and code.co_varnames[:2] == ("spark", "tables_dir")
            ):
                found[name] = fn
    return found


def _summary(fn) -> str:
    """The first sentence of a job's docstring."""
    doc = " ".join((fn.__doc__ or "").split())
    return doc.split(". ")[0].rstrip(".") if doc else ""


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="helixline")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")
    run = commands.add_parser("run", help="run a batch job and write its result")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding one <name>.parquet per input table")
    run.add_argument("--out", required=True, help="where the result table is written; must not exist yet")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "orc"])
    stream = commands.add_parser("stream", help="start a streaming job and keep it running")
    stream.add_argument("job", choices=sorted(STREAMS))
    stream.add_argument("--events", required=True, help="folder where delivered events land as Parquet")
    stream.add_argument("--table", required=True, help="table folder the stream upserts into")
    stream.add_argument("--checkpoint", required=True, help="checkpoint folder of the stream")
    stream.add_argument("--once", action="store_true", help="process what has landed, then stop")
    return parser


def main(argv=None, spark=None) -> int:
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name, fn in sorted(batch_jobs().items()):
            print(f"run    {name:32s} {_summary(fn)}")
        for name, (start, _) in sorted(STREAMS.items()):
            print(f"stream {name:32s} {_summary(start)}")
        return 0
    spark = spark or build_session(master=args.master)
    if args.command == "run":
        jobs = batch_jobs()
        if args.job not in jobs:
            print(f"unknown job {args.job!r}; see 'list'", file=sys.stderr)
            return 2
        # An existing output is never replaced: the write fails instead of removing it.
        jobs[args.job](spark, args.tables).write.mode("errorifexists").format(args.format).save(args.out)
        return 0
    start, trigger = STREAMS[args.job]
    lines = decoded_events(event_stream(spark, args.events))
    query = start(lines, args.table, args.checkpoint, {"availableNow": True} if args.once else trigger)
    query.awaitTermination()
    return 0
