"""Run a named job over a table folder, or start a live job on a Kafka topic.

    python -m tallyflow revenue_by_category_daily s3://bucket/commerce/ s3://bucket/reports/rev/
    python -m tallyflow --list
    python -m tallyflow live typed s3://bucket/lines/ s3://bucket/checkpoints/typed/

The job names are the functions of :mod:`tallyflow.plans.batch`,
:mod:`tallyflow.plans.streams`, :mod:`tallyflow.plans.windows` and
:mod:`tallyflow.plans.models` that take ``(spark, folder)``.  Live jobs are
``raw`` and ``typed``; brokers, topic, group and TLS come from the environment
variables that :class:`~tallyflow.sources.kafka.KafkaSettings` reads.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tallyflow.plans import batch, models, streams, windows
from tallyflow.session import build_session
from tallyflow.sources.kafka import KafkaSettings, read_kafka
from tallyflow.streaming.pipelines import raw_pipeline, transaction_pipeline
from tallyflow.streaming.sinks import CHECKPOINT_INTERVAL, run_to_end

LIVE_JOBS = {"raw": raw_pipeline, "typed": transaction_pipeline}

_MODULES = (batch, streams, windows, models)


def jobs() -> dict:
    """Job name -> function of (spark, folder)."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            extra_required = [p for p in params[2:] if p.default is inspect.Parameter.empty]
            if [p.name for p in params[:2]] == ["spark", "folder"] and not extra_required:
                found[name] = fn
    return found


def run_live(argv: list[str]) -> int:
    """Start a live job and stay with it until it stops; the same checkpoint folder resumes it."""
    parser = argparse.ArgumentParser(prog="tallyflow live", description="Write a topic's messages as lines.")
    parser.add_argument("job", choices=sorted(LIVE_JOBS))
    parser.add_argument("output", help="folder for the lines")
    parser.add_argument("checkpoint", help="shared folder for the job's positions")
    parser.add_argument("--interval", default=CHECKPOINT_INTERVAL, help="time between checkpoints")
    parser.add_argument("--until-caught-up", action="store_true", help="stop once all present messages are written")
    args = parser.parse_args(argv)
    settings = KafkaSettings.from_env()
    if not settings.brokers:
        parser.error("set TALLYFLOW_KAFKA_BROKERS")
    spark = build_session("tallyflow-live-" + args.job)
    run_to_end(LIVE_JOBS[args.job](
        read_kafka(spark, settings), args.output, args.checkpoint,
        available_now=args.until_caught_up, interval=args.interval))
    return 0


def main(argv: list[str] | None = None) -> int:
    """Parse arguments and run one job, or list the jobs; returns the exit status."""
    argv = sys.argv[1:] if argv is None else argv
    if argv[:1] == ["live"]:
        return run_live(argv[1:])
    parser = argparse.ArgumentParser(prog="tallyflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("tables", nargs="?", help="folder holding the Parquet tables")
    parser.add_argument("output", nargs="?", help="where to write the result as Parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    parser.add_argument("--checkpoint-dir", help="shared folder for checkpoints and stream state")
    args = parser.parse_args(argv)
    known = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(known)))
        return 0
    if args.job not in known or not args.tables or not args.output:
        parser.error("give a known job, a table folder and an output folder")
    spark = build_session("tallyflow-" + args.job, checkpoint_dir=args.checkpoint_dir)
    known[args.job](spark, args.tables).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
