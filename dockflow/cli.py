"""Command line: run one job and store its result, or run a streaming job until stopped.

Examples (with ``spark-submit --py-files dockflow.zip`` or an installed package)::

    python -m dockflow run hourly_activity --data /lake/bikes --out /lake/out/hourly
    python -m dockflow daily-load --data /lake/bikes --warehouse /lake/warehouse
    python -m dockflow live --log /lake/bikes/log --contract some-network --root /lake/live
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging

from pyspark.sql import DataFrame

from dockflow.plans import feed, warehouse
from dockflow.session import build_session
from dockflow.sources.log import stream_log
from dockflow.streaming import jobs

JOB_MODULES = (feed, warehouse)
HELPERS = {"feed", "feed_readings", "spread", "readings_and_hot"}


def _jobs() -> dict:
    """Jobs that need only (spark, data folder): every public function of that shape."""
    out = {}
    for mod in JOB_MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != mod.__name__ or name in HELPERS:
                continue
            if inspect.signature(fn).return_annotation not in ("DataFrame", DataFrame):
                continue
            params = list(inspect.signature(fn).parameters.values())
            if [p.name for p in params[:2]] == ["spark", "data_dir"] and all(
                    p.default is not inspect.Parameter.empty for p in params[2:]):
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="dockflow")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run a job over a data folder and write its result as Parquet")
    run.add_argument("job", choices=sorted(_jobs()))
    run.add_argument("--data", required=True)
    run.add_argument("--out", required=True)
    load = sub.add_parser("daily-load", help="load one UTC day of facts into the warehouse")
    load.add_argument("--data", required=True)
    load.add_argument("--warehouse", required=True)
    load.add_argument("--run-date", default=None, help="UTC day to load (default: yesterday)")
    live = sub.add_parser("live", help="keep one network's current availability up to date")
    live.add_argument("--log", required=True)
    live.add_argument("--contract", required=True)
    live.add_argument("--root", required=True, help="folder for the published state and the checkpoint")
    live.add_argument("--trigger", default="40 seconds")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO)
    spark = build_session()
    if args.command == "run":
        _jobs()[args.job](spark, args.data).write.mode("overwrite").parquet(args.out)
    elif args.command == "daily-load":
        day = args.run_date or (dt.datetime.now(dt.timezone.utc).date() - dt.timedelta(days=1)).isoformat()
        warehouse.daily_fact_load(spark, args.data, day, args.warehouse)
    else:
        q = jobs.live_availability(stream_log(spark, args.log), args.contract, f"{args.root}/state",
                                   f"{args.root}/checkpoint", {"processingTime": args.trigger})
        q.awaitTermination()
