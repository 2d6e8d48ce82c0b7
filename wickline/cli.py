"""Run one job from the command line and write its result as Parquet.

    python -m wickline JOB TABLES_DIR OUTPUT [--param NAME=VALUE ...]

JOB is a job name such as ``rsi_alerts`` or ``indicator_panel``; TABLES_DIR the
folder with the landed ``<table>.parquet`` files; OUTPUT the folder the result
is written to, which must not exist yet.  Parameter values are read as Python
literals when they parse as one (``--param as_of=1774828800000``), else as
text.  Run it with ``spark-submit`` to use a cluster's configuration.
"""

from __future__ import annotations

import argparse
import ast
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wickline.jobs import alerts, candles, indicators, ingest, lake, sources, streams


def available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every public job function, by name."""
    jobs: dict[str, Callable[..., DataFrame]] = {}
    for module in (alerts, candles, indicators, ingest, lake, sources, streams):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
                if name in ("alert_store", "candle_store", "lake_root", "research_lake_root"):
                    continue
                jobs[name.removesuffix("_job")] = fn
    return jobs


def _value(text: str):
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return text


def main(argv: list[str] | None = None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m wickline", description="Run one wickline job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("tables_dir")
    parser.add_argument("output")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    args = parser.parse_args(argv)
    params = {}
    for item in args.param:
        name, _, text = item.partition("=")
        params[name] = _value(text)
    spark = SparkSession.builder.appName(f"wickline-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.tables_dir, **params)
    result.write.parquet(args.output)
    return 0
