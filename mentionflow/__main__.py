"""Run one job from the command line.

    python -m mentionflow list
    python -m mentionflow run daily_top_topics --input /data/feed --output /data/out/daily_top

`--input` is the folder holding the feed's Parquet tables; for `archive_top_topics`, it is the segment files
themselves, as a file, a folder or a glob. The job's result
is written to `--output` (Parquet by default, or CSV with a header) from the
executors; nothing is collected. Under spark-submit the session comes from
the submit settings, including `spark.checkpoint.dir` for the jobs that keep
state or cut lineage.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from mentionflow.plans import archive, attention, changelog, daily, feed, graph, live, messages, names, segments, stories, streams

_MODULES = (daily, segments, feed, changelog, messages, graph, streams, live, archive, attention, names, stories)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every public job: a documented plan function taking (spark, base, ...)."""
    found: dict[str, Callable[..., DataFrame]] = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            returns_frame = sig.return_annotation in (DataFrame, "DataFrame")
            if list(sig.parameters)[:2] == ["spark", "base"] and returns_frame and fn.__doc__:
                found[name] = fn
    return dict(sorted(found.items()))


def summary(fn: Callable) -> str:
    return inspect.getdoc(fn).splitlines()[0]


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m mentionflow", description="Run a mentionflow job.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("--input", required=True, help="folder holding the feed's Parquet tables, or segment files for archive_top_topics")
    run.add_argument("--output", required=True, help="where to write the result")
    run.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    run.add_argument("--mode", choices=["error", "overwrite", "append"], default="error")
    run.add_argument("--checkpoint-dir", help="shared folder for job state, used when the session names none")
    args = parser.parse_args(argv)

    table = jobs()
    if args.command == "list":
        for name, fn in table.items():
            print(f"{name}\t{summary(fn)}")
        return 0
    if args.job not in table:
        parser.error(f"unknown job {args.job!r}; see `python -m mentionflow list`")
    spark = SparkSession.builder.appName(f"mentionflow-{args.job}").getOrCreate()
    if args.checkpoint_dir and not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", args.checkpoint_dir)
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    result = table[args.job](spark, args.input)
    if result.isStreaming:
        parser.error(f"{args.job} returns a live stream; start it with writeStream from Python instead")
    writer = result.write.mode(args.mode)
    if args.format == "csv":
        writer.option("header", "true").csv(args.output)
    else:
        writer.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
