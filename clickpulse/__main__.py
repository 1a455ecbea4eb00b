"""Command line: ``python -m clickpulse JOB --data DIR --out DIR [options]``.

Runs one job over the tables under ``--data`` and writes its tables under ``--out``:

    ingest-behavior, ingest-access-log          typed rows and quarantine, with counts
    hot-items --size-ms --slide-ms --n          window counts and the top-n per window
    hot-urls --size-ms --slide-ms --n --exclude the top-n URLs per window
    channel-counts --size-ms --slide-ms         events per channel and window
    page-views                                  hourly views and visitors, with quarantine
    running-visitors                            running visitor counts, repeats and last counts
    publish TOPIC --servers                     the raw lines to a message topic
    latest-visitor-counts                       upsert hourly bitmap counts into --out
    load-page-views                             add the folders not loaded yet to the hourly views under --out
    query NAME                                  any job of clickpulse.plans by name
"""

from __future__ import annotations

import argparse
import json

from clickpulse.plans import access, behavior, daily_load, journeys, marketing, runs, site, visitors
from clickpulse.session import build_session
from clickpulse.sources.sinks import write_table
from clickpulse.sources.tables import access_log_records, behavior_lines
from clickpulse.sources.topic import ACCESS_LOG_TOPIC, publish_lines


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="clickpulse")
    parser.add_argument("job")
    parser.add_argument("name", nargs="?")
    parser.add_argument("--data", required=True)
    parser.add_argument("--out")
    parser.add_argument("--master")
    parser.add_argument("--size-ms", type=int)
    parser.add_argument("--slide-ms", type=int)
    parser.add_argument("--n", type=int)
    parser.add_argument("--servers")
    parser.add_argument("--exclude", default=access.DEFAULT_URL_EXCLUDE)
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if args.job == "ingest-behavior":
        summary = runs.ingest_behavior(spark, args.data, args.out)
    elif args.job == "ingest-access-log":
        summary = runs.ingest_access_log(spark, args.data, args.out)
    elif args.job == "hot-items":
        summary = runs.run_hot_items(
            spark, args.data, args.out, args.size_ms or behavior.HOT_ITEMS_SIZE_MS,
            args.slide_ms or behavior.HOT_ITEMS_SLIDE_MS, args.n or behavior.HOT_ITEMS_N,
        )
    elif args.job == "hot-urls":
        summary = runs.run_hot_urls(
            spark, args.data, args.out, args.size_ms or access.HOT_URLS_SIZE_MS,
            args.slide_ms or access.HOT_URLS_SLIDE_MS, args.n or access.HOT_URLS_N, args.exclude,
        )
    elif args.job == "channel-counts":
        summary = runs.run_channel_counts(
            spark, args.data, args.out, args.size_ms or marketing.CHANNEL_SIZE_MS, args.slide_ms or marketing.CHANNEL_SLIDE_MS
        )
    elif args.job == "page-views":
        summary = runs.run_page_views(spark, args.data, args.out)
    elif args.job == "running-visitors":
        summary = runs.run_running_visitors(spark, args.data, args.out)
    elif args.job == "publish":
        lines = access_log_records if args.name == ACCESS_LOG_TOPIC else behavior_lines
        publish_lines(lines(spark, args.data), args.servers, args.name)
        summary = {"published": args.name}
    elif args.job == "latest-visitor-counts":
        summary = runs.run_latest_visitor_counts(spark, args.data, args.out)
    elif args.job == "load-page-views":
        summary = {"hours": daily_load.page_views_daily_load(spark, args.data, args.out).count()}
    elif args.job == "query":
        job = next(getattr(m, args.name) for m in (behavior, access, marketing, visitors, journeys, site) if hasattr(m, args.name))
        write_table(job(spark, args.data), f"{args.out}/{args.name}")
        summary = {"written": f"{args.out}/{args.name}"}
    else:
        parser.error(f"unknown job {args.job}")
    print(json.dumps(summary))


if __name__ == "__main__":
    main()
