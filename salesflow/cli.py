"""Run batch jobs, streams and loads from the command line."""

import argparse
import json
import logging
import signal
from collections.abc import Sequence
from contextlib import suppress
from threading import Event

from salesflow.jobs import JOBS
from salesflow.lineage.export import write_openlineage
from salesflow.lineage.reporting import read_events
from salesflow.manual import render_manual, section, summary
from salesflow.plans.product_poll import poll_products
from salesflow.session import build_session
from salesflow.sources.database import (
    append_missing_rows,
    get_jdbc_credentials,
    read_rows_above,
)
from salesflow.sources.tables import read_table
from salesflow.sources.topics import Topic
from salesflow.streaming.catalog import STREAMS


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s - %(name)s - %(message)s")
    logging.getLogger("salesflow").setLevel(logging.INFO)
    args.command(args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="salesflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name, handler, configurable=False):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        if configurable:
            subparser.add_argument(
                "--set",
                action="append",
                default=[],
                type=_parse_setting,
                metavar="NAME=VALUE",
                help="a keyword argument of the job, as JSON or plain text; may be repeated",
            )
        return subparser

    add_command("list", _list_jobs)

    describe_parser = add_command("describe", _describe)
    describe_parser.add_argument(
        "job", nargs="?", choices=[*JOBS, *STREAMS], metavar="JOB"
    )

    run_parser = add_command("run", _run, configurable=True)
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument("data", help="folder of the input tables")
    run_parser.add_argument(
        "--save", metavar="FOLDER", help="write the result here as Parquet"
    )

    stream_parser = add_command("stream", _run_stream, configurable=True)
    stream_parser.add_argument("job", choices=STREAMS, metavar="JOB")
    stream_parser.add_argument(
        "inputs", nargs="+", help="the job's inputs, in the order that list shows"
    )
    stream_parser.add_argument(
        "--folder", required=True, help="folder of the job's tables and checkpoint"
    )
    stream_parser.add_argument(
        "--every", help="keep running and poll this often, such as '5 seconds'"
    )

    poll_parser = add_command("poll-products", _poll_products, configurable=True)
    poll_parser.add_argument("url", help="JDBC URL of the product database")
    poll_parser.add_argument("topic", help="folder of the product topic")
    poll_parser.add_argument("--table", default="products")
    poll_parser.add_argument(
        "--pause", type=float, help="keep polling, this many seconds apart"
    )

    results_parser = add_command("export-results", _export_results)
    results_parser.add_argument("data", help="folder that holds the result table")
    results_parser.add_argument("url", help="JDBC URL of the reporting database")
    results_parser.add_argument("--table", default="result_entity")
    results_parser.add_argument(
        "--above", type=int, help="an id up to which the copy is complete"
    )

    lineage_parser = add_command("export-lineage", _export_lineage)
    lineage_parser.add_argument("events", help="folder of an event table")
    lineage_parser.add_argument("output", help="new folder for the JSON lines")
    return parser


def _list_jobs(_args: argparse.Namespace) -> None:
    """List the jobs and streams."""
    for name, job in sorted(JOBS.items()):
        print(f"run {name}\n    {summary(job)}")
    for name, (job, sources) in STREAMS.items():
        print(f"stream {name} {' '.join(sources).upper()}\n    {summary(job)}")


def _describe(args: argparse.Namespace) -> None:
    """Show the documentation and settings for one job or stream, or for all of them."""
    print(section(args.job) if args.job else render_manual())


def _run(args: argparse.Namespace) -> None:
    """Run a job on a directory of input tables."""
    result_df = JOBS[args.job](build_session(), args.data, **dict(args.set))
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show()


def _run_stream(args: argparse.Namespace) -> None:
    """Start or resume a streaming job."""
    job, sources = STREAMS[args.job]
    if len(args.inputs) != len(sources):
        raise SystemExit(f"{args.job} takes the inputs {' '.join(sources).upper()}")
    spark = build_session()
    streams = [
        read_stream(spark, location)
        for read_stream, location in zip(sources.values(), args.inputs)
    ]
    stop_event = _stop_signal() if args.every else None
    job(spark, args.folder, **dict(args.set)).run(
        *streams, every=args.every, stop=stop_event
    )


def _poll_products(args: argparse.Namespace) -> None:
    """Publish new rows from the product database to the product topic."""
    spark = build_session()
    topic = Topic(spark, args.topic)
    stop_event = _stop_signal() if args.pause else None
    while True:
        products_df = read_rows_above(
            spark, args.url, args.table, topic.last_batch(), get_jdbc_credentials()
        )
        poll_products(products_df, topic, **dict(args.set))
        if stop_event is None or stop_event.wait(args.pause):
            return


def _export_results(args: argparse.Namespace) -> None:
    """Append missing result rows to a database table."""
    results_df = read_table(build_session(), args.data, "stored_results")
    append_missing_rows(
        results_df, args.url, args.table, args.above, get_jdbc_credentials()
    )


def _export_lineage(args: argparse.Namespace) -> None:
    """Export a stream's lineage events as OpenLineage JSON lines."""
    write_openlineage(read_events(build_session(), args.events), args.output)


def _stop_signal() -> Event:
    """Return an event that is set when the process receives SIGINT or SIGTERM."""
    stop_event = Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_event.set())
    return stop_event


def _parse_setting(text: str) -> tuple[str, object]:
    name, value = text.split("=", 1)
    with suppress(ValueError):
        return name, json.loads(value)
    return name, value
