"""Load, check and query a consumer lender's book of customers, loans, installments and payments."""

import argparse
import inspect
import logging
import time
from collections.abc import Sequence
from dataclasses import fields
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

from pyspark.sql import DataFrame

from loanbook.catalog import JOBS
from loanbook.plans.payment_loads import KeylessPayments, recover_skipped
from loanbook.plans.refresh import RunOptions, refresh
from loanbook.quality.gate import QualityGateFailed, validate
from loanbook.reports.provisions import Grade, parse_scale
from loanbook.reports.published import publish
from loanbook.schemas import ENTITIES, SchemaMismatch
from loanbook.session import build_session
from loanbook.sources.deliveries import Delivery
from loanbook.sources.warehouse import RunConflict, Warehouse
from loanbook.staging.layer import open_raw, open_staged
from loanbook.streaming.feed import BATCH_BYTES, Feed
from loanbook.streaming.jobs import STREAMS

log = logging.getLogger(__name__)


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        return options.command(options) or 0
    except (SchemaMismatch, RunConflict, KeylessPayments, QualityGateFailed) as refusal:
        log.error("refused: %s", refusal)
        return 1


def _refresh(options: argparse.Namespace) -> None:
    """Take a delivery through the raw, staging and analytics layers."""
    delivery = (Delivery.opening if options.opening else Delivery.follow_up)(
        options.delivery
    )
    switches = RunOptions(
        **{field.name: getattr(options, field.name) for field in fields(RunOptions)}
    )
    refresh(
        _open_warehouse(options), delivery, options.run_time, options.as_of, switches
    ).show(truncate=False)


def _validate(options: argparse.Namespace) -> int:
    """Check the staged tables. The exit code is 1 if a check fails or a table can't be read."""
    warehouse = _open_warehouse(options)
    verdict = validate(warehouse.spark, warehouse.staged_book()).first()
    log.info("%s", verdict.asDict())
    return verdict.exit_status


def _recover(options: argparse.Namespace) -> None:
    """Backfill the payments that the high-water mark skipped, and list them."""
    warehouse = _open_warehouse(options)
    raw = warehouse.raw_book()
    _write_or_show(
        recover_skipped(warehouse, raw.payments, raw.installments, options.run_time),
        options,
    )


def _compact(options: argparse.Namespace) -> None:
    """Rewrite each staged table as one copy, and list the folders that the warehouse no longer needs."""
    warehouse = _open_warehouse(options)
    for entity in ENTITIES:
        warehouse.staged(entity).compact()
    for folder in warehouse.superseded():
        print(folder)


def _sql(options: argparse.Namespace) -> None:
    """Query a warehouse's staged tables, marts and views."""
    warehouse = _open_warehouse(options)
    publish(warehouse, options.as_of)
    _write_or_show(warehouse.spark.sql(options.query), options)


def _stream(options: argparse.Namespace) -> None:
    """Fold a feed of payment files into a warehouse, resuming where the stream last stopped."""
    warehouse = _open_warehouse(options)
    book = options.book or options.root
    stream = STREAMS[options.name](
        warehouse, open_raw(warehouse.spark, book), open_staged(warehouse.spark, book)
    )
    feed = Feed(options.feed, options.batch_bytes)
    stream.catch_up(feed)
    while options.every:
        time.sleep(options.every)
        stream.catch_up(feed)


def _run(options: argparse.Namespace) -> int:
    """Run one job by name on a warehouse or a delivery."""
    job = JOBS[options.job]
    given = {
        name: value
        for name in ("as_of", "root", "run_ts", "scale")
        if (value := getattr(options, name))
    }
    accepted = inspect.signature(job).parameters.keys()
    if unused := given.keys() - accepted:
        log.error("%s takes no %s", options.job, " or ".join(sorted(unused)))
        return 2
    if "as_of" in accepted:
        given.setdefault("as_of", datetime.now(UTC).date())
    _write_or_show(job(build_session(options.master), options.folder, **given), options)
    return 0


def _jobs(options: argparse.Namespace) -> None:
    """List the jobs that can be run by name."""
    for name, job in JOBS.items():
        print(f"{name:35}{inspect.getdoc(job).splitlines()[0]}")


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(options.master), options.root)


def _scale(path: str) -> list[Grade]:
    return parse_scale(Path(path).read_text(encoding="utf-8").splitlines())


def _write_or_show(rows: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        rows.write.format(options.format).option("header", True).save(options.output)
    else:
        rows.show(options.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="loanbook", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    root, as_of, run_time, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    root.add_argument("root", help="the warehouse's folder")
    as_of.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="the day that reports describe; today by default",
    )
    run_time.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        required=True,
        help="UTC; give the same one to finish a stopped run",
    )
    output.add_argument(
        "--output", help="a new folder to write all rows to, instead of showing some"
    )
    output.add_argument(
        "--format", default="parquet", choices=["parquet", "csv", "json", "orc"]
    )
    output.add_argument("--show", type=int, default=20, help="how many rows to show")

    def add(command, *shared: argparse.ArgumentParser) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_")
        purpose = command.__doc__
        subparser = commands.add_parser(
            name, help=purpose, description=purpose, parents=shared
        )
        subparser.set_defaults(command=command)
        return subparser

    load = add(_refresh, root, run_time, as_of)
    load.add_argument("delivery", help="the folder with the delivered files")
    load.add_argument(
        "--opening",
        action="store_true",
        help="the delivery is a whole book, not updates",
    )
    load.add_argument(
        "--restage", action="store_true", help="stage from all raw rows ever delivered"
    )
    load.add_argument(
        "--incremental",
        action="store_true",
        help="recompute only the marts' touched days",
    )
    load.add_argument(
        "--strict",
        action="store_true",
        help="refuse the delivery if a payment has no id",
    )
    load.add_argument(
        "--gate",
        action="store_true",
        help="stop before the marts if a quality check fails",
    )
    load.add_argument(
        "--tolerance",
        type=Decimal,
        default=Decimal(0),
        help="the faulty share that the gate allows",
    )

    add(_validate, root)
    add(_recover, root, run_time, output)
    add(_compact, root)
    add(_sql, root, as_of, output).add_argument("query")

    stream = add(_stream, root)
    stream.add_argument("name", choices=list(STREAMS))
    stream.add_argument("feed", help="the folder that payment files are dropped into")
    stream.add_argument(
        "--book",
        help="where to look up loans and installments; the warehouse by default",
    )
    stream.add_argument(
        "--batch-bytes",
        type=int,
        default=BATCH_BYTES,
        help="how much of the feed a batch takes",
    )
    stream.add_argument(
        "--every",
        type=float,
        metavar="SECONDS",
        help="keep polling, with this pause in between",
    )

    run = add(_run, as_of, output)
    run.add_argument("job", choices=list(JOBS), metavar="job")
    run.add_argument("folder", help="a warehouse or a delivery")
    run.add_argument("--root", help="the warehouse that a storing job writes to")
    run.add_argument(
        "--run-time",
        dest="run_ts",
        type=datetime.fromisoformat,
        help="UTC; identifies the job's run",
    )
    run.add_argument(
        "--scale",
        type=_scale,
        help="a CSV file of name, from_days, principal_rate, interest_rate",
    )

    add(_jobs)
    return parser
