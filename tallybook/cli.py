"""The command line: ``python -m tallybook <command>``, or ``spark-submit`` with ``__main__.py``."""

import argparse
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tallybook.operators import fiscal
from tallybook.plans import backlog, bills, daily, exports, housekeeping
from tallybook.plans.archive import Archive, expire
from tallybook.provider import ARCHIVE_DAYS, Provider
from tallybook.queries import get_all_queries
from tallybook.schemas import LINES
from tallybook.session import build_session
from tallybook.sources.books import SEEDED_TABLES, Books
from tallybook.sources.drop_folder import DropFolder
from tallybook.sources.text_files import read_lines
from tallybook.streaming.inbox import watch_folder
from tallybook.streaming.runner import Schedule

_INBOX_LOADERS = {
    "payments": daily.load_payment_registries,
    "refunds": daily.load_refund_registries,
    "notices": daily.load_notices,
}
_BACKLOG_LOADERS = {
    "payment-files": backlog.load_payment_files,
    "payment-rows": backlog.load_payment_rows,
    "refund-rows": backlog.load_refund_rows,
    "notice-rows": backlog.load_notice_rows,
    "staged-registries": backlog.resume_staged_load,
    "staged-notices": backlog.load_staged_notices,
    "staged-files": backlog.load_staged_files,
}
_EXPORTS = {"payments": exports.export_payments, "refunds": exports.export_refunds}

_OPTIONS = {
    "--books": {"required": True, "help": "the folder of the tables"},
    "--drop": {"required": True, "help": "the folder that the mail is dropped in"},
    "--archive": {"required": True, "help": "the folder of the archive"},
    "--input": {"required": True, "help": "a folder of text files"},
    "--parquet": {
        "action": "store_true",
        "help": "the input is a Parquet table of lines",
    },
    "--packed": {
        "action": "store_true",
        "help": "put the load files into ZIP archives",
    },
    "--dry-run": {"action": "store_true", "help": "only record what would change"},
    "--min-order": {"type": int, "help": "the lowest order to look at"},
    "--keep-days": {"type": int, "default": ARCHIVE_DAYS, "help": "%(default)s"},
}
_INPUT_OPTIONS = ("--input", "--parquet")


class _Commands:
    """One method per command, on the parsed arguments."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark = spark
        self.args = args
        self.provider = Provider(
            *(getattr(args, field.name) for field in fields(Provider))
        )

    @property
    def books(self) -> Books:
        return Books(self.spark, self.args.books, provider=self.provider)

    @property
    def drop(self) -> DropFolder:
        return DropFolder(self.spark, self.args.drop)

    @property
    def archive(self) -> Archive:
        return Archive(self.spark, self.args.archive)

    @property
    def lines(self) -> DataFrame:
        if self.args.parquet:
            return self.spark.read.schema(LINES).parquet(self.args.input)
        return read_lines(self.spark, self.args.input)

    def daily(self) -> DataFrame:
        """load all waiting documents, update the bills and archive"""
        until = daily.Stage[self.args.until.upper()]
        return daily.run_daily(self.books, self.drop, self.archive, until)

    def watch(self) -> None:
        """do the daily run's work as files arrive"""
        schedule = Schedule(self.args.checkpoint, self.args.interval)
        watch_folder(self.books, self.archive, self.drop, schedule).awaitTermination()

    def legacy(self) -> DataFrame:
        """load old-layout registries, credit the bills and archive"""
        return daily.run_legacy(self.books, self.drop, self.archive)

    def load(self) -> DataFrame:
        """load one class of documents from the drop folder"""
        return _INBOX_LOADERS[self.args.what](self.books, self.drop)

    def backlog(self) -> DataFrame:
        """load documents or staged files that are text already"""
        return _BACKLOG_LOADERS[self.args.what](self.books, self.lines)

    def stage_and_load(self) -> DataFrame:
        """write documents as load files, load those, and update the bills"""
        return backlog.stage_and_load(
            self.books, self.lines, self.args.to, self.args.packed
        )

    def repair_receipts(self) -> DataFrame:
        """remove the receipt copies that nobody paid for"""
        return bills.repair_receipts(self.books)

    def link(self) -> DataFrame:
        """credit the registered payments to their bills"""
        return (bills.plan_links if self.args.dry_run else bills.link_payments)(
            self.books
        )

    def promote(self) -> DataFrame:
        """mark the bills of all stored notices paid, and announce it"""
        return bills.promote_notified(self.books)

    def backfill_orders(self) -> DataFrame:
        """derive the orders that old payments lack"""
        return bills.backfill_orders(self.books)

    def name_report(self) -> DataFrame:
        """list the bill lines that are named otherwise on their receipts"""
        return fiscal.name_mismatches(
            self.books.sales(),
            self.args.min_order,
            same_price=self.args.same_price,
            payment_system=(
                self.provider.payment_system if self.args.provider_only else None
            ),
        )

    def sync_names(self) -> DataFrame:
        """give bill lines the names on their receipts"""
        job = bills.plan_renames if self.args.dry_run else bills.sync_names
        return job(self.books, self.args.min_order)

    def decode(self) -> DataFrame:
        """write the drop folder's documents as a Parquet table of lines"""
        return exports.decode_inbox(self.drop, self.args.to, self.provider)

    def export(self) -> DataFrame:
        """write registries as staged load files"""
        return _EXPORTS[self.args.what](
            self.lines, self.args.to, self.provider, self.args.packed
        )

    def convert_notices(self) -> DataFrame:
        """write notice letters as staged headers and items"""
        folders = self.args.headers, self.args.items
        return exports.convert_notices(
            self.lines, *folders, self.provider, self.args.packed
        )

    def expire(self) -> DataFrame:
        """take old documents out of the archive"""
        now = datetime.now(UTC).replace(tzinfo=None)
        report = expire(self.archive.documents, "text", self.args.keep_days, now)
        return (
            self.archive.disposable(now, self.args.keep_days)
            if self.args.paths
            else report
        )

    def housekeep(self) -> DataFrame:
        """expire old documents and log entries, and list what can be removed"""
        now = datetime.now(UTC).replace(tzinfo=None)
        return housekeeping.housekeep(
            self.books, self.archive, now, self.args.keep_days
        )

    def put_table(self) -> DataFrame:
        """replace a table of the books with a copy of Parquet data"""
        table = self.books[self.args.table]
        rows = self.spark.read.schema(table.schema).parquet(self.args.source)
        return table.replace(table.in_order(rows))

    def get_table(self) -> DataFrame:
        """read a table of the books"""
        return self.books[self.args.table].read()

    def compact(self) -> None:
        """rewrite a table of the books as one folder"""
        self.books[self.args.table].compact()

    def query(self) -> DataFrame:
        """run a query over a snapshot folder"""
        return get_all_queries()[self.args.name](self.spark, self.args.data)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--output", help="write the result to this new Parquet folder")
    for field in fields(Provider):
        option = f"--{field.name.replace('_', '-')}"
        common.add_argument(
            option, type=field.type, default=field.default, help="%(default)s"
        )

    parser = argparse.ArgumentParser(prog="tallybook")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *options: str) -> Callable:
        name = run.__name__.replace("_", "-")
        sub = commands.add_parser(name, help=run.__doc__, parents=[common])
        sub.set_defaults(run=run)
        for option in options:
            sub.add_argument(option, **_OPTIONS[option])
        return sub.add_argument

    add = command(_Commands.daily, "--books", "--drop", "--archive")
    add(
        "--until",
        choices=[stage.name.lower() for stage in daily.Stage],
        default="finished",
    )

    add = command(_Commands.watch, "--books", "--drop", "--archive")
    add("--checkpoint", required=True, help="a shared folder for the stream's progress")
    add(
        "--interval",
        help="such as '1 minute'; without it, stop when no file is waiting",
    )

    add = command(_Commands.load, "--books", "--drop")
    add("what", choices=_INBOX_LOADERS)

    add = command(_Commands.backlog, "--books", *_INPUT_OPTIONS)
    add("what", choices=_BACKLOG_LOADERS)

    command(_Commands.legacy, "--books", "--drop", "--archive")
    command(_Commands.link, "--books", "--dry-run")
    command(_Commands.promote, "--books")
    command(_Commands.backfill_orders, "--books")
    command(_Commands.repair_receipts, "--books")
    command(_Commands.sync_names, "--books", "--min-order", "--dry-run")

    add = command(_Commands.name_report, "--books", "--min-order")
    add("--same-price", action="store_true", help="compare only lines of equal price")
    add(
        "--provider-only",
        action="store_true",
        help="only bills paid through the provider",
    )

    add = command(_Commands.decode, "--drop")
    add("--to", required=True, help="a new folder")

    add = command(_Commands.export, "--packed", *_INPUT_OPTIONS)
    add("what", choices=_EXPORTS)
    add("--to", required=True, help="a new folder")

    add = command(_Commands.stage_and_load, "--books", "--packed", *_INPUT_OPTIONS)
    add("--to", required=True, help="a new folder for the load files")

    add = command(_Commands.convert_notices, "--packed", *_INPUT_OPTIONS)
    add("--headers", required=True, help="a new folder")
    add("--items", required=True, help="a new folder, or the same")

    command(_Commands.housekeep, "--books", "--archive", "--keep-days")

    add = command(_Commands.expire, "--archive", "--keep-days")
    add(
        "--paths",
        action="store_true",
        help="list what can now be removed to free the storage",
    )

    add = command(_Commands.put_table, "--books")
    add("table", choices=SEEDED_TABLES)
    add("source", help="Parquet data")

    for run in (_Commands.get_table, _Commands.compact):
        add = command(run, "--books")
        add("table")

    add = command(_Commands.query)
    add("name", choices=get_all_queries(), metavar="name")
    add("--data", required=True, help="a folder with one <table>.parquet per table")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and show or write what it returns."""
    args = _build_parser().parse_args(argv)
    result = args.run(_Commands(build_session(), args))
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(truncate=40)
