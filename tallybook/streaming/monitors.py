"""Streaming jobs that track revenue and emit payment confirmations and alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallybook.functions.logic import sum_money
from tallybook.operators.joins import filter_by_batch_keys, union_all
from tallybook.operators.sales import PURCHASE_KEY, Sales, with_article_code
from tallybook.session import run_concurrently
from tallybook.sources.books import Books
from tallybook.sources.scratch import checkpoint, materialize
from tallybook.streaming.runner import Schedule


def keep_hourly_takings(
    books: Books, notices: DataFrame, schedule: Schedule
) -> StreamingQuery:
    """Update ``hourly_takings`` incrementally, using the lowest ``notice_id`` per transaction.

    A notice with a lower ID can arrive at any time and fall in a different hour, and a windowed
    aggregation can't retract the earlier one. So each micro-batch appends signed entries: positive
    for the notice that now applies, negative for the one it supersedes. These deltas are added to
    the previous totals.
    """

    def process_batch(batch: DataFrame, label: str) -> None:
        new_notices = checkpoint(
            batch.select("txn_id", "notice_id", "payment_ts", "amount")
        )
        existing_entries = books.takings_entries.near(new_notices, "txn_id")
        new_entries = books.takings_entries.append(
            _build_revenue_entries(new_notices, existing_entries), label
        )
        deltas = new_entries.selectExpr(
            "hour_start", "sign AS payments", "sign * amount AS takings"
        )
        totals = (
            union_all([books.hourly_takings.read(), deltas])
            .groupBy("hour_start")
            .agg(
                F.sum("payments").alias("payments"),
                sum_money("takings").alias("takings"),
            )
        )
        books.hourly_takings.replace(totals.filter("payments > 0"), label)

    return schedule.for_each_batch(notices, process_batch)


def _build_revenue_entries(
    notices: DataFrame, existing_entries: DataFrame
) -> DataFrame:
    hour_start_expr = (
        "to_timestamp_ntz(date(payment_ts)) + make_dt_interval(0, hour(payment_ts))"
    )
    notices_with_hour = notices.filter("payment_ts IS NOT NULL").selectExpr(
        "txn_id", "notice_id", f"{hour_start_expr} AS hour_start", "amount"
    )
    counted_entries = filter_by_batch_keys(
        existing_entries.filter("sign = 1"), notices_with_hour, "txn_id"
    )
    notice_expr = "struct(notice_id, hour_start, amount)"
    signed_entries = (
        union_all(
            [
                counted_entries.selectExpr("txn_id", f"{notice_expr} AS old"),
                notices_with_hour.filter("txn_id IS NOT NULL").selectExpr(
                    "txn_id", f"{notice_expr} AS new"
                ),
            ]
        )
        .groupBy("txn_id")
        .agg(F.min("old").alias("old"), F.min("new").alias("new"))
        .filter("old IS NULL OR new.notice_id < old.notice_id")
        .selectExpr("txn_id", "stack(2, new, 1, old, -1) AS (notice, sign)")
        .filter("notice IS NOT NULL")
        .select("txn_id", "notice.*", "sign")
    )
    return signed_entries.unionByName(
        notices_with_hour.filter("txn_id IS NULL").withColumn("sign", F.lit(1))
    )


def confirm_notices(
    books: Books, notices: DataFrame, payments: DataFrame, schedule: Schedule
) -> StreamingQuery:
    """Append a notice to ``confirmations`` once both it and its payment have arrived.

    The delay between them is unbounded, so a stream-stream join would need unbounded state and
    couldn't split a skewed ``txn_id``. Records from both streams are stored in ``sightings`` instead.
    """

    def process_batch(batch: DataFrame, label: str) -> None:
        incoming = checkpoint(batch)
        existing = books.sightings.near(incoming, "txn_id")
        confirmations = _build_confirmations(
            incoming, incoming.unionByName(existing)
        ).unionByName(_build_confirmations(existing, incoming))
        # Write confirmations first, so a replayed batch can't add matches against its own records.
        books.confirmations.append(confirmations, label)
        books.sightings.append(incoming, label)

    streams = [
        notices.select("txn_id", "amount", "notice_id", "payment_ts"),
        payments.select("txn_id", "amount", "registry_date", "net_amount"),
    ]
    return schedule.for_each_batch(
        union_all(streams).filter("txn_id IS NOT NULL"), process_batch
    )


def _build_confirmations(
    notice_source: DataFrame, payment_source: DataFrame
) -> DataFrame:
    notices = notice_source.filter("notice_id IS NOT NULL").drop(
        "registry_date", "net_amount"
    )
    payments = payment_source.filter("notice_id IS NULL").selectExpr(
        "txn_id", "registry_date", "net_amount", "amount AS register_amount"
    )
    return notices.join(payments, "txn_id").selectExpr(
        "notice_id",
        "txn_id",
        "registry_date",
        "net_amount",
        "amount = register_amount AS amounts_agree",
        "datediff(registry_date, payment_ts) AS delay_days",
    )


class NameMismatchMonitor:
    """Detects receipt lines whose item name differs from the matching bill line.

    Bills and notices are snapshotted at construction and materialized once as lookup tables, so
    each micro-batch only has to join against them.
    """

    def __init__(self, sales: Sales, min_order: int | None = None):
        sales = sales.from_order(min_order)
        bill_names = (
            sales.bill_lines()
            .filter("code IS NOT NULL")
            .select(
                *PURCHASE_KEY,
                "order_id",
                "bill_no",
                F.trim("item_name").alias("bill_name"),
            )
            .distinct()
        )
        self._pools, self._bill_names = run_concurrently(
            bill_names.sparkSession,
            lambda: materialize(sales.transaction_pools()),
            lambda: materialize(bill_names),
        )

    def alerts(self, notice_items: DataFrame) -> DataFrame:
        """Return one alert per receipt line, bill and mismatched item name on that bill."""
        return (
            with_article_code(notice_items)
            .join(self._pools, "txn_id")
            .join(self._bill_names, PURCHASE_KEY)
            .filter("bill_name <> trim(item_name)")
            .selectExpr(
                "item_id",
                "bill_no",
                "bill_name",
                "item_name AS fiscal_name",
                "order_id",
            )
        )

    def watch(
        self, folder: str, notice_items: DataFrame, schedule: Schedule
    ) -> StreamingQuery:
        """Write the alerts for a stream of receipt lines to Parquet, exactly once."""
        return schedule.to_parquet(self.alerts(notice_items), folder)
