"""Reports on a load's orders, bills and payments for a bookkeeper to review before linking."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.functions.identifiers import parse_order_number, order_entry
from tallybook.functions.logic import is_true
from tallybook.operators import staged
from tallybook.operators.joins import lookup_join
from tallybook.operators.linking import is_awaiting_payment
from tallybook.operators.scans import BLOCK_KEY, with_block
from tallybook.schemas import PAYMENTS

_BILL_STATE_COLUMNS = ["is_internet", "is_paid", "inet_amount"]


def order_entries(staged_lines: DataFrame) -> DataFrame:
    """Extract the order reference from each staged payment line as the string column ``entry``."""
    client_id = F.split_part("line", F.lit(staged.PAYMENTS.separator), F.lit(2))
    return (
        staged.PAYMENTS.lines_of(staged_lines)
        .select("file_name", "line_no", order_entry(client_id).alias("entry"))
        .filter("entry IS NOT NULL")
    )


def format_order_lists(entries: DataFrame) -> DataFrame:
    """Concatenate each file's entries into a comma-separated string, in line order.

    The string is for display only; the checks below join on :func:`get_distinct_orders`, which has
    no size limit. Blocks are sorted and concatenated in parallel, then merged per file.
    """

    def concat_ordered(sort_col: str, value_col: str):
        ordered = F.sort_array(F.collect_list(F.struct(sort_col, value_col)))
        return F.array_join(ordered[value_col], ",").alias("order_list")

    return (
        with_block(entries)
        .groupBy(BLOCK_KEY)
        .agg(F.count("*").alias("entries"), concat_ordered("line_no", "entry"))
        .groupBy("file_name")
        .agg(F.sum("entries").alias("entries"), concat_ordered("block", "order_list"))
    )


def get_distinct_orders(entries: DataFrame) -> DataFrame:
    """Return the distinct ``order_id`` values among each file's entries."""
    orders = entries.select(
        "file_name", parse_order_number(F.col("entry")).alias("order_id")
    )
    return orders.filter("order_id IS NOT NULL").distinct()


def get_bills_for_orders(orders: DataFrame, bills: DataFrame) -> DataFrame:
    """Return the state of every bill for each file's orders."""
    return orders.join(bills, "order_id").select(
        "file_name", "bill_no", "order_id", *_BILL_STATE_COLUMNS
    )


def get_payments_for_orders(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the stored payments for each file's orders."""
    return orders.join(payments, "order_id").select("file_name", *PAYMENTS.names)


def join_payments_to_bills(payments: DataFrame, bills: DataFrame) -> DataFrame:
    """Join payments to bills on ``order_id`` and flag the bills that linking would credit."""
    bill_states = bills.select("order_id", "bill_no", *_BILL_STATE_COLUMNS)
    joined = lookup_join(bill_states, payments, "order_id", how="inner")
    return joined.withColumn("would_link", is_true(is_awaiting_payment()))
