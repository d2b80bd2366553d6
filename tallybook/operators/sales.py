"""Associate bill lines with receipt lines through orders, notices and transactions.

Orders and transactions are many-to-many, so joining either side's lines through the notices could
cause quadratic fan-out. Both sides are assigned a common join key, the *pool*, instead. The receipt
lines of an ordinary transaction are replicated to the pool of each of its few orders. A hot
transaction (one with many notices) gets its own pool, and its orders' bill lines are replicated
to that pool.
"""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.functions.identifiers import article_code
from tallybook.operators.joins import lookup_join, filter_by_batch_keys
from tallybook.provider import FIRST_FISCAL_ORDER
from tallybook.sources.scratch import checkpoint

# `pool` is a transaction id when `shared` is true, and an order id otherwise.
POOL_KEY = ["pool", "shared"]
# Join key that matches a bill line and a receipt line for the same purchase.
PURCHASE_KEY = [*POOL_KEY, "code", "qty"]

# A transaction with more notices than this is treated as a hot key and gets its own pool.
MAX_ORDINARY_NOTICES = 32


@dataclass(frozen=True)
class Sales:
    """The four tables that record what was billed and receipted for each order."""

    bill_items: DataFrame
    bills: DataFrame
    notices: DataFrame
    notice_items: DataFrame

    def from_order(self, min_order: int | None) -> "Sales":
        """Filter to ``order_id >= min_order`` or, if ``None``, to orders with fiscal receipts."""
        in_range = F.col("order_id") >= (
            FIRST_FISCAL_ORDER if min_order is None else min_order
        )
        return replace(
            self,
            bills=self.bills.filter(in_range),
            notices=self.notices.filter(in_range),
        )

    def paid_through(self, payment_system: int) -> "Sales":
        """Filter to bills paid through ``payment_system``."""
        return replace(self, bills=self.bills.filter(F.col("ps_id") == payment_system))

    def lines_by_order(self) -> DataFrame:
        """Return each bill line of a notified order once, with ``order_id`` and article ``code``."""
        bills = filter_by_batch_keys(
            self.bills.select("bill_no", "order_id"), self.notices, "order_id"
        )
        return with_article_code(self.bill_items).join(bills, "bill_no")

    def bill_lines(self) -> DataFrame:
        """Return bill lines with their article ``code``, once per pool of their order."""
        pooled_bills = self.bills.select("bill_no", "order_id").join(
            self.order_pools(), "order_id"
        )
        return with_article_code(self.bill_items).join(pooled_bills, "bill_no")

    def receipt_lines(self) -> DataFrame:
        """Return receipt lines with their article ``code``, once per pool of their transaction."""
        return with_article_code(self.notice_items).join(
            self.transaction_pools(), "txn_id"
        )

    def both_sides(self) -> tuple[DataFrame, DataFrame]:
        """Prepare bill lines and receipt lines for joining, in as few steps as possible.

        That join already drops orders without a notice and accounts for duplicate notices, so the
        pool aggregations are skipped when there are no hot transactions.
        """
        if self._busy_transactions is not None:
            return self.bill_lines(), self.receipt_lines()
        pool_exprs = ["order_id AS pool", "false AS shared"]
        bills = self.bills.selectExpr(
            "bill_no", "order_id", *pool_exprs, "1L AS bill_repeats"
        )
        txn_pools = self._ties().selectExpr(
            "txn_id", *pool_exprs, "1L AS receipt_repeats"
        )
        bill_items = with_article_code(self.bill_items)
        receipt_items = with_article_code(self.notice_items)
        return bill_items.join(bills, "bill_no"), receipt_items.join(
            txn_pools, "txn_id"
        )

    def order_pools(self) -> DataFrame:
        """Return the pools of each order, with ``bill_repeats``.

        A bill line and a receipt line are linked by ``bill_repeats * receipt_repeats`` notices.
        """
        repeats = F.expr("if(shared, count(*), 1) AS bill_repeats")
        return self._pooled_notices().groupBy("order_id", *POOL_KEY).agg(repeats)

    def transaction_pools(self) -> DataFrame:
        """Return the pools of each transaction, with ``receipt_repeats``."""
        repeats = F.expr("if(shared, 1, count(*)) AS receipt_repeats")
        return self._pooled_notices().groupBy("txn_id", *POOL_KEY).agg(repeats)

    def _ties(self) -> DataFrame:
        order_txn_pairs = self.notices.select("order_id", "txn_id")
        return order_txn_pairs.filter("order_id IS NOT NULL AND txn_id IS NOT NULL")

    @cached_property
    def _busy_transactions(self) -> DataFrame | None:
        """Hot transactions, computed once and checkpointed, or ``None`` if there are none.

        Which transactions are treated as hot does not affect the resulting pairs of lines.
        """
        notice_counts = self._ties().groupBy("txn_id").count()
        hot_txns = notice_counts.filter(F.col("count") > MAX_ORDINARY_NOTICES)
        return None if hot_txns.isEmpty() else checkpoint(hot_txns)

    def _pooled_notices(self) -> DataFrame:
        order_txn_pairs = self._ties()
        hot_txns = self._busy_transactions
        if hot_txns is None:
            return order_txn_pairs.selectExpr(
                "*", "false AS shared", "order_id AS pool"
            )
        return lookup_join(order_txn_pairs, hot_txns, "txn_id").selectExpr(
            *order_txn_pairs.columns,
            "count IS NOT NULL AS shared",
            "if(shared, txn_id, order_id) AS pool"
        )


def with_article_code(items: DataFrame) -> DataFrame:
    """Add the article ``code`` extracted from ``item_name``."""
    return items.withColumn("code", article_code(F.col("item_name")))
