"""Detect receipts duplicated by resent notices and determine how many copies were paid for.

A receipt is a transaction's lines ordered by id. It consists of ``q`` identical blocks if all lines
one block length apart are equal, and the valid values of ``q`` are exactly the divisors of the
largest one. It is therefore enough to test the prime powers that divide the line count, with one
aggregation each. A receipt's lines never need to be collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.functions.logic import first_matching_case
from tallybook.operators.joins import lookup_join
from tallybook.operators.scans import with_running_totals
from tallybook.sources.scratch import materialize

_LINE_SQL = "struct(trim(item_name) AS name, qty, price) AS line"
# Sum in integer thousandths of a cent, matching the decimal scale of quantity times price.
_UNITS_SQL = "bigint(qty * 1000) * CAST(price * 100 AS decimal(18, 0))"
_PRIMES_SQL = (
    "filter(divisors, d -> d > 1 AND forall(divisors, e -> e IN (1, d) OR d % e > 0))"
)
_PRIME_POWERS_SQL = (
    "filter(divisors, d -> d > 1 AND forall(primes, p -> p = prime OR d % p > 0))"
)


def detect_duplicate_receipt_lines(
    items: DataFrame, notices: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return a verdict for each receipt and the ``item_id`` of each duplicate line to remove.

    ``copies`` is the maximum number of identical blocks that make up the receipt. ``paid_copies``
    is the maximum number of those blocks that sum to the amount of the transaction's first notice.
    The verdict is ``single`` for one copy, ``unconfirmed`` if no block count matches the amount,
    ``genuine`` if all copies were paid for, and otherwise ``repaired``, in which case the blocks
    after the paid ones are duplicates.
    """
    lines = items.selectExpr("txn_id", "item_id", _LINE_SQL, f"{_UNITS_SQL} AS units")
    receipts = materialize(
        lines.groupBy("txn_id", "line")
        .agg(F.count("*").alias("repeats"), F.try_sum("units").alias("units"))
        .groupBy("txn_id")
        .agg(
            F.sum("repeats").alias("line_count"),
            F.expr("min(repeats) > 1 AS may_be_doubled"),
            F.expr("if(count(units) = count(*), try_sum(units), NULL) AS total"),
        )
    )
    candidates = receipts.filter("may_be_doubled").select("txn_id", "line_count")
    candidate_lines = lookup_join(
        lines.drop("units"), candidates, "txn_id", how="left_semi"
    )
    numbered_lines = with_running_totals(
        candidate_lines, ["txn_id"], ["item_id"], {"place": F.lit(1)}
    )

    amounts = notices.groupBy("txn_id").agg(
        F.min_by("amount", "notice_id").alias("amount")
    )
    verdict = first_matching_case(
        "repaired",
        single=F.expr("copies = 1"),
        unconfirmed=F.isnull("paid_copies"),
        genuine=F.expr("paid_copies = copies"),
    )
    duplicate_count_sql = "(copies - paid_copies) * (line_count div copies)"
    with_copies = receipts.join(
        _count_copies(numbered_lines, candidates), "txn_id", "left"
    ).fillna(1, "copies")
    report = materialize(
        _with_paid_copies(with_copies.join(amounts, "txn_id", "left"))
        .select(
            "txn_id", "line_count", "copies", "paid_copies", verdict.alias("verdict")
        )
        .withColumn(
            "lines_removed",
            F.expr(f"if(verdict = 'repaired', {duplicate_count_sql}, 0)"),
        )
    )
    repaired = lookup_join(
        numbered_lines, report.filter("lines_removed > 0"), "txn_id", how="inner"
    )
    return report, repaired.filter("place > line_count - lines_removed").select(
        "item_id"
    )


def _count_copies(numbered_lines: DataFrame, candidates: DataFrame) -> DataFrame:
    small_divisors_sql = (
        "filter(sequence(1L, ceil(sqrt(line_count))), d -> line_count % d = 0)"
    )
    divisors_sql = f"array_distinct(flatten(transform({small_divisors_sql}, d -> array(d, line_count div d))))"
    block_counts = (
        candidates.withColumn("divisors", F.expr(divisors_sql))
        .withColumn("primes", F.expr(_PRIMES_SQL))
        .withColumn("prime", F.explode("primes"))
        .selectExpr(
            "txn_id", "line_count", "prime", f"explode({_PRIME_POWERS_SQL}) AS blocks"
        )
    )
    return (
        lookup_join(numbered_lines, block_counts, "txn_id", how="inner")
        .groupBy("txn_id", "prime", "blocks", F.expr("place % (line_count div blocks)"))
        .agg(F.expr("min(line) = max(line) AS agree"))
        .groupBy("txn_id", "prime", "blocks")
        .agg(F.expr("if(bool_and(agree), prime, 1) AS factor"))
        .groupBy("txn_id")
        .agg(F.product("factor").cast("bigint").alias("copies"))
    )


def _with_paid_copies(receipts: DataFrame) -> DataFrame:
    """Add ``paid_copies``: the most blocks whose sum, rounded to cents, matches the amount."""
    return (
        receipts.withColumn(
            "block", F.expr("try_divide(abs(total), copies)::decimal(38, 0)")
        )
        .withColumn("due", F.expr("CAST(abs(amount) * 100000 AS decimal(38, 0))"))
        .withColumn(
            "most",
            F.expr("if(block = 0, copies, least(due + 499, abs(total)) div block)"),
        )
        .withColumn(
            "fits",
            F.expr("most * block >= due - 500 AND sign(total) * sign(amount) >= 0"),
        )
        .withColumn("paid_copies", F.expr("if(fits AND most > 0, most, NULL)"))
    )
