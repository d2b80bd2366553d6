"""Parse the routed lines of payment and refund registries into typed rows.

Invalid rows are never dropped: they get a ``fault``, and the load jobs decide how to handle them.
The parsers preserve their input columns, so each row keeps its source location and raw line.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.functions.fields import (
    parse_fields_by_position,
    parse_fields,
    registry_fields,
)
from tallybook.functions.identifiers import order_number
from tallybook.functions.logic import any_null, first_matching_case, sum_money
from tallybook.functions.text import extract_after_label
from tallybook.operators.routing import route_lines
from tallybook.provider import (
    AMOUNT_TOTAL_LABEL,
    DEFAULT_PROVIDER,
    ROW_TOTAL_LABEL,
    Provider,
)
from tallybook.schemas import BIGINT, MONEY, PAYMENTS, REFUNDS, schema_of

# Registry row schemas. Missing fields are null and extra fields are ignored.
PAYMENT_FIELDS = PAYMENTS[:9]
REFUND_FIELDS = REFUNDS[:11]


def is_payment_row(provider: Provider) -> Column:
    """Return whether a routed line is a payment registry row."""
    return (F.col("doc_class") == "payments") & F.col("line").contains(provider.shop)


def is_refund_row(provider: Provider) -> Column:
    """Return whether a routed line is a refund registry row."""
    return (F.col("doc_class") == "refunds") & F.col("line").contains(
        provider.refund_marker
    )


def validate_payments(payments: DataFrame, **prior_faults: Column) -> DataFrame:
    """Add ``order_id`` and ``fault`` to parsed payments; ``prior_faults`` take precedence."""
    fault = first_matching_case(
        **prior_faults,
        bad_value=F.col("malformed"),
        missing_value=any_null(["txn_id", "client_id"]),
        bad_order=F.isnull("order_id"),
    )
    return payments.withColumn("order_id", order_number(F.col("client_id"))).withColumn(
        "fault", fault
    )


def payment_rows(
    routed_lines: DataFrame, provider: Provider = DEFAULT_PROVIDER
) -> DataFrame:
    """Parse and validate payment registry rows."""
    lines = routed_lines.filter(is_payment_row(provider))
    parsed = parse_fields_by_position(
        lines, registry_fields(F.col("line")), PAYMENT_FIELDS
    )
    return validate_payments(parsed, bad_date=F.col("bad_date"))


def parse_refund_rows(
    routed_lines: DataFrame, provider: Provider = DEFAULT_PROVIDER
) -> DataFrame:
    """Parse and validate refund registry rows."""
    lines = routed_lines.filter(is_refund_row(provider))
    parsed = parse_fields_by_position(
        lines, registry_fields(F.col("line")), REFUND_FIELDS
    )
    fault = first_matching_case(
        bad_date=F.col("bad_date"),
        bad_value=F.col("malformed"),
        missing_value=F.isnull("txn_id"),
    )
    return parsed.withColumn("fault", fault)


def reconcile_control_totals(
    lines: DataFrame, provider: Provider = DEFAULT_PROVIDER
) -> DataFrame:
    """Compare each registry's row count and total amount with the control totals in its footer."""
    amount_position = F.when(
        F.col("doc_class") == "payments", PAYMENT_FIELDS.names.index("amount")
    ).otherwise(REFUND_FIELDS.names.index("amount"))
    amounts = (
        route_lines(lines, provider)
        .filter(is_payment_row(provider) | is_refund_row(provider))
        .withColumn("amount", F.get(registry_fields(F.col("line")), amount_position))
    )
    actual_totals = (
        parse_fields(amounts, schema_of(amount=MONEY))
        .groupBy("file_name", "doc_class")
        .agg(
            F.count("*").alias("rows_found"), sum_money("amount").alias("amount_found")
        )
    )
    verdict = first_matching_case(
        "ok",
        no_totals=any_null(["stated_rows", "stated_amount"]),
        count_differs=F.expr("stated_rows <> rows_found"),
        amount_differs=F.expr("stated_amount <> amount_found"),
    )
    return actual_totals.join(
        _parse_footer_totals(lines), "file_name", "left"
    ).withColumn("verdict", verdict)


def _parse_footer_totals(lines: DataFrame) -> DataFrame:
    line = F.col("line")

    def extract_last_value(label: str) -> Column:
        return F.max_by(
            extract_after_label(line, label),
            F.when(line.startswith(label), F.col("line_no")),
        )

    raw_totals = (
        lines.filter(
            line.startswith(ROW_TOTAL_LABEL) | line.startswith(AMOUNT_TOTAL_LABEL)
        )
        .groupBy("file_name")
        .agg(
            extract_last_value(ROW_TOTAL_LABEL).alias("stated_rows"),
            extract_last_value(AMOUNT_TOTAL_LABEL).alias("stated_amount"),
        )
    )
    return parse_fields(
        raw_totals, schema_of(stated_rows=BIGINT, stated_amount=MONEY)
    ).drop("malformed")
