"""Report tests on small datasets with hand-calculated results. All payments are synthetic."""

from datetime import date, datetime
from decimal import Decimal

from tallybook import schemas
from tallybook.operators import fiscal, registries
from tallybook.operators.routing import route_lines
from tallybook.operators.sales import Sales
from tallybook.plans import bills
from tallybook.reports import ledgers, line_pairing, models, receipts, reconciliation
from tests.support import overwrite_table, make_df, lines_of, payment_registry, values


def rows(spark, schema, columns, *records):
    return make_df(spark, schema, (dict(zip(columns.split(), row)) for row in records))


def make_timestamp(day, hour=0):
    return datetime(2024, 3, day, hour)


def make_single_order_sales(spark, bill_lines, receipt_lines):
    """Build sales data for bill 1 of order 7, paid by transactions 10 and 11."""
    return Sales(
        rows(spark, schemas.BILL_ITEMS, "bill_no item_no item_name qty", *bill_lines),
        rows(spark, schemas.BILLS, "bill_no order_id", (1, 7)),
        rows(
            spark, schemas.NOTICES, "notice_id txn_id order_id", (1, 10, 7), (2, 11, 7)
        ),
        rows(
            spark, schemas.NOTICE_ITEMS, "item_id txn_id item_name qty", *receipt_lines
        ),
    )


def test_pairs_lines_by_name_then_by_position(spark):
    bill_lines = [
        (1, 1, "5 red", 1),
        (1, 2, "5 blue", 1),
        (1, 3, "5 grey", 1),
        (1, 4, "5 pink", 2),
    ]
    receipt_lines = [
        (1, 10, "5 blue ", 1),
        (2, 10, "5 RED", 1),
        (3, 11, "5 GREY", 1),
        (4, 11, "5 X", 1),
    ]
    pairs_df = line_pairing.pair_lines(
        make_single_order_sales(spark, bill_lines, receipt_lines), min_order=0
    )
    assert values(pairs_df, "item_no", "item_id", "fiscal_name") == [
        (1, 2, "5 RED"),
        (3, 3, "5 GREY"),
    ]


def test_resolves_to_last_differing_name_of_latest_transaction(spark):
    receipt_lines = [
        (1, 10, "5 z", 1),
        (2, 11, "5 b", 1),
        (3, 11, "5 a", 1),
        (4, 11, "5 same", 1),
    ]
    resolved_df = fiscal.resolve_item_names(
        make_single_order_sales(spark, [(1, 1, "5 same", 1)], receipt_lines),
        min_order=0,
    )
    assert values(resolved_df, "new_name", "txn_id", "candidates") == [("5 b", 11, 3)]


def test_quantity_differences_and_name_variants(spark):
    bill_lines = [
        (1, 1, "1 a", 2),
        (1, 2, "2 b", 1),
        (1, 3, "3 c", 1),
        (1, 4, "1 A", 1),
    ]
    receipt_lines = [
        (1, 10, "1 a", 1),
        (2, 11, "1 a ", 2),
        (3, 10, "2 B", 3),
        (4, 10, "4 d", 1),
    ]
    sales = make_single_order_sales(spark, bill_lines, receipt_lines)
    assert values(receipts.find_quantity_differences(sales).drop("order_id")) == [
        ("2", 1, 3, "quantity"),
        ("3", 1, None, "not_receipted"),
        ("4", None, 1, "not_billed"),
    ]
    assert values(
        receipts.summarize_name_variants(sales.notice_items, sales.bill_items)
    ) == [
        ("1", 2, 1, "1 a", 2, 1),
        ("2", 1, 1, "2 B", 1, 1),
        ("4", 1, 1, "4 d", 0, 0),
    ]


def test_receipt_total_verdicts(spark):
    txn_amounts = enumerate([(0, 6), (2, 6), (1, None), (1, 6), (1, 5), (1, 7)])
    notices_df = rows(
        spark,
        schemas.NOTICES,
        "notice_id txn_id amount",
        *((n, *row) for n, row in txn_amounts)
    )
    items_df = rows(
        spark,
        schemas.NOTICE_ITEMS,
        "txn_id qty price",
        (1, 2, 2),
        (1, 1, 2),
        (2, None, 6),
    )
    verdicts = values(
        receipts.check_totals(notices_df, items_df), "notice_id", "verdict"
    )
    assert verdicts == list(
        enumerate("no_items unknown unknown equal items_higher items_lower".split())
    )


def test_notice_to_register_reconciliation_verdicts(spark):
    columns = "txn_id amount order_id payment_ts notice_id"
    notice_rows = [(n, 5, 7, make_timestamp(1), n) for n in range(5)]
    notices_df = rows(
        spark, schemas.NOTICES, columns, *notice_rows, (4, 9, 9, make_timestamp(9), 9)
    )
    payment_rows = [
        (1, 6, 8, make_timestamp(2)),
        (2, 5, None, make_timestamp(2)),
        (3, 5, 7, make_timestamp(2)),
        (4, 5, 7, make_timestamp(1)),
        (5,),
    ]
    report_df = reconciliation.reconcile_notices_with_register(
        notices_df, rows(spark, schemas.PAYMENTS, columns, *payment_rows)
    )
    assert values(report_df, "txn_id", "verdict") == list(
        enumerate(
            "notice_only amount_differs order_differs time_differs match register_only".split()
        )
    )


def test_unlinked_payment_reasons(spark):
    payments_df = rows(
        spark,
        schemas.PAYMENTS,
        "txn_id order_id",
        (0, None),
        *((n, n) for n in range(1, 7))
    )
    bill_rows = [
        (2, False, False),
        (3, True, True),
        (4, True, None),
        (5, True, False),
        (6, False, True, 1),
    ]
    bills_df = rows(
        spark, schemas.BILLS, "order_id is_internet is_paid inet_amount", *bill_rows
    )
    assert values(
        reconciliation.find_unlinked_payments(payments_df, bills_df), "txn_id", "reason"
    ) == list(
        enumerate("no_order no_bill not_internet already_paid unknown_state".split())
    )


def test_credit_mismatch_findings(spark):
    credit_rows = [
        (0, 5, 3),
        (1, 5, 3),
        (2, 5, 3),
        (2, 5, 3),
        (3, 4, 3),
        (4, 2, 3),
        (4, 3, 3),
        (4, 9, 1),
    ]
    bills_df = rows(spark, schemas.BILLS, "order_id inet_amount ps_id", *credit_rows)
    payment_rows = [(1, 1, None), (2, 2, 5), (3, 3, 5), (4, 4, 5)]
    payments_df = rows(
        spark, schemas.PAYMENTS, "txn_id order_id net_amount", *payment_rows
    )
    assert values(
        reconciliation.find_credit_mismatches(bills_df, payments_df, 3),
        "order_id",
        "finding",
    ) == list(
        enumerate("no_payment no_net_amount credited_repeatedly amount_differs".split())
    )


def test_refund_matching_verdicts(spark):
    payment_rows = ((n, "RUB", 5, make_timestamp(2), 7) for n in range(1, 6))
    payments_df = rows(
        spark,
        schemas.PAYMENTS,
        "txn_id currency amount payment_ts order_id",
        *payment_rows
    )
    refund_rows = [
        (0,),
        (1, "EUR", 6),
        (2, "RUB", 6),
        (3, "RUB", 5, make_timestamp(1)),
        (4, "RUB", 5, make_timestamp(3), "8"),
    ]
    columns = "txn_id currency amount refund_ts order_ref"
    refunds_df = rows(
        spark,
        schemas.REFUNDS,
        columns,
        *refund_rows,
        (5, "RUB", 5, make_timestamp(3), " 07")
    )
    assert values(
        reconciliation.match_refunds(refunds_df, payments_df), "txn_id", "verdict"
    ) == list(
        enumerate(
            "no_payment currency_differs above_payment before_payment other_order ok".split()
        )
    )


def test_double_payment_requires_distinct_transactions(spark):
    notice_rows = [
        (1, 7, 11, 5, make_timestamp(1)),
        (2, 7, 10, 6, make_timestamp(1, 2)),
        (3, 8, 12, 5, make_timestamp(1)),
        (4, 8, 12, 5, make_timestamp(2)),
    ]
    notices_df = rows(
        spark,
        schemas.NOTICES,
        "notice_id order_id txn_id amount payment_ts",
        *notice_rows
    )
    assert values(reconciliation.find_double_paid_orders(notices_df)) == [
        (7, 2, 11, 6, 7200)
    ]


def test_ledger_reports_with_two_payments_and_one_refund(spark):
    march_1 = date(2024, 3, 1)
    march_4 = date(2024, 3, 4)
    payments_df = rows(
        spark,
        schemas.PAYMENTS,
        "txn_id order_id client_id currency amount net_amount payment_ts registry_date",
        (1, 7, "ann #7", "RUB", 100, 97, make_timestamp(1), march_1),
        (2, 8, "ann #8", "RUB", 50, 48, make_timestamp(2), march_4),
    )
    columns = "txn_id currency amount refund_ts registry_date"
    refunds_df = rows(
        spark, schemas.REFUNDS, columns, (1, "RUB", 30, make_timestamp(3), march_4)
    )
    bills_df = rows(spark, schemas.BILLS, "bill_no order_id", (1, 7), (2, 0))
    bill_items_df = rows(
        spark, schemas.BILL_ITEMS, "bill_no qty price", (1, 2, 50), (2, 1, 9)
    )

    assert values(
        ledgers.order_balances(bills_df, bill_items_df, payments_df, refunds_df)
    ) == [
        (7, 100, 100, 30, 30),
        (8, 0, 50, 0, -50),
    ]
    assert values(ledgers.daily_settlement(payments_df, refunds_df)) == [
        (march_1, "RUB", 1, 100, 97, 3, 0, 0, 97, 97),
        (march_4, "RUB", 1, 50, 48, 2, 1, 30, 18, 115),
    ]
    assert [row[1:] for row in values(ledgers.registry_calendar(payments_df))] == [
        (1, 0, None, 0),
        (0, 0, None, 2),
        (0, 0, None, 2),
        (1, 1, 2, 0),
    ]
    assert values(
        ledgers.payer_statements(payments_df, refunds_df),
        "entry_no",
        "kind",
        "running_total",
    ) == [
        (1, "payment", 100),
        (2, "payment", 150),
        (3, "refund", 120),
    ]


def test_flags_fee_far_above_fitted_tariff(spark):
    # The mean fees are 4 at 100 and 8 at 200, so the fitted tariff is 4%.
    fees = [(100, 2), (100, 2), (100, 8), (200, 7), (200, 9)]
    payment_rows = (
        (n, "AC", "RUB", amount, amount - fee) for n, (amount, fee) in enumerate(fees)
    )
    payments_df = rows(
        spark,
        schemas.PAYMENTS,
        "txn_id payment_type currency amount net_amount",
        *payment_rows
    )
    assert values(models.find_overcharged_fees(payments_df)) == [
        (2, "AC", 100, 8, 4, 4)
    ]


def test_finds_payments_present_only_in_invalid_files(spark):
    invalid_registry = payment_registry(
        (1, 1), (2, 2), (3, 3), (4, 4), (5, 5), (6, 6, "?")
    )
    lines_df = lines_of(
        spark,
        {
            "a": invalid_registry,
            "b": invalid_registry,
            "c": payment_registry((1, 1), (9, 5)),
        },
    )
    existing_df = rows(spark, schemas.PAYMENTS, "txn_id order_id", (2, 2), (8, 4))
    stranded_df = reconciliation.find_stranded_payments(
        registries.payment_rows(route_lines(lines_df)), existing_df
    )
    assert values(
        stranded_df, "txn_id", "file_name", "copies", "reason", "order_taken"
    ) == [
        (3, "a", 2, "bad_value", False),
        (4, "a", 2, "bad_value", True),
        (5, "a", 2, "bad_value", True),
    ]


def test_removes_only_unpaid_receipt_duplicates(books):
    prices = {
        "A": Decimal("0.01"),
        "B": Decimal(4),
        "N": Decimal(-4),
        "Z": Decimal(0),
        "?": None,
    }
    cases = [  # lines (qty 0.5 each), amount paid, copies, paid copies, verdict, remaining lines
        ("ABA", "2.01", 1, 1, "single", "ABA"),
        ("ABAB", "2.01", 2, 1, "repaired", "AB"),
        ("ABAB", "4.01", 2, 2, "genuine", "ABAB"),
        ("ABAB", "2.00", 2, None, "unconfirmed", "ABAB"),
        ("AABB", "2.01", 1, None, "single", "AABB"),
        ("A" * 12, "0.01", 12, 2, "repaired", "AA"),
        ("BBA" * 6, "12.02", 6, 3, "repaired", "BBA" * 3),
        ("NNN", "-4.00", 3, 2, "repaired", "NN"),
        ("NN", "2.00", 2, None, "unconfirmed", "NN"),
        ("ZZ", "0.00", 2, 2, "genuine", "ZZ"),
        ("B?B?", "2.00", 2, None, "unconfirmed", "B?B?"),
    ]
    qty = Decimal("0.5")
    lines = [(txn_id, name) for txn_id, case in enumerate(cases) for name in case[0]]
    item_rows = (
        (n, txn_id, name + " " * (n % 3), qty, prices[name])
        for n, (txn_id, name) in enumerate(lines)
    )
    overwrite_table(
        books.notice_items,
        *(dict(zip(schemas.NOTICE_ITEMS.names, row)) for row in item_rows)
    )
    amounts = enumerate(Decimal(case[1]) for case in cases)
    overwrite_table(
        books.notices,
        *({"notice_id": n, "txn_id": n, "amount": amount} for n, amount in amounts)
    )

    assert values(bills.repair_receipts(books)) == [
        (txn_id, len(names), *expected, len(names) - len(remaining_names))
        for txn_id, (names, _, *expected, remaining_names) in enumerate(cases)
    ]
    remaining_items = values(books.notice_items.read(), "item_id", "item_name")
    assert "".join(name.strip() for _, name in remaining_items) == "".join(
        case[-1] for case in cases
    )
    assert sum(values(bills.repair_receipts(books), "lines_removed")) == 0
    assert books.removed_items.read().count() == len(lines) - len(remaining_items)
