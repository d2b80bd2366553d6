"""Explicit schemas for all inputs and stored tables. Schema inference is never used."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
INT = IntegerType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)
QUANTITY = DecimalType(18, 3)
QUANTITY_TOTAL = DecimalType(28, 3)
TEXT = StringType()
TIME = TimestampNTZType()


def schema_of(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by ``columns``."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(*column) for column in columns.items()]
    )


# Inputs.
FILES = schema_of(file_name=TEXT, received_at=TIME, content=BINARY)
LINE_LOCATION = schema_of(file_name=TEXT, line_no=BIGINT)
LINES = schema_of(LINE_LOCATION, line=TEXT)

# Provider data. Field order matches that of registry rows and staged files.
PAYMENTS = schema_of(
    txn_id=BIGINT,
    client_id=TEXT,
    amount=MONEY,
    currency=TEXT,
    net_amount=MONEY,
    payment_ts=TIME,
    wallet=TEXT,
    description=TEXT,
    payment_type=TEXT,
    payment_purpose=TEXT,
    registry_date=DATE,
    order_id=BIGINT,
)
REFUNDS = schema_of(
    txn_id=BIGINT,
    amount=MONEY,
    currency=TEXT,
    refund_ts=TIME,
    wallet=TEXT,
    goods_amount=MONEY,
    goods_currency=TEXT,
    order_ref=TEXT,
    phone=TEXT,
    payment_type=TEXT,
    refund_id=TEXT,
    registry_date=DATE,
)
NOTICE_HEADERS = schema_of(
    notice_id=BIGINT,
    payment_ts=TIME,
    amount=MONEY,
    txn_id=BIGINT,
    client_id=TEXT,
    order_id=BIGINT,
)
NOTICES = schema_of(NOTICE_HEADERS, send_result=TEXT)
RECEIPT_LINES = schema_of(txn_id=BIGINT, item_name=TEXT, qty=QUANTITY, price=MONEY)
NOTICE_ITEMS = schema_of(schema_of(item_id=BIGINT), RECEIPT_LINES)

# Columns that must each be unique, enforced at load time. The primary key comes first.
UNIQUE_KEYS = {
    "payment_register": ("txn_id", "order_id"),
    "refund_register": ("txn_id",),
    "notices": ("notice_id",),
}

# The shop's own tables.
BILLS = schema_of(
    bill_no=BIGINT,
    order_id=BIGINT,
    is_internet=BOOLEAN,
    is_paid=BOOLEAN,
    inet_amount=MONEY,
    inet_ts=TIME,
    notified=BOOLEAN,
    ps_id=INT,
    status=INT,
)
BILL_ITEMS = schema_of(
    bill_no=BIGINT,
    item_no=INT,
    pos_code=INT,
    item_name=TEXT,
    qty=QUANTITY,
    price=MONEY,
    sku=TEXT,
)
WEB_ORDERS = schema_of(order_id=BIGINT, bill_no=BIGINT)

# Ingested files and load metadata.
DOCUMENTS = schema_of(
    file_name=TEXT,
    received_at=TIME,
    charset=TEXT,
    text=TEXT,
    doc_class=TEXT,
    registry_date=DATE,
    bad_date=BOOLEAN,
)
INTAKE = schema_of(
    DOCUMENTS, text_md5=TEXT, origin=TEXT, size=BIGINT, unreadable=BOOLEAN
)
ARCHIVE = schema_of(
    file_name=TEXT,
    received_at=TIME,
    doc_class=TEXT,
    archive_name=TEXT,
    text=TEXT,
    text_md5=TEXT,
)
RUN_LOG = schema_of(
    run=TEXT,
    file_name=TEXT,
    received_at=TIME,
    text_md5=TEXT,
    doc_class=TEXT,
    outcome=TEXT,
    reason=TEXT,
    rows_found=BIGINT,
    rows_loaded=BIGINT,
    items_loaded=BIGINT,
    item_fault=TEXT,
)
RUNS = schema_of(run=TEXT, finished_at=TimestampType())

# Quarantined files and rows, with their rejection reasons.
FILE_QUARANTINE = schema_of(file_name=TEXT, target=TEXT, reason=TEXT, text_md5=TEXT)
ROW_QUARANTINE = schema_of(LINES, verdict=TEXT)
NOTICE_QUARANTINE = schema_of(LINE_LOCATION, NOTICE_HEADERS, verdict=TEXT)
AMBIGUOUS_NOTICES = schema_of(notice_id=BIGINT, order_id=BIGINT, web_rows=BIGINT)

# Messages to the web shop, and audit trails of changes to its tables.
OUTBOX = schema_of(notice_id=BIGINT, order_id=BIGINT, new_status=INT)
LOAD_CHECKS = schema_of(
    PAYMENTS,
    source_file=TEXT,
    check=TEXT,
    bill_no=BIGINT,
    is_internet=BOOLEAN,
    is_paid=BOOLEAN,
    inet_amount=MONEY,
    would_link=BOOLEAN,
)
LINK_CHANGES = schema_of(
    bill_no=BIGINT,
    order_id=BIGINT,
    txn_id=BIGINT,
    new_amount=MONEY,
    new_ts=TIME,
    old_ts=TIME,
    old_notified=BOOLEAN,
    old_ps_id=INT,
    order_bills=BIGINT,
    stays_open=BOOLEAN,
)
RENAMES = schema_of(
    bill_no=BIGINT,
    item_no=INT,
    order_id=BIGINT,
    txn_id=BIGINT,
    old_name=TEXT,
    new_name=TEXT,
    sku=TEXT,
    candidates=BIGINT,
)

# Streaming state persisted between micro-batches, and incrementally updated outputs.
CREDITS = schema_of(BILLS, txn_id=BIGINT)
BILL_NOTICES = schema_of(
    bill_no=BIGINT,
    old_status=INT,
    promoted=BOOLEAN,
    notice_count=BIGINT,
    first_notice_id=BIGINT,
)
REVENUE_ENTRIES = schema_of(
    txn_id=BIGINT, notice_id=BIGINT, hour_start=TIME, amount=MONEY, sign=INT
)
HOURLY_REVENUE = schema_of(hour_start=TIME, payments=BIGINT, takings=MONEY_TOTAL)
TRANSACTION_EVENTS = schema_of(
    txn_id=BIGINT,
    amount=MONEY,
    notice_id=BIGINT,
    payment_ts=TIME,
    registry_date=DATE,
    net_amount=MONEY,
)
CONFIRMATIONS = schema_of(
    notice_id=BIGINT,
    txn_id=BIGINT,
    registry_date=DATE,
    net_amount=MONEY,
    amounts_agree=BOOLEAN,
    delay_days=INT,
)
