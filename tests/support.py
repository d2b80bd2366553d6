"""Builders for small test tables and documents. All payments and payers are synthetic."""

import os
from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema

from tallybook import schemas
from tallybook.queries import sql
from tallybook.queries.snapshot import TABLES, table_path


def make_arrow_table(schema, rows):
    """Build an Arrow table from dicts, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def overwrite_table(table, *rows):
    table.replace(make_df(table.spark, table.schema, rows))


def values(rows, *columns):
    """Collect DataFrame columns as a sorted list of tuples, or scalars if one column is given."""
    collected = [tuple(row) for row in rows.select(list(columns) or "*").collect()]
    collected.sort(key=lambda row: [(value is None, value) for value in row])
    return [row[0] for row in collected] if len(columns) == 1 else collected


def multiset(rows):
    def normalize(value):
        return round(value, 6) if isinstance(value, float) else value

    return Counter(tuple(map(normalize, row)) for row in rows)


def final_plan(rows):
    """Execute the DataFrame and return its final physical plan."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def run_sql(data_dir, query_name):
    """Run one of the library's DuckDB statements and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = table_path(data_dir, table)
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.execute(sql.render_statement(query_name))
        return [column[0] for column in result.description], result.fetchall()


def payment_line(txn_id, order_id, amount="100.00", shop="shop.example"):
    client_id = f"payer@mail.example #{order_id}"
    return f"{txn_id}; {client_id}; {amount}; RUB; 97.00; 05.03.2024 10:00:00; 4100; {shop}; AC"


def payment_registry(*payments, day="05.03.2024"):
    return "\n".join(
        [f"Дата платежей: {day}", *(payment_line(*payment) for payment in payments)]
    )


def refund_registry(*txn_ids, day="06.03.2024"):
    rows = (
        f"{txn_id}; 10.00; RUB; 06.03.2024 11:00:00; 4100; 10.00; RUB; 7; ; AC; REF-{txn_id}"
        for txn_id in txn_ids
    )
    return "\n".join([f"Дата возвратов: {day}", *rows])


def letter(notice_id, txn_id, order_id, *items):
    header_lines = [
        f"Извещение № {notice_id}",
        "Время платежа: 2024-03-05 10:00:00",
        "Сумма: 300.00 RUB",
        f"Номер транзакции: {txn_id}",
        f"Идентификатор клиента: payer@mail.example #{order_id}",
        f"Номер в магазине: {order_id}",
    ]
    return "\n".join([*header_lines, *items])


def make_unpaid_bill(bill_no, order_id, **overrides):
    bill = {"is_internet": True, "is_paid": False, "status": 0, **overrides}
    return {"bill_no": bill_no, "order_id": order_id, **bill}


def lines_of(spark, texts, step=1):
    """Build a lines DataFrame from ``{file name: text}``, with line numbers ``step`` apart."""
    rows = (
        {"file_name": name, "line_no": index * step, "line": line}
        for name, text in texts.items()
        for index, line in enumerate(text.split("\n"), 1)
    )
    return make_df(spark, schemas.LINES, rows)


def as_bytes(content):
    return content if isinstance(content, bytes) else content.encode()


def make_files_df(spark, contents):
    """Build a raw files DataFrame from ``{file name: content}``, received one hour apart."""
    rows = (
        {
            "file_name": name,
            "received_at": datetime(2024, 3, 7, hour),
            "content": as_bytes(content),
        }
        for hour, (name, content) in enumerate(contents.items())
    )
    return make_df(spark, schemas.FILES, rows)


def write_files(folder, contents):
    for name, content in contents.items():
        Path(folder, name).write_bytes(as_bytes(content))


def list_file_names(folder):
    """Recursively list the file names in a folder in sorted order, excluding bundles."""
    paths = (path for path in Path(folder).rglob("*") if path.parent.name != "bundles")
    return sorted(path.name for path in paths if path.is_file())
