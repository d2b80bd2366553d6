"""Tests for decoding, routing and parsing. All documents, valid or malformed, are synthetic."""

import re
from datetime import date
from decimal import Decimal
from itertools import product

from tallybook.operators import documents, legacy, notices, registries, routing
from tallybook.operators.scans import BLOCK_LINES
from tallybook.provider import Provider
from tallybook.queries.snapshot import table
from tests.support import (
    make_files_df,
    letter,
    lines_of,
    payment_line,
    payment_registry,
    refund_registry,
    values,
)


def collect_decoded_lines(spark, content):
    lines_df = documents.split_lines(
        documents.read_documents(make_files_df(spark, {"payreg": content}))
    )
    return [(row.charset, row.line) for row in lines_df.orderBy("line_no").collect()]


def test_decodes_every_windows_1251_byte(spark):
    content = bytes(byte for byte in range(256) if byte != ord("\n"))
    assert collect_decoded_lines(spark, content) == [
        ("windows-1251", content.decode("cp1251", "replace"))
    ]


def test_charset_is_detected_per_file(spark):
    truncated_utf8 = "да\nнет".encode()[:-1]
    assert collect_decoded_lines(spark, truncated_utf8)[0] == ("windows-1251", "РґР°")


def test_splits_lines_only_on_lf_and_crlf(spark):
    lines = [
        line for _, line in collect_decoded_lines(spark, "\ufeffa\r\n\nb\rc\r\r\nd\r")
    ]
    assert lines == ["\ufeffa", "", "b\rc\r", "d\r"]
    assert collect_decoded_lines(spark, "\r\n") == [("utf-8", "")]


def test_classification_prioritizes_payments_then_refunds_then_notices(spark):
    texts = {
        "empty": "Дата платежей: 05.03.2024\nshop.example;",
        "notice": letter(1, 2, 3),
        "payments": "\n".join(
            [letter(1, 2, 3), refund_registry(1), payment_registry((1, 1))]
        ),
        "refunds": letter(1, 2, 3, "7 PREFAB 1*2 руб."),
    }
    classified_df = routing.classify_files(lines_of(spark, texts))
    assert values(classified_df, "file_name", "doc_class") == [
        (name, name) for name in texts
    ]


def test_file_level_routing_matches_line_level_routing(spark, odd_data):
    by_file_df = documents.route_document_lines(
        documents.read_documents(table(spark, odd_data, "inbox_files"))
    )
    by_line_df = routing.route_lines(by_file_df.select("file_name", "line_no", "line"))
    columns = ["file_name", "line_no", "doc_class", "registry_date", "bad_date"]
    is_registry = "doc_class IN ('payments', 'refunds')"
    assert values(by_file_df.filter(is_registry), *columns) == values(
        by_line_df.filter(is_registry), *columns
    )


def test_trailing_date_propagates_to_all_rows_of_long_registry(spark):
    text = "\n".join(
        [payment_line(1, 1), payment_line(2, 2), "Дата платежей: 31.12.2024"]
    )
    routed_df = routing.route_lines(lines_of(spark, {"year": text}, step=BLOCK_LINES))
    payments_df = registries.payment_rows(routed_df)
    assert (
        values(payments_df, "registry_date", "fault")
        == [(date(2024, 12, 31), None)] * 2
    )


def test_markers_are_configurable_and_matched_literally(spark):
    provider = Provider(shop="a.b")
    texts = {
        "ours": payment_line(1, 1, shop="a.b"),
        "theirs": payment_line(2, 2, shop="axb"),
    }
    routed_df = routing.route_lines(lines_of(spark, texts), provider)
    assert values(registries.payment_rows(routed_df, provider), "txn_id") == [1]


def test_legacy_row_requires_trailing_semicolon(spark):
    row = payment_line(1, 1) + '; "Заказ 1; самовывоз"'
    files_df = make_files_df(spark, {"payreg": f"{row}; \n{row}".encode("cp1251")})
    payments_df = legacy.parse_payment_rows(
        documents.route_document_lines(legacy.read_files(files_df))
    )
    assert values(payments_df, "payment_purpose", "fault") == [
        ("Заказ 1;самовывоз", None),
        (None, "bad_layout"),
    ]


def test_notices_and_transactions_propagate_across_blocks(spark):
    notice_without_txn = letter(2, 20, 200, "8 Щуп 2*3 руб.").replace(
        "Номер транзакции: 20\n", ""
    )
    text = "\n".join(
        [
            "6 Реле 1*1 руб.",
            letter(1, 10, 100, '7 \\"Кран\\" "б/у" 1*2 руб.'),
            notice_without_txn,
        ]
    )
    routed_df = routing.route_lines(
        lines_of(spark, {"letters": text}, step=BLOCK_LINES // 2 + 1)
    )
    assert values(
        notices.extract_notice_headers(routed_df),
        "notice_id",
        "txn_id",
        "amount",
        "fault",
    ) == [
        (1, 10, Decimal(300), None),
        (2, None, Decimal(300), "bad_labels"),
    ]
    assert values(notices.notice_items(routed_df), "item_name", "txn_id", "fault") == [
        ("6 Реле", None, "no_txn"),
        ('7 "Кран" б/у', 10, None),
        ("8 Щуп", 10, None),
    ]


def test_item_line_parsing_matches_greedy_regex(spark):
    parts = ["a", " ", "*", " руб."]
    lines = [
        "".join(line) for length in range(7) for line in product(parts, repeat=length)
    ]
    expected = [
        (line_no, *(group.strip() for group in match.groups()))
        for line_no, line in enumerate(lines, 1)
        if (match := re.match(r"(.*) (.*)\*(.*) руб\.", line))
    ]
    routed_df = routing.route_lines(
        lines_of(spark, {"all": "\n".join([*lines, "Извещение №"])})
    )
    assert (
        values(
            notices.extract_raw_items(notices.scan_notice_lines(routed_df)),
            "line_no",
            "item_name",
            "qty",
            "price",
        )
        == expected
    )


def test_long_free_text_lines_are_not_truncated(spark):
    filler = "a * " * 100_000
    text = letter(1, 2, 3, f"1 руб. {filler}", f"{filler}b 1*2 руб.")
    items_df = notices.notice_items(
        routing.route_lines(lines_of(spark, {"long": text}))
    )
    assert values(items_df, "item_name") == [f"{filler}b"]
