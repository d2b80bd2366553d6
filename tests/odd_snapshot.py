"""A small edge-case snapshot: nulls, key collisions, malformed documents and extreme values.

All data, including the corrupted text, is synthetic.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq

from tallybook.queries.snapshot import TABLES, table_path
from tests.support import make_arrow_table

EDGE_CASE_FIELDS = [
    *(
        "",
        " ",
        '""',
        '"',
        '"7"',
        '7"',
        '1""2',
        "+7",
        "-0",
        " 007 ",
        "7\t",
        "7\r",
        "1e3",
        "٧",
    ),
    *("1.", ".5", "1.500", "1.505", "1,5", "9999999999999999.99", "10000000000000000"),
    *(
        "9223372036854775807",
        "9223372036854775808",
        "a #2147483648",
        "a #1 #22",
        "a#5",
        " #7",
    ),
    *(
        "31.02.2024 10:00:00",
        "2024-03-31 02:30:00",
        "2024-03-05T10:00:00",
        "5.3.2024 10:00:00",
    ),
    *(
        "05.03.2024 24:00:00",
        "05.03.2024",
        '"a;b"',
        '"a^b"',
        'a""""b',
        '"a ""b"" c"',
        "REF",
    ),
]
ITEM_NAMES = [
    *(
        "7 Кран",
        "7 Кран ",
        "7 кран",
        "7  Кран",
        "7 Кран\t",
        "7\u00a0Кран",
        "7 Кран синий",
    ),
    *(
        "07 Кран",
        "70 Кран",
        " 7 Кран",
        "Кран",
        "Кран 🎁",
        "8 Щуп",
        "8 Щуп б/у",
        "",
        "8",
    ),
]
EDGE_CASE_LINES = [
    *(
        "",
        "Витрина: shop.example",
        "a;shop.example",
        "Сумма: RUB",
        "Сумма:  RUB",
        "Сумма: 5 EUR",
    ),
    *(
        "Извещение №5",
        "> Извещение № 5",
        "Номер транзакции: ",
        "Номер транзакции: 5 1*2 руб.",
    ),
    *(
        "X*1 руб.",
        " *1 руб.",
        "a * руб.",
        "7 Кран 2 * 9.00 руб.",
        "A 2*3 шт 4*100 руб. x",
    ),
    *('7 \\"A\\" "B" 1*2 руб.', '"" 1*2 руб.', "\u00a07 A\t 1\u00a0*2 руб. и 3* руб"),
    *("a\rb 1*2 руб.", "Всего строк: два"),
    *("Дата возвратов: 07.03.2024", "Тема: Дата платежей: 05.03.2024"),
]
FILE_NAMES = [
    *["payreg_{}"] * 12,
    *(
        "-payreg_{}",
        "--payreg_{}",
        "_payreg_{}",
        ".payreg_{}",
        "payreg {} (2)",
        "re: payreg/{}",
    ),
    *(
        "payreg_%20+{}",
        "реестр_payreg_{}",
        "PAYREG_{}",
        "smime_payreg_{}.p7s",
        "smime_payreg_{}",
    ),
]


class EdgeCaseGenerator:
    """Generates random rows from key ranges narrow enough to force every kind of collision."""

    def __init__(self, seed):
        self.random = random.Random(seed)

    def pick(self, *options):
        return self.random.choice(options)

    def maybe(self, value, null_rate=0.12):
        return None if self.random.random() < null_rate else value

    def order(self):
        return self.pick(0, 7, *range(70515, 70545))

    def any_order(self):
        return self.pick(self.order(), *[self.random.randrange(70545, 70660)] * 6)

    def money(self):
        return self.maybe(
            Decimal(self.pick("0.00", "-5.00", "0.05", "97.00", "100.00", "100.00"))
        )

    def qty(self):
        return self.maybe(
            Decimal(self.pick("1.000", "1.000", "1.000", "2.000", "0.100"))
        )

    def time(self):
        minutes = self.pick(0, 1, 60, 1440, 2880, 61 * 1440, 62 * 1440, 20 * 1440)
        offset = timedelta(minutes=minutes, seconds=self.pick(0, 0, 0.7))
        return datetime(2024, 3, 30, 2, 30) + offset

    def day(self):
        return self.maybe(date(2024, 3, 30) + timedelta(self.pick(0, 1, 2, 5, 6, 20)))

    def spoil(self, fields, error_rate=0.03):
        corrupted = [
            self.pick(*EDGE_CASE_FIELDS) if self.random.random() < error_rate else f
            for f in fields
        ]
        return [
            str(f)
            for f in self.pick(*[corrupted] * 20, corrupted[:-1], [*corrupted, "x"])
        ]

    def payment_fields(self, client_template="a@b.example #{}"):
        txn_id = self.random.randrange(50, 220)
        client_id = client_template.format(self.any_order())
        payment_details = [
            "100.00",
            "RUB",
            self.pick("97", "97", ""),
            "05.03.2024 10:00:00",
        ]
        return [txn_id, client_id, *payment_details, "4100", "Заказ shop.example", "AC"]

    def refund_fields(self):
        refund_details = ["10.5", "RUB", "2024-03-06 11:00:00", "4100", "10.50", "RUB"]
        return [self.random.randrange(120), *refund_details, " 7", "", "AC", "REF-1"]

    def notice_fields(self):
        ids = self.random.randrange(90, 220), self.random.randrange(80)
        return [
            ids[0],
            "05.03.2024 10:00:00",
            "300.00",
            ids[1],
            "a #7",
            self.any_order(),
        ]

    def registry(self, date_label, make_row):
        rows = [
            "; ".join(self.spoil(make_row())) for _ in range(self.pick(0, 1, 2, 2, 3))
        ]
        days = self.pick(
            *[["05.03.2024"]] * 8, [], ["30.02.2024"], ["05.03.2024", " 05.03.2024 "]
        )
        footer = [
            f"Всего строк: {self.pick(len(rows), 9)}",
            f"Всего на сумму: {100 * len(rows)}",
        ]
        return [*(f"{date_label}: {day}" for day in days), *rows, *footer]

    def letter(self):
        labels = [
            "Извещение № {}",
            "Время платежа: {}",
            "Сумма: {} RUB",
            "Номер транзакции: {}",
        ]
        labels += ["Идентификатор клиента: {}", "Номер в магазине: {}"]
        lines = [
            label.format(f)
            for label, f in zip(labels, self.spoil(self.notice_fields()))
        ]
        for _ in range(self.pick(0, 1, 2)):
            qty, price = (
                self.pick(*["1.5"] * 12, self.pick(*EDGE_CASE_FIELDS)) for _ in "qp"
            )
            lines.append(f"{self.pick(*ITEM_NAMES)} {qty}*{price} руб.")
        return (
            self.random.sample(lines, len(lines))
            if self.random.random() < 0.1
            else lines
        )

    def document(self):
        payments = self.registry("Дата платежей", self.payment_fields)
        refunds = self.registry("Дата возвратов", self.refund_fields)
        notices = self.letter() + self.pick([], [], self.letter())
        lines = self.pick(
            *[payments, notices, refunds] * 6, payments + refunds + notices, []
        )
        for _ in range(self.pick(0, 0, 1, 2)):
            lines.insert(
                self.random.randint(0, len(lines)), self.pick(*EDGE_CASE_LINES)
            )
        return lines

    def old_registry(self):
        def make_row():
            return [
                *self.payment_fields(self.pick("{}", '"{}"')),
                self.pick("", '"a; b"'),
                "",
            ]

        return self.registry(
            self.pick(*["Дата платежей"] * 9, "Дата возвратов"), make_row
        )

    def files(self, make_lines, count):
        documents = [make_lines() for _ in range(count)]
        for index, lines in enumerate(
            documents + self.random.choices(documents[:5], k=10)
        ):
            newline = self.pick("\n", "\r\n")
            text = newline.join(lines) + self.pick(
                newline, newline, "", "", "\r", newline * 2
            )
            content = text.encode(
                self.pick(*["utf-8", "cp1251"] * 6, "utf-8-sig"), "replace"
            )
            yield {
                "file_name": self.pick(*FILE_NAMES).format(index),
                "received_at": self.time(),
                "content": self.pick(
                    *[content] * 20, b"", content + b"\xd0", b"\x98" + content
                ),
            }

    def numbered(self, file_name, lines):
        line_no = self.pick(0, 0, -9000, 8188, 2**40)
        for line in lines:
            line_no += self.pick(1, 1, 1, 3, 9000)
            yield {"file_name": file_name, "line_no": line_no, "line": line}

    def inbox_files(self):
        return self.files(self.document, 200)

    def legacy_files(self):
        return self.files(self.old_registry, 60)

    def document_lines(self):
        for index in range(250):
            yield from self.numbered(
                self.pick(*FILE_NAMES).format(index), self.document()
            )

    def staged_lines(self):
        layouts = {
            "payments": (";", lambda: [*self.payment_fields(), "", "05.03.2024", ""]),
            "returns": (";", lambda: [*self.refund_fields(), "06.03.2024"]),
            "notices": ("^", self.notice_fields),
            "items": ("^", lambda: [7, self.pick(*ITEM_NAMES), "1.125", "5"]),
        }
        for kind, (separator, make_fields) in layouts.items():
            for index in range(60):
                rows = [
                    self.spoil(make_fields(), index / 300)
                    for _ in range(self.pick(1, 1, 3))
                ]
                lines = [separator.join(row) for row in rows] + self.pick([], [""])
                yield from self.numbered(f"{index:02d}-{kind}.csv", lines)

    def payment_register(self):
        for txn_id in range(60):
            payer = self.pick("", " ", "Ёж", "ёж ", "ЁЖ", *"abcdefghijklmnop")
            client_id = f"{payer} #{self.any_order()}"
            yield {
                "txn_id": txn_id,
                "client_id": self.pick(
                    *[client_id] * 5, "x #070600", self.pick(*EDGE_CASE_FIELDS)
                ),
                "amount": self.money(),
                "currency": self.pick(*["RUB"] * 7, "rub", "EUR", None),
                "net_amount": self.money(),
                "payment_ts": self.maybe(self.time()),
                "wallet": self.pick(None, "", " ", *map(str, range(50))),
                "payment_type": self.pick(
                    "AC", "AC", " AC", "ac", "EW", "unknown", None
                ),
                "registry_date": self.day(),
                "order_id": self.maybe(self.order(), 0.4),
            }

    def refund_register(self):
        for txn_id in range(0, 75, 3):
            yield {
                "txn_id": txn_id,
                "amount": self.money(),
                "currency": self.pick(*["RUB"] * 6, "EUR", None),
                "refund_ts": self.maybe(self.time()),
                "order_ref": self.pick(
                    None, "+7", "заказ 7", "9" * 19, f" 0{self.order()} "
                ),
                "registry_date": self.day(),
            }

    def notices(self):
        for notice_id in range(100):
            yield {
                "notice_id": notice_id,
                "payment_ts": self.maybe(self.time()),
                "amount": self.money(),
                "txn_id": self.maybe(self.random.randrange(20, 70)),
                "order_id": self.maybe(self.order()),
            }

    def notice_items(self):
        for item_id in self.random.sample(range(-50, 500), 200):
            item = {
                "item_name": self.pick(*ITEM_NAMES),
                "qty": self.qty(),
                "price": self.money(),
            }
            yield {"item_id": item_id, "txn_id": self.random.randrange(10, 65), **item}

    def bills(self):
        for bill_no in range(70500, 70660):
            yield {
                "bill_no": bill_no,
                "order_id": self.maybe(
                    self.order() if bill_no < 70560 else self.any_order()
                ),
                "is_internet": self.maybe(self.pick(True, True, True, False)),
                "is_paid": self.maybe(self.pick(True, False, False)),
                "inet_amount": self.maybe(self.money(), 0.7),
                "inet_ts": self.maybe(self.time(), 0.7),
                "notified": self.pick(True, False, None),
                "ps_id": self.pick(3, 3, 1, None),
                "status": self.pick(-1, 0, 1, 2, 5, None),
            }

    def bill_items(self):
        for _ in range(300):
            item = {
                "bill_no": self.random.randrange(70495, 70560),
                "item_no": self.pick(1, 2, 3, None),
                "pos_code": self.pick(10, 20, None),
                "item_name": self.maybe(self.pick(*ITEM_NAMES)),
                "qty": self.qty(),
                "price": self.money(),
                "sku": self.pick("A-1", "A-2", None),
            }
            yield from [item] * self.pick(1, 1, 1, 2)

    def web_orders(self):
        for _ in range(110):
            order_id = self.pick(self.order(), self.any_order(), self.any_order())
            row = {
                "order_id": order_id,
                "bill_no": self.maybe(self.random.randrange(70490, 70660)),
            }
            yield from [row] * self.pick(*[1] * 9, 2)


def write(output_dir, seed=1):
    """Write all snapshot tables to ``output_dir`` with rows in random order."""
    generator = EdgeCaseGenerator(seed)
    for name, schema in TABLES.items():
        rows = list(getattr(generator, name)())
        generator.random.shuffle(rows)
        pq.write_table(make_arrow_table(schema, rows), table_path(output_dir, name))


def write_empty_snapshot(output_dir):
    """Write all snapshot tables to ``output_dir`` with no rows."""
    for name, schema in TABLES.items():
        pq.write_table(make_arrow_table(schema, []), table_path(output_dir, name))
