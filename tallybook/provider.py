"""Labels and markers for parsing the provider's documents, and shop-specific constants."""

from dataclasses import dataclass

# Field labels in the header and footer of a registry.
PAYMENT_DATE_LABEL = "Дата платежей: "
REFUND_DATE_LABEL = "Дата возвратов: "
ROW_TOTAL_LABEL = "Всего строк: "
AMOUNT_TOTAL_LABEL = "Всего на сумму: "

# Field labels in a payment notice, keyed by target column.
NOTICE_MARKER = "Извещение №"
NOTICE_LABELS = {
    "notice_id": "Извещение № ",
    "payment_ts": "Время платежа: ",
    "amount": "Сумма: ",
    "txn_id": "Номер транзакции: ",
    "client_id": "Идентификатор клиента: ",
    "order_id": "Номер в магазине: ",
}
NOTICE_AMOUNT_UNIT = " RUB"
ITEM_PRICE_UNIT = " руб."

# The shop's currency, the status code of a paid bill, the first order with a fiscal receipt, and
# the document retention period in days.
HOME_CURRENCY = "RUB"
PAID_STATUS = 2
FIRST_FISCAL_ORDER = 70520
ARCHIVE_DAYS = 60


@dataclass(frozen=True)
class Provider:
    """Per-shop payment provider configuration.

    All markers are case-sensitive literal strings.

    Attributes:
        file_tag: substring of the file name of every document the provider sends.
        shop: the shop's name, the suffix of every payment row's description.
        refund_marker: substring of every refund row.
        payment_system: the provider's ``ps_id`` in the shop's bills.
    """

    file_tag: str = "payreg"
    shop: str = "shop.example"
    refund_marker: str = "REF"
    payment_system: int = 3

    @property
    def payment_marker(self) -> str:
        """The shop's name followed by the field delimiter, found only in payment registries."""
        return f" {self.shop};"


DEFAULT_PROVIDER = Provider()
