"""Extract order numbers, payers and article codes from free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallybook.functions.fields import parse_value
from tallybook.schemas import INT

_ORDER_MARKER = " #"


def parse_order_number(text: Column) -> Column:
    """Parse ``text`` as an order number; return null unless it is a valid 32-bit integer."""
    return parse_value(text, INT).cast("bigint")


def order_number(client_id: Column) -> Column:
    """Extract a payment's stored order number: the number after the last `` #``, or the bare id."""
    return parse_order_number(F.substring_index(client_id, _ORDER_MARKER, -1))


def order_entry(client_id: Column) -> Column:
    """Extract the order reference for load validation: the unquoted text after the first ``#``.

    Returns null unless the id contains `` #`` followed by a digit. The reference ends at the second
    ``#``, so it can differ from :func:`order_number`.
    """
    order_text = F.split_part(client_id, F.lit("#"), F.lit(2))
    return F.when(
        client_id.rlike(f"{_ORDER_MARKER}[0-9]"), F.replace(order_text, F.lit('"'))
    )


def payer(client_id: Column) -> Column:
    """Extract the payer: the lowercased text before the first `` #``, or null if there is none."""
    name = F.trim(F.substring_index(client_id, _ORDER_MARKER, 1))
    return F.when(client_id.contains(_ORDER_MARKER) & (name != ""), F.lower(name))


def article_code(item_name: Column) -> Column:
    """Extract the leading digits of an item name as a string, or null if there are none."""
    # Written this way so the null filter Spark adds before a join doesn't re-evaluate the regex.
    digits = F.coalesce(F.regexp_extract(item_name, "^[0-9]+", 0), F.lit(""))
    return F.when(F.substring(item_name, 1, 1).between("0", "9"), digits)
