"""Parse payment registries in the legacy format.

Legacy files are always Windows-1251. Each row has a tenth field (the payment purpose) and a
trailing semicolon. Quoted fields may contain semicolons, and the client id is the bare order number.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.functions.fields import (
    strip_separator_spaces,
    parse_fields_by_position,
    registry_fields,
    split_outside_quotes,
)
from tallybook.functions.logic import first_matching_case
from tallybook.functions.text import WINDOWS_1251, decode_text
from tallybook.operators.documents import with_registry_date
from tallybook.operators.registries import validate_payments
from tallybook.provider import DEFAULT_PROVIDER, PAYMENT_DATE_LABEL, Provider
from tallybook.schemas import PAYMENTS

LEGACY_FIELDS = PAYMENTS[:10]


def read_files(files: DataFrame, provider: Provider = DEFAULT_PROVIDER) -> DataFrame:
    """Decode raw ``files`` and add registry dates, matching the ``documents.read_files`` schema."""
    has_file_tag = F.col("file_name").contains(provider.file_tag)
    text = F.col("text")
    decoded = files.withColumns(
        {
            "charset": F.when(has_file_tag, WINDOWS_1251),
            "text": F.when(
                has_file_tag, decode_text(F.col("content"), F.lit(WINDOWS_1251))
            ),
        }
    ).drop("content")
    doc_class = first_matching_case(
        payments=text.contains(provider.shop), empty=has_file_tag
    )
    return with_registry_date(
        decoded.withColumn("doc_class", doc_class), [PAYMENT_DATE_LABEL]
    )


def parse_payment_rows(
    routed_lines: DataFrame, provider: Provider = DEFAULT_PROVIDER
) -> DataFrame:
    """Parse and validate legacy registry rows. Rows with an invalid layout get all-null fields."""
    num_fields = len(LEGACY_FIELDS)
    lines = (
        routed_lines.filter(F.col("line").contains(provider.shop))
        .withColumn(
            "cut", split_outside_quotes(strip_separator_spaces(F.col("line")), ";")
        )
        .withColumn(
            "laid_out",
            F.expr(
                f"(size(cut) = {num_fields + 1} AND cut[{num_fields}] = '') IS TRUE"
            ),
        )
        .withColumn("registry_date", F.expr("if(laid_out, registry_date, NULL)"))
    )
    parsed = parse_fields_by_position(
        lines, F.expr("if(laid_out, cut, NULL)"), LEGACY_FIELDS
    )
    validated = validate_payments(
        parsed, bad_layout=~F.col("laid_out"), bad_date=F.col("bad_date")
    )
    return validated.drop("cut", "laid_out")


def extract_order_entries(
    routed_lines: DataFrame, provider: Provider = DEFAULT_PROVIDER
) -> DataFrame:
    """Extract each row's unquoted client id as ``entry``, skipping ids that contain no digit."""
    client_id = F.get(registry_fields(F.col("line")), 1)
    return routed_lines.filter(
        F.col("line").contains(provider.shop) & client_id.rlike("[0-9]")
    ).select("file_name", "line_no", F.replace(client_id, F.lit('"')).alias("entry"))
