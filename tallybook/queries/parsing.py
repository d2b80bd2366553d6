"""Parse documents and staged files into typed rows, and export documents as staged files."""

from pyspark.sql import DataFrame, SparkSession

from tallybook.operators import documents, legacy, notices, registries, staged
from tallybook.operators.routing import route_lines
from tallybook.plans import exports
from tallybook.queries.snapshot import table
from tallybook.schemas import PAYMENTS, REFUNDS
from tallybook.sources.scratch import new_scratch_path


def payment_rows_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the backlog's payment registries, with any row-level error in ``fault``."""
    rows = registries.payment_rows(
        route_lines(table(spark, data_dir, "document_lines"))
    )
    fields = registries.PAYMENT_FIELDS.names
    return rows.select(
        "file_name", "line_no", *fields, "registry_date", "order_id", "fault"
    )


def refund_rows_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the backlog's refund registries, with any row-level error in ``fault``."""
    rows = registries.parse_refund_rows(
        route_lines(table(spark, data_dir, "document_lines"))
    )
    return rows.select("file_name", "line_no", *REFUNDS.names, "fault")


def legacy_rows_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the legacy registries, with any row-level error in ``fault``."""
    routed_lines = documents.route_document_lines(
        legacy.read_files(table(spark, data_dir, "legacy_files"))
    )
    return legacy.parse_payment_rows(routed_lines).select(
        "file_name", "line_no", *PAYMENTS.names, "fault"
    )


def notice_headers_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the backlog's notice emails into one row per notice."""
    return notices.extract_notice_headers(
        route_lines(table(spark, data_dir, "document_lines"))
    )


def notice_items_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the backlog's notice emails into one row per receipt line."""
    return notices.notice_items(route_lines(table(spark, data_dir, "document_lines")))


def staged_payments_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the staged payment files into typed rows."""
    return staged.read_payments(table(spark, data_dir, "staged_lines"))


def staged_refunds_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the staged refund files into typed rows."""
    return staged.read_refunds(table(spark, data_dir, "staged_lines"))


def staged_notices_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the staged notice files into typed rows."""
    return staged.read_notices(table(spark, data_dir, "staged_lines"))


def staged_items_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the staged receipt files into typed rows."""
    return staged.read_items(table(spark, data_dir, "staged_lines"))


def staged_payments_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the backlog's payment registries as staged files and return their lines."""
    lines = table(spark, data_dir, "document_lines")
    return exports.export_payments(
        lines, new_scratch_path(spark, "staged-payments"), packed=True
    )


def staged_refunds_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the backlog's refund registries as staged files and return their lines."""
    lines = table(spark, data_dir, "document_lines")
    return exports.export_refunds(
        lines, new_scratch_path(spark, "staged-refunds"), packed=True
    )


def notice_file_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the backlog's notice emails as staged header and item files and return their lines."""
    lines = table(spark, data_dir, "document_lines")
    folder = new_scratch_path(spark, "staged-notices")
    converted = exports.convert_notices(
        lines, f"{folder}/notices", f"{folder}/items", packed=True
    )
    return converted.drop("staged_name")
