"""Plans that profile data, or export it and return the contents of the exported files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.concurrency import run_concurrently
from tallyhouse.operators.frames import union_with_label
from tallyhouse.plans.inputs import table
from tallyhouse.scratch import create_scratch_folder
from tallyhouse.sources import document_fields
from tallyhouse.sync.logs import sync_log
from tallyhouse.warehouse.exports import FORMATS, export, read_export
from tallyhouse.warehouse.store import Warehouse

CATALOGUE_REQUESTS_SQL = """
    SELECT id, email, url, query_params
    FROM activity_logs
    WHERE startswith(url, '/api/domains/list')
"""


def document_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the field types and frequencies of each collection."""
    return document_fields.profile_fields(table(spark, data_dir, "app_documents"))


def document_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every collection as CSV and JSON, and report the completeness of each field."""
    folder = create_scratch_folder(spark, "export")
    layout = document_fields.export_collections(
        table(spark, data_dir, "app_documents"), folder
    )
    return document_fields.audit_export(spark, folder, layout)


def sql_result_export(
    spark: SparkSession, data_dir: str, sql: str = CATALOGUE_REQUESTS_SQL
) -> DataFrame:
    """Export the result of an activity log query in every format and read it back."""
    warehouse, folder = Warehouse(spark, data_dir), create_scratch_folder(
        spark, "export"
    )
    if not warehouse.exists("activity_logs"):
        warehouse = Warehouse.temporary(spark)
        sync_log(warehouse, "activity_logs", table(spark, data_dir, "activity_logs"))
    schema = warehouse.sql(sql).schema

    def export_and_read(file_format: str) -> DataFrame:
        export(warehouse, sql, f"{folder}/{file_format}", file_format)
        return read_export(spark, f"{folder}/{file_format}", file_format, schema)

    # CSV cannot distinguish empty strings from nulls, so normalize them to null in every format.
    return union_with_label(
        run_concurrently(spark, FORMATS, export_and_read), "format"
    ).replace("", None)
