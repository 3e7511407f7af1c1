"""Landing jobs: the raw zone, file-by-file landing and the SQL view.

The raw zones are written to fresh folders below ``spark.checkpoint.dir``
and returned as read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.processing import processed_sql, processed_transactions
from tillroll.sources import landing, sql_view
from tillroll.sources.tables import new_work_path, read_table


def raw_landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the text export in a raw zone, replacing the previous load.

    The job runs twice on purpose: the zone after the second run must equal
    the zone after one, which is what an overwrite guarantees.
    """
    zone = new_work_path(spark, "raw-zone")
    export = read_table(spark, data_dir, "txn_text")
    landing.land_raw(export, zone)
    landing.land_raw(export, zone)
    return landing.read_raw_zone(spark, zone)


RAW_LANDING_INGEST_SQL = "SELECT * FROM txn_text"


def landing_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the export file by file, remembering landed files; a repeated run adds nothing."""
    root = new_work_path(spark, "raw-files")
    zone, manifest = f"{root}/zone", f"{root}/landed"
    export = read_table(spark, data_dir, "txn_text")
    landing.land_new_files(spark, export, zone, manifest)
    landing.land_new_files(spark, export, zone, manifest)
    return landing.read_landed_files(spark, zone)


LANDING_NEW_FILES_SQL = "SELECT DISTINCT ON (source_file, line_no) * FROM txn_text"


def sql_view_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the processed table as the view ``transactions`` and read it through SQL."""
    sql_view.register_transactions(processed_transactions(spark, data_dir))
    return sql_view.query_transactions(spark, f"SELECT * FROM {sql_view.VIEW_NAME}")


SQL_VIEW_ENTRY_SQL = processed_sql()
