"""Data-quality jobs: profiles and the individual cleaning and typing steps.

Each job runs one step of the processing pipeline on its own, over the
tables in ``data_dir``, so a data team can inspect what the step does to
real data. ``*_SQL`` constants state the results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll import schema as S
from tillroll.operators import cleaning, enrichment, profiling
from tillroll.plans.processing import (
    TYPED_LANDING_SQL,
    processed_sql,
    processed_transactions,
    typed_landing,
)
from tillroll.sources.tables import read_table

# Date that bare times of day are placed on by ``anchor_time_of_day``.
ANCHOR_DATE = "2024-12-31"


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "txn_feed")


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the typed export (NULL, NaN, '' and 'NULL')."""
    return profiling.missing_value_profile(_feed(spark, data_dir))


MISSING_VALUE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {cond}) AS missing FROM txn_feed"
    for c, cond in [
        ("transaction_id", "transaction_id IS NULL OR transaction_id IN ('', 'NULL')"),
        ("timestamp", "timestamp IS NULL"),
        ("customer_id", "customer_id IS NULL"),
        ("customer_name", "customer_name IS NULL OR customer_name IN ('', 'NULL')"),
        ("city", "city IS NULL OR city IN ('', 'NULL')"),
        ("customer_type", "customer_type IS NULL OR customer_type IN ('', 'NULL')"),
        ("product_name", "product_name IS NULL OR product_name IN ('', 'NULL')"),
        ("category", "category IS NULL OR category IN ('', 'NULL')"),
        ("price", "price IS NULL OR isnan(price)"),
        ("quantity", "quantity IS NULL"),
        ("total_amount", "total_amount IS NULL OR isnan(total_amount)"),
    ]
)


def null_nan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row of NULL-or-'nan' counts per column of the landed text export."""
    return profiling.null_nan_counts(read_table(spark, data_dir, "txn_text"))


_WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
NULL_NAN_COUNTS_SQL = "SELECT " + ",\n       ".join(
    f"count(*) FILTER (WHERE \"{c}\" IS NULL OR lower(trim(\"{c}\", {_WS})) = 'nan') AS \"{c}\""
    for c in S.TRANSACTION_COLUMNS
) + "\nFROM txn_text"


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, stddev, min, approximate quartiles and max of the processed measures."""
    return profiling.numeric_summary(processed_transactions(spark, data_dir))


def count_by_customer_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed transactions per customer type."""
    return profiling.count_by_customer_type(processed_transactions(spark, data_dir))


COUNT_BY_CUSTOMER_TYPE_SQL = (
    f"WITH p AS ({processed_sql()})\n"
    "SELECT customer_type, count(*) AS transactions FROM p GROUP BY customer_type"
)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, dropped for missing keys, removed as duplicates, invalid, and kept."""
    return profiling.cleaning_audit(_feed(spark, data_dir))


CLEANING_AUDIT_SQL = f"""
WITH keyed AS (SELECT * FROM txn_feed
               WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND customer_type IS NOT NULL),
     p AS ({processed_sql()})
SELECT (SELECT count(*) FROM txn_feed) AS rows_before,
       (SELECT count(*) FROM txn_feed) - (SELECT count(*) FROM keyed) AS missing_key_rows,
       (SELECT count(*) FROM keyed) - (SELECT count(DISTINCT transaction_id) FROM keyed) AS duplicates_removed,
       (SELECT count(DISTINCT transaction_id) FROM keyed) AS rows_after_cleaning,
       (SELECT count(DISTINCT transaction_id) FROM keyed) - (SELECT count(*) FROM p) AS invalid_rows,
       (SELECT count(*) FROM p) AS rows_processed
"""


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed export with missing measures set to 0 and missing texts to placeholders."""
    return cleaning.fill_defaults(_feed(spark, data_dir))


FILL_DEFAULTS_SQL = """
SELECT transaction_id, timestamp, customer_id,
       coalesce(customer_name, 'Unknown') AS customer_name, coalesce(city, 'Unknown') AS city,
       customer_type, product_name, coalesce(category, 'Uncategorized') AS category,
       CASE WHEN price IS NULL OR isnan(price) THEN 0.0 ELSE price END AS price,
       coalesce(quantity, 0) AS quantity,
       CASE WHEN total_amount IS NULL OR isnan(total_amount) THEN 0.0 ELSE total_amount END AS total_amount
FROM txn_feed"""


def drop_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed export without rows missing the transaction id, customer id or type."""
    return cleaning.drop_missing_keys(_feed(spark, data_dir))


DROP_MISSING_KEYS_SQL = """SELECT * FROM txn_feed
WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND customer_type IS NOT NULL"""


def dedupe_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per transaction id of the typed export, survivor chosen deterministically."""
    return cleaning.dedupe_transactions(_feed(spark, data_dir))


DEDUPE_TRANSACTIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
           PARTITION BY transaction_id
           ORDER BY timestamp ASC NULLS LAST, customer_id ASC NULLS LAST, customer_name ASC NULLS LAST,
                    city ASC NULLS LAST, customer_type ASC NULLS LAST, product_name ASC NULLS LAST,
                    category ASC NULLS LAST, price ASC NULLS LAST, quantity ASC NULLS LAST,
                    total_amount ASC NULLS LAST) AS rn
  FROM txn_feed) t
WHERE rn = 1"""


def clamp_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed export with negative price, quantity and total set to 0."""
    return cleaning.clamp_negatives(_feed(spark, data_dir))


CLAMP_NEGATIVES_SQL = """
SELECT * REPLACE (CASE WHEN price < 0 THEN 0.0 ELSE price END AS price,
                  CASE WHEN quantity < 0 THEN 0 ELSE quantity END AS quantity,
                  CASE WHEN total_amount < 0 THEN 0.0 ELSE total_amount END AS total_amount)
FROM txn_feed"""


def flag_consistent_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed export with ``is_valid_transaction`` added."""
    return cleaning.flag_consistent_totals(_feed(spark, data_dir))


FLAG_CONSISTENT_TOTALS_SQL = """
SELECT *, CASE WHEN price IS NULL OR quantity IS NULL OR total_amount IS NULL THEN NULL
               WHEN isnan(abs(price * quantity - total_amount)) THEN false
               ELSE abs(price * quantity - total_amount) <= 0.01 END AS is_valid_transaction
FROM txn_feed"""


def cleaning_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning half of the pipeline over the typed export; invalid rows stay, flagged."""
    return cleaning.cleaning_stage(_feed(spark, data_dir))


_CLEANED_SQL = """
SELECT transaction_id, timestamp, customer_id, customer_name, city, customer_type, product_name,
       category,
       CASE WHEN price < 0 THEN 0.0 ELSE price END AS price,
       CASE WHEN quantity < 0 THEN 0 ELSE quantity END AS quantity,
       CASE WHEN total_amount < 0 THEN 0.0 ELSE total_amount END AS total_amount,
       abs((CASE WHEN price < 0 THEN 0.0 ELSE price END) * (CASE WHEN quantity < 0 THEN 0 ELSE quantity END)
           - (CASE WHEN total_amount < 0 THEN 0.0 ELSE total_amount END)) <= 0.01 AS is_valid_transaction
FROM (""" + DEDUPE_TRANSACTIONS_SQL.replace("FROM txn_feed)", "FROM filled)") + """) d"""
CLEANING_STAGE_SQL = (
    "WITH filled AS (" + FILL_DEFAULTS_SQL.replace(
        "FROM txn_feed",
        "FROM txn_feed WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL "
        "AND customer_type IS NOT NULL",
    ) + ")\n" + _CLEANED_SQL
)


def normalize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed export with customer type trimmed and upper-cased, category spacing collapsed."""
    return enrichment.normalize_labels(_feed(spark, data_dir))


NORMALIZE_LABELS_SQL = r"""
SELECT * REPLACE (upper(trim(customer_type, ' ')) AS customer_type,
                  regexp_replace(category, '[ \t\n\r\f]+', ' ', 'g') AS category)
FROM txn_feed"""


def keep_valid_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned transactions with positive measures and a consistent total."""
    return enrichment.keep_valid_sales(cleaning.cleaning_stage(_feed(spark, data_dir)))


KEEP_VALID_SALES_SQL = (
    "WITH c AS (" + CLEANING_STAGE_SQL + ")\nSELECT * FROM c "
    "WHERE price > 0 AND quantity > 0 AND total_amount > 0 AND is_valid_transaction"
)


def derived_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned (unfiltered) transactions with unit price and transaction date."""
    return enrichment.derived_columns(cleaning.cleaning_stage(_feed(spark, data_dir)))


DERIVED_COLUMNS_SQL = (
    "WITH c AS (" + CLEANING_STAGE_SQL + ")\nSELECT *, "
    "CASE WHEN quantity = 0 OR quantity IS NULL OR total_amount IS NULL THEN NULL "
    "ELSE CAST(round(CAST(CAST(total_amount / quantity AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) "
    "END AS unit_price, CAST(timestamp AS DATE) AS transaction_date FROM c"
)


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed text export, typed; unparsable text becomes NULL."""
    return typed_landing(spark, data_dir)


def anchor_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timestamps of the text export with bare times of day placed on the anchor date."""
    return enrichment.anchor_time_of_day(read_table(spark, data_dir, "txn_text"), ANCHOR_DATE)


ANCHOR_TIME_OF_DAY_SQL = r"""
SELECT source_file, line_no, "timestamp" AS timestamp_text,
       CASE WHEN regexp_full_match("timestamp", '([01]\d|2[0-3]):\d{2}:\d{2}')
            THEN TRY_CAST('2024-12-31 ' || "timestamp" AS TIMESTAMP)
            WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
            THEN TRY_CAST(replace("timestamp", 'T', ' ') AS TIMESTAMP) END AS timestamp
FROM txn_text"""


def quarantine_unparsable_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present values of the text export that cannot be typed, with file and line."""
    return enrichment.quarantine_unparsable_text(read_table(spark, data_dir, "txn_text"))


# The text export typed by ``coerce_types``, in DuckDB SQL.
COERCE_TYPES_SQL = TYPED_LANDING_SQL

_TYPED_WITH_RAW_SQL = TYPED_LANDING_SQL.replace(
    "source_file, line_no\nFROM txn_text",
    "source_file, line_no, "
    + ", ".join(f'txn_text."{c}" AS "raw_{c}"' for c in enrichment.TYPED_TEXT_COLUMNS)
    + "\nFROM txn_text",
)
QUARANTINE_UNPARSABLE_TEXT_SQL = (
    "SELECT source_file, line_no, r.column_name AS column_name, r.value AS value FROM (\n"
    "  SELECT source_file, line_no, unnest(["
    + ", ".join(
        f"CASE WHEN \"raw_{c}\" IS NOT NULL AND \"raw_{c}\" NOT IN ('', 'NULL') AND \"{c}\" IS NULL "
        f"THEN {{'column_name': '{c}', 'value': \"raw_{c}\"}} END"
        for c in enrichment.TYPED_TEXT_COLUMNS
    )
    + "]) AS r\n  FROM (" + _TYPED_WITH_RAW_SQL + ") typed\n) x WHERE r IS NOT NULL"
)
