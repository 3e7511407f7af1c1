"""The processing jobs: export -> cleaned, validated, enriched processed table.

``processed_transactions`` is the lazy plan every report starts from. The
job functions add what a production run needs around it: profiles of the
input and output, and a processed table at a fixed place. A run writes the
table's next version, which readers see once it is complete. So a rerun
replaces the previous result, and one that stops leaves it readable.

The ``*_SQL`` constants state the same results in DuckDB SQL over the raw
tables; the tests compare the Spark jobs with them.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tillroll import schema as S
from tillroll.operators.cleaning import (
    clamp_negatives,
    cleaning_stage,
    drop_missing_keys,
    fill_defaults,
    flag_consistent_totals,
)
from tillroll.operators.enrichment import (
    coerce_types,
    derived_columns,
    keep_valid_sales,
    normalize_labels,
)
from tillroll.operators.profiling import (
    count_by_customer_type,
    missing_value_counts,
    numeric_summary,
)
from tillroll.sources.sinks import read_typed_csv, write_table
from tillroll.sources.tables import latest_version, next_version_path, published_path, read_table

log = logging.getLogger(__name__)


def process_transactions(df: DataFrame) -> DataFrame:
    """Cleaning, then normalisation, the validity filter and derived columns.

    One row per surviving transaction id, with the 14 processed columns.
    """
    return (
        df.select(*S.TRANSACTION_COLUMNS)
        .transform(cleaning_stage)
        .transform(normalize_labels)
        .transform(keep_valid_sales)
        .transform(derived_columns)
        .select(*S.PROCESSED_COLUMNS)
    )


def apply_row_rules(df: DataFrame) -> DataFrame:
    """The per-row rules of the processing pipeline, without deduplication.

    Drop rows missing a key, fill defaults, clamp negatives, flag totals,
    normalise labels, keep valid sales and add derived columns. Columns
    beyond the transaction's are carried along.
    """
    return (
        df.transform(drop_missing_keys)
        .transform(fill_defaults)
        .transform(clamp_negatives)
        .transform(flag_consistent_totals)
        .transform(normalize_labels)
        .transform(keep_valid_sales)
        .transform(derived_columns)
    )


def processed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The processed table of the typed export ``txn_feed`` in ``data_dir`` (lazy)."""
    return process_transactions(read_table(spark, data_dir, "txn_feed"))


def typed_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed text export ``txn_text`` typed with the explicit rules (lazy)."""
    return coerce_types(read_table(spark, data_dir, "txn_text"))


def published_transactions(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """The processed table as last published at ``root``, in the format it was written in."""
    version = latest_version(spark, root)
    if version is None:
        raise ValueError(f"no processed table in {root}")
    path = f"{root}/version={version}"
    if fmt == "csv":
        return read_typed_csv(spark, path, S.PROCESSED_SCHEMA)
    return spark.read.schema(S.PROCESSED_SCHEMA).format(fmt).load(path)


def run_processing_job(
    spark: SparkSession, source: DataFrame, output_path: str, fmt: str = "parquet"
) -> DataFrame:
    """Profile ``source``, process it, write the processed table, profile the result.

    The missing-value profile of the input is one aggregation (a single
    scan for all columns). The table at ``output_path`` is replaced by its
    next version, so a rerun yields the same table. Earlier versions stay
    for readers that have begun. Profiles are small aggregates and are
    logged; the written table is returned, read back, so later steps start
    from storage rather than replaying the cleaning lineage.
    """
    for column, count in source.agg(*missing_value_counts(source)).first().asDict().items():
        log.info("missing %s: %d", column, count)
    write_table(process_transactions(source), next_version_path(spark, output_path), fmt=fmt)
    processed = published_transactions(spark, output_path, fmt)
    for row in numeric_summary(processed).collect():
        log.info("summary %s", row.asDict())
    for row in count_by_customer_type(processed).collect():
        log.info("customer type %s: %d", row["customer_type"], row["transactions"])
    return processed


def transaction_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, validate and enrich ``txn_feed`` and write the processed table.

    The table is published as ``processed`` below ``spark.checkpoint.dir``,
    in place of the one before, and returned as read back from there.
    """
    source = read_table(spark, data_dir, "txn_feed")
    return run_processing_job(spark, source, published_path(spark, "processed"))


def landing_to_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the landed text export with explicit rules, then run the processing job on it.

    Time-of-day-only timestamps are not anchored (they become NULL). An
    empty transaction id is a value, and a file landed twice collapses to one
    copy through the deduplication.
    """
    typed = typed_landing(spark, data_dir).select(*S.TRANSACTION_COLUMNS)
    return run_processing_job(spark, typed, published_path(spark, "processed-from-landing"))


def processed_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The processing job writing headered CSV, as the processed zone of a CSV-based stack.

    The table is read back with the declared schema; CSV keeps every value
    (padding, empty text apart from NULL, microseconds), so the result
    equals the Parquet-backed processed table.
    """
    source = read_table(spark, data_dir, "txn_feed")
    return run_processing_job(spark, source, published_path(spark, "processed-csv"), fmt="csv")


# DuckDB statement of the processed table over a transaction relation named
# ``{source}``: the same rules as ``process_transactions``.
PROCESSED_TRANSACTIONS_TEMPLATE = r"""
SELECT transaction_id, timestamp, customer_id, customer_name, city,
       upper(trim(customer_type, ' ')) AS customer_type,
       product_name,
       regexp_replace(category, '[ \t\n\r\f]+', ' ', 'g') AS category,
       price, quantity, total_amount, is_valid_transaction,
       CASE WHEN quantity = 0 THEN NULL
            ELSE CAST(round(CAST(CAST(total_amount / quantity AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE)
       END AS unit_price,
       CAST(timestamp AS DATE) AS transaction_date
FROM (
  SELECT transaction_id, timestamp, customer_id, customer_name, city, customer_type,
         product_name, category,
         CASE WHEN price < 0 THEN 0.0 ELSE price END AS price,
         CASE WHEN quantity < 0 THEN 0 ELSE quantity END AS quantity,
         CASE WHEN total_amount < 0 THEN 0.0 ELSE total_amount END AS total_amount,
         abs((CASE WHEN price < 0 THEN 0.0 ELSE price END)
             * (CASE WHEN quantity < 0 THEN 0 ELSE quantity END)
             - (CASE WHEN total_amount < 0 THEN 0.0 ELSE total_amount END)) <= 0.01
           AS is_valid_transaction
  FROM (
    SELECT *, row_number() OVER (
             PARTITION BY transaction_id
             ORDER BY timestamp ASC NULLS LAST, customer_id ASC NULLS LAST,
                      customer_name ASC NULLS LAST, city ASC NULLS LAST,
                      customer_type ASC NULLS LAST, product_name ASC NULLS LAST,
                      category ASC NULLS LAST, price ASC NULLS LAST,
                      quantity ASC NULLS LAST, total_amount ASC NULLS LAST) AS rn
    FROM (
      SELECT transaction_id, timestamp, customer_id,
             coalesce(customer_name, 'Unknown') AS customer_name,
             coalesce(city, 'Unknown') AS city,
             customer_type, product_name,
             coalesce(category, 'Uncategorized') AS category,
             CASE WHEN price IS NULL OR isnan(price) THEN 0.0 ELSE price END AS price,
             coalesce(quantity, 0) AS quantity,
             CASE WHEN total_amount IS NULL OR isnan(total_amount) THEN 0.0 ELSE total_amount END
               AS total_amount
      FROM {source}
      WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND customer_type IS NOT NULL
    ) filled
  ) ranked
  WHERE rn = 1
) cleaned
WHERE price > 0 AND quantity > 0 AND total_amount > 0 AND is_valid_transaction
"""


def processed_sql(source: str = "txn_feed") -> str:
    """``PROCESSED_TRANSACTIONS_TEMPLATE`` over the relation ``source``."""
    return PROCESSED_TRANSACTIONS_TEMPLATE.replace("{source}", source)


# DuckDB statement of the text export typed by ``coerce_types``.
TYPED_LANDING_SQL = r"""
SELECT transaction_id,
       CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
            THEN TRY_CAST(replace("timestamp", 'T', ' ') AS TIMESTAMP) END AS timestamp,
       CASE WHEN regexp_full_match(trim(customer_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN TRY_CAST(trunc(TRY_CAST(trim(customer_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DECIMAL(38, 18))) AS BIGINT) END
         AS customer_id,
       customer_name, city, customer_type, product_name, category,
       CASE WHEN lower(trim(price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = 'nan' THEN CAST('NaN' AS DOUBLE)
            WHEN regexp_full_match(trim(price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN TRY_CAST(trim(price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS price,
       CASE WHEN regexp_full_match(trim(quantity, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN TRY_CAST(trunc(TRY_CAST(trim(quantity, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DECIMAL(38, 18))) AS INTEGER) END
         AS quantity,
       CASE WHEN lower(trim(total_amount, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = 'nan' THEN CAST('NaN' AS DOUBLE)
            WHEN regexp_full_match(trim(total_amount, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN TRY_CAST(trim(total_amount, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS total_amount,
       source_file, line_no
FROM txn_text
"""

# The processed table of the typed text export, in DuckDB SQL.
LANDING_TO_PROCESSED_SQL = processed_sql("(" + TYPED_LANDING_SQL + ")")
TRANSACTION_ETL_SQL = processed_sql("txn_feed")
PROCESSED_CSV_EXPORT_SQL = TRANSACTION_ETL_SQL
