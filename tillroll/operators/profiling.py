"""Data-quality profiles: missing values, numeric summaries, row accounting.

Each profile is a single aggregation, so it costs one scan however many
columns it covers, and its result is a few rows that are safe to show.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import schema as S
from tillroll.functions.text import is_missing, strip_white_space
from tillroll.operators.cleaning import (
    KEY_COLUMNS,
    TOTAL_TOLERANCE,
    clamp_negatives,
    fill_defaults,
    flag_consistent_totals,
    survivor_struct,
)
from tillroll.operators.enrichment import valid_sale

# Rank accuracy of approximate quartiles: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def missing_value_counts(df: DataFrame) -> list:
    """One ``count_if`` per column of ``df``, named after it, counting missing values."""
    return [F.count_if(is_missing(F.col(f.name), f.dataType)).alias(f.name) for f in df.schema.fields]


def missing_value_profile(df: DataFrame) -> DataFrame:
    """``column_name, missing`` for every column, in one pass.

    NULL is missing everywhere; doubles also count NaN, strings exactly
    ``''`` and ``'NULL'`` (case-sensitive, untrimmed).
    """
    counts = df.agg(*missing_value_counts(df))
    pairs = ", ".join(f"'{c}', `{c}`" for c in df.columns)
    return counts.selectExpr(f"stack({len(df.columns)}, {pairs}) AS (column_name, missing)")


def null_nan_counts(text: DataFrame, columns: Sequence[str] = S.TRANSACTION_COLUMNS) -> DataFrame:
    """One wide row: per column, values that are NULL or whose trimmed text is ``nan`` in any case."""
    return text.agg(
        *[
            F.count_if(
                F.col(c).isNull() | (F.lower(strip_white_space(F.col(c))) == "nan")
            ).alias(c)
            for c in columns
        ]
    )


def numeric_summary(
    df: DataFrame,
    measures: Sequence[str] = S.MEASURE_COLUMNS,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Per measure: n, mean, sample stddev, min, approximate quartiles, max.

    Quartiles come from Spark's quantile sketch inside the same aggregation,
    so the whole summary is one scan with map-side partial aggregation.
    """
    aggs = []
    for m in measures:
        v = F.col(m).cast(T.DoubleType())
        aggs.append(
            F.struct(
                F.lit(m).alias("measure"),
                F.count(v).alias("n"),
                F.avg(v).alias("mean"),
                F.stddev_samp(v).alias("stddev"),
                F.min(v).alias("min"),
                F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias("q"),
                F.max(v).alias("max"),
            ).alias(m)
        )
    wide = df.agg(*aggs)
    return (
        wide.select(F.explode(F.array(*[F.col(m) for m in measures])).alias("s"))
        .select(
            "s.measure",
            "s.n",
            "s.mean",
            "s.stddev",
            "s.min",
            F.col("s.q")[0].alias("q25"),
            F.col("s.q")[1].alias("q50"),
            F.col("s.q")[2].alias("q75"),
            "s.max",
        )
    )


def count_by_customer_type(df: DataFrame) -> DataFrame:
    """``customer_type, transactions``; a NULL type is a group of its own."""
    return df.groupBy("customer_type").agg(F.count(F.lit(1)).alias("transactions"))


def cleaning_audit(
    df: DataFrame, keys: Sequence[str] = KEY_COLUMNS, tolerance: float = TOTAL_TOLERANCE
) -> DataFrame:
    """Row accounting of one cleaning and filtering run, in one scan and one shuffle.

    Rows are grouped by transaction id (rows missing a key fall in one
    separate group, combined map-side); each group knows its size and its
    survivor, and a final global aggregation counts read, dropped,
    duplicate, invalid and kept rows. The counts obey
    ``rows_before = missing_key_rows + duplicates_removed + rows_after_cleaning``
    and ``rows_after_cleaning = invalid_rows + rows_processed``.
    """
    keyed = F.lit(True)
    for k in keys:
        keyed = keyed & F.col(k).isNotNull()
    flagged = fill_defaults(df.withColumn("_keyed", keyed))
    rows = flagged.drop("_keyed")
    per_id = flagged.groupBy(
        "_keyed", F.when(F.col("_keyed"), F.col("transaction_id")).alias("_id")
    ).agg(F.count(F.lit(1)).alias("_rows"), F.min(survivor_struct(rows, "transaction_id")).alias("s"))
    survivors = per_id.select(
        "_keyed", "_rows", *[F.col(f"s.{c}").alias(c) for c in rows.columns if c != "transaction_id"]
    )
    checked = flag_consistent_totals(clamp_negatives(survivors), tolerance)
    audit = checked.agg(
        F.sum("_rows").alias("rows_before"),
        F.sum(F.when(~F.col("_keyed"), F.col("_rows"))).alias("missing_key_rows"),
        F.sum(F.when(F.col("_keyed"), F.col("_rows") - 1)).alias("duplicates_removed"),
        F.count_if(F.col("_keyed")).alias("rows_after_cleaning"),
        F.count_if(F.col("_keyed") & valid_sale()).alias("rows_processed"),
    )
    return audit.select(
        F.coalesce("rows_before", F.lit(0)).cast("bigint").alias("rows_before"),
        F.coalesce("missing_key_rows", F.lit(0)).cast("bigint").alias("missing_key_rows"),
        F.coalesce("duplicates_removed", F.lit(0)).cast("bigint").alias("duplicates_removed"),
        F.col("rows_after_cleaning"),
        (F.col("rows_after_cleaning") - F.col("rows_processed")).alias("invalid_rows"),
        F.col("rows_processed"),
    )

