"""Cleaning: drop rows without keys, fill defaults, deduplicate, clamp, flag.

Each step is a ``DataFrame -> DataFrame`` function; :func:`cleaning_stage`
chains them lazily so Catalyst collapses the projections into one stage and
the whole stage costs one scan and one shuffle (for the deduplication).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll import schema as S

# Columns a transaction cannot be used without.
KEY_COLUMNS = ("transaction_id", "customer_id", "customer_type")
# Largest gap between price x quantity and the total that still counts as consistent.
TOTAL_TOLERANCE = 0.01


def drop_missing_keys(df: DataFrame, keys: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Keep rows whose ``keys`` are all non-NULL; ``''`` and white space count as present."""
    return df.dropna(how="any", subset=list(keys))


def fill_defaults(df: DataFrame) -> DataFrame:
    """Missing measures become 0; missing city and name ``Unknown``; category ``Uncategorized``.

    For the double measures NaN counts as missing too. ``''`` and ``'NULL'``
    text, the timestamp, ids, customer type and product are left alone.
    """
    fills: dict[str, object] = {"price": 0.0, "total_amount": 0.0, "quantity": 0}
    fills.update(S.TEXT_PLACEHOLDERS)
    present = {k: v for k, v in fills.items() if k in df.columns}
    return df.fillna(present)


def _survivor_order(df: DataFrame, key: str, order_by: Sequence[str] | None) -> list[str]:
    if order_by is None:
        rest = [c for c in df.columns if c != key]
        first = [c for c in ("timestamp",) if c in rest]
        order_by = first + [c for c in rest if c not in first]
    return list(order_by)


def survivor_struct(df: DataFrame, key: str, order_by: Sequence[str] | None = None) -> Column:
    """A struct whose minimum over a key group is the group's survivor row.

    Fields come in pairs (is-NULL flag, value) in the order of ``order_by``,
    so the minimum takes the smallest values with NULLs last; Spark orders
    NaN above every number and text by code point. Columns not in
    ``order_by`` follow as payload.
    """
    order = _survivor_order(df, key, order_by)
    payload = [c for c in df.columns if c != key and c not in order]
    fields: list[Column] = []
    for i, c in enumerate(order):
        fields.append(F.col(c).isNull().alias(f"_n{i}"))
        fields.append(F.col(c).alias(c))
    fields.extend(F.col(c) for c in payload)
    return F.struct(*fields)


def dedupe_transactions(
    df: DataFrame, key: str = "transaction_id", order_by: Sequence[str] | None = None
) -> DataFrame:
    """Keep one row per ``key``: the earliest timestamp, then the smallest other columns, NULLs last.

    All NULL keys form one group. Spark limits each task to the first row of
    every key before the shuffle, so a hot key (or the NULL group) reaches
    the reducer as one row per task. The result does not depend on row order
    or partitioning, and applying it twice changes nothing.
    """
    order = [F.col(c).asc_nulls_last() for c in _survivor_order(df, key, order_by)]
    first = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return df.withColumn("_place", first).where("_place = 1").drop("_place")


def clamp_negatives(df: DataFrame, columns: Sequence[str] = S.MEASURE_COLUMNS) -> DataFrame:
    """Negative values become 0; NULL, NaN, zero and positive values are kept."""
    return df.withColumns(
        {c: F.when(F.col(c) < 0, F.lit(0).cast(df.schema[c].dataType)).otherwise(F.col(c)) for c in columns}
    )


def consistent_total(tolerance: float = TOTAL_TOLERANCE) -> Column:
    """``|price * quantity - total_amount| <= tolerance`` in double arithmetic.

    NULL when an input is NULL; false when the gap is NaN. Doubles make a
    gap printed as 0.01 pass at some magnitudes and fail at others.
    """
    gap = F.abs(F.col("price") * F.col("quantity") - F.col("total_amount"))
    return gap <= F.lit(tolerance)


def flag_consistent_totals(df: DataFrame, tolerance: float = TOTAL_TOLERANCE) -> DataFrame:
    """Add ``is_valid_transaction``: whether the total matches price times quantity."""
    return df.withColumn("is_valid_transaction", consistent_total(tolerance))


def cleaning_stage(
    df: DataFrame, keys: Sequence[str] = KEY_COLUMNS, tolerance: float = TOTAL_TOLERANCE
) -> DataFrame:
    """Drop rows without keys, fill defaults, deduplicate, clamp negatives, flag totals.

    Rows missing a key are dropped before the fill, so they never reach the
    output. Deduplication picks its survivor among the filled values.
    Invalid rows stay, flagged false.
    """
    return (
        df.transform(drop_missing_keys, keys)
        .transform(fill_defaults)
        .transform(dedupe_transactions)
        .transform(clamp_negatives)
        .transform(flag_consistent_totals, tolerance)
    )
