"""Exact quantiles without gathering a column into one task.

Spark's exact percentile keeps every distinct value of the column in one
aggregation buffer, which the final merge holds in a single task. Here the
quantile sketch narrows the search to a thin band of values around the
target rank, and only that band (a small, bounded fraction of the rows) is
ranked exactly. Three passes, each a plain distributed aggregation.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rank accuracy of the sketch that narrows the search: the band holds about 4 / accuracy of the rows.
BAND_ACCURACY = 10000


def _percentile_disc(df: DataFrame, column: str, rank: int, count: int):
    """The ``rank``-th smallest value (1-based) among ``count`` non-NULL values of ``df``."""
    # percentile_disc(p) returns the j-th smallest value, j = ceil(p * count);
    # p = (rank - 0.5) / count lands j on ``rank`` without rounding trouble.
    p = (rank - 0.5) / count
    return df.select(
        F.expr(f"percentile_disc({p!r}) WITHIN GROUP (ORDER BY `{column}`)").alias("v")
    ).first()["v"]


def exact_lower_quantile(df: DataFrame, column: str, q: float, accuracy: int = BAND_ACCURACY):
    """The smallest value ``v`` of ``column`` with at least ``q`` of the non-NULL values ``<= v``.

    Returns a Python value (None when the column has no values). The sketch
    guarantees a rank error of at most ``n / accuracy``, so the band
    ``[lo, hi]`` taken at ``q -+ 2 / accuracy`` contains the target rank and
    only that band is ranked exactly. Should a band miss, it is widened
    fourfold and tried again; the answer is always exact.
    """
    x = F.col(column)

    def band(delta: float):
        return F.percentile_approx(x, [max(0.0, q - delta), min(1.0, q + delta)], accuracy).alias("band")

    delta = 2.0 / accuracy
    stats = df.agg(F.count(x).alias("n"), band(delta)).first()
    n = stats["n"]
    if n == 0:
        return None
    k = max(1, math.ceil(q * n))
    lo, hi = stats["band"]
    while True:
        in_band = (x >= F.lit(lo)) & (x <= F.lit(hi))
        counts = df.agg(F.count_if(x < F.lit(lo)).alias("below"), F.count_if(in_band).alias("inside")).first()
        below, inside = counts["below"], counts["inside"]
        if below < k <= below + inside or delta >= 1.0:
            return _percentile_disc(df.where(in_band), column, k - below, inside)
        delta *= 4
        lo, hi = df.agg(band(delta)).first()["band"]
