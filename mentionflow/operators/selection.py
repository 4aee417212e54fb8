"""Exact order statistics without gathering a column into one task.

`kth_smallest` narrows the search with `percentile_approx` brackets: each
round keeps only the values between two approximate quantiles around the
target rank (about 0.04% of them) and counts exactly how many fell below. Once
the bracket is small, the exact value is taken from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SMALL = 100_000


def kth_smallest(values: DataFrame, col: str, k: int, accuracy: int = 10_000, small: int = SMALL):
    """The k-th smallest (1-based) value of `col`, or None if there are fewer than k."""
    sub = values.select(col).where(F.col(col).isNotNull())
    base = 0
    while True:
        n = sub.count()
        want = k - base
        if want < 1 or want > n:
            return None
        if n <= small:
            return sub.orderBy(col).limit(want).agg(F.max(col)).first()[0]
        frac = want / n
        margin = 2.0 / accuracy
        lo, hi = sub.agg(
            F.percentile_approx(col, [max(0.0, frac - margin), min(1.0, frac + margin)], accuracy)
        ).first()[0]
        below, upto = sub.agg(
            F.count(F.when(F.col(col) < lo, True)), F.count(F.when(F.col(col) <= hi, True))
        ).first()
        if not (below < want <= upto):
            return sub.orderBy(col).limit(want).agg(F.max(col)).first()[0]
        base += below
        sub = sub.where((F.col(col) >= lo) & (F.col(col) <= hi))


def lower_median_distinct(df: DataFrame, col: str):
    """The lower median of the distinct values of `col` (the ceil(m/2)-th of m)."""
    distinct = df.select(col).where(F.col(col).isNotNull()).distinct()
    m = distinct.count()
    if m == 0:
        return None
    return kth_smallest(distinct, col, (m + 1) // 2)
