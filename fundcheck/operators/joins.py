"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_ROWS = 2_000_000
DEFAULT_MAX_BYTES = 256 * 1024 * 1024


def bounded_broadcast(df: DataFrame, size: Column, max_rows: int = DEFAULT_MAX_ROWS,
                      max_bytes: int = DEFAULT_MAX_BYTES) -> tuple[DataFrame, bool]:
    """``(df, True)`` marked for broadcast when it measures within both
    bounds, else ``(df, False)`` unchanged for a shuffle join.

    ``size`` estimates the bytes of one row.  The measurement is one
    aggregate over ``df`` and only its single result row reaches the Spark driver.
    """
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(size).alias("b")).first()
    n, b = row["n"], row["b"] or 0
    if n <= max_rows and b <= max_bytes:
        return F.broadcast(df), True
    return df, False
