"""Readings of single values, with expected results worked out by hand."""

from pyspark.sql import functions as F
from fundcheck.sources.delimited import _text


def test_one_trailing_carriage_return_goes(spark):
    rows = spark.createDataFrame([("x\r\r",), ("x\r",), ("x",)], "line string")
    assert [r[0] for r in rows.select(_text(F.col("line"))).collect()] == ["x\r", "x", "x"]
