"""Expressions and steps that several operators share."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundcheck.session import run_dir

def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z, and nothing else, in lower case; null as empty."""
    text = F.coalesce(text, F.lit(""))
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, ascii_uppercase, ascii_lowercase)))


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept as a table in a new folder of the session's
    shared one, so that later steps neither repeat it nor depend on the
    executors that made it.  (A checkpoint would compute its last stage
    twice.)  The folder can go when the job's results have been written."""
    spark = df.sparkSession
    path = run_dir(spark, "step")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
