"""Writers for the fixed-width report, the error file and other run outputs.

A run publishes each output as a new version in the same place: a numbered
folder that counts once Spark has completed it.  Readers take the latest one
(:func:`read_report`, :func:`fundcheck.sources.committed.version`), so a new
report replaces the previous one at once, and the previous one is still there to
compare with.  Nothing is deleted.  The report (one line per rule) is the only
output reduced to one partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcheck.operators.report import ERROR_COLUMNS, ERROR_FILE_HEADER
from fundcheck.sources import committed
from fundcheck.sources.delimited import PAYMENT_FIELDS


def write_report(lines: DataFrame, path: str) -> None:
    """Publish the report at ``path`` as one newline-terminated text file, header
    first.  The report has one line per rule, so one partition."""
    (lines.repartition(1).sortWithinPartitions("line_no").select("line")
     .write.mode("errorifexists").text(committed.new_version(lines.sparkSession, path)))


def read_report(spark: SparkSession, path: str, back: int = 0) -> DataFrame:
    """The lines (``value``) of the latest report at ``path``, or of the one
    ``back`` before it."""
    return spark.read.text(committed.version(spark, path, back))


def write_errors(records: DataFrame, path: str, sep: str = "|") -> None:
    """Publish the delimited error file at ``path``, header line first.

    The header names ``AccountFunding`` twice, which no writer header can
    carry, so it is written as the first record of the first part file; data
    stays distributed.  Values keep their leading and trailing spaces.
    """
    spark = records.sparkSession
    names = [f"c{i}" for i in range(len(ERROR_COLUMNS))]
    head = spark.range(0, 1, 1, 1).select(*[F.lit(v).alias(n) for v, n in zip(ERROR_FILE_HEADER, names)])
    body = records.select(*[F.col(c).cast("string").alias(n) for c, n in zip(ERROR_COLUMNS, names)])
    (head.union(body).write.mode("errorifexists")
     .option("sep", sep).option("header", "false").option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("emptyValue", "").option("nullValue", "")
     .csv(committed.new_version(spark, path)))


def write_release(decisions: DataFrame, path: str, columns: Sequence[str] = PAYMENT_FIELDS) -> None:
    """Publish released payments under ``<path>/released``, as tab-separated files
    with a header and the delivered ``columns``, and held ones with their reasons
    as a table under ``<path>/held``."""
    spark, root = decisions.sparkSession, path.rstrip("/")
    decisions.where("not released").write.mode("errorifexists").parquet(committed.new_version(spark, f"{root}/held"))
    (decisions.where("released").select(*columns).write.mode("errorifexists")
     .option("sep", "\t").option("header", "true").option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("emptyValue", "").csv(committed.new_version(spark, f"{root}/released")))


def delimited_line(columns: Sequence[str], sep: str = "\t") -> Column:
    """The columns as one line that :func:`fundcheck.sources.delimited.parse_lines`
    reads back to the same values.  Only values that need it are quoted."""
    def text(name: str) -> Column:
        quoted = F.concat(F.lit('"'), F.replace(F.col(name), F.lit('"'), F.lit('""')), F.lit('"'))
        unsafe = F.col(name).startswith('"') | F.col(name).contains(sep) | F.col(name).contains("\r")
        return F.coalesce(F.when(unsafe, quoted).otherwise(F.col(name)), F.lit(""))

    return F.concat_ws(sep, *[text(c) for c in columns])


def write_deliveries(records: DataFrame, files: DataFrame, path: str, columns: Sequence[str] = PAYMENT_FIELDS) -> None:
    """Publish ``records`` at ``path`` as delivered files: for each ``file_name`` in
    ``files`` a folder ``file_name=...`` with one tab-separated file, header first and
    then its records by ``line_no``.

    One file has one writer, as in any delivery; its records are sorted on disk
    where they exceed the memory."""
    name = F.coalesce("file_name", F.lit("")).alias("file_name")
    heads = files.select(name, F.lit(-1).cast("long").alias("line_no"), F.lit("\t".join(columns)).alias("line"))
    lines = heads.union(records.select(name, "line_no", delimited_line(columns).alias("line")))
    (lines.repartition("file_name").sortWithinPartitions("file_name", "line_no").select("file_name", "line")
     .write.mode("errorifexists").partitionBy("file_name").text(committed.new_version(records.sparkSession, path)))
