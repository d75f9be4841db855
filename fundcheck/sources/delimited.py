"""Delivered tab-separated payment files: reading and line-level parsing.

Two readers cover the two ways files arrive:

* :func:`read_delimited` reads files from storage with Spark's CSV source
  (header row, tab separator, ``"`` as quote and escape, every column a
  string) -- the way the original job loads its inputs.
* :func:`parse_lines` parses files already landed as one row per physical
  line (``feed, file_name, line_no, line``).  Each file's own header names
  its columns, so files with swapped or extra columns parse correctly, and
  malformed lines are measured rather than lost.

Line grammar: one trailing carriage return is dropped; fields are separated
by tabs outside double quotes; a field starting with ``"`` is quoted and ends
at the next lone quote (``""`` inside is one quote), an unclosed quote running
to the end of the line; unquoted fields are kept as they are, spaces
included; an empty field or ``""`` is NULL.  A quoted newline is not
rejoined.  Tokenising is one JVM regular expression per line.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcheck.operators.joins import bounded_broadcast

# The eight payment columns a delivered file may carry, in record order.
PAYMENT_FIELDS = (
    "PayeeID",
    "PaymentID",
    "TransactionCode",
    "TransactionType",
    "TransactionCategory",
    "AccountFunding",
    "PaymentAmount",
    "PaymentDate",
)

# Columns the validation needs in every file header.
REQUIRED_FIELDS = PAYMENT_FIELDS[:6]

# One field: starts at the line start or right after a tab; either quoted
# (quote, runs of non-quotes or doubled quotes, an optional closing quote,
# anything up to the next tab) or a plain run of non-tabs.
FIELD_PATTERN = r'(?:^|(?<=\t))("(?:[^"]++|"")*+"?[^\t]*|[^\t]*)'
CLOSED_QUOTED = r'^"(?:[^"]++|"")*+"'
QUOTED_BODY = r'^"((?:[^"]++|"")*+)'


class HeaderError(ValueError):
    """A delivered file whose header lacks a required column."""


def _first_line(spark: SparkSession, file: str) -> str:
    """The first line of a file that is not blank, read from its start only."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
    stream = path.getFileSystem(conf).open(path)
    try:
        codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(path)
        text = jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8")
        lines = jvm.java.io.BufferedReader(text)
        line = lines.readLine()
        while line is not None and not line.strip(" "):
            line = lines.readLine()
        return line or ""
    finally:
        stream.close()


def _layouts(spark: SparkSession, files: Sequence[str]) -> list[list[str]]:
    """``files``, those with one header line together.  The headers are read as
    Spark's own reader does it for one file: by the Spark driver, some at a time."""
    with ThreadPoolExecutor(16) as pool:
        headers = pool.map(lambda file: _first_line(spark, file), files)
        together: dict[str, list[str]] = {}
        for file, header in zip(files, headers):
            together.setdefault(header, []).append(unquote(file))
    return sorted(sorted(group) for group in together.values())


def read_delimited(spark: SparkSession, path: str, sep: str = "\t", required: Sequence[str] = ()) -> DataFrame:
    """Delimited text with a header row, all columns strings, ``"`` as quote
    and escape.  Empty fields read as NULL and surrounding spaces are kept.

    Each file in a folder is read by its own header; columns that it lacks are
    NULL.  Files without one of the ``required`` columns raise
    :class:`HeaderError`."""
    reader = (spark.read.option("header", "true").option("sep", sep)
              .option("quote", '"').option("escape", '"')
              .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
              .option("mode", "PERMISSIVE"))
    whole = reader.csv(path)
    files = list(whole.inputFiles())
    layouts = _layouts(spark, files) if len(files) > 1 else []
    parts = [(files[0], reader.csv(files)) for files in layouts] or [(path, whole)]
    for file, part in parts:
        missing = [c for c in required if c not in part.columns]
        if missing:
            raise HeaderError(f"{file} lacks the columns {', '.join(missing)}")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [part for _, part in parts])


def _text(line: Column) -> Column:
    return F.regexp_replace(line, r"\r\z", "")


def field_value(raw: Column) -> Column:
    """A raw field's value: quoted content unescaped, NULL when empty."""
    body = F.regexp_replace(F.regexp_extract(raw, QUOTED_BODY, 1), '""', '"')
    value = F.when(raw.startswith('"'), body).otherwise(raw)
    return F.when(value != "", value)


def headers(lines: DataFrame) -> DataFrame:
    """Per file: ``feed, file_name, header`` (line 1 split on tabs)."""
    return lines.where(F.col("line_no") == 1).select(
        "feed", "file_name", F.split(_text(F.col("line")), "\t", -1).alias("header"))


def tokenized(lines: DataFrame) -> DataFrame:
    """Data records (line 2 on, blank and all-space lines skipped) with their
    raw fields, field count and whether a quote is left open."""
    text = _text(F.col("line"))
    data = lines.where((F.col("line_no") > 1) & ~text.rlike("^ *$"))
    raw = F.regexp_extract_all(text, F.lit(FIELD_PATTERN), F.lit(1))
    out = data.select("feed", "file_name", "line_no", "line", raw.alias("raw"))
    open_quote = F.exists("raw", lambda f: f.startswith('"') & ~f.rlike(CLOSED_QUOTED))
    return out.select("*", F.size("raw").alias("n_fields"), open_quote.alias("open_quote"))


def with_headers(records: DataFrame, heads: DataFrame) -> DataFrame:
    """Attach each file's header to its records.

    Headers are one short row per file: broadcast when measured within
    bounds; otherwise a shuffle join, whose skew adaptive execution splits
    (one file may hold a large share of all lines)."""
    small, _ = bounded_broadcast(heads.select("file_name", "header"),
                                 F.aggregate("header", F.lit(16).cast("long"),
                                             lambda acc, x: acc + F.length(x) + 8))
    return records.join(small, "file_name", "left")


def parse_lines(lines: DataFrame, fields: Sequence[str] = PAYMENT_FIELDS,
                heads: DataFrame | None = None) -> DataFrame:
    """One row per data record: ``feed, file_name, line_no``, the named
    fields (NULL when the header lacks the name) and the parse measures
    ``n_fields``, ``n_header``, ``open_quote`` and the original ``line``.

    ``heads`` gives the files' headers (see :func:`headers`) if ``lines`` may
    not hold them.  Every field is unescaped once (one ``transform`` over the field array)
    and the named fields are then picked by their position in the header."""
    recs = with_headers(tokenized(lines), headers(lines) if heads is None else heads)
    header = F.coalesce(F.col("header"), F.array().cast("array<string>"))
    staged = recs.select("feed", "file_name", "line_no", "line", "n_fields", "open_quote",
                         header.alias("_header"), F.transform("raw", field_value).alias("_vals"))
    values = []
    for name in fields:
        pos = F.array_position(F.col("_header"), F.lit(name)).cast("int")
        values.append(F.when(pos > 0, F.try_element_at(F.col("_vals"), pos)).alias(name))
    return staged.select("feed", "file_name", "line_no", *values,
                         "n_fields", F.size("_header").alias("n_header"), "open_quote", "line")


def records(parsed: DataFrame, fields: Sequence[str] = PAYMENT_FIELDS) -> DataFrame:
    """The record columns of :func:`parse_lines` output."""
    return parsed.select("feed", "file_name", "line_no", *fields)


def fault() -> Column:
    """What is wrong with a record of :func:`parse_lines`; NULL if nothing is."""
    return (F.when(F.col("open_quote"), F.lit("open_quote"))
            .when(F.col("n_fields") < F.col("n_header"), F.lit("too_few"))
            .when(F.col("n_fields") > F.col("n_header"), F.lit("too_many")))


def quarantined(parsed: DataFrame) -> DataFrame:
    """Records with an open quote or a field count unlike their header's."""
    return parsed.select("feed", "file_name", "line_no", "line", F.col("n_fields").cast("int"),
                         F.col("n_header").cast("int"), fault().alias("reason")).where(
        F.col("reason").isNotNull())


def files_accepted(lines: DataFrame, required: Sequence[str] = REQUIRED_FIELDS) -> DataFrame:
    """Every file with the ``missing`` required columns, all of them if it has no
    first line, and whether it is ``accepted``, i.e. lacks none."""
    header = F.coalesce("header", F.array().cast("array<string>"))
    missing = F.filter(F.array(*[F.lit(n) for n in required]), lambda n: ~F.array_contains(header, n))
    files = lines.select("feed", "file_name").distinct().join(headers(lines).drop("feed"), "file_name", "left")
    return files.select("feed", "file_name", missing.alias("missing")).withColumn("accepted", F.size("missing") == 0)


def header_check(lines: DataFrame, required: Sequence[str] = REQUIRED_FIELDS) -> DataFrame:
    """Per file: its header, the required names it lacks, its data record
    count and whether it may be validated."""
    text = _text(F.col("line"))
    counts = (lines.where((F.col("line_no") > 1) & ~text.rlike("^ *$"))
              .groupBy("file_name").agg(F.count(F.lit(1)).alias("records")))
    missing = F.filter(F.array(*[F.lit(n) for n in required]),
                       lambda n: ~F.array_contains(F.col("header"), n))
    return (headers(lines).join(counts, "file_name", "left")
            .select("feed", "file_name", "header", missing.alias("missing"),
                    F.coalesce(F.col("records"), F.lit(0).cast("long")).alias("records"))
            .withColumn("ok", F.size("missing") == 0))
