"""Pairing of source and target rows on the raw composite key.

Key parts compare as raw text, case- and space-sensitive; a NULL part never
matches and a key held by ``m`` source and ``n`` target rows yields ``m * n``
pairs.  Callers project each side to the columns they need before pairing, so
only those columns are shuffled; Spark picks the join strategy (sort-merge at
scale) and adaptive execution splits skewed key partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ("PayeeID", "PaymentID", "TransactionCode")

PAYMENT_COLUMNS = (
    "PayeeID",
    "PaymentID",
    "TransactionCode",
    "TransactionType",
    "TransactionCategory",
    "AccountFunding",
    "PaymentAmount",
    "PaymentDate",
    "source_file",
    "loaded_at",
)


def key_present(keys: Sequence[str] = KEY) -> Column:
    """True when no key part is NULL (only such rows can pair)."""
    expr = F.lit(True)
    for k in keys:
        expr = expr & F.col(k).isNotNull()
    return expr


def side(df: DataFrame, columns: Mapping[str, Column], keys: Sequence[str] = KEY,
         where: Column | None = None) -> DataFrame:
    """Project one side to its key and named derived columns."""
    if where is not None:
        df = df.where(where)
    return df.select(*[F.col(k) for k in keys], *[c.alias(n) for n, c in columns.items()])


def pair(source: DataFrame, target: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Inner equi-join of two projected sides on the raw key parts."""
    return source.join(target, list(keys), "inner")


COPIES = "_copies"


def collapse(side_df: DataFrame, name: str = COPIES) -> DataFrame:
    """Distinct rows of a projected side with their number of copies.

    Partial aggregation collapses copies on every task before the shuffle,
    so a group of identical rows -- a file loaded many times, or re-sends
    that agree on every projected column -- travels and pairs as one row."""
    return side_df.groupBy(*side_df.columns).agg(F.count(F.lit(1)).alias(name))


def pair_collapsed(source: DataFrame, target: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Pairs of distinct projected rows, with ``_copies``: how many raw pairs
    each stands for (source copies times target copies)."""
    s, t = collapse(source, "_ns"), collapse(target, "_nt")
    joined = s.join(t, list(keys), "inner")
    return joined.withColumn(COPIES, F.col("_ns") * F.col("_nt")).drop("_ns", "_nt")


def _cut(df: DataFrame, count: str, size: int) -> DataFrame:
    """Each row once for every ``size`` of its ``count``, which is then the number
    in that part; ``_part`` numbers the parts."""
    n = F.col(count).cast("long")
    parts = F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / size).cast("long"))
    cut = df.select("*", F.explode(parts).alias("_next"))
    return cut.withColumn(count, F.least(F.lit(size).cast("long"), n - F.col("_next") * size)).withColumn(
        "_part", F.hash("_part", "_next")).drop("_next")


def replicate(df: DataFrame, count: str = COPIES, chunk: int = 1024) -> DataFrame:
    """Each row repeated ``count`` times, the column then dropped.

    The copies are cut into chunks first, and the chunks are dealt out to as many
    tasks as a shuffle has, so the copies of one row are written by all of them.
    The number of tasks is given, since merging small partitions again would put
    the chunks of a hot row back into one."""
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = _cut(_cut(df.withColumn("_part", F.lit(0)), count, chunk * chunk), count, chunk)
    dealt = chunks.repartition(tasks, *chunks.columns)
    return dealt.select(*[c for c in df.columns if c != count],
                        F.explode(F.sequence(F.lit(1).cast("long"), F.col(count))).alias("_copy")).drop("_copy")


def join_pairs(source: DataFrame, target: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Every pair with the type, category and funding of both rows, untouched."""
    s = side(source, {
        "source_type": F.col("TransactionType"),
        "source_category": F.col("TransactionCategory"),
        "source_funding": F.col("AccountFunding"),
    }, keys, key_present(keys))
    t = side(target, {
        "target_type": F.col("TransactionType"),
        "target_category": F.col("TransactionCategory"),
        "target_funding": F.col("AccountFunding"),
    }, keys, key_present(keys))
    return pair(s, t, keys)


def unmatched(rows: DataFrame, other: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Rows of ``rows`` whose raw key appears in no row of ``other``.

    Both sides are joined as they are: without an aggregation in between,
    adaptive execution can split the partition of a key that holds many rows.
    Rows with a NULL key part never match and are always returned.
    """
    other_keys = other.where(key_present(keys)).select(*keys)
    return rows.join(other_keys, list(keys), "left_anti")
