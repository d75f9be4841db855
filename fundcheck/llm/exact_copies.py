"""Exact copies of whole texts: a 128-bit hash gathers them, their bytes decide."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundcheck.llm.tables import ascii_lower


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``keep_id`` (the largest id
    with an equal text), ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when they are identical after lower-casing A-Z; a null
    text is an empty one.  Rows that share their id and text are all kept or
    all dropped; a null id is smaller than any other.

    Texts are grouped by hash and by the text itself, so two texts with one
    hash stay apart.  Tasks reduce the copies that they hold to one text and a
    count before anything is shuffled, and only groups of several rows are
    joined back, by both digests.
    """
    rows = docs.select(F.col(id_col).alias("id"), ascii_lower(F.col(text_col)).alias("text"))
    groups = (rows.groupBy(content_hash(F.col("text")).alias("hash"), "text")
              .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .where("group_size > 1")
              .select("hash", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    keyed = rows.select("id", content_hash(F.col("text")).alias("hash"), F.sha2("text", 256).alias("text_sha256"))
    single = F.col("group_size").isNull()
    return keyed.join(groups, ["hash", "text_sha256"], "left").select(
        F.col("id").alias(id_col),
        F.when(single, F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (single | F.col("id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256")
