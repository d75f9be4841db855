"""A corpus from raw documents to token ids, in stages.

Each stage takes all documents that the one before it kept and returns
documents with the same columns; the last returns their token ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcheck.llm import bpe, curriculum, languages
from fundcheck.llm.exact_copies import exact_copies
from fundcheck.llm.jobs import rank_file
from fundcheck.llm.near_copies import near_copies
from fundcheck.llm.tables import ascii_lower, saved
from fundcheck.operators.joins import bounded_broadcast
from fundcheck.session import run_dir
from fundcheck.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language; those that are empty or have no letter go, also
    if there are no labelled texts to learn languages from.  Documents without a
    ``lang`` get the one that their text is in."""
    model = languages.learn_languages(docs.where(~languages.held_out(F.col("doc_id"))))
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = "language found"
    while found in docs.columns or f"{found} score" in docs.columns:
        found += " here"
    judged = languages.predict_languages(docs, model, language_name=found, score_name=f"{found} score")
    return judged.where(F.col(f"`{found}`") != languages.UNDETERMINED).withColumn(
        "lang", F.coalesce("lang", F.col(f"`{found}`"))).select(*[f"`{c}`" for c in docs.columns])


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with equal texts, the one with the largest id; any id is
    larger than none.  Of rows that share that id as well, one stays."""
    judged = exact_copies(docs).where("group_size > 1").groupBy("doc_id", "text_sha256")
    copies = saved(judged.agg(F.first("kept").alias("kept"), F.count(F.lit(1)).alias("rows"))
                   .where("not kept or rows > 1").select(F.struct("doc_id", "text_sha256").alias("copy"), "kept"))
    rows = docs.select(F.struct("*").alias("row"))
    digest = F.sha2(ascii_lower(F.col("row.text")), 256)
    same = F.col("row.doc_id").eqNullSafe(F.col("copy.doc_id")) & (digest == F.col("copy.text_sha256"))
    single = rows.join(bounded_broadcast(copies, F.lit(80))[0], same, "left_anti")
    repeated = copies.where("kept")
    if not repeated.isEmpty():
        again = rows.join(bounded_broadcast(repeated, F.lit(80))[0], same, "left_semi")
        single = single.union(again.groupBy("row.doc_id", digest).agg(F.min("row").alias("row")).select("row"))
    return single.select("row.*")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, the document with the smallest id; any id
    is smaller than none.  Ids may repeat or be missing, so the text's digest
    is part of the key, and decides where ids do not."""
    def key(doc_id: str, text: str) -> Column:
        return F.struct(F.col(doc_id).isNull().alias("unnamed"), F.col(doc_id).alias("doc_id"),
                        F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256)).alias("digest"))

    copies = saved(near_copies(docs.select(key("doc_id", "text").alias("key"), "text"), "key")
                   .where("component_id <> key").select(F.col("key").alias("copy")).distinct())
    copies, _ = bounded_broadcast(copies, F.lit(48))
    same = F.col("row.doc_id").eqNullSafe(F.col("copy.doc_id")) & (
        key("row.doc_id", "row.text")["digest"] == F.col("copy.digest"))
    return docs.select(F.struct("*").alias("row")).join(copies, same, "left_anti").select("row.*")


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, repeated or left out to meet the sources'
    targets."""
    return curriculum.mix(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``token_ids`` (little-endian unsigned 32-bit
    integers) and ``text``, as decoded from the ids."""
    ranks = bpe.read_ranks(rank_file())
    return bpe.encode(docs, ranks, decoded=True).select(
        "doc_id", "n_tokens", "token_ids", F.decode("decoded", "UTF-8").alias("text"))


STAGES = [
    ("language identification", known_languages),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("source mix", mixed),
    ("byte-level BPE", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the documents in ``sf_dir``.  Each result is written to a
    new folder in the session's shared one, and the next stage reads it."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
