"""The operators applied to a folder of tables, with production parameters.

Every job is a function of ``(spark, base_dir)``, reads ``<name>.parquet``
from ``base_dir`` and returns one row per row of its table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcheck.llm import (
    bpe, curriculum, exact_copies, languages, near_copies, nearest, packing, pages, passages,
    periodic, phrases, secrets, url_filter,
)
from fundcheck.sources.tables import read_table

#: The rank file of the multilingual vocabulary.
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

#: The vocabulary that sequences are packed with.
WORD_VOCABULARY = "word_bpe_49k.json"


def rank_file(tokenizer_dir: str | None = None) -> str:
    """The path of the multilingual vocabulary in ``tokenizer_dir``, or else in
    the folder that TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)


def identify_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from the rows that are not held
    out."""
    docs = read_table(spark, base_dir, "documents")
    docs = docs.select("doc_id", "text", "lang", languages.held_out(F.col("doc_id")).alias("held_out"))
    model = languages.learn_languages(docs.where("not held_out"))
    return languages.predict_languages(docs.drop("lang"), model).drop("text")


def mix_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the mix takes of every document and when, in training order."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "source", "text")
    placed = curriculum.training_positions(docs, keep=["doc_id"])
    return placed.select(
        "row.doc_id", "size", "source_size", "target", (F.size("positions") * F.col("size")).alias("taken"),
        "positions").orderBy(
            F.expr("get(positions, 0)").asc_nulls_last(), F.xxhash64("doc_id"))


def encode_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of the token ids of every document and of the text decoded from
    them."""
    ranks = bpe.read_ranks(rank_file(tokenizer_dir))
    return bpe.encode(read_table(spark, base_dir, "documents"), ranks, decoded=True).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def scan_documents_for_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = secrets.scan_secrets(read_table(spark, base_dir, "documents"))
    count = lambda kind: F.size(F.filter("secrets", lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start.cast("string"), x.end.cast("string"))), ",")
    known = F.filter("secrets", lambda x: x.kind != secrets.NOVEL)
    return found.select("doc_id", *[count(kind) for kind in secrets.KINDS],
                        F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def find_exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of equal texts of every document, and which one stays."""
    return exact_copies.exact_copies(read_table(spark, base_dir, "documents"))


def find_nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return nearest.nearest(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def extract_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    return pages.extract_pages(read_table(spark, base_dir, "pages"))


#: Rules for the hosts of the crawl: verdict, host, start of the path.
CRAWL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def filter_page_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    return url_filter.filter_urls(read_table(spark, base_dir, "pages"), CRAWL_RULES)


def find_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near copies of every document."""
    return near_copies.near_copies(read_table(spark, base_dir, "documents"))


def drop_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without passages that occur earlier."""
    kept = passages.drop_repeated_passages(read_table(spark, base_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def describe_runs(docs: DataFrame) -> DataFrame:
    """How many periodic runs each of ``docs`` has, the one with most periods,
    and digests of all runs and of the text without their repeats."""
    found = periodic.periodic_runs(docs)
    longest = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    listed = F.transform("runs", lambda run: F.concat(F.concat_ws(
        ",", *[run[part].cast("string") for part in ("start", "length", "period")]), F.lit("\n")))
    return found.select("doc_id", "runs", "collapsed_text", longest.alias("longest")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"))


def pack_sequences(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)
    pieces = packing.pack_documents(read_table(spark, base_dir, "documents"), vocabulary)
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def find_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language."""
    return phrases.collocations(read_table(spark, base_dir, "documents"))
