"""Stages of the corpus pipeline on small rows made up for the tests."""

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

SCHEMA = "doc_id long, text string, lang string"


def kept(spark, stage, rows):
    docs = spark.createDataFrame([(*row, None) for row in rows], SCHEMA)
    return sorted(((r.doc_id, r.text) for r in stage(spark, docs, "").collect()), key=str)


def test_documents_without_labels_stay(spark):
    rows = [(1, "a text"), (2, "12 + 3!"), (3, None), (4, ""), (5, "日本語"), (None, "\n1\né")]
    assert kept(spark, corpus_pipeline.known_languages, rows) == sorted([rows[0], rows[4], rows[5]], key=str)


def test_exact_copies_with_repeated_and_missing_ids(spark):
    rows = [(7, "A"), (7, "B"), (9, "a"), (None, "B"), (None, "C"), (None, "C"), (None, "D"), (3, "E"), (3, "E")]
    assert kept(spark, corpus_pipeline.without_exact_copies, rows) == sorted(
        [(7, "B"), (9, "a"), (None, "C"), (None, "D"), (3, "E")], key=str)


def test_near_copies_with_repeated_and_missing_ids(spark):
    draw = random.Random(3)
    a, b, c, d = (" ".join(str(draw.randrange(10**6)) for _ in range(100)) for _ in range(4))
    rows = [(7, a), (9, a + " x"), (9, b), (None, b + " x"), (None, c), (None, c + " x"), (None, d), (7, d + " x")]
    found = kept(spark, corpus_pipeline.without_near_copies, rows)
    of_c = [row for row in found if row[1].startswith(c)]
    assert len(of_c) == 1 and of_c[0][0] is None
    assert [row for row in found if row not in of_c] == sorted([(7, a), (9, b), (7, d + " x")], key=str)


def test_whole_run_with_clashing_columns(spark, tmp_path):
    """All stages on a written table whose extra columns are named like those
    that the stages use themselves."""
    draw = random.Random(4)
    words = [f"w{k}" for k in range(500)]
    texts = [" ".join(draw.choices(words, k=60)) for _ in range(40)]
    texts += [texts[0], texts[1].upper(), texts[2] + " more", None, "", "123"]
    extra = "text_sha256 string, copy_id long, copy_digest string, copy string, kept boolean, row string, key long"
    rows = [(i, t, draw.choice(("en", "de")), "web", "x", 1, "y", "z", False, "r", 2) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, {extra}").write.parquet(
        f"{tmp_path}/documents.parquet")
    left = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    # The mix takes one source one and a half times over, so nothing is left out.
    assert set(left) == set(range(43)) - {0, 1, 42}
    assert all(r.text == texts[i] and len(r.token_ids) == 4 * r.n_tokens for i, r in left.items())


def test_missing_languages_are_filled_in(spark):
    texts = {"en": "the cat and the dog in the house", "de": "der Hund und die Katze in dem Haus"}
    docs = spark.createDataFrame([(i, texts[x] + f" {i}", x if i < 60 else None) for i, x in enumerate(["en", "de"] * 40)], SCHEMA)
    found = corpus_pipeline.known_languages(spark, docs, "").collect()
    assert [r.lang for r in sorted(found)] == ["en", "de"] * 40
