"""Periodic runs against a plain search, on texts made up for the tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

from fundcheck.llm import periodic
from fundcheck.llm.jobs import describe_runs

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def runs_of(words):
    """Every stretch in which words one period apart are equal, with its smallest
    period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            if at > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            at += at == start
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    texts = [None, "", " a ", "a " * 5, "a " * 6, "ab " * 50, "x\ny\t" * 30 + " z", "É é " * 4]
    for _ in range(120):
        words = []
        while len(words) < draw.choice((5, 40, 200, 700)):
            stretch = [draw.choice("abc") for _ in range(draw.randint(1, draw.choice((1, 3, 12, 40))))]
            words += (stretch * draw.randint(1, 8))[:draw.randint(1, 400)]
        texts.append(" ".join(words))
    # A sequence full of squares that never repeats three times.
    texts.append(" ".join("ab"[i.bit_count() & 1] for i in range(3000)))
    return texts


@pytest.mark.parametrize("tile_words", [periodic.TILE_WORDS, 256])
def test_runs_match_plain_search(spark, texts, tile_words):
    rows = [*enumerate(texts), (5, texts[5]), (None, texts[6])]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, digest string, start long")
    got = periodic.periodic_runs(docs, tile_words=tile_words).collect()
    assert sorted((str(r.doc_id), r.text or "") for r in got) == sorted((str(i), t or "") for i, t in rows)
    for row in got:
        words = WORDS.findall(row.text or "")
        want = runs_of(words)
        assert ([tuple(r) for r in row.runs], row.collapsed_text) == (want, collapsed(words, want))


def test_longest_run_is_exact_and_first(spark):
    docs = spark.createDataFrame([(1, "a b " * 4 + "c " * 7 + "d " * 7), (2, None)], "doc_id long, text string")
    first, second = describe_runs(docs).orderBy("doc_id").collect()
    assert tuple(first)[:6] == (1, 3, 8, 7, 1, 7000)
    assert tuple(second)[:6] == (2, 0, None, None, None, None)
    assert describe_runs(docs.where(F.lit(False))).count() == 0


def test_long_text_is_cut_into_overlapping_tiles():
    found = list(periodic.tiles(1_000_000, 4096))
    for octave in range(17):
        spans = [(a, b) for a, b, first, last in found if first <= octave < last]
        assert spans[0][0] == 0 and spans[-1][1] == 1_000_000
        assert all(b[0] <= a[1] - 5 * 2 ** octave for a, b in zip(spans, spans[1:]))
