"""Collocations against plain counts, on texts made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fundcheck.llm import phrases


def strongest(rows, longest, least, listed):
    counts, totals = {}, Counter()
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            own.update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    found = []
    for lang, own in counts.items():
        often = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and a >= often[p[i:j]]}
        scored = []
        for p, a in often.items():
            if p not in inside:
                score, cut = min((1000 * a * totals[lang] // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), own[p[:cut]], own[p[cut:]]))
        found += [(lang, rank, p.decode(), -a, l, r, totals[lang], -score)
                  for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:listed], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(3)
    stretches = [["new", "York", "city"], ["the"], ["a"], ["of", "the"], ["Éa"], ["éa"], ["x", "x", "x"],
                 ["one", "two", "three", "four", "five", "six"]]
    rows = [("en", None), ("en", ""), ("fr", " . "), ("de", "alone")]
    for _ in range(300):
        words = []
        for _ in range(draw.randint(0, 120)):
            words += draw.choice([*stretches, [f"r{draw.randint(0, 400)}"]])
            if draw.random() < .1:
                words[-1] += draw.choice(".,;\n!")
        rows.append((draw.choice(["en", "fr", None, "und"]), draw.choice([" ", "  ", "\t"]).join(words)))
    return rows


@pytest.mark.parametrize("longest, least, listed", [(5, 10, 2000), (5, 3, 20), (2, 5, 50), (3, 2, 2000)])
def test_collocations_match_plain_counts(spark, rows, longest, least, listed):
    docs = spark.createDataFrame([(*r, 0, 0) for r in rows], "lang string, text string, n long, words long")
    got = phrases.collocations(docs, longest=longest, least=least, listed=listed)
    want = strongest(rows, longest, least, listed)
    assert want and sorted(map(tuple, got.collect())) == want


def test_texts_are_cut_where_three_words_are_rare():
    shard = phrases.Shard(pa.record_batch({"lang": ["en"], "text": ["a b c d"]}))
    a, b, c, d = shard.ids

    def bits(*numbers):
        out = np.zeros(phrases.BITMAP_BITS // 8, np.uint8)
        for number in numbers:
            place = int(phrases.phrase_numbers([np.array([x]) for x in number])[0]) & (phrases.BITMAP_BITS - 1)
            out[place >> 3] |= 1 << (place & 7)
        return out

    frequent = [bits([a], [b], [c], [d]), bits([a, b], [b, c], [c, d]), bits([a, b, c])]
    for known, want in (2, [0, a, b, c, d, 0]), (3, [0, a, b, c, 0]):
        text, ids = shard.joined(frequent[:known])
        assert [ids[x - 1] if x else 0 for x in text] == want


@pytest.mark.parametrize("between, counted", [(" ", [20]), (" . ", [0, 100])])
def test_phrases_of_common_words_are_counted_only_if_rarer_ones_are_too_few(spark, monkeypatch, between, counted):
    draw = random.Random(5)
    rows = [("en", " . ".join(f"left{i}{between}right{i} . " + " . ".join(
        f"common{draw.randint(0, 9)} common{draw.randint(0, 9)}" for _ in range(100)) for i in range(20))) for _ in range(40)]
    kept = []
    monkeypatch.setattr(phrases, "saved", lambda df, save=phrases.saved: kept.append(save(df)) or kept[-1])
    got = phrases.collocations(spark.createDataFrame(rows, "lang string, text string"), least=10, listed=5)
    assert sorted(map(tuple, got.collect())) == strongest(rows, 5, 10, 5)
    assert [df.count() for df in kept if "inside" in df.columns] == counted


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
