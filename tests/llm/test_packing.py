"""Packed sequences: nothing lost, little padding, the tokenizer's own ids."""

import itertools
import os
import random

import numpy as np
import pytest

from fundcheck.llm import packing
from fundcheck.llm.jobs import WORD_VOCABULARY


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)


def test_best_fill_matches_all_picks():
    draw = random.Random(2)
    for _ in range(300):
        counts, room = {draw.randint(1, 12): draw.randint(0, 3) for _ in range(4)}, draw.randint(0, 30)
        pick = packing.best_fill(counts, room)
        sums = (sum(n * c for n, c in zip(counts, p)) for p in itertools.product(*(range(c + 1) for c in counts.values())))
        assert all(pick[n] <= counts[n] for n in pick)
        assert sum(n * c for n, c in pick.items()) == max(s for s in sums if s <= room)


def test_windows_hold_every_token_once():
    draw = random.Random(4)
    for _ in range(200):
        window = draw.choice((8, 64, 2048))
        sizes = [draw.choice((1, window, draw.randint(1, 3 * window))) for _ in range(draw.randint(0, 60))]
        held, partial = [[] for _ in sizes], 0
        for pieces in packing.pack(sizes, window):
            total = sum(length for _, _, length in pieces)
            assert total <= window and total.bit_count() == 1
            partial += total < window
            for document, start, length in pieces:
                held[document] += range(start, start + length)
        assert [sorted(h) for h in held] == [list(range(n)) for n in sizes]
        assert partial <= window.bit_length()


def test_ids_are_those_of_the_tokenizer(vocabulary):
    from tokenizers import Tokenizer

    with open(vocabulary, encoding="utf-8") as file:
        description = file.read()
    whole, stretches = Tokenizer.from_str(description), packing.StretchIds(description)
    odd = ["İstanbul ΑΣ ΟΔΟΣ. é ́ a\x1cb \x85 <|endoftext|>x it's IT'S ''s 12½³ ǅ ŉ ſ ẞ \t\r\n 日本 👍🏽 한글", ""]
    draw = random.Random(1)
    signs = [chr(k) for k in (*range(1, 0x250), *range(0x300, 0x310), *range(0x370, 0x400), 0x2028, 0x3000, 0x1100, 0x1161)]
    for text in odd + ["".join(draw.choices(signs, k=draw.randint(1, 12))) for _ in range(3000)]:
        assert np.frombuffer(stretches.encode(text), packing.IDS).tolist() == whole.encode(text, add_special_tokens=False).ids


def test_pieces_join_to_documents(spark, vocabulary):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(vocabulary)
    texts = [None, "", "one", "Word, " * 3000, *(f"text {i} " * (i % 40) for i in range(200))]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, start long")
    pieces, windows = {}, {}
    for row in packing.pack_documents(docs, vocabulary).collect():
        pieces.setdefault(row.doc_id, []).append(row)
        windows.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for i, text in enumerate(texts):
        own = sorted(pieces[i], key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.token_ids for r in own), packing.IDS).tolist()
        assert ids == whole.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
        assert {r.doc_tokens for r in own} == {len(ids)}
    for spans in windows.values():
        ends = list(itertools.accumulate(n for _, n in sorted(spans)))
        assert [at for at, _ in sorted(spans)] == [0, *ends[:-1]] and ends[-1].bit_count() == 1
    assert packing.pack_documents(docs.limit(0), vocabulary).count() == 0
