"""Token sequences of one length, packed from documents with little padding.

A document's ids are cut wherever they fill a window; what is left of it goes
to a pool.  Windows are filled from the pool by minimum bin slack: with the
longest rest in it, the rests are picked that come closest to the window's end.
Which sums the remaining lengths can reach is kept as the bits of a number,
length by length, and followed back to how many rests of each length make the
best sum.  The same pick is repeated while its rests last.  If no pick fills a
window, a further rest is cut, so only the last rests of a pool stay behind;
they are cut at powers of two, which need no padding.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundcheck.llm.batches import text_slices
from fundcheck.llm.bpe import byte_characters

#: Tokens in a window, and the id after each document.
WINDOW = 2048
END_ID = 1

#: Tokens that a worker gathers before it packs them.
POOL_TOKENS = 4_000_000

#: Stretches of text whose ids each worker remembers; beyond them it starts anew.
REMEMBERED = 500_000

IDS = np.dtype("<u4")

#: Stretches without these characters are lower-cased and split here: they hold
#: ASCII and letters with at most one accent.  Any other stretch goes through the
#: tokenizer as a whole.
ODD = re.compile(r"[^!-~À-įı-ž]").search
PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\s\w]|_)+").findall


class StretchIds(dict):
    """Ids, as bytes, by stretch of text without blanks.  The vocabulary drops
    white space, so a text's ids are those of its stretches."""

    def __init__(self, description: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(description)
        self.tokenize = self.tokenizer.model.tokenize
        self.shown = dict(enumerate(byte_characters()))
        self.part_ids = {}

    def __missing__(self, stretch: str) -> bytes:
        if (stretch.isascii() and stretch.isprintable() or not ODD(stretch)) and "<|" not in stretch:
            ids = b"".join([self.part_ids.get(p) or self._part(p) for p in PARTS(stretch.lower())])
        else:
            ids = np.array(self.tokenizer.encode(stretch, add_special_tokens=False).ids, IDS).tobytes()
        self[stretch] = ids
        return ids

    def _part(self, part: str) -> bytes:
        shown = part if part.isascii() else part.encode().decode("latin-1").translate(self.shown)
        ids = self.part_ids[part] = array("I", [t.id for t in self.tokenize(shown)]).tobytes()
        return ids

    def encode(self, text: str) -> bytes:
        if len(self) > REMEMBERED:
            self.clear()
            self.part_ids.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def best_fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many of each length, at most ``counts``, make the largest sum up to
    ``room``."""
    reached, steps, within = 1, [], (1 << room + 1) - 1
    for length in sorted((n for n in counts if counts[n] and n <= room), reverse=True):
        steps.append((length, reached))
        left, block = min(counts[length], room // length), 1
        while left:
            block = min(block, left)
            reached |= reached << block * length & within
            left, block = left - block, 2 * block
        if reached >> room:
            break
    total, picked = reached.bit_length() - 1, {}
    for length, before in reversed(steps):
        while not before >> total & 1:
            total -= length
            picked[length] = picked.get(length, 0) + 1
    return picked


def pack(sizes: Iterable[int], window: int = WINDOW) -> Iterator[list[tuple[int, int, int]]]:
    """Windows of pieces (document, start, length) that hold each token of
    documents with ``sizes`` tokens once.  All are full, but for the last ones,
    whose lengths are powers of two."""
    rests: dict[int, list[tuple[int, int]]] = {}
    for document, size in enumerate(sizes):
        whole = size - size % window
        for start in range(0, whole, window):
            yield [(document, start, window)]
        if size > whole:
            rests.setdefault(size - whole, []).append((document, whole))
    counts = Counter({n: len(r) for n, r in rests.items()})
    total = sum(n * c for n, c in counts.items())

    def take(length: int) -> tuple[int, int, int]:
        counts[length] -= 1
        if not counts[length]:
            del counts[length]
        return (*rests[length].pop(), length)

    def cut(room: int) -> tuple[int, int, int]:
        """The first ``room`` tokens of the shortest rest that has more."""
        document, start, length = take(min(n for n in counts if n > room))
        rests.setdefault(length - room, []).append((document, start + room))
        counts[length - room] += 1
        return document, start, room

    while total >= window:
        longest = max(counts)
        counts[longest] -= 1
        pick = Counter(best_fill(counts, window - longest))
        counts[longest] += 1
        pick[longest] += 1
        room = window - sum(n * c for n, c in pick.items())
        for _ in range(1 if room else min(counts[n] // c for n, c in pick.items())):
            pieces = [take(n) for n in sorted(pick, reverse=True) for _ in range(pick[n])]
            yield pieces + ([cut(room)] if room else [])
            total -= window
    while total:
        room, pieces = 1 << total.bit_length() - 1, []
        total -= room
        while room:
            fitting = [n for n in counts if n <= room]
            pieces.append(take(max(fitting)) if fitting else cut(room))
            room -= pieces[-1][2]
        yield pieces


def pack_documents(docs: DataFrame, tokenizer_file: str, text_col: str = "text", keep: Iterable[str] = ("doc_id",),
                   window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """One row for each piece of a document in a sequence of ``window`` tokens.

    Besides the columns to ``keep``: ``start`` and ``length`` of the piece among
    the document's ids, ``token_ids`` (little-endian unsigned 32-bit integers),
    ``doc_tokens`` (its ids with the end id), ``sequence_id`` and ``offset``, the
    piece's place in its sequence.  A null text is empty and has the end id only.

    Every task packs its own documents, some millions of tokens at a time, so
    nothing is shuffled and a lost task gives the same rows again.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        description = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], IDS).tobytes()
    names = ["start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"]

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        stretches = StretchIds(description.value)
        sequence = TaskContext.get().partitionId() << 40
        rows, ids, held = [], [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            row = pa.concat_arrays(rows)
            out, places = [], []
            for pieces in pack([len(x) // 4 for x in ids], window):
                offset = 0
                for document, start, length in pieces:
                    places.append(document)
                    out.append((start, length, ids[document][4 * start:4 * (start + length)],
                                len(ids[document]) // 4, sequence, offset))
                    offset += length
                sequence += 1
            types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            for at in range(0, len(out), 10_000):
                columns = zip(*out[at:at + 10_000])
                yield pa.RecordBatch.from_arrays(
                    [row.take(pa.array(places[at:at + 10_000])), *(pa.array(c, t) for c, t in zip(columns, types))],
                    ["row", *names])

        for part in text_slices(batches, 1):
            rows.append(part.column(0))
            ids += [stretches.encode(text or "") + end for text in part.column(1).to_pylist()]
            held += sum(map(len, ids[-part.num_rows:])) // 4
            if held >= POOL_TOKENS:
                yield from flush()
                rows, ids, held = [], [], 0
        if rows:
            yield from flush()

    kept = docs.select(F.struct(*keep).alias("row"), F.col(text_col).alias("text"))
    types = f"row {kept.schema['row'].dataType.simpleString()}, start long, length long, token_ids binary, " \
            "doc_tokens long, sequence_id long, offset long"
    return kept.mapInArrow(packed, types).select("row.*", *names)
