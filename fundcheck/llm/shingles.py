"""Hashes of words and of runs of words, for whole batches of texts at once."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa

from fundcheck.llm.batches import text_ends, text_offsets

#: Bytes of text in one slice: the work arrays then stay in the processor's cache.
SLICE_BYTES = 1 << 18

WORD_ENDS = b" \t\n\v\f\r"

#: Words of more bytes are hashed one by one.
LONG_WORD = 128

_BASE = np.uint64(0x9E3779B97F4A7C15)
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[ord("A"):ord("Z") + 1] += 32
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Each 64-bit value with its bits spread evenly (one to one)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return values ^ (values >> np.uint64(32))


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """``size`` powers or more of the base, and of its inverse, modulo 2**64."""
    return _powers(1 << max(18, int(size).bit_length()))


@lru_cache(2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (int(_BASE), pow(int(_BASE), -1, 1 << 64)):
        powers = np.full(size, base, np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


@dataclass
class Words:
    """The words of a batch of texts: the texts' bytes, where each word starts
    and stops there, its 64-bit hash, and the number of words before each text,
    with their total last."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    hashes: np.ndarray
    places: np.ndarray


def _hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hashes of parts of ``data``, eight bytes at a time.  Each step mixes all
    bits, so no order of letters makes different words alike."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(data) + 1, "<u8", padded, 0, (1,))
    sizes = stops - starts
    hashes = mixed(eights[starts] & _FIRST_BYTES[np.minimum(sizes, 8)] ^ sizes.astype(np.uint64) * _BASE)
    rest, done = np.flatnonzero((sizes > 8) & (sizes <= LONG_WORD)), 8
    while len(rest):
        left = np.minimum(sizes[rest] - done, 8)
        hashes[rest] = mixed(hashes[rest] * _BASE ^ eights[starts[rest] + done] & _FIRST_BYTES[left])
        done += 8
        rest = rest[sizes[rest] > done]
    for word in np.flatnonzero(sizes > LONG_WORD).tolist():
        digest = blake2b(data[starts[word]:stops[word]], digest_size=8).digest()
        hashes[word] = int.from_bytes(digest, "little")
    return hashes


def find_words(texts: pa.Array, fold_case: bool, ends: bytes = WORD_ENDS) -> Words:
    """The words of ``texts``: runs of bytes without any of the ASCII ``ends``.
    ``fold_case`` puts A-Z in lower case.  A null text has no words."""
    limits = text_ends(texts).astype(np.int64)
    size = int(limits[-1]) if len(limits) else 0
    if not size:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint8), none, none, np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    data = np.frombuffer(texts.buffers()[2], np.uint8)[int(text_offsets(texts)[0]):][:size]
    if fold_case:
        data = _FOLDED[data]
    space = np.zeros(256, bool)
    space[list(ends)] = True
    inside = np.zeros(size + 2, bool)
    inside[1:-1] = ~space[data]
    # A text's first byte starts a word even if the text before ends in one.
    joints = np.unique(limits[:-1])
    joints = joints[(joints > 0) & (joints < size)]
    first, last = inside[1:] & ~inside[:-1], ~inside[1:] & inside[:-1]
    touching = joints[inside[joints] & inside[joints + 1]]
    first[touching] = last[touching] = True
    starts, stops = np.flatnonzero(first), np.flatnonzero(last)
    places = np.concatenate([[0], np.searchsorted(starts, limits)])
    return Words(data, starts, stops, _hashes(data, starts, stops), places)


def word_hashes(texts: pa.Array, fold_case: bool) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word of ``texts``, and the number of words before
    each text, with their total last (see :func:`find_words`)."""
    words = find_words(texts, fold_case)
    return words.hashes, words.places


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` words, wherever it starts."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(words) - length + 1, np.uint64)
    for place in range(length):
        total = total * _BASE + words[place:place + len(total)]
    return mixed(total)


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values (faster than numpy's own on short arrays)."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def shingle_sets(texts: pa.Array, length: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``length`` words, A-Z
    in either case alike.  A shorter text is one run; none has an empty set."""
    words, places = word_hashes(texts, fold_case=True)
    windows, sets = window_hashes(words, length), []
    for start, stop in zip(places[:-1].tolist(), places[1:].tolist()):
        if stop - start >= length:
            sets.append(distinct(windows[start:stop - length + 1]))
        else:
            sets.append(window_hashes(words[start:stop], stop - start) ^ np.uint64(stop - start)
                        if stop > start else np.zeros(0, np.uint64))
    return sets
