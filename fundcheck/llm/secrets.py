"""Secrets in texts: known forms by pattern, unknown ones by compression.

A string near a word like ``key`` or ``credential`` is suspicious if nothing
around it explains it.  What explains it is measured with zstandard: the bytes
that the string adds to a frame primed with common identifiers and with the
text around it, against those of random characters of its kind.  Words and
names add fewer; keys do not.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate
from string import ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundcheck.llm.batches import text_slices

#: Known forms, in the order of their names in results: pattern, the group
#: whose length counts, its least length.
KINDS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),  # runs are maximal, so shorter ones need no look
}
NOVEL = "novel"

#: Words that make a string near them worth a look.
SENSITIVE = re.compile(r"(?:access|api|auth|bearer|credential|encryption|license|private|secret|signing|ssh|token)"
                       r"[\x20_-]?(?:key|token|code|id|secret)?\b|\bkey\b|\bpassw", re.IGNORECASE | re.ASCII)

#: A string of 16 or more characters with a digit in it.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{16,}", re.ASCII)

#: Names that occur in code and settings, which prime the compressor.
IDENTIFIERS = b""" access_key api_key authorization bearer client_id client_secret config connection credentials
 database default encoding environment example filename function hostname identifier localhost parameter password
 private_key public_key refresh_token request response secret_key session_id signature timestamp username version
 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 00000000000000000000000000000000
 http://www.example.com/index.html https:// .com/ .org/ 2020-01-01 2025-12-31T00:00:00 """

#: Characters between a string and a sensitive word, before or after it, that
#: still count as near.
NEAR = 40
#: Characters of text on each side that prime the compressor.
AROUND = 400
#: Share of the bytes that random characters would add, from which a string is
#: reported.  Names made of known words stay below, keys in any alphabet above.
NOVELTY = 0.8


def _added_bytes(value: str, around: str) -> int:
    """The compressed bytes that ``value`` adds to a frame which already knows
    the identifiers and ``around``."""
    import zstandard

    known = zstandard.ZstdCompressionDict(IDENTIFIERS + around.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    press = zstandard.ZstdCompressor(level=3, dict_data=known, write_content_size=False, write_checksum=False)
    return len(press.compress(value.encode())) - len(press.compress(b""))


def _alphabet(value: str) -> str:
    """The characters that ``value`` is drawn from: digits, letters of each case
    that it has (up to F if none is later) and its own other characters."""
    used = set(value)
    cases = [letters[:6] if used.isdisjoint(letters[6:]) else letters
             for letters in (ascii_lowercase, ascii_uppercase) if not used.isdisjoint(letters)]
    return "".join([digits, *cases, *sorted(used.difference(digits, ascii_lowercase, ascii_uppercase))])


@lru_cache(maxsize=1 << 14)
def _random_bytes(length: int, alphabet: str) -> int:
    """The compressed bytes that ``length`` random characters add."""
    return _added_bytes("".join(random.Random(length).choices(alphabet, k=length)), "")


def novelty(value: str, around: str) -> float:
    """The compressed bytes that ``value`` adds to what is known, as a share of
    those that a random string of its length and alphabet would add."""
    return _added_bytes(value, around) / _random_bytes(len(value), _alphabet(value))


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret, in characters, ordered by start and
    then by kind.  Novel strings never overlap a known form."""
    found = [(m.start(), m.end(), kind) for kind, (pattern, group, least) in KINDS.items()
             for m in pattern.finditer(text) if len(m[group]) >= least]
    # Known spans by start, and how far they reach up to each.
    starts = sorted(start for start, _, _ in found)
    reach = list(accumulate((end for _, end, _ in sorted(found)), max))
    words = [m.span() for m in SENSITIVE.finditer(text)]
    word_ends = [end for _, end in words]
    for m in CANDIDATE.finditer(text) if words else ():
        start, end = m.span()
        k = bisect_left(word_ends, start - NEAR)  # the first word that does not end too early
        before = bisect_left(starts, end)
        if k == len(words) or words[k][0] > end + NEAR or before and reach[before - 1] > start:
            continue
        if novelty(m[0], text[max(0, start - AROUND):start] + text[end:end + AROUND]) >= NOVELTY:
            found.append((start, end, NOVEL))
    order = [*KINDS, NOVEL]
    return sorted(found, key=lambda x: (x[0], order.index(x[2]), x[1]))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``secrets`` (structs of ``start``, ``end`` and ``kind``,
    end exclusive, in characters) of every whole text; none in a null text."""
    id_type = docs.schema[id_col].dataType.simpleString()
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])

    def batches(source: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(source, 1):
            rows = [[dict(zip(("start", "end", "kind"), x)) for x in find_secrets(t or "")]
                    for t in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(rows, pa.list_(span))], [id_col, "secrets"])

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(
        batches, f"`{id_col}` {id_type}, secrets array<struct<start:int,end:int,kind:string>>")
