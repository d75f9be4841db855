"""Byte-level BPE over Arrow batches: encoding with offsets, exact decoding.

The vocabulary is a rank file: one token per line, base64 of its bytes and its
rank, which is also its id and its merge priority.  Ids come from ``tiktoken``,
which merges the bytes of every word by these ranks.  Offsets need the
``tokenizers`` library.  It works on characters, so every byte has a printable
stand-in character (:func:`byte_characters`); a token is the string of its bytes'
stand-ins.

Decoding maps each id back to its bytes and joins them.  A character of
several bytes may be split over tokens, so only the joined bytes are valid
UTF-8, never the single tokens.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundcheck.llm.batches import text_slices

#: The split pattern that rank files of this family are made for.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters of white space in a row from which on they are encoded apart from
#: their text: ``tiktoken`` fails where the split pattern has to go back in a
#: million of them.
LONG_BLANK = 100_000

#: Bytes of text, or of ids, in one slice: as single words they take ten times
#: the memory.
SLICE_BYTES = 1 << 19

IDS_TYPE = np.dtype("<u4")


@lru_cache(1)
def byte_characters() -> tuple[str, ...]:
    """The stand-in character of each byte: itself where it prints in Latin-1,
    else the next free character from U+0100 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173]
    hidden = {b: chr(256 + i) for i, b in enumerate(sorted(set(range(256)) - set(shown)))}
    return tuple(hidden.get(b, chr(b)) for b in range(256))


def read_ranks(path: str) -> dict[bytes, int]:
    """The rank file at ``path``, which only Spark's driver needs to reach."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def build_tokenizer(ranks: dict[bytes, int]) -> str:
    """The ``tokenizers`` description (JSON) of a rank vocabulary.

    Every way to split a token into two other tokens is a merge, in order of
    the token's rank.  Of several splits the one with the longer left part
    comes first, so that in a run of repeated characters the leftmost pair
    merges first.
    """
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    shown = byte_characters()
    name = {token: "".join(shown[b] for b in token) for token in ranks}
    merges = []
    for token in sorted(ranks, key=ranks.__getitem__):
        merges += [(name[token[:i]], name[token[i:]]) for i in range(len(token) - 1, 0, -1)
                   if token[:i] in ranks and token[i:] in ranks]
    tokenizer = Tokenizer(models.BPE({name[t]: r for t, r in ranks.items()}, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
        pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    return tokenizer.to_str()


@lru_cache(2)
def _tokenizer(description: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(description)


def rank_encoding(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
    """The ``tiktoken`` encoding of a rank vocabulary."""
    from tiktoken import Encoding

    return Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


@lru_cache(1)
def _long_blanks():
    import regex

    return regex.compile(rf"((?<!\s)\s{{{LONG_BLANK},}}(?!\S))")


def text_ids(text: str, encoding: Broadcast, blanks: Broadcast) -> bytes:
    """The ids of a whole text.  Long runs of white space, each a single match of
    the split pattern, are encoded with ``blanks``."""
    parts = _long_blanks().split(text) if len(text) >= LONG_BLANK else [text]
    return b"".join(np.array((blanks if i % 2 else encoding).value.encode_ordinary(part), IDS_TYPE).tobytes()
                    for i, part in enumerate(parts))


def encode(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text",
           offsets: bool = False, decoded: bool = False) -> DataFrame:
    """``id_col``, ``n_tokens`` and ``token_ids`` (little-endian unsigned
    32-bit integers) of every whole text; a null text is an empty one.

    With ``offsets``, ``starts`` and ``ends`` give each token's span in
    characters of the text; tokens that share a split character all span it.
    With ``decoded``, the ids are decoded again as in :func:`decode`, by the same
    workers.
    """
    share = docs.sparkSession.sparkContext.broadcast
    if offsets:
        description = share(build_tokenizer(ranks))
    else:
        encoding, blanks = share(rank_encoding(ranks)), share(rank_encoding(ranks, r"\s+"))
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, n_tokens long, token_ids binary"
    names = [id_col, "n_tokens", "token_ids"]
    if offsets:
        schema, names = f"{schema}, starts array<int>, ends array<int>", [*names, "starts", "ends"]

    def batches(source: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(source, 1, SLICE_BYTES):
            texts = [t or "" for t in part.column(1).to_pylist()]
            if offsets:
                encodings = _tokenizer(description.value).encode_batch(texts, add_special_tokens=False)
                ids = [np.array(e.ids, IDS_TYPE).tobytes() for e in encodings]
            else:
                ids = [text_ids(t, encoding, blanks) for t in texts]
            out = [part.column(0), pa.array([len(x) // IDS_TYPE.itemsize for x in ids], pa.int64()),
                   pa.array(ids, pa.binary())]
            if offsets:
                out += [pa.array([[o[end] for o in e.offsets] for e in encodings], pa.list_(pa.int32()))
                        for end in (0, 1)]
            yield pa.RecordBatch.from_arrays(out, names)

    texts = docs.select(F.col(id_col), F.col(text_col))
    if not decoded:
        return texts.mapInArrow(batches, schema)
    back = _decoder(docs, ranks, 2)
    return texts.mapInArrow(lambda source: back(batches(source)), f"{schema}, decoded binary")


def _decoder(docs: DataFrame, ranks: dict[bytes, int], at: int):
    """A function that adds to Arrow batches the joined bytes of the ids in
    column ``at``."""
    table = docs.sparkSession.sparkContext.broadcast({rank: token for token, rank in ranks.items()})

    def batches(source: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = table.value.__getitem__
        for part in text_slices(source, at, SLICE_BYTES):
            joined = [b"".join(map(token, np.frombuffer(ids or b"", IDS_TYPE).tolist()))
                      for ids in part.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(joined, pa.binary())],
                                             [*part.schema.names, "decoded"])

    return batches


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids_col: str = "token_ids") -> DataFrame:
    """``encoded`` with ``decoded``: the joined bytes of each row's ids."""
    from pyspark.sql.types import BinaryType, StructType

    batches = _decoder(encoded, ranks, encoded.columns.index(ids_col))
    return encoded.mapInArrow(batches, StructType([*encoded.schema.fields]).add("decoded", BinaryType()))
