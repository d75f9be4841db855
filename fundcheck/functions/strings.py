"""Positional and delimited text accessors, all JVM-side built-ins.

The payment extracts carry structure inside plain strings: the transaction
code is positional and the funding account is a dot-separated path.  These
helpers keep the exact semantics the checks rely on:

* trimming removes ASCII spaces only -- tabs and no-break spaces stay;
* character ``n`` counts from 1 and is the empty string past the end;
* a segment is a part of a literal-separator split, empty when absent;
* NULL in gives NULL out, so a NULL never satisfies a test.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing ASCII spaces (0x20) only."""
    return F.trim(_col(c))


def char_at(c: Column | str, n: int) -> Column:
    """Character ``n`` (1-based) of the value; ``''`` past its end."""
    if n < 1:
        raise ValueError("character positions count from 1")
    return F.substring(_col(c), n, 1)


def last_char(c: Column | str) -> Column:
    """Final character of the value; ``''`` for the empty string."""
    return F.substring(_col(c), -1, 1)


def segment(c: Column | str, n: int, sep: str = ".") -> Column:
    """Part ``n`` (1-based) of a literal-``sep`` split; ``''`` when absent."""
    if n < 1:
        raise ValueError("segment positions count from 1")
    return F.split_part(_col(c), F.lit(sep), F.lit(n))


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)


def segments(c: Column | str, sep: str = ".") -> Column:
    """All parts of a literal-``sep`` split, trailing empty parts kept."""
    return F.split(_col(c), _regex_literal(sep), -1)


def segment_count(c: Column | str, sep: str = ".") -> Column:
    """Number of parts; a value without ``sep`` (or ``''``) has one."""
    return F.size(segments(c, sep))


def normal_payment_id(c: Column | str) -> Column:
    """Trimmed payment id without leading zeros; all zeros become ``'0'``."""
    return F.regexp_replace(trim_spaces(c), r"^0+(?=.)", "")
