"""Column-level helpers: text positions, segments, amounts and dates."""

from fundcheck.functions.strings import (
    char_at,
    last_char,
    normal_payment_id,
    segment,
    segment_count,
    segments,
    trim_spaces,
)

__all__ = [
    "char_at",
    "last_char",
    "normal_payment_id",
    "segment",
    "segment_count",
    "segments",
    "trim_spaces",
]
