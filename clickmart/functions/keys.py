"""Surrogate keys of the star schema."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LOW_63_BITS = (1 << 63) - 1


def hash_key(text: Column) -> Column:
    """Non-negative 64-bit key of a text.

    The first 16 hex digits of the MD5 of the UTF-8 bytes, read as an unsigned
    64-bit number with its top bit cleared. Null text gives a null key. MD5 is
    stable across engines and versions, so keys can be recomputed anywhere.
    """
    signed = F.conv(F.substring(F.md5(text), 1, 16), 16, -10).cast("long")
    return signed.bitwiseAND(F.lit(_LOW_63_BITS))


def joined_key(*parts: Column, null_as_empty: bool = False) -> Column:
    """Key of the parts joined by '|'.

    With null_as_empty, a null part counts as ''; otherwise any null part
    makes the key null.
    """
    cols = [p.cast("string") for p in parts]
    if null_as_empty:
        cols = [F.coalesce(p, F.lit("")) for p in cols]
    pieces: list[Column] = []
    for i, p in enumerate(cols):
        if i:
            pieces.append(F.lit("|"))
        pieces.append(p)
    return hash_key(F.concat(*pieces))
