"""Reproducible attribution weights from 10 to 100, hashed instead of drawn at random.

A hash keeps the weight stable under task retries and reruns, and lets any SQL
engine with MD5 compute the same value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_WEIGHT = 10
WEIGHT_SPAN = 91


def hashed_weight(*parts: Column) -> Column:
    """10 + n mod 91, n being the first 8 hex digits of the MD5 of the parts joined by '+'."""
    pieces = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit("+"))
        pieces.append(p)
    n = F.conv(F.substring(F.md5(F.concat(*pieces)), 1, 8), 16, 10).cast("long")
    return (F.lit(MIN_WEIGHT) + F.pmod(n, F.lit(WEIGHT_SPAN))).cast("long")
