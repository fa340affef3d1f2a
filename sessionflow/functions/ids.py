"""Name-based (version 3) UUIDs built from MD5, as the tracker's page view ids are."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The variant digit of a version-3 UUID keeps the low two bits of the hex digit
# and sets the top bits to 10: each of 0..f maps to one of 8, 9, a, b.
HEX_DIGITS = "0123456789abcdef"
VARIANT_DIGITS = "89ab89ab89ab89ab"


def name_uuid(text: Column) -> Column:
    """Version-3 UUID of the UTF-8 bytes of ``text``: MD5, version digit 3, RFC variant."""
    h = F.md5(text)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("3"), F.substring(h, 14, 3)),
        F.concat(F.translate(F.substring(h, 17, 1), HEX_DIGITS, VARIANT_DIGITS), F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    ).alias("name_uuid")


def pageview_id(uid: Column, url: Column, created_at: Column) -> Column:
    """Id of a page view: the name UUID of uid, url and the raw event-time text joined by '+'."""
    return name_uuid(F.concat(uid, F.lit("+"), url, F.lit("+"), created_at))
