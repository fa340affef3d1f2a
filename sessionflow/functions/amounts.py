"""Money arriving as whole ten-thousandths, turned into exact decimal(18,4) amounts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from sessionflow.schemas import MONEY

_TEN_THOUSANDTH = Decimal("0.0001")


def scale_amount(raw: Column) -> Column:
    """raw / 10,000 to 4 places; null when raw is null or the quotient overflows decimal(18,4)."""
    return (raw.cast("decimal(38,0)") * F.lit(_TEN_THOUSANDTH)).try_cast(MONEY)
