"""Column-level helpers: ids, event time, money and weights, all built-in JVM expressions."""

from sessionflow.functions.amounts import scale_amount
from sessionflow.functions.ids import name_uuid
from sessionflow.functions.time import parse_instant_ms, ISO_INSTANT_PATTERN
from sessionflow.functions.weights import hashed_weight

__all__ = ["scale_amount", "name_uuid", "parse_instant_ms", "ISO_INSTANT_PATTERN", "hashed_weight"]
