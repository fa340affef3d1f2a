"""Clickstream sessions, order attribution and returns, as PySpark DataFrame jobs.

Every operator takes and returns DataFrames and works the same on batch and
streaming inputs where the semantics allow; the stateful stream variants live
in ``sessionflow.streaming``.
"""

__version__ = "0.1.0"
