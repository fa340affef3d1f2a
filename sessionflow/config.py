"""Settings shared by the batch and streaming jobs, validated once at start.

Durations are carried as integer milliseconds, because every rule of the
session and attribution logic is an exact comparison on epoch milliseconds.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from dataclasses import dataclass, field, replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

DAY_MS = 86_400_000
MINUTE_MS = 60_000

DEFAULT_GAP_MS = 30 * MINUTE_MS
DEFAULT_LOOKBACK_MS = 30 * DAY_MS
DEFAULT_SESSION_RETENTION_MS = 31 * DAY_MS
DEFAULT_ORDER_RETENTION_MS = 30 * DAY_MS
DEFAULT_SEED = "0"

ON_ERROR_MODES = ("fail", "quarantine")


def to_ms(value: int | float | timedelta) -> int:
    """Accept a timedelta or a number of milliseconds and return whole milliseconds."""
    if isinstance(value, timedelta):
        return int(value / timedelta(milliseconds=1))
    if isinstance(value, bool) or not isinstance(value, (int, float)):
        raise TypeError(f"expected milliseconds or timedelta, got {value!r}")
    return int(value)


@dataclass(frozen=True)
class JobSettings:
    """All knobs of the session, attribution and returns jobs."""

    gap_ms: int = DEFAULT_GAP_MS
    lookback_ms: int = DEFAULT_LOOKBACK_MS
    session_retention_ms: int = DEFAULT_SESSION_RETENTION_MS
    order_retention_ms: int = DEFAULT_ORDER_RETENTION_MS
    seed: str = DEFAULT_SEED
    on_error: str = "fail"
    watermark_delay_ms: int = DEFAULT_GAP_MS
    extra: dict = field(default_factory=dict)

    def validated(self) -> "JobSettings":
        """Return self after checking every value; raise ValueError on the first bad one."""
        for name in ("gap_ms", "lookback_ms", "session_retention_ms", "order_retention_ms"):
            v = getattr(self, name)
            if not isinstance(v, int) or v <= 0:
                raise ValueError(f"{name} must be a positive number of milliseconds, got {v!r}")
        if not isinstance(self.watermark_delay_ms, int) or self.watermark_delay_ms < 0:
            raise ValueError(f"watermark_delay_ms must be >= 0, got {self.watermark_delay_ms!r}")
        if self.on_error not in ON_ERROR_MODES:
            raise ValueError(f"on_error must be one of {ON_ERROR_MODES}, got {self.on_error!r}")
        if not isinstance(self.seed, str):
            raise ValueError("seed must be a string")
        if self.session_retention_ms < self.lookback_ms:
            raise ValueError("session_retention_ms must cover the attribution lookback")
        return self

    def with_(self, **changes) -> "JobSettings":
        return replace(self, **changes).validated()


def checkpoint_folder(spark: SparkSession) -> str:
    """The shared folder that the cluster names in spark.checkpoint.dir.

    Only a local session without that setting gets a temporary folder of its own,
    which is then registered as the checkpoint folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="sessionflow-")
        spark.sparkContext.setCheckpointDir(base)
    return base


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, store it in the checkpoint folder, and read it from there from now on."""
    checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint folder for one run's tables, sinks and stream checkpoints."""
    base = checkpoint_folder(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    path = os.path.join(base, "sessionflow", f"{name}-{uuid.uuid4().hex[:12]}")
    return path


def stored(df: DataFrame, name: str = "table") -> DataFrame:
    """Compute ``df`` once, write it as Parquet below the checkpoint folder, and read that from now on.

    Readers skip the columns they don't need; the order and partitioning of the rows are lost.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
