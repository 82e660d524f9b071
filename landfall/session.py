"""Session helpers: shared scratch locations and run stamps."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming progress write below it. It must
    be set by the deployment; the library never falls back to a local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # a remote session has no local context to ask
            root = None
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


@contextmanager
def removing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Remove the shuffle files of each action within as soon as it ends.

    Otherwise they stay until the driver happens to collect its garbage.
    Meant for results that are written and read again, not computed anew.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def new_run_id() -> str:
    """A fresh random run id, drawn once per job call."""
    return str(uuid.uuid4())


def load_clock(clock: datetime | None = None) -> datetime:
    """The load time stamped on rows: one value per job, whole milliseconds, UTC.

    A naive ``clock`` is taken as UTC wall time.
    """
    t = clock or datetime.now(timezone.utc)
    if t.tzinfo is None:
        t = t.replace(tzinfo=timezone.utc)
    return t.replace(microsecond=(t.microsecond // 1000) * 1000)
