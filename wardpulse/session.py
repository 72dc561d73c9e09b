"""SparkSession setup and configuration. Library functions accept any session and never modify it."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Static configs that can only be set at startup. The codegen cache is sized for all of a job's
# streaming queries, to avoid recompiling on each trigger.
_STARTUP_CONF = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Concurrent writers let a task skip the sort when it writes to only a few partitions.
_DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.maxConcurrentOutputFileWriters": "5",
}

# Artifact isolation gives each new session its own class loader, forcing it to recompile all code.
_SHARED_ARTIFACT_CONF = {"spark.sql.artifact.isolation.enabled": "false"}

# For local testing, where Spark's default checkpoint file commit spawns several processes. This
# disables checksums and the protection against concurrent runs sharing a checkpoint.
FAST_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


def open_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` override the library defaults."""
    builder = SparkSession.builder.appName("wardpulse").config(map=_STARTUP_CONF)
    if master:
        builder = builder.master(master)
    spark = builder.config(map=dict(settings or {})).getOrCreate()

    defaults = dict(_DEFAULT_CONF)
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key in defaults.keys() - spark.conf.getAll.keys():
        spark.conf.set(key, defaults[key])
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, in a single JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def create_isolated_session(
    spark: SparkSession,
    defaults: Mapping[str, str] | None = None,
    required: Mapping[str, str] | None = None,
) -> SparkSession:
    """Create a per-job session with a copy of ``spark``'s config, isolated from other queries.

    Values set on ``spark`` override ``defaults``, and ``required`` overrides both.
    """
    session = spark.newSession()
    merged_conf = {
        **_SHARED_ARTIFACT_CONF,
        **(defaults or {}),
        **spark.conf.getAll,
        **(required or {}),
    }
    for key, value in merged_conf.items() - session.conf.getAll.items():
        # A reused session may list application-level configs, which cannot be set on a session.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    return session


def bind_to_session(session: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind a batch or streaming DataFrame to ``session`` so it runs with that session's config."""
    view_name = f"moving_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)
