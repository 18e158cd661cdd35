"""Session settings the lake relies on, and where it keeps checkpoints."""

from __future__ import annotations

from pyspark.sql import SparkSession

#: Times in the exports are UTC; calendar-day arithmetic must happen in UTC too.
SESSION_TIME_ZONE = "UTC"


def configure_session(spark: SparkSession) -> SparkSession:
    """Pin the runtime settings the lake's results depend on.

    Only SQL runtime settings are touched, so this is safe on a session that
    someone else created.  Adaptive execution stays on so that small dimension
    sides become broadcasts at run time (after their size is measured) and
    skewed join partitions are split.
    """
    spark.conf.set("spark.sql.session.timeZone", SESSION_TIME_ZONE)
    # A value that does not fit its target column stops a merge instead of becoming NULL.
    spark.conf.set("spark.sql.ansi.enabled", "true")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    # A merge keeps its source in memory; in many tiny partitions each would become a file of the table.
    spark.conf.set("spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true")
    return spark


def warehouse_dir(spark: SparkSession) -> str:
    """The session's warehouse folder, shared storage on a cluster."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """The cluster's checkpoint folder.

    ``spark.checkpoint.dir`` (or a directory already set on the context) wins;
    only when neither is set is ``fallback`` installed, which callers take from
    the lake's own shared root, never from a machine-local temporary folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    context = getattr(spark, "sparkContext", None) if not configured else None
    if not configured and context is not None:
        configured = context.getCheckpointDir()
    if not configured:
        configured = fallback
        if context is not None:
            context.setCheckpointDir(configured)
    return configured.rstrip("/")
