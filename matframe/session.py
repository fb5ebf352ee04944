"""Spark session defaults for matframe jobs."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "matframe",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    UTC time and adaptive execution matter for correctness and skew
    handling; everything else is left to the cluster's configuration.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    Only when the session names none (local runs and tests) is ``fallback``
    installed; a cluster must provide a shared folder itself.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir()
    if not fallback or not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    sc.setCheckpointDir(fallback)
    return sc.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, creating a scratch one only in local mode.

    A cluster must name a shared folder in ``spark.checkpoint.dir``; only a
    local session (where every task runs on this machine) may fall back to
    a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir()
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named:
        sc.setCheckpointDir(named)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a shared folder for iterative jobs")
    import tempfile
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="matframe-checkpoint-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder, not made yet, for one run's files beside the session's checkpoints."""
    return f"{ensure_checkpoint_dir(spark)}/{name}-{uuid4().hex}"


def ship_with_tasks(module_name: str) -> None:
    """Send a module's functions to Python workers by value.

    Modules whose functions run inside tasks (``mapInPandas`` helpers) call
    this, so executors do not need the package installed to run them.
    """
    import sys
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    module = sys.modules.get(module_name)
    if module is not None and hasattr(cloudpickle, "register_pickle_by_value"):
        cloudpickle.register_pickle_by_value(module)


def materialize(df):
    """Checkpoint a DataFrame that many later plans start from.

    Caching keeps the rows but not a short plan: every DataFrame derived
    from a cached one still carries (and re-analyzes) the whole plan behind
    it.  A checkpoint replaces that plan with a scan of the stored rows.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cached = df.persist()
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out
