"""Session helpers: building a session for scripts and tests, and locating
the shared checkpoint folder that iterative jobs use to cut lineage."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "mlweave",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    On a cluster, pass the master the cluster manager expects and leave
    ``shuffle_partitions`` unset so adaptive execution sizes the shuffles.
    """
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``, if any."""
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir
    return spark.sparkContext.getCheckpointDir()


def use_configured_checkpoint_dir(spark: SparkSession) -> str | None:
    """Point iterative estimators (ALS, LDA) at the shared checkpoint folder
    named by ``spark.checkpoint.dir``, when one is named; never invent one."""
    existing = checkpoint_dir(spark)
    if existing and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(existing)
    return existing


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Use the shared checkpoint folder the session names.  Only a local
    session without one (a laptop run or a test) gets a private folder under
    the temp directory; a cluster session without one is an error, since a
    machine-local folder is not visible to other executors."""
    existing = checkpoint_dir(spark)
    if existing:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(existing)
        return existing
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder")
    local = tempfile.mkdtemp(prefix="mlweave-ckpt-")
    spark.sparkContext.setCheckpointDir(local)
    return local
