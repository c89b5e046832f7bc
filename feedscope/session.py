"""Session helpers: a configured local session and per-run work folders.

Work folders live under the shared folder the cluster names in
``spark.checkpoint.dir``, so checkpoints, landed files and written tables
survive the loss of an executor. On a cluster, a session without that
setting gets an error rather than a machine-local fallback; a local-mode
session (one machine) gets a scratch folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, app_name: str = "feedscope") -> SparkSession:
    """A local session tuned for small data: few shuffle partitions, AQE on,
    UTC time, no web UI. ``checkpoint_dir`` is set only if the session has none."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_KEY, checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not (spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared checkpoint folder of the session, from ``spark.checkpoint.dir``."""
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # Local mode runs on one machine, so a local folder is shared by all tasks.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="feedscope-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root and required:
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set: jobs that write state or tables need a "
            "shared folder that every executor can reach")
    return root.rstrip("/") if root else None


def reliable_checkpoint(df):
    """``df.checkpoint()`` into the session's shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def saved(df, job: str, partition_by=()):
    """``df`` written once as Parquet into a fresh work folder and read back.

    Cuts the plan, survives the loss of an executor, and gives later joins the
    real size of the table to choose a strategy by. The shuffle files behind it
    are deleted once it is written, so a long job holds those of one step only.
    """
    spark, path = df.sparkSession, work_dir(df.sparkSession, job)
    before = spark.conf.get(SHUFFLE_CLEANUP_KEY, None)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        df.write.partitionBy(*partition_by).parquet(path)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP_KEY)
        else:
            spark.conf.set(SHUFFLE_CLEANUP_KEY, before)
    return spark.read.schema(df.schema).parquet(path)


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/feedscope/{job}-{uuid.uuid4().hex[:12]}"


def session(checkpoint_dir: str | None = None) -> SparkSession:
    """The session a launcher configured (``spark-submit`` sets the master), or
    a local one when no master is configured."""
    from pyspark import SparkConf
    if SparkConf().contains("spark.master"):
        builder = SparkSession.builder.config("spark.sql.session.timeZone", "UTC")
        if checkpoint_dir:
            builder = builder.config(CHECKPOINT_KEY, checkpoint_dir)
        return builder.getOrCreate()
    return local_session(checkpoint_dir=checkpoint_dir)
