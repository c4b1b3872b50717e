"""Session helpers: building a session, locating the shared folder for written tables, and checkpoints."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(
    master: str | None = "local[*]", shuffle_partitions: int | None = None, app_name: str = "tallyframe"
) -> SparkSession:
    """A session with the settings the jobs are written for.

    AQE stays on so shuffles are coalesced and skewed joins split at run time; the UI is
    off because jobs run unattended; timestamps are read and written without a zone.
    ``master=None`` leaves the master to ``spark-submit``. ``shuffle_partitions`` is set
    only when given (or, for a local master, to the number of cores); on a cluster the
    submitted setting stays, sized so that shuffle partitions fit executor memory, and
    AQE coalesces the small ones.
    """
    builder = SparkSession.builder if master is None else SparkSession.builder.master(master)
    if shuffle_partitions is None and master is not None and master.startswith("local"):
        shuffle_partitions = os.cpu_count() or 8
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return (
        builder
        .appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", os.environ.get("TALLYFRAME_DRIVER_MEMORY", "8g"))
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    The cluster's setting is used as is. Only a local session without the setting gets
    a fresh private folder, which is then registered as its checkpoint folder.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="tallyframe-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the checkpoint folder, without what was shuffled on the way.

    Spark keeps shuffle files until the driver happens to collect its garbage, so those of
    several steps can fill the disks together. A plan takes the setting when it is made.
    """
    conf = df.sparkSession.conf
    before = conf.get(CLEANUP_SETTING, "false")
    conf.set(CLEANUP_SETTING, "true")
    try:
        return df.select("*").checkpoint()
    finally:
        conf.set(CLEANUP_SETTING, before)


def new_output_path(spark: SparkSession, name: str) -> str:
    """A path under the shared folder that no earlier run has used."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
