"""Spark session settings the jobs rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job assumes: UTC so dates and export timestamps do not move,
# adaptive execution for runtime coalescing and skew-join splitting.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(app_name: str = "ledgerlens", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(REQUIRED_CONF)
    conf["spark.ui.enabled"] = "false"
    # Remove checkpoint files once their DataFrames are garbage collected.
    conf["spark.cleaner.referenceTracking.cleanCheckpoints"] = "true"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A folder on shared storage for job output or lineage cuts.

    Uses ``ledgerlens.output.dir`` when set, else ``spark.checkpoint.dir``,
    else the SQL warehouse folder; all three are cluster-wide settings, never
    a machine-local temporary folder.
    """
    base = (spark.conf.get("ledgerlens.output.dir", None)
            or spark.conf.get("spark.checkpoint.dir", None)
            or spark.conf.get("spark.sql.warehouse.dir"))
    base = base.rstrip("/")
    return f"{base}/ledgerlens/{purpose}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder of the session, set from the cluster settings if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark, "checkpoints")
    sc.setCheckpointDir(folder)
    return folder
