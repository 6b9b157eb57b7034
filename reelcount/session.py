"""Spark session set-up shared by the jobs.

All time arithmetic in this package is defined in UTC, so every job pins the
session time zone to UTC before it builds a plan.  Adaptive execution stays
on: it coalesces small shuffle partitions, turns joins into broadcast joins
only after it has measured the smaller side at run time, and splits skewed
join partitions (one customer account carries a tenth of all rentals).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "reelcount", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured for the jobs of this package.

    ``master`` is left to ``spark-submit`` when not given.  ``conf`` entries
    override the defaults, e.g. ``spark.sql.shuffle.partitions`` sized to the
    data (about 128 MB of shuffle data per partition).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> SparkSession:
    """Evaluate timestamps as UTC instants in this session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or the SparkContext's checkpoint
    folder).  The folder must be on storage every executor can reach; a lost
    executor must not take checkpointed data with it.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a shared folder")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path
