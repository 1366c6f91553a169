"""Session settings and shared storage locations.

`build_session` makes a session with the settings the jobs are tuned for:
adaptive execution with skew-join splitting, UTC time and no web UI.  On a
cluster, pass the cluster's master and let the operators find the shared
folder for intermediate tables through `spark.checkpoint.dir`.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

RUNTIME_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Duplicate keys in a decoded JSON object keep the last value, as JSON
    # readers in most languages do.
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    # Model-sized pandas tables (coefficients) reach Spark through Arrow.
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "aspectra",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false")
    for key, value in RUNTIME_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_settings(spark)
    return spark


def apply_runtime_settings(spark: SparkSession) -> None:
    """Set the SQL settings the operators rely on (all are runtime settings)."""
    for key, value in RUNTIME_SETTINGS.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate and output tables.

    It is the cluster's `spark.checkpoint.dir`.  Only when that is unset and
    Spark runs in local mode is a fresh local folder made and registered as
    the checkpoint folder, since then every task runs on this machine.
    """
    conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    sc_dir = spark.sparkContext.getCheckpointDir()
    if conf_dir:
        if not sc_dir:
            spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    if sc_dir:
        # getCheckpointDir appends a per-application folder; use its parent.
        return sc_dir.rstrip("/").rsplit("/", 1)[0]
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    local = tempfile.mkdtemp(prefix="aspectra-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the shared folder."""
    return os.path.join(shared_dir(spark), "aspectra-out", f"{name}-{uuid.uuid4().hex[:12]}")
