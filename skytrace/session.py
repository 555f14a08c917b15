"""Session setup and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every skytrace session wants: UTC wall clock, adaptive execution
# (coalesces small shuffles, splits skewed partitions at run time) and Arrow
# batches for the few pandas UDFs.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "skytrace",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a SparkSession with skytrace's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def workspace_root(spark: SparkSession) -> str:
    """Shared folder for tables the jobs write: the session's checkpoint dir.

    On a cluster this must be shared storage named by ``spark.checkpoint.dir``.
    Only a local-mode session without one gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a shared folder before running skytrace jobs")
            root = tempfile.mkdtemp(prefix="run-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def lasting_root(spark: SparkSession) -> str:
    """Folder for tables that later applications find again.

    Spark gives each application a folder of its own below
    ``spark.checkpoint.dir``; lasting tables lie beside these.
    """
    return (spark.conf.get("spark.checkpoint.dir", None) or workspace_root(spark)).rstrip("/")


def new_workdir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the workspace for one job run."""
    return f"{workspace_root(spark)}/skytrace-{label}-{uuid.uuid4().hex[:12]}"


def stage_table(df: DataFrame, label: str, **options: str) -> DataFrame:
    """Write ``df`` once as Parquet in the workspace and return it as read back.

    Cuts the lineage: later steps that lose an executor reread this table
    instead of computing ``df`` again, and several readers share one run.
    ``options`` are those of Spark's Parquet writer.
    """
    path = new_workdir(df.sparkSession, label)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
