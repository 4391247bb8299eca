"""Spark session defaults and shared scratch locations.

Jobs never pick a machine-local folder on a cluster: durable intermediate
tables, streaming checkpoints and outboxes live below the folder named by
``spark.checkpoint.dir``. Only when that setting is absent (a laptop or a test
run) does :func:`work_root` fall back to a fresh temporary folder and register
it as the checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "wearline",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults the jobs rely on."""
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
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        configured = tempfile.mkdtemp(prefix="wearline-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below :func:`work_root` for one job run."""
    path = f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    store, folder = _file_system(spark, path)
    store.mkdirs(folder)
    return path


def _file_system(spark: SparkSession, path: str):
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in whatever store ``path`` names."""
    store, folder = _file_system(spark, path)
    return store.exists(folder)


def table_path(sf_dir: str, name: str) -> str:
    return f"{sf_dir.rstrip('/')}/{name}.parquet"


def materialize(df, name: str, cached: tuple = ()):
    """Write ``df`` to a fresh table under the work root, release ``cached`` inputs, read it back.

    Used at the end of jobs that cache inputs for iterative fitting: the result keeps no
    lineage to the cached data, survives executor loss, and the cache is freed at once.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    for c in cached:
        c.unpersist()
    return spark.read.parquet(path)
