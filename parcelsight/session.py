"""Session settings and the shared storage root for written tables."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the library relies on: UTC wall clock for zoneless timestamps,
# adaptive execution so joins and shuffles are re-planned from runtime sizes, and
# a RocksDB state store so streaming state (the orders counted or awaited so far,
# with no watermark) lives on local disk rather than the executor heap,
# checkpointed as changelogs. A restarted stream keeps the provider recorded in
# its checkpoint.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "parcelsight",
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def storage_root(spark: SparkSession) -> str:
    """Folder that holds the tables, checkpoints and quarantine outputs the jobs write.

    It is the configured ``spark.checkpoint.dir`` itself, which on a cluster names
    shared storage that every executor can reach, so a later session with the same
    setting finds what an earlier one wrote. Only a local-mode session without that
    setting gets a fresh folder of its own.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write tables")
        configured = tempfile.mkdtemp(prefix="parcelsight-")
        spark.conf.set("spark.checkpoint.dir", configured)
    return configured.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path under the storage root for a table that one run needs; Spark's file
    system layer deletes it when the session's JVM ends."""
    path = f"{storage_root(spark)}/scratch/{name}-{uuid.uuid4().hex}"
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(target)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a scratch path and read back, which cuts its lineage:
    a lost executor costs no more than reading the files again."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def dataset_key(base_dir: str) -> str:
    """Short stable name for a folder of raw tables, used to keep outputs of different
    datasets apart under one storage root. A URI such as ``hdfs://...`` names the folder by
    itself; only a plain path depends on the working directory."""
    folder = base_dir.rstrip("/") if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", base_dir) else os.path.abspath(base_dir)
    return hashlib.sha1(folder.encode("utf-8")).hexdigest()[:12]
