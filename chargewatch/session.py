"""Session preparation and the shared work folder.

All jobs run with a UTC session time zone, adaptive execution on, and
Variant JSON parsing that keeps the last of repeated object keys (the
behaviour of the feeds' own JSON readers).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # rows of repeated text take many times their shuffled size in memory
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # by default 10,000 rows go to Python at once, however long their texts are
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the session settings every job relies on; returns the session."""
    for key, value in _SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach.
    Only a local-mode session without the setting gets a fresh temporary
    folder, so single-machine runs and tests work out of the box.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="chargewatch-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint root."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/chargewatch/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Later steps then read the stored rows: nothing above is computed twice, and
    a lost executor costs only its own unfinished tasks.
    """
    path = work_dir(df.sparkSession, job)
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its (Hadoop-compatible) file system."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p))


def complete_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders that match ``pattern`` and hold the marker of a finished write, in name order."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    return sorted(status.getPath().getParent().toString() for status in found)
