"""Session settings and the shared work folder.

Iterative jobs keep their state (rank tables per step, traces) in a folder that
every executor and the driver can reach. That folder is the session's checkpoint
directory, set by the cluster through ``spark.checkpoint.dir``; the library never
falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Keeps the state of streaming aggregations on disk instead of the executors' heap.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Has Spark delete what a query shuffled once the query is done, and not only when the driver's JVM collects garbage.
DROP_SHUFFLED = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Settings this library is tuned for; all are standard Spark options.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": STATE_STORE,
}


def builder(app_name: str = "linkweave", master: str | None = None) -> SparkSession.Builder:
    """A session builder with the recommended settings (Spark UI off for batch runs)."""
    b = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        b = b.master(master)
    for key, value in RECOMMENDED_CONF.items():
        b = b.config(key, value)
    return b


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or ``setCheckpointDir``)."""
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "no shared work folder: set spark.checkpoint.dir (or call "
            "spark.sparkContext.setCheckpointDir) to a folder all executors can reach"
        )
    return folder.rstrip("/")


def new_run_dir(spark: SparkSession, kind: str) -> str:
    """A fresh, unique folder under the work folder for one run of a job."""
    return f"{work_dir(spark)}/linkweave/{kind}-{uuid.uuid4().hex}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, checked through the Hadoop file system of ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def remove_made(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job wrote earlier in the same run."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def store_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the new folder ``path`` and read it back; what was shuffled for it is deleted at once."""
    spark = df.sparkSession
    before = spark.conf.get(DROP_SHUFFLED, "false")
    spark.conf.set(DROP_SHUFFLED, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLED, before)
    return spark.read.schema(df.schema).parquet(path)


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a few bytes of text to one file, through the Hadoop file system of ``path``."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    out = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(hpath, True)
    out.write(bytearray(text, "utf-8"))
    out.close()
