"""Session helpers: checkpoint folder, written intermediates and a session builder.

Every intermediate that is read more than once (key maps, deduplicated source
rows, numbered rows) is written as Parquet under the session's checkpoint
folder and read back.  That cuts the lineage, so a lost executor never forces a
recomputation of the whole migration, and it gives the optimizer exact file
sizes for its broadcast decisions.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

# Session settings the jobs are tuned for.  Adaptive execution re-plans joins
# from runtime sizes, coalesces small shuffle partitions and splits skewed
# partitions of sort-merge joins.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "carryover",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the migration jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediates.

    Uses the folder the cluster names in ``spark.checkpoint.dir``.  Only a
    local-mode session with no such setting gets a folder of its own; on a
    cluster an unset folder is an error, because a machine-local folder would
    not be visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="carryover-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir is not set; name a folder that every executor can reach")


def lasting_dir(spark: SparkSession) -> str:
    """The shared folder for what later applications reuse; Spark gives each application its own folder inside it."""
    return spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)


def work_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/carryover/{spark.sparkContext.applicationId}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and return it read back."""
    spark = df.sparkSession
    path = work_path(spark, label)
    df.write.mode("errorifexists").parquet(path, compression="zstd")
    return spark.read.parquet(path)


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path object, as Spark itself sees them."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def create_once(spark: SparkSession, path: str) -> bool:
    """Create an empty file in one atomic step; False if it was there already, whoever made it."""
    fs, jpath = hadoop_fs(spark, path)
    fs.mkdirs(jpath.getParent())
    jvm = spark.sparkContext._jvm
    try:
        if fs.getScheme() == "file":  # Hadoop's local file system looks first and creates afterwards
            jvm.java.nio.file.Files.createFile(jvm.java.io.File(jpath.toUri().getPath()).toPath(),
                                               spark.sparkContext._gateway.new_array(jvm.java.nio.file.attribute.FileAttribute, 0))
        else:
            fs.create(jpath, False).close()
    except Py4JJavaError:
        if fs.exists(jpath):
            return False
        raise
    return True


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files in ``path`` (empty if it does not exist)."""
    fs, jpath = hadoop_fs(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isFile()) if fs.exists(jpath) else []


def write_once(build: Callable[[], DataFrame], spark: SparkSession, path: str) -> DataFrame:
    """The table under ``path`` if an earlier run finished it, else that of ``build``, written there."""
    done = [name for name in list_dirs(spark, path) if path_exists(spark, join_path(path, name, "_SUCCESS"))]
    name = done[0] if done else uuid.uuid4().hex
    if not done:
        build().write.parquet(join_path(path, name), compression="zstd")
    return spark.read.parquet(join_path(path, name))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    fs, jpath = hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def join_path(*parts: str) -> str:
    return "/".join([parts[0].rstrip("/")] + [p.strip("/") for p in parts[1:]])


__all__ = [
    "RECOMMENDED_CONF", "build_session", "checkpoint_dir", "lasting_dir", "work_path", "materialize",
    "path_exists", "create_once", "list_files", "write_once", "list_dirs", "join_path",
]
