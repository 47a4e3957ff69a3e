"""Session-level helpers: the shared work folder and lineage cuts.

Iterative jobs (graph frontiers, power iterations) and jobs that publish tables
need a folder that every executor can reach. The library uses the folder the
cluster names in ``spark.checkpoint.dir``; only a single-machine (``local``)
session without one gets a temporary folder, and any other session fails.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Bumped when the layout of tables written under the work folder changes, so a
# resumed job never picks up folders written by an incompatible version.
LAYOUT_VERSION = "v1"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises ``RuntimeError`` when the session has none; set it when building
    the session (``.config("spark.checkpoint.dir", ...)``).
    """
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:  # Spark Connect sessions have no SparkContext
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            try:
                spark.sparkContext.setCheckpointDir(root)
            except Exception:
                pass
    if not root and spark.conf.get("spark.master", "").startswith("local"):
        # A single-machine session has no cluster-wide folder; its own
        # temporary folder is shared by every task of the session.
        root = tempfile.mkdtemp(prefix="matrixframe-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; iterative and publishing jobs need "
            "a folder shared by all executors"
        )
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, *identity: str) -> str:
    """A stable folder for a job's outputs under the folder named by ``spark.checkpoint.dir``.

    The same job over the same inputs maps to the same folder, also in another
    session, so a rerun resumes or finds the finished result instead of
    starting over. A local session that names no folder has one of its own.
    """
    digest = hashlib.sha1("\x00".join(identity).encode()).hexdigest()[:16]
    # Spark's own checkpoints lie in a new subfolder for each session.
    root = (spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)).rstrip("/")
    return f"{root}/matrixframe/{LAYOUT_VERSION}/{job}/{digest}"


def scratch_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of an iterative job."""
    return f"{checkpoint_root(spark)}/matrixframe/{LAYOUT_VERSION}/scratch/{job}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and return it with a short plan.

    Reliable checkpoints survive the loss of executors, unlike cached or
    locally checkpointed data.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stage_table(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and return it read back.

    The written copy survives lost executors, later plans start from it, and
    its size on disk is the estimate Spark plans with. Each call writes a new
    folder; expire the ``scratch`` folders along with other old checkpoints.
    """
    path = f"{scratch_folder(df.sparkSession, job)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def folder_state(spark: SparkSession, path: str) -> str:
    """Names, sizes and times of the files in a folder of tables; it differs once a table has changed."""
    fs, p = _fs_path(spark, path)
    found, files = [], fs.listFiles(p, True)
    while files.hasNext():
        status = files.next()
        found.append(f"{status.getPath().toUri().getPath()} {status.getLen()} {status.getModificationTime()}")
    return "\n".join(sorted(found))


def list_files(spark: SparkSession, path: str) -> list[tuple[str, str, int, int]]:
    """Name, path, size and time of change (in milliseconds) of the files that lie directly in a folder."""
    fs, p = _fs_path(spark, path)
    return [
        (status.getPath().getName(), status.getPath().toString(), status.getLen(), status.getModificationTime())
        for status in fs.listStatus(p) if status.isFile()
    ]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (replacing one that exists)."""
    fs, p = _fs_path(spark, path)
    fs.create(p, True).close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; empty when it does not exist."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [status.getPath().getName() for status in fs.listStatus(p)]


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (never call it on caller-given paths)."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
