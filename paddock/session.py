"""Session-level helpers: the shared folder for checkpoints and job state."""

from __future__ import annotations

import atexit
import tempfile
import uuid
import weakref
from contextlib import suppress

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Lineage cuts and job state live there so that every executor can read
    them after a lost task. A local-mode session without the setting gets a
    fresh temporary folder; a cluster session without it is an error, since
    a machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(folder)
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="paddock-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def scratch_path(spark: SparkSession, kind: str) -> str:
    """A new, unique path under the shared folder for one run's files."""
    return f"{shared_folder(spark)}/{kind}-{uuid.uuid4().hex[:12]}"


def fix(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared folder.

    The rows are persisted while the checkpoint is written, so they are
    computed once rather than once for the checkpoint job and again for
    writing its files; the persisted copy is released afterwards. Should an
    executor be lost meanwhile, its cached part is recomputed from lineage.
    """
    shared_folder(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


# The folders behind the tables that :func:`written` returned.
_FOLDERS: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, kind: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back.

    Like :func:`fix` it cuts the lineage, but the rows are stored compressed
    and by column, so later steps read only the columns they use. Shuffle files
    that led to the rows go at once. The folder is removed when the Python
    process ends, or earlier by :func:`discard`.
    """
    spark = df.sparkSession
    path = scratch_path(spark, kind)
    before = spark.conf.get(_SHUFFLE_CLEANUP, "false")
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, before)
    atexit.register(_remove, spark, path)
    stored = spark.read.schema(df.schema).parquet(path)
    _FOLDERS[stored] = path
    return stored


def discard(stored: DataFrame | None) -> None:
    """Delete the rows of a table that :func:`written` returned and that nothing reads any more."""
    if stored is not None and (path := _FOLDERS.pop(stored, None)):
        _remove(stored.sparkSession, path)


def _remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that :func:`written` made; a session that has ended already leaves it."""
    with suppress(Exception):
        remove_folder(spark, path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder; callers pass only folders that they wrote in the same process."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
