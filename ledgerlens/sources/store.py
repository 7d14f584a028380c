"""Write-once table storage.

A stored table is a Parquet folder. It is written under a fresh sibling name
and renamed into place only after every file is committed, so a stopped run
leaves each target either complete or absent, and a target that exists is
never replaced or appended to. A table may carry its rejected rows in a
``_quarantine`` subfolder; Spark's file listing skips names starting with
``_``, so reading the table never sees them, and the single rename commits
both together.

On file systems whose rename is atomic (HDFS, local disks, most cloud
file-system layers) a target is therefore never seen half written. Attempts
that stopped before the rename leave an ``._incomplete-*`` folder behind; it
is never read and is left for the operator to remove.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

QUARANTINE = "_quarantine"


class TargetExistsError(RuntimeError):
    """Raised when a write would replace a table that is already stored."""


def _hadoop_path(spark: SparkSession, path: str):
    sc = spark.sparkContext
    jpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(sc._jsc.hadoopConfiguration()), jpath


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a committed table is stored at ``path``."""
    fs, jpath = _hadoop_path(spark, path)
    return bool(fs.exists(jpath))


def work_root(spark: SparkSession) -> str:
    """The shared folder this application may write intermediate tables to.

    It is the checkpoint folder the cluster names in ``spark.checkpoint.dir``.
    Only a local-mode session without that setting gets a fresh temporary
    folder of its own; on a cluster the setting is required, because a
    machine-local folder is not visible to every executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="ledgerlens-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def run_location(spark: SparkSession, job_name: str) -> str:
    """A fresh folder for one run of a job, under :func:`work_root`."""
    return f"{work_root(spark).rstrip('/')}/ledgerlens/{job_name}-{uuid.uuid4().hex}"


def quarantine_path(path: str) -> str:
    """Where the rejected rows of the table at ``path`` are stored."""
    return f"{path.rstrip('/')}/{QUARANTINE}"


def _move_into_place(spark: SparkSession, source, target) -> None:
    """Rename a folder, and fail if another writer has stored the target meanwhile."""
    sc = spark.sparkContext
    hadoop = sc._jvm.org.apache.hadoop.fs
    no_overwrite = sc._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    try:
        hadoop.FileContext.getFileContext(target.toUri(), sc._jsc.hadoopConfiguration()).rename(source, target, no_overwrite)
    except Py4JJavaError as error:
        if "FileAlreadyExists" in error.java_exception.getClass().getName():
            raise TargetExistsError(target.toString()) from error
        raise


@contextmanager
def _stored_once(spark: SparkSession, path: str) -> Iterator[str]:
    """A fresh folder to write to, which is renamed to ``path`` unless writing fails. Refused if ``path`` exists."""
    if table_exists(spark, path):
        raise TargetExistsError(path)
    staging = f"{path.rstrip('/')}._incomplete-{uuid.uuid4().hex}"
    yield staging
    fs, jstaging = _hadoop_path(spark, staging)
    _, jtarget = _hadoop_path(spark, path)
    fs.mkdirs(jtarget.getParent())
    _move_into_place(spark, jstaging, jtarget)


def store_table(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    quarantine: DataFrame | None = None,
    accept: Callable[[DataFrame], None] | None = None,
) -> int:
    """Store ``df`` once at ``path`` (with optional rejected rows) and return its row count.

    Raises :class:`TargetExistsError` before writing anything when ``path``
    is already stored. ``accept`` sees the written rows before anyone can read
    them at ``path``, and keeps them from it by raising. The count is read
    back from the committed files.
    """
    with _stored_once(spark, path) as staging:
        df.write.mode("errorifexists").parquet(staging)
        if quarantine is not None:
            quarantine.write.mode("errorifexists").parquet(quarantine_path(staging))
        if accept is not None:
            accept(spark.read.parquet(staging))
    return spark.read.parquet(path).count()


def store_together(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    path: str,
    quarantines: dict[str, DataFrame] | None = None,
    partition_by: dict[str, list[str]] | None = None,
) -> None:
    """Store several tables as ``{path}/{name}``, so that readers find all of them or none.

    ``quarantines`` holds the rejected rows of some tables, ``partition_by``
    the columns whose values name the folders of others.
    """
    with _stored_once(spark, path) as staging:
        for name, df in tables.items():
            df.write.mode("errorifexists").partitionBy(*(partition_by or {}).get(name, [])).parquet(f"{staging}/{name}")
        for name, df in (quarantines or {}).items():
            df.write.mode("errorifexists").parquet(quarantine_path(f"{staging}/{name}"))


def stored_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what is stored directly under ``path``, in order; none if there is no such folder."""
    fs, jpath = _hadoop_path(spark, path)
    names = [s.getPath().getName() for s in fs.listStatus(jpath)] if fs.exists(jpath) else []
    return sorted(n for n in names if "._incomplete-" not in n and not n.startswith("_"))


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Read a table stored by :func:`store_table`."""
    return spark.read.parquet(path)
