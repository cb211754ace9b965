"""Shared working folders for outputs, models and streaming checkpoints.

Jobs that write files take a folder under the cluster's shared checkpoint
folder, named by the ``spark.checkpoint.dir`` setting of the session, so
that every executor and a restarted driver see the same files. Each run gets
a new, uniquely named sub-folder; nothing existing is ever overwritten.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Read from ``spark.checkpoint.dir``, or from the checkpoint folder set on
    the Spark context. When neither is set, a session running in local mode
    (one machine, so any folder is shared) gets a new temporary folder as its
    checkpoint folder; any other session raises, since a machine-local folder
    would not be visible to the other nodes of a cluster.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder on shared storage; "
                "jobs keep their outputs, models and stream checkpoints there"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tripwise-"))
        folder = spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder path ``<shared>/tripwise/<job>-<uuid>`` (not yet created)."""
    return f"{shared_folder(spark)}/tripwise/{job}-{uuid.uuid4().hex}"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when the path exists, on any Hadoop-compatible file system."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new text file on any Hadoop-compatible file system."""
    fs, hpath = _fs_and_path(spark, path)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def count_data_files(spark: SparkSession, folder: str, suffix: str = "") -> int:
    """Number of visible data files (not starting with '_' or '.') in a folder."""
    fs, hpath = _fs_and_path(spark, folder)
    n = 0
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(("_", ".")) and name.endswith(suffix):
            n += 1
    return n


def file_glob(path: str) -> str:
    """A glob that matches exactly one file, for sources that need a pattern.

    File stream sources take a folder or a pattern; ``.../trips.parquet``
    becomes ``.../trips.parque[t]``.
    """
    if not path or path.endswith("/"):
        return path
    return f"{path[:-1]}[{path[-1]}]"
