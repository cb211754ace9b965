"""Intermediate tables on shared storage.

Long jobs cut their lineage by writing a table and reading it back, so a lost
executor costs only the tasks of one step. The tables go to a new folder under
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tripwise.storage import new_run_folder

#: Frees a query's shuffle files as soon as the query ends, not at some later garbage collection.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffles_freed(spark: SparkSession):
    before = spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)


class Scratch:
    """Tables of one run. On leaving the ``with`` block, all but the kept ones are deleted.

    A kept table backs a returned DataFrame and stays until the owner of the
    shared folder clears it.
    """

    def __init__(self, spark: SparkSession, job: str) -> None:
        self.spark = spark
        self.folder = new_run_folder(spark, job)
        self._made: list[str] = []

    def save(self, df: DataFrame, name: str, keep: bool = False) -> DataFrame:
        """Write the rows once and return a DataFrame that reads them back."""
        path = f"{self.folder}/{name}"
        with _shuffles_freed(self.spark):
            df.write.option("compression", "zstd").parquet(path)
        if not keep:
            self._made.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Delete one table of this run that nothing reads any more."""
        path = f"{self.folder}/{name}"
        self._made.remove(path)
        hadoop_path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        files = hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        files.delete(hadoop_path, True)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_) -> None:
        for path in list(self._made):
            self.drop(path.rsplit("/", 1)[1])
