"""Small helpers over the Hadoop file system Spark is configured with."""

from __future__ import annotations

from pyspark.sql import SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names a single file rather than a folder."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def input_version(spark: SparkSession, path: str) -> str:
    """Size, number of files and last change of a table, which differ once its data do; empty if it is missing."""
    if not path_exists(spark, path):
        return ""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    content = fs.getContentSummary(p)
    return f"{content.getLength()}-{content.getFileCount()}-{fs.getFileStatus(p).getModificationTime()}"


def written_at(spark: SparkSession, path: str) -> int:
    """When the table in ``path`` was completed, in milliseconds; 0 if it is missing or incomplete."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    fs = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(done).getModificationTime() if fs.exists(done) else 0
