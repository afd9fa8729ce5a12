"""Folders on whichever file system Spark reads and writes."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), location


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    files, location = _located(spark, path)
    return files.exists(location)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """The names of the folders right under ``path``; none if it is missing."""
    files, location = _located(spark, path)
    if not files.exists(location):
        return []
    return [found.getPath().getName() for found in files.listStatus(location) if found.isDirectory()]


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder; callers name only folders they made in the same run."""
    files, location = _located(spark, path)
    files.delete(location, True)
