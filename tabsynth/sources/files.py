"""Listing of files in any store that Spark can reach."""

from __future__ import annotations

from pyspark.sql import SparkSession


def listing(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Name, size and modification time of a file or of a folder's entries; empty if there is no such path."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if not store.exists(target):
        return []
    return sorted((s.getPath().getName(), s.getLen(), s.getModificationTime()) for s in store.listStatus(target))
