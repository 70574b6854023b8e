"""Files of any store that Spark reaches, through Hadoop's file system.

Paths may be plain or URIs (``file://``, ``hdfs://``, ``s3a://``).  A missing
path reads as absent; a store that cannot be read raises.
"""

from __future__ import annotations

from pyspark import SparkContext


def _at(path: str):
    context = SparkContext.getOrCreate()
    place = context._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(context._jsc.hadoopConfiguration()), place


def exists(path: str) -> bool:
    store, place = _at(path)
    return store.exists(place)


def is_file(path: str) -> bool:
    store, place = _at(path)
    return store.exists(place) and store.getFileStatus(place).isFile()


def names(folder: str) -> list[str]:
    """Names in a folder, sorted; none if it does not exist."""
    store, place = _at(folder)
    return sorted(x.getPath().getName() for x in store.listStatus(place)) if store.exists(place) else []


def has_parquet(folder: str) -> bool:
    """Whether a Parquet file lies anywhere below the folder."""
    store, place = _at(folder)
    if not store.exists(place):
        return False
    files = store.listFiles(place, True)
    while files.hasNext():
        if files.next().getPath().getName().endswith(".parquet"):
            return True
    return False


def create_mark(path: str) -> None:
    """Create an empty file, and its folders; raises if it exists."""
    store, place = _at(path)
    store.create(place, False).close()
