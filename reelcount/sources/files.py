"""File sinks: headerless CSV report folders and folder-level commits.

Spark writes a folder through its commit protocol: task output is staged
and only a committed job leaves part files and a ``_SUCCESS`` marker.  A
folder that must appear only once complete is written under a staging name
first and renamed into place afterwards, through the Hadoop file system of
the path (HDFS, object stores and local disks alike).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class OutputExists(FileExistsError):
    """The target folder already exists and is not overwritten."""


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def rename_path(spark: SparkSession, src: str, dst: str) -> None:
    """Move a folder into place; fails if ``dst`` exists."""
    fs, hsrc = _fs_path(spark, src)
    _, hdst = _fs_path(spark, dst)
    if fs.exists(hdst):
        raise OutputExists(dst)
    if not fs.mkdirs(hdst.getParent()) and not fs.exists(hdst.getParent()):
        raise OSError(f"cannot create {dst}")
    if not fs.rename(hsrc, hdst):
        raise OSError(f"cannot move {src} to {dst}")


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder."""
    fs, hpath = _fs_path(spark, path)
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def sink_csv(df: DataFrame, path: str, header: bool = False,
             mode: str = "errorifexists", **options: str) -> None:
    """Write ``df`` as a folder of CSV part files; fails if the folder exists.

    Plain CSV: no header, NULL as an empty field and an empty string quoted.
    Leading and trailing blanks are kept (names such as 'drama ' are written
    as stored).  Extra ``options`` pass through to the CSV writer.
    """
    settings = {"header": str(header).lower(), "ignoreLeadingWhiteSpace": "false",
                "ignoreTrailingWhiteSpace": "false", **options}
    df.write.mode(mode).options(**settings).csv(path)


def sink_csv_sharded(df: DataFrame, path: str, n: int = 3, header: bool = False,
                     mode: str = "errorifexists", **options: str) -> None:
    """Spread rows round-robin over ``n`` files and write them.

    Each file keeps the rows of its shard in the order ``df`` gives them;
    the files together promise no order.  With fewer than ``n`` rows some
    shards are empty and write no file.
    """
    sink_csv(df.repartition(n), path, header=header, mode=mode, **options)


def commit_folder(spark: SparkSession, write, path: str) -> None:
    """Run ``write(staging_path)`` and move the finished folder to ``path``.

    ``path`` never holds a partial result: a stopped run leaves only a
    staging folder under ``<parent>/_staging``, which readers ignore.
    """
    if path_exists(spark, path):
        raise OutputExists(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    staging = f"{parent}/_staging/{name}-{uuid.uuid4().hex}"
    write(staging)
    rename_path(spark, staging, path)


def read_csv_folder(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back a headerless CSV folder with a declared schema."""
    return (spark.read.schema(schema)
            .options(header="false", multiLine="true", ignoreLeadingWhiteSpace="false",
                     ignoreTrailingWhiteSpace="false")
            .csv(path))
