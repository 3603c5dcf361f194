"""File utilities for any Hadoop-compatible file system available to the Spark session."""

import json
from codecs import BOM_UTF8
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_MAX_CONCURRENT_FILES = 8


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_first_lines(spark: SparkSession, paths: list[str]) -> list[bytes | None]:
    """Return the first line of each plain or compressed file without its BOM, or None if empty."""
    # Resolving a JVM class takes several Py4J calls, so do it once for all files.
    hadoop = spark._jvm.org.apache.hadoop
    conf = spark._jsc.hadoopConfiguration()
    path_cls = hadoop.fs.Path
    text_cls = hadoop.io.Text
    line_reader_cls = hadoop.util.LineReader
    open_file = (
        spark._jvm.org.apache.spark.sql.execution.datasources.CodecStreams.createInputStream
    )

    def read_first_line(path: str) -> bytes | None:
        hadoop_path, line = path_cls(path), text_cls()
        if hadoop_path.getFileSystem(conf).getFileStatus(hadoop_path).getLen() == 0:
            return None
        with closing(open_file(conf, hadoop_path)) as stream:
            has_newline = line_reader_cls(stream).readLine(line) > line.getLength()
        line_bytes = bytes(line.copyBytes()).removeprefix(BOM_UTF8)
        return line_bytes if line_bytes or has_newline else None

    with ThreadPoolExecutor(_MAX_CONCURRENT_FILES) as pool:
        return list(pool.map(read_first_line, paths))


def change_suffixes(
    spark: SparkSession, folder: str, old_suffix: str, new_suffix: str
) -> None:
    """Rename this run's output files in a folder so their suffix matches their actual format."""
    fs, _ = _get_fs_and_path(spark, folder)
    for name in list_names(spark, folder):
        if name.endswith(old_suffix):
            _, source = _get_fs_and_path(spark, f"{folder}/{name}")
            _, target = _get_fs_and_path(
                spark, f"{folder}/{name.removesuffix(old_suffix)}{new_suffix}"
            )
            if not fs.rename(source, target):
                raise OSError(f"could not rename {folder}/{name}")


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder created by this run."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small JSON file, such as a commit marker."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(json.dumps(value, indent=2).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a value stored by ``write_json``. An empty file (incomplete write) counts as missing."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path) or fs.getFileStatus(hadoop_path).getLen() == 0:
        raise FileNotFoundError(path)
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())
