"""File listing for written output folders, through the Hadoop FileSystem of the path.

Works for any file system Spark can write to (local, HDFS, object stores). Used only for the
output folders the sinks themselves just wrote.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def data_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """(full path, size in bytes) of the data files in an output folder, skipping markers such
    as _SUCCESS and hidden checksum files."""
    fs, hpath = _fs(spark, path)
    out = []
    for st in fs.listStatus(hpath):
        name = st.getPath().getName()
        if st.isFile() and not name.startswith(("_", ".")):
            out.append((st.getPath().toString(), st.getLen()))
    return sorted(out)


def remove_file(spark: SparkSession, file_path: str) -> None:
    fs, hpath = _fs(spark, file_path)
    fs.delete(hpath, False)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder and all in it; only for folders that the caller wrote in this run."""
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly inside ``path`` (none when it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())
