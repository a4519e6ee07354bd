"""Small file-system helpers over Hadoop's FileSystem API.

They work on any path Spark can read (local, HDFS, object stores), because
they go through the session's Hadoop configuration instead of the local disk.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists (file or folder)."""
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a plain file."""
    fs, p = _path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under folder ``path`` (empty if it does not exist)."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def data_files(spark: SparkSession, path: str) -> dict[str, str]:
    """Files that ``path`` (a file, a folder or a glob) names, and those directly under its folders.

    Each comes with a stamp of its size and time, which changes when the file does.
    As in Spark's own listing, names that start with ``_`` or ``.`` are not data.
    """
    fs, p = _path(spark, path)
    found = []
    for status in fs.globStatus(p) or []:
        found += fs.listStatus(status.getPath()) if status.isDirectory() else [status]
    kept = [f for f in found if f.isFile() and f.getPath().getName()[0] not in "_."]
    return dict(sorted((str(f.getPath()), f"{f.getLen()}-{f.getModificationTime()}") for f in kept))


def first_line(spark: SparkSession, path: str) -> str | None:
    """The first line of a UTF-8 text file, compressed or not; None if it is empty."""
    fs, p = _path(spark, path)
    jvm = spark.sparkContext._jvm
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(fs.getConf()).getCodec(p)
    stream = fs.open(p)
    try:
        text = codec.createInputStream(stream) if codec else stream
        return jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(text, "UTF-8")).readLine()
    finally:
        stream.close()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to the new path ``target``."""
    fs, p = _path(spark, source)
    if not fs.rename(p, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)):
        raise OSError(f"could not move {source} to {target}")


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file at ``path``; fails if it already exists."""
    fs, p = _path(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_marker(spark: SparkSession, path: str) -> str:
    """The text of a small file written by ``write_marker``."""
    fs, p = _path(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path a file-stream source can watch.

    File streams watch a folder or a glob. A single file is turned into a
    glob that matches exactly that file, so a stored table file can be
    replayed as a stream as well as a landing folder.
    """
    if is_file(spark, path):
        head, _, name = path.rstrip("/").rpartition("/")
        return f"{head}/{name[:-1]}[{name[-1]}]"
    return path
