"""Small file-system operations on the cluster's storage (HDFS, object stores, local).

PySpark has no public file-system API, so these go through the Hadoop
``FileSystem`` of the session, which is what every Spark reader and writer
uses. They only touch metadata (exists, rename, list, small text files); data
always moves through Spark jobs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs_path(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, p = _fs_path(spark, src)
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(dst)
    parent = target.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(p, target):
        raise OSError(f"could not rename {src} to {dst}")


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same run (staging, trash)."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder (empty if it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified URI of a path, as Spark records table locations."""
    fs, p = _fs_path(spark, path)
    return str(fs.makeQualified(p).toString())


def list_with_times(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """(name, modification time in ms) of the entries directly inside a folder."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [(s.getPath().getName(), int(s.getModificationTime())) for s in fs.listStatus(p)]


def data_files(spark: SparkSession, path: str) -> tuple[int, int]:
    """Number and total bytes of the data files directly inside a folder."""
    fs, p = _fs_path(spark, path)
    sizes = [int(s.getLen()) for s in fs.listStatus(p) if s.isFile() and s.getPath().getName()[0] not in "._"]
    return len(sizes), sum(sizes)
