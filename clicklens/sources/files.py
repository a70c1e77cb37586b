"""File-system helpers over the Hadoop FileSystem of the session, so the
same code works on local disks, HDFS or object stores."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when missing)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def folder_path(spark: SparkSession, path: str) -> str:
    """The folder's path without its file system, with a slash at the end."""
    fs, p = _fs(spark, path)
    return str(fs.makeQualified(p).toUri().getPath()).rstrip("/") + "/"


def relative(spark: SparkSession, folder: str, path: str) -> str:
    """The part of a file's full ``path`` below ``folder``."""
    return path.split(folder_path(spark, folder), 1)[-1]


def list_data_files(spark: SparkSession, path: str, before: datetime | None = None) -> list[str]:
    """Full paths of the visible data files under ``path``, recursively
    (below it, names starting with ``_`` or ``.`` are bookkeeping and
    skipped). With ``before``, an aware time, only files last written earlier."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    base = folder_path(spark, path)
    it = fs.listFiles(p, True)
    while it.hasNext():
        st = it.next()
        below = str(st.getPath()).split(base, 1)[-1]
        if any(name.startswith(("_", ".")) for name in below.split("/")):
            continue
        if before is not None and st.getModificationTime() >= before.timestamp() * 1000:
            continue
        out.append(str(st.getPath()))
    return sorted(out)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a scratch folder; only for those that the caller made itself."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def write_text_once(spark: SparkSession, path: str, text: str) -> bool:
    """Create ``path`` holding ``text``; False when it already exists. This is
    the commit point of the version logs.

    The text is written under another name and then renamed, so a stop never
    leaves a half-written file at ``path``."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        return False
    folder, name = path.rsplit("/", 1)
    draft = _fs(spark, f"{folder}/.{name}.{uuid.uuid4().hex}.draft")[1]
    out = fs.create(draft, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.exists(p) and fs.rename(draft, p):
        return True
    fs.delete(draft, False)
    return False


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")
