"""Names, marks and copies of files on any file system that Spark reaches."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

# What Spark itself leaves behind while it writes: such files are not complete.
_UNFINISHED = ("_temporary", "_spark_metadata")


def _path(spark: SparkSession, path: str):
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names of what lies in ``folder``; none if there is no such folder."""
    fs, path = _path(spark, folder)
    return [f.getPath().getName() for f in fs.listStatus(path)] if fs.exists(path) else []


def mark(spark: SparkSession, path: str) -> None:
    """Create the empty file ``path``, at once or not at all."""
    fs, path = _path(spark, path)
    fs.create(path, False).close()


def publish(spark: SparkSession, staged: str, path: str) -> None:
    """Give the finished folder ``staged`` its final name."""
    fs, source = _path(spark, staged)
    if not fs.rename(source, _path(spark, path)[1]):
        raise OSError(f"{staged} could not be renamed to {path}")


def passed_over(spark: SparkSession, root: str) -> list[str]:
    """Full paths of the files with content under ``root`` that Spark's readers pass over.

    These are files whose own name or that of a folder above them starts with ``_`` or ``.``.
    Only hidden names are listed, so the many ordinary files cost nothing.
    """
    fs, _ = _path(spark, root)
    path, found, level = spark._jvm.org.apache.hadoop.fs.Path, [], root.rstrip("/")
    while any(True for _ in fs.globStatus(path(f"{level}/*")) or ()):
        for entry in fs.globStatus(path(f"{level}/{{_,.}}*")) or ():
            name = entry.getPath().getName()
            if name in _UNFINISHED or (name.startswith("_") and "=" in name):
                continue
            inside = fs.listFiles(entry.getPath(), True)
            while inside.hasNext():
                file = inside.next()
                if file.getLen():
                    found.append(file.getPath().toString())
        level += "/[!_.]*"
    return sorted(found)


def copy_under_visible_names(spark: SparkSession, root: str, to: str) -> list[str]:
    """Copy the files that Spark passes over from ``root`` to ``to``; returns their names under ``root``.

    Hidden parts of a name get a ``~`` in front. A file that is there already is not copied
    again, and one appears under its name only when it is complete.
    """
    fs, top = _path(spark, root)
    base = fs.makeQualified(top).toUri().getPath().rstrip("/") + "/"
    target, folder = _path(spark, to)
    target.mkdirs(folder)
    path, copied = spark._jvm.org.apache.hadoop.fs.Path, []
    for file in passed_over(spark, root):
        name = path(file).toUri().getPath().removeprefix(base)
        copied.append(name)
        visible = path(folder, re.sub(r"(^|/)([_.])", r"\1~\2", name))
        if not target.exists(visible):
            part = path(visible.getParent(), f".{visible.getName()}.part")
            spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
                fs, path(file), target, part, False, True, spark._jsc.hadoopConfiguration())
            target.rename(part, visible)
    return copied
