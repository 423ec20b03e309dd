"""Locations on shared storage, resolved through the session's Hadoop configuration."""

import re
import uuid

from pyspark.sql import SparkSession


def qualify_location(spark: SparkSession, location: str) -> str:
    """Return a fully qualified URI, with no trailing slash, that resolves the same on all nodes."""
    fs, path = hadoop_path(spark, location)
    return fs.makeQualified(path).toString()


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the location as a literal path."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", location)


def stream_path(spark: SparkSession, location: str) -> str:
    """Convert a location to a path that a file stream source accepts.

    A single file, or a folder that doesn't exist yet, must be passed as a glob. Existing folders
    use a literal path, because a glob causes the parent to be listed on every trigger.
    """
    fs, path = hadoop_path(spark, location)
    if fs.isDirectory(path):
        return escape_glob(location)
    parent, slash, name = escape_glob(location.rstrip("/")).rpartition("/")
    return parent + slash + "{" + name.replace(",", "\\,") + "}"


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = hadoop_path(spark, location)
    return fs.exists(path)


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a small metadata folder, or an empty list if it doesn't exist."""
    fs, path = hadoop_path(spark, folder)
    if not fs.exists(path):
        return []
    # Concatenate in the JVM: one Py4J call per name takes seconds once a stream has run for weeks.
    statuses = fs.listStatus(path)
    children = _java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined = (
        _java_class(spark, "scala.Predef").genericWrapArray(children).mkString("\0")
    )
    return [child.rpartition("/")[2] for child in joined.split("\0") if child]


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, path = hadoop_path(spark, folder)
    fs.mkdirs(path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder written by this job to its final path, which must not already exist."""
    fs, path = hadoop_path(spark, target)
    fs.mkdirs(path.getParent())
    if fs.exists(path):
        raise FileExistsError(f"another job wrote {target}; run this one again")
    if not fs.rename(hadoop_path(spark, source)[1], path):
        raise OSError(f"the store refused to rename {source} to {target}")


def store_time_ns(spark: SparkSession, folder: str) -> int:
    """Return the storage system's current time, using the mtime of a temporary file in `folder`."""
    marker_path = f"{folder}/.clock-{uuid.uuid4().hex}"
    create_marker(spark, marker_path)
    fs, path = hadoop_path(spark, marker_path)
    try:
        return fs.getFileStatus(path).getModificationTime() * 1_000_000
    finally:
        fs.delete(path, False)


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file, which appears atomically on any storage system."""
    create_text(spark, location, "")


def create_text(spark: SparkSession, location: str, text: str) -> None:
    """Create a small text file, failing if it already exists."""
    fs, path = hadoop_path(spark, location)
    output = fs.create(path, False)
    try:
        output.write(text.encode())
    finally:
        output.close()


def hadoop_path(spark: SparkSession, location: str) -> tuple:
    """Return the Hadoop `FileSystem` and `Path` objects for a location."""
    path = _java_class(spark, "org.apache.hadoop.fs.Path")(str(location))
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def _java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)
