"""Filesystem operations that DataFrame readers and writers do not provide.

These use the Hadoop FileSystem API, so they access the same storage as Spark with the same
credentials. None of them deletes data.
"""

from contextlib import closing

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

from tallyhouse.functions.columns import to_sql_literal


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at `location`."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.exists(path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
    fs, path = _get_filesystem_and_path(spark, directory)
    if not fs.exists(path):
        return []
    # Concatenate the paths in the JVM, because fetching a long listing entry by entry over Py4J is slow.
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(path)
    )
    listing = (
        _get_java_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\n")
    )
    names = (line.rpartition("/")[2] for line in listing.split("\n") if line)
    return sorted(name for name in names if not name.startswith("."))


def get_directory_size(spark: SparkSession, directory: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, path = _get_filesystem_and_path(spark, directory)
    return fs.getContentSummary(path).getLength()


def put_marker(spark: SparkSession, file_path: str) -> None:
    """Create a marker file. It is empty, so readers never see a partial write."""
    fs, path = _get_filesystem_and_path(spark, file_path)
    fs.create(path).close()


def write_text_atomic(spark: SparkSession, file_path: str, text: str) -> None:
    """Write a short string to a hidden temporary file and rename it, so readers never see a partial write."""
    directory, _, name = file_path.rpartition("/")
    fs, temp_path = _get_filesystem_and_path(spark, f"{directory}/.{name}")
    with closing(fs.create(temp_path)) as stream:
        stream.write(text.encode())
    move(spark, f"{directory}/.{name}", file_path)


def read_text(spark: SparkSession, file_path: str) -> str:
    """Read a text file written by `write_text_atomic`."""
    fs, path = _get_filesystem_and_path(spark, file_path)
    with closing(fs.open(path)) as stream:
        return stream.readAllBytes().decode()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory within the same filesystem."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    _, target_path = _get_filesystem_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path of `location`, as Spark readers and writers resolve it."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.makeQualified(path).toString()


def location_clause(spark: SparkSession, location: str) -> str:
    """Build the SQL `LOCATION` clause for a path."""
    return f"LOCATION {to_sql_literal(qualify_path(spark, location))}"


def _get_filesystem_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _get_java_class(spark: SparkSession, class_name: str) -> JavaClass:
    return getattr(spark._jvm, class_name)
