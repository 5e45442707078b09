"""File system helpers built on the Hadoop FileSystem API, so that any cluster path works."""

import uuid
from collections.abc import Iterable

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# The write option that ``is_complete`` depends on; some clusters turn it off by default.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether Spark finished writing the directory; an interrupted write leaves no ``_SUCCESS`` marker."""
    return exists(spark, f"{path}/_SUCCESS")


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def first_parquet_file_has_columns(df: DataFrame, columns: Iterable[str]) -> bool:
    """Return whether the first input file has all ``columns`` (true if there are no files). Reads only the footer."""
    files = df._jdf.inputFiles()
    jvm = df.sparkSession._jvm
    if not len(files):
        return True
    hadoop_path = getattr(jvm, "org.apache.hadoop.fs.Path")(
        getattr(jvm, "java.net.URI")(files[0])
    )
    reader = getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    footer = reader.readFooter(df.sparkSession._jsc.hadoopConfiguration(), hadoop_path)
    return all(map(footer.getFileMetaData().getSchema().containsField, columns))


def write_new_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if the path already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def create_temp_dir(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory under ``parent``. Only that directory is deleted on application exit."""
    path = _unique_child_path(parent)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


class TempDirectory:
    """A new, uniquely named directory under ``parent``. An instance can delete only the directory it created."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = _unique_child_path(parent)
        self._system, self._location = _get_fs_and_path(spark, self.path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._system.delete(self._location, True)


def _unique_child_path(parent: str) -> str:
    return f"{parent.rstrip('/')}/partledger-{uuid.uuid4().hex}"


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
