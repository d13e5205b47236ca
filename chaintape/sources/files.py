"""File operations missing from the Spark API, for any Hadoop-compatible file system."""

import uuid
from fnmatch import fnmatchcase

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``. Storage errors propagate."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that resolves the same way on every node."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def validate_overwrite_target(spark: SparkSession, folder: str, pattern: str) -> None:
    """Guard against overwriting the wrong path: all non-hidden entries must match ``pattern``."""
    names = [path.rpartition("/")[2] for path in glob_paths(spark, f"{folder}/[^_.]*")]
    if is_file(spark, folder) or not all(fnmatchcase(name, pattern) for name in names):
        raise FileExistsError(
            f"{folder} is not replaced, because it holds more than {pattern}"
        )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory within one file system."""
    fs, hadoop_path = _get_filesystem_and_path(spark, source)
    if not fs.rename(hadoop_path, _get_filesystem_and_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def move_once(spark: SparkSession, source: str, target: str) -> None:
    """Move a file, tolerating a concurrent move to the same target by another process."""
    try:
        move(spark, source, target)
    except (OSError, Py4JJavaError):
        if not exists(spark, target):
            raise


class OwnFolder:
    """A uniquely named directory that only its creator deletes, e.g. on exiting a ``with``."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self._path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        make_folder(spark, self._path)

    def __enter__(self) -> "OwnFolder":
        return self

    def __exit__(self, *_exc_info) -> None:
        self.remove()

    @property
    def path(self) -> str:
        """The directory path."""
        return self._path

    def remove(self) -> None:
        """Delete the directory recursively."""
        fs, hadoop_path = _get_filesystem_and_path(self._spark, self._path)
        fs.delete(hadoop_path, True)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
