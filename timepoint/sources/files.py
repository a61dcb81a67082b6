"""File utilities built on the Hadoop FileSystem API, so that they work on any storage Spark can access."""

import uuid

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files in a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_modification_time(spark: SparkSession, path: str) -> int | None:
    """Return a file's modification time in epoch milliseconds, or None if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    statuses = fs.globStatus(hadoop_path)
    return statuses[0].getModificationTime() if statuses else None


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names directly inside ``directory``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    return sorted(path.getName() for path in paths)


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, which resolves the same way on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def make_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the contents of a small file as bytes."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small file as UTF-8 text."""
    return read_bytes(spark, path).decode()


class ManagedPath:
    """A file or directory created by this run. This module cannot delete any other path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._store, self._location = _resolve_hadoop_path(spark, path)

    def remove(self) -> None:
        """Delete the path recursively."""
        self._store.delete(self._location, True)

    def publish(self, file_name: str, path: str) -> None:
        """Atomically move ``file_name`` from this directory to ``path``, overwriting any existing file."""
        hadoop = self._spark._jvm.org.apache.hadoop.fs
        options = self._spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        file_context = hadoop.FileContext.getFileContext(
            self._store.getUri(), self._store.getConf()
        )
        file_context.rename(
            hadoop.Path(self._location, file_name), hadoop.Path(path), options
        )

    def remove_at_exit(self) -> None:
        """Create the directory now, and delete it when the application exits."""
        self._store.mkdirs(self._location)
        self._store.deleteOnExit(self._location)


def new_temp_directory(spark: SparkSession, parent: str, prefix: str) -> ManagedPath:
    """Return a unique, randomly named directory path. The directory is not created until the first write."""
    return ManagedPath(spark, f"{parent.rstrip('/')}/{prefix}{uuid.uuid4().hex}")


def create_binary_file(spark: SparkSession, path: str, content: bytes) -> ManagedPath:
    """Atomically create a small file. Raise ``FileExistsError`` if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was created by another writer")
    return ManagedPath(spark, path)


def create_text_file(spark: SparkSession, path: str, text: str) -> ManagedPath:
    """Create a UTF-8 text file with ``create_binary_file``."""
    return create_binary_file(spark, path, text.encode())
