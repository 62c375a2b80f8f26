"""File and folder operations on the Hadoop file system that Spark is configured to use."""

import posixpath
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def _path(spark: SparkSession, location: str):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = _path(spark, location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the scheme, as required by the catalog."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.exists(path)


def list_visible_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, excluding the hidden ones that Spark readers skip."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    entries = file_system.listStatus(path) if file_system.exists(path) else []
    return sorted(
        name for entry in entries if (name := entry.getPath().getName())[0] not in "._"
    )


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, path = _get_filesystem_and_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, location: str, text: str) -> None:
    """Create a UTF-8 file; see :func:`create_binary_file`."""
    create_binary_file(spark, location, text.encode())


def create_binary_file(spark: SparkSession, location: str, content: bytes) -> None:
    """Create a file atomically. Raises ``FileExistsError`` if it already exists."""
    file_system, path = _get_filesystem_and_path(spark, location)
    temp_path = _path(spark, f"{posixpath.dirname(location)}/.{uuid.uuid4().hex}.tmp")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if file_system.exists(path) or not file_system.rename(temp_path, path):
        file_system.delete(temp_path, False)
        raise (
            FileExistsError(location)
            if file_system.exists(path)
            else OSError(f"cannot create {location}")
        )


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Create or overwrite a small UTF-8 file."""
    file_system, path = _get_filesystem_and_path(spark, location)
    stream = file_system.create(path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def move_once(
    spark: SparkSession, source: str, target: str, source_is_reused: bool = False
) -> None:
    """Move a file or folder idempotently, treating an existing target as a completed move.

    Set ``source_is_reused`` if the source path may be reused. The check and move are then atomic, at a higher cost.
    """
    (file_system, target_path), source_path = _get_filesystem_and_path(
        spark, target
    ), _path(spark, source)
    if file_system.exists(target_path):
        return
    if not file_system.exists(target_path.getParent()):
        file_system.mkdirs(target_path.getParent())
    try:
        if source_is_reused:
            file_context_cls = getattr(spark._jvm, "org.apache.hadoop.fs.FileContext")
            rename_option_cls = getattr(
                spark._jvm, "org.apache.hadoop.fs.Options$Rename"
            )
            empty_options = spark.sparkContext._gateway.new_array(rename_option_cls, 0)
            file_context_cls.getFileContext(
                file_system.getUri(), file_system.getConf()
            ).rename(source_path, target_path, empty_options)
        elif not file_system.rename(source_path, target_path):
            raise OSError(f"cannot move {source} to {target}")
    except (OSError, Py4JJavaError):
        if not file_system.exists(target_path):
            raise


def remove(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder created by the caller."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    file_system.delete(path, True)


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer without unused _SUCCESS markers or dictionary encoding of high-cardinality timestamps."""
    timestamp_columns = [
        name for name, data_type in df.dtypes if data_type == "timestamp_ntz"
    ]
    writer = df.write.format("parquet").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    return writer.options(
        **{f"parquet.enable.dictionary#{name}": False for name in timestamp_columns}
    )


class TemporaryFolder:
    """A randomly named folder under ``parent`` that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        self.location = f"{parent.rstrip('/')}/tripmart_{uuid.uuid4().hex}"
        self._file_system, self._path = _get_filesystem_and_path(spark, self.location)
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)
