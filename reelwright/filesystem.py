"""File operations that PySpark does not expose, run through the Hadoop FileSystem for each path."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing

from pyspark.sql import SparkSession

# Reading Parquet footers from an object store is I/O-bound.
_MAX_CONCURRENT_FOOTER_READS = 16


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        match.getPath().toString() for match in file_system.globStatus(path) or []
    )


def list_parquet_files(
    spark: SparkSession, directory: str
) -> list[tuple[float, str, int]]:
    """Return (modification time in epoch seconds, name, footer row count) for each Parquet file in a directory."""
    file_system, path = _resolve_hadoop_path(spark, directory)
    parquet = spark._jvm.org.apache.parquet
    hadoop_conf = file_system.getConf()
    util = parquet.hadoop.util
    reader = parquet.hadoop.ParquetFileReader
    options = parquet.HadoopReadOptions

    def read_file_metadata(status) -> tuple[float, str, int]:
        file = util.HadoopInputFile.fromStatus(status, hadoop_conf)
        with closing(
            reader.open(file, options.builder(hadoop_conf, file.getPath()).build())
        ) as file_reader:
            return (
                status.getModificationTime() / 1000,
                file.getPath().getName(),
                file_reader.getRecordCount(),
            )

    with ThreadPoolExecutor(_MAX_CONCURRENT_FOOTER_READS) as pool:
        return list(
            pool.map(
                read_file_metadata,
                file_system.listStatus(path, util.HiddenFileFilter.INSTANCE),
            )
        )


def delete_on_exit(spark: SparkSession, directory: str) -> None:
    """Mark a directory for deletion at Spark shutdown. Use only for directories created by this run."""
    file_system, path = _resolve_hadoop_path(spark, directory)
    file_system.deleteOnExit(path)


def delete_directory(spark: SparkSession, directory: str) -> None:
    """Recursively delete a directory. Use only for directories created by this run."""
    file_system, path = _resolve_hadoop_path(spark, directory)
    file_system.cancelDeleteOnExit(path)
    file_system.delete(path, True)


def create_directories(spark: SparkSession, directories: Sequence[str]) -> None:
    """Create empty directories. All paths must be on the same file system."""
    file_system, _ = _resolve_hadoop_path(spark, directories[0])
    for directory in directories:
        file_system.mkdirs(spark._jvm.org.apache.hadoop.fs.Path(directory))


def write_text(spark: SparkSession, file_path: str, text: str) -> None:
    """Write a small text file."""
    file_system, path = _resolve_hadoop_path(spark, file_path)
    with closing(file_system.create(path)) as stream:
        stream.write(text.encode())
