"""Helpers for directories and Parquet tables on shared cluster storage."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wreckoner.runtime import session_setting

Store = Callable[[DataFrame], DataFrame]

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_root(spark: SparkSession) -> str:
    """Return the configured shared directory. Only local sessions fall back to a temporary one."""
    root = (
        spark.conf.get(SHARED_DIR_CONF_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_DIR_CONF_KEY} to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wreckoner-"))
    return spark.sparkContext.getCheckpointDir()


def resolve_output_dir(
    spark: SparkSession, job_name: str, path: str | None = None
) -> str:
    """Return ``path`` if given, otherwise a unique output path under the shared root."""
    return (
        path.rstrip("/")
        if path
        else f"{get_shared_root(spark)}/{job_name}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary directory on shared storage and delete it on exit."""
    temp_dir = resolve_output_dir(spark, purpose)
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a function that materializes DataFrames as temporary tables on shared storage.

    Writing a table truncates lineage, so its shuffle files are freed. Tables are deleted on exit.
    """
    with scratch_folder(spark, purpose) as temp_dir:

        def materialize(frame: DataFrame) -> DataFrame:
            with session_setting(spark, _SHUFFLE_CLEANUP_CONF_KEY, "true"):
                return write_table(frame, f"{temp_dir}/{uuid.uuid4().hex}")

        yield materialize


def checkpointed(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage so it survives executor loss."""
    sc = frame.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_root(frame.sparkSession))
    return frame.checkpoint()


def write_table(
    frame: DataFrame, path: str, partition_by: str | None = None, **options: str
) -> DataFrame:
    """Write ``frame`` as Parquet, overwriting any existing table, and read the result back."""
    output_df = frame.hint("rebalance", partition_by) if partition_by else frame
    output_df.write.options(**options).parquet(path, "overwrite", partition_by)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def write_table_if_absent(
    frame: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Return the table at ``path``, first writing ``frame`` if no committed table exists there."""
    if exists(frame.sparkSession, f"{path}/_SUCCESS"):
        return frame.sparkSession.read.schema(frame.schema).parquet(path)
    return write_table(frame, path, partition_by)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_path_depth(spark: SparkSession, path: str) -> int:
    """Return the number of components in ``path``, counted from the file system root."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def list_committed_tables(spark: SparkSession, pattern: str) -> list[str]:
    """List the names of directories that match a glob and contain a ``_SUCCESS`` marker."""
    fs, marker_pattern = _resolve_hadoop_path(spark, f"{pattern}/_SUCCESS")
    return [
        status.getPath().getParent().getName()
        for status in fs.globStatus(marker_pattern)
    ]


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return the entry names in ``directory``, or an empty list if it does not exist."""
    fs, pattern = _resolve_hadoop_path(spark, f"{directory}/*")
    return [status.getPath().getName() for status in fs.globStatus(pattern)]


def ensure_dir(spark: SparkSession, path: str) -> None:
    """Create the directory at ``path`` if it is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def change_suffix(
    spark: SparkSession, directory: str, old_suffix: str, new_suffix: str
) -> None:
    """Rename the Spark part files in ``directory`` so their suffix matches their actual format."""
    fs, pattern = _resolve_hadoop_path(spark, f"{directory}/part-*{old_suffix}")
    for status in fs.globStatus(pattern):
        path = status.getPath().toString()
        if not fs.rename(
            status.getPath(),
            _resolve_hadoop_path(spark, path.removesuffix(old_suffix) + new_suffix)[1],
        ):
            raise OSError(f"could not rename {path}")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path for a URI, to support HDFS and object stores."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
