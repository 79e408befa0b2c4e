"""Written stages and plain files in the cluster's shared folder."""

from __future__ import annotations

from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession

from vitrine.session import fresh_dir


def written(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """``df`` written as Parquet under the shared checkpoint folder and read again.

    This cuts the lineage: a lost executor costs the tasks of one stage, never the
    whole job, and values that depend on how the input was split are fixed once. The
    file sizes also let Spark choose broadcast joins from what was really written.
    """
    path = fresh_dir(df.sparkSession, name)
    writer = df.write.option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder for plain files, as a URI that tasks can open with ``open_folder``."""
    path = fresh_dir(spark, name)
    return path if "://" in path or path.startswith("file:") else f"file://{path}"


def open_folder(uri: str):
    """(file system, path) of a folder URI, for byte-range reads and writes inside tasks."""
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    return arrow_fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
