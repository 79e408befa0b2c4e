"""Durable outputs: the catalog tables per shop and run date, and the reject log.

``write_catalog`` partitions by ``domain_url`` and ``run_date`` and overwrites
dynamically, so a rerun of one day replaces that day's partitions only; every
partition is written once per run. ``write_rejects`` appends, partitioned by
reason. Readers pass the declared schema, so partition values come back with
their declared types, and turn the partition value of an empty string (which
Parquet paths cannot hold) back into ``''``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.sources.tables import exists

CATALOG_PARTITIONS = ["domain_url", "run_date"]

# CSV options that keep '' and null apart and keep surrounding spaces.
CSV_WRITE = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
             "escape": '"', "nullValue": "\\N", "emptyValue": '""'}
CSV_READ = {"header": "true", "escape": '"', "nullValue": "\\N", "multiLine": "true",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_catalog(df: DataFrame, path: str, run_date=None, fmt: str = "parquet") -> None:
    """Write catalog rows under ``path``; partitions of other shops and days are untouched.

    ``run_date`` (a date) is added as a column when the rows do not carry one.
    """
    if "run_date" not in df.columns:
        if run_date is None:
            raise ValueError("rows carry no run_date and none was given")
        df = df.withColumn("run_date", F.lit(run_date).cast("date"))
    # Rebalance on the partition columns: adaptive execution sizes the write tasks,
    # splitting a (shop, day) that holds a large share of the rows into several
    # tasks and merging small ones, so each folder gets few, well-sized files.
    writer = (
        df.hint("rebalance", *CATALOG_PARTITIONS).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*CATALOG_PARTITIONS)
        .format(fmt)
    )
    if fmt == "csv":
        writer = writer.options(**CSV_WRITE)
    writer.save(path)


def read_catalog(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a catalog table back with its declared schema (partition columns included)."""
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.options(**CSV_READ)
    df = reader.load(path)
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if f.name in CATALOG_PARTITIONS and isinstance(f.dataType, T.StringType):
            c = F.coalesce(c, F.lit(""))
        cols.append(c.alias(f.name))
    return df.select(*cols)


def write_rejects(rejects: DataFrame, path: str) -> None:
    """Append one run's rejects to the log under ``path``, partitioned by reason."""
    rejects.hint("rebalance", "reason").write.mode("append").partitionBy("reason").parquet(path)


def read_rejects(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The reject log under ``path``; a log that nothing was appended to has no rows."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])
