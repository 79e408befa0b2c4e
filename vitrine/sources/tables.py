"""Reading the stored tables with their declared schemas.

Every read passes an explicit schema. Parquet files whose columns or types
differ make the job fail instead of being coerced: ``read_table`` compares each
new file's own schema with the declared one before it reads.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine import schemas
from vitrine.functions import urls
from vitrine.session import checkpoint_dir


class SchemaMismatch(ValueError):
    """A stored table does not have its declared columns and types."""


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a stored table is a folder of files, in any store that Spark reads."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(found).isDirectory()


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in any store that Spark reads."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found)


CHECKED_FILES = "path string, length long, modificationTime timestamp, shape string"
_checked: dict = {}  # tables this session has checked, with their state at the time


def check_schema(spark: SparkSession, path: str, declared: T.StructType) -> None:
    """Fail unless every file under ``path`` has the declared columns and types.

    Each file is checked by itself, so that one lacking a column is not covered by the others.
    Checked files are remembered in a list under the checkpoint folder: later reads, in this session or
    another, only open the footers of new and changed files.
    """
    state = (spark.sparkContext.applicationId, file_state(spark, path))
    shape = repr(_shape(declared))
    if _checked.get((path, shape)) == state:
        return
    manifest = f"{checkpoint_dir(spark).rstrip('/')}/vitrine-checked-files"
    known = spark.read.schema(CHECKED_FILES).parquet(manifest) if exists(spark, manifest) else spark.createDataFrame([], CHECKED_FILES)
    # Only names, sizes and times of the files are read here, not their content.
    files = spark.read.format("binaryFile").load(path).select("path", "length", "modificationTime").withColumn("shape", F.lit(shape))
    new = files.join(known, files.columns, "left_anti").collect()

    def differing(row):
        found = spark.read.parquet(row.path).schema
        return None if _shape(found) == _shape(declared) else f"{row.path}: expected {shape}, found {_shape(found)}"

    with ThreadPoolExecutor(16) as pool:
        wrong = next(filter(None, pool.map(differing, new)), None)
    if wrong:
        raise SchemaMismatch(wrong)
    if new:
        spark.createDataFrame(new, CHECKED_FILES).coalesce(1).write.mode("append").parquet(manifest)
    _checked[path, shape] = state


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared schema."""
    declared = schema or schemas.TABLES[name]
    path = table_path(tables_dir, name)
    check_schema(spark, path, declared)
    return spark.read.schema(declared).parquet(path)


def file_state(spark: SparkSession, path: str) -> tuple:
    """(bytes, files, modification time) of what is stored at ``path``."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = found.getFileSystem(spark._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(found)
    return summary.getLength(), summary.getFileCount(), fs.getFileStatus(found).getModificationTime()


def snapshot(spark: SparkSession, tables_dir: str, names) -> tuple | None:
    """(name, bytes, files, modification time) of each stored table, read from the file
    system without reading data; None for sessions without the JVM file system API."""
    try:
        if spark._jvm is None:
            return None
    except Exception:
        return None
    return tuple((name, *file_state(spark, table_path(tables_dir, name))) for name in names)


def scan_pages(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Stored pages with their lower-case host; one row per stored row.

    ``path`` is a shop page table (Parquet, or JSON lines with ``fmt='json'``).
    """
    if fmt == "parquet":
        check_schema(spark, path, schemas.SHOP_PAGES)
    # Lines of JSON carry their types themselves: one that does not fit fails the job.
    pages = spark.read.schema(schemas.SHOP_PAGES).option("mode", "FAILFAST").format(fmt).load(path)
    return pages.select("page_id", "url", urls.host("url").alias("host"), "html", "fetched_at")


def scan_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_pages(spark, table_path(tables_dir, "shop_pages"))


def fetch_rank() -> Column:
    """An ordering value whose maximum is the latest fetch: null fetch times count as
    oldest, ties go to the larger page_id."""
    return F.struct(F.col("fetched_at").isNotNull(), F.col("fetched_at"), F.col("page_id"))


def keep_best(df: DataFrame, key: list[str], rank: Column, largest: bool = True) -> DataFrame:
    """One row per ``key``: the row with the greatest ``rank`` (the least when not
    ``largest``), columns in their order.

    A single aggregation, not a window: the partial ``max_by`` keeps one row per key
    in each map task before the shuffle, so a key repeated across a third of the
    table still sends one row per task, never the whole group to one task.
    """
    rest = [c for c in df.columns if c not in key]
    pick = F.max_by if largest else F.min_by
    kept = df.groupBy(*key).agg(pick(F.struct(*rest), rank).alias("__kept"))
    return kept.select(*[F.col(c) if c in key else F.col(f"__kept.{c}").alias(c) for c in df.columns])


def keep_latest(df: DataFrame, key: list[str]) -> DataFrame:
    """One row per ``key``: the latest fetch (``fetch_rank``)."""
    return keep_best(df, key, fetch_rank())


# DuckDB SQL stating what ``scan_pages`` returns (tables registered as views by name).
HOST_SQL = (
    "CASE WHEN strpos(url, '://') > 0 THEN lower(regexp_replace(regexp_replace("
    "regexp_extract(url, '://([^/?#]*)', 1), '^.*@', ''), ':[0-9]*$', '')) END"
)

SCAN_PAGES_SQL = f"""
SELECT page_id, url, {HOST_SQL} AS host, html, fetched_at
FROM shop_pages
"""
