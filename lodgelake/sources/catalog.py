"""Catalog tables: named, replaceable tables and views over versioned folders."""

from __future__ import annotations

import re
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")


def _check_name(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain table name: {name!r}")
    return name


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a catalog database (namespace) when it does not exist, with its folder at
    ``location`` when given."""
    where = ""
    if location:
        if "'" in location:
            raise ValueError("location may not contain a quote")
        where = f" LOCATION '{location}'"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_check_name(name)}{where}")


def table_sink(df: DataFrame, name: str, path: str | None = None, partition_by=None) -> None:
    """Create or replace the catalog table ``name``; with ``path`` its files live there
    instead of under the warehouse folder."""
    w = df.write.mode("overwrite").format("parquet")
    if partition_by:
        w = w.partitionBy(*partition_by)
    if path:
        w = w.option("path", path)
    w.saveAsTable(_check_name(name))


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table or view by name, never a temporary view of the session with the same name."""
    place = "" if "." in _check_name(name) else f"{spark.catalog.currentDatabase()}."
    return spark.table(place + name)


def point_view(spark: SparkSession, name: str, path: str) -> None:
    """Make view ``name`` read the Parquet folder ``path``.  Replacing a view definition
    is one catalog operation, so readers of the name see the old folder or the new one,
    never a mix."""
    if "`" in path:
        raise ValueError("path may not contain a backquote")
    spark.sql(f"CREATE OR REPLACE VIEW {_check_name(name)} AS SELECT * FROM parquet.`{path}`")


def current_version(spark: SparkSession, root: str) -> str | None:
    """The last complete version folder below ``root``, found from files alone, or None.

    A new process with an empty catalog finds what an earlier one wrote.
    """
    try:
        log = spark.read.schema("number long, folder string").parquet(f"{root.rstrip('/')}/versions")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    last = log.orderBy(F.desc("number"), "folder").first()
    return f"{root.rstrip('/')}/{last['folder']}" if last else None


def write_version(df: DataFrame, root: str, partition_by=None) -> str:
    """Write ``df`` to a new version folder below ``root`` and record it as the current one.

    The record is written last, so a run that dies leaves the version before it current.
    """
    spark, root = df.sparkSession, root.rstrip("/")
    folder = f"v-{uuid.uuid4().hex}"
    w = df.write.mode("error")
    (w.partitionBy(*partition_by) if partition_by else w).parquet(f"{root}/{folder}")
    log = spark.createDataFrame([(time.time_ns(), folder)], "number long, folder string")
    log.coalesce(1).write.mode("append").parquet(f"{root}/versions")
    return f"{root}/{folder}"


def publish_version(spark: SparkSession, df: DataFrame, root: str, name: str, partition_by=None) -> str:
    """Write ``df`` to a new version folder below ``root`` and point view ``name`` at it.

    ``df`` may read the current version of ``name``: the new files go elsewhere and the
    swap happens only once they are complete.  Returns the new folder.
    """
    path = write_version(df, root, partition_by)
    point_view(spark, name, path)
    return path


def bucketed_table(df: DataFrame, name: str, key: str, buckets: int, path: str) -> DataFrame:
    """Store ``df`` as a catalog table bucketed and sorted by ``key`` and read it back.

    A join on ``key`` against this table shuffles only the other side, which is what a
    stream joining each micro-batch to a large static table needs.  Rows are dealt to
    their buckets before the write, so each bucket is one file.
    """
    (
        df.repartition(buckets, key).write.mode("overwrite").format("parquet").bucketBy(buckets, key).sortBy(key)
        .option("path", path).saveAsTable(_check_name(name))
    )
    return table_scan(df.sparkSession, name)
