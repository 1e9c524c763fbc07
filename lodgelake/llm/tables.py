"""Tables that steps of one job share, and files that tasks write themselves."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelake.config import work_path


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the cluster's shared folder and read it back.

    What follows starts from the files: it neither repeats the work nor depends on the
    executors that did it.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_ids(ids: DataFrame, most: int = 2_000_000) -> DataFrame:
    """Mark a stored table of ids or hashes for broadcast if it has at most ``most`` rows.

    That is some 200 MB, about 100 bytes a row, that each host and the driver must hold, which is
    worth not shuffling whole texts. A larger table is joined by key.
    """
    return F.broadcast(ids) if ids.count() <= most else ids


def filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``uri`` and the path in it, usable from any task."""
    return fs.FileSystem.from_uri(uri)
