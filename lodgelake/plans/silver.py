"""Silver jobs: clean listings and reviews and join them into a named table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgelake.config import work_path
from lodgelake.operators import cleaning
from lodgelake.sources.catalog import table_scan, table_sink
from lodgelake.sources.files import read_table

SILVER_TABLE = "silver_joined"


def silver_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver rows (not saved): every review joined to every clean row of its listing."""
    return cleaning.silver_joined(read_table(spark, data_dir, "listings"), read_table(spark, data_dir, "reviews"))


def save_silver(spark: SparkSession, silver: DataFrame, table: str = SILVER_TABLE,
                path: str | None = None) -> DataFrame:
    """Save silver rows as the catalog table ``table`` (replacing it) and read it back."""
    table_sink(silver, table, path=path or work_path(spark, table))
    return table_scan(spark, table)


def build_silver_joined(spark: SparkSession, data_dir: str, table: str = SILVER_TABLE) -> DataFrame:
    """Clean, join and save the silver table; returns the saved table."""
    return save_silver(spark, silver_frame(spark, data_dir), table)


def build_silver_deduplicated(spark: SparkSession, data_dir: str,
                              table: str = "silver_deduplicated") -> DataFrame:
    """Silver with one row per review id, joined to the current state of its listing."""
    silver = cleaning.silver_deduplicated(read_table(spark, data_dir, "listings"),
                                          read_table(spark, data_dir, "reviews"))
    return save_silver(spark, silver, table)
