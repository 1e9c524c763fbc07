"""Jobs over repeated scrapes and reviews: history, price trends and planning figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelake.config import work_path
from lodgelake.operators import cleaning, planning, scrapes
from lodgelake.sources.catalog import table_scan, table_sink
from lodgelake.sources.files import read_table

_MONTHLY = "id long, last_scraped string, current boolean, neighbourhood_cleansed string, price string, month date"
_INDEX = "neighbourhood_group string, listings long, median_price double, month date"


def _scrapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return scrapes.scrapes(read_table(spark, data_dir, "listing_scrapes"), read_table(spark, data_dir, "listings"))


def listing_history(spark: SparkSession, data_dir: str, table: str = "listing_history") -> DataFrame:
    """What each listing showed and from when until when, saved as the catalog table ``table``."""
    table_sink(scrapes.listing_history(_scrapes(spark, data_dir)), table, path=work_path(spark, table))
    return table_scan(spark, table)


def reviews_with_price_at_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review with what its listing showed when the review was written."""
    return scrapes.reviews_with_price_at_time(read_table(spark, data_dir, "reviews"), _scrapes(spark, data_dir))


def price_change_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews before and after price changes, per room type and direction."""
    return scrapes.price_change_response(_scrapes(spark, data_dir), read_table(spark, data_dir, "reviews"))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected reviews per neighbourhood in the next 12 months."""
    grain = cleaning.listing_grain(read_table(spark, data_dir, "listings"))
    return planning.demand_forecast(grain, read_table(spark, data_dir, "reviews"))


def comparable_listing_prices(spark: SparkSession, data_dir: str, metres: float = 500) -> DataFrame:
    """Each listing's price against similar listings within ``metres``."""
    return planning.comparable_listing_prices(cleaning.listing_grain(read_table(spark, data_dir, "listings")), metres)


def extend_price_index(rows: DataFrame, neighbourhoods: DataFrame, root: str) -> DataFrame:
    """Add scrape rows to the price index stored below ``root`` and return the whole index.

    The last scrape of each listing and month is appended to a log, and only the months that the
    new rows touch are computed again.  The log is read by taking the last scrape once more, so
    adding the same rows again, or after a run that died, changes nothing.
    """
    spark = rows.sparkSession
    scrapes.last_of_month(rows).write.mode("append").partitionBy("month").parquet(f"{root}/scrapes")
    log = spark.read.schema(_MONTHLY).parquet(f"{root}/scrapes")
    touched = [r[0] for r in rows.select(F.trunc(F.to_date("last_scraped"), "month")).distinct().collect()]
    index = scrapes.neighbourhood_price_index(log.where(F.col("month").isin(touched)), neighbourhoods)
    # A month whose last priced listing went needs a row too, or the old ones would stay.
    months = spark.createDataFrame([(None, month, 0, None) for month in touched], index.schema)
    index.union(months).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(f"{root}/index")
    return spark.read.schema(_INDEX).parquet(f"{root}/index").where("listings > 0").select("neighbourhood_group", "month", "listings", "median_price")


def neighbourhood_price_index(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Median price per district and month: the archive of scrapes first, then the current listings."""
    root = root or work_path(spark, "price-index")
    neighbourhoods = read_table(spark, data_dir, "neighbourhoods")
    archive, listings = read_table(spark, data_dir, "listing_scrapes"), read_table(spark, data_dir, "listings")
    extend_price_index(scrapes.scrape_rows(archive, listings.limit(0)), neighbourhoods, root)
    return extend_price_index(scrapes.scrape_rows(archive.limit(0), listings), neighbourhoods, root)
