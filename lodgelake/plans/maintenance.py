"""Table maintenance: compaction, upserts, incremental merges and one-off conversions.

Current-state tables are catalog views over versioned Parquet folders.  A job reads the
current version, writes a complete new version next to it and then repoints the view,
so readers never see a partial state and a failed run leaves the old version in place.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelake.config import shared_root
from lodgelake.operators import merge
from lodgelake.operators.cleaning import latest_listing_per_id
from lodgelake.schemas import DATE_PARTITIONS, FEED_COLUMNS, FEED_SCHEMA, LISTING_COLUMNS
from lodgelake.sources.catalog import current_version, point_view, publish_version, table_scan
from lodgelake.sources.files import compact_partitions, csv_scan


def compact_dataset(spark: SparkSession, name: str, source: str, root: str,
                    target_bytes: int = 128 << 20, partition_by=DATE_PARTITIONS) -> DataFrame:
    """Compact the partitioned dataset at ``source`` into a new version below ``root`` and
    point view ``name`` at it; returns the view's rows."""
    target = f"{root.rstrip('/')}/v-{uuid.uuid4().hex}"
    compact_partitions(spark, source, target, target_bytes, partition_by)
    point_view(spark, name, target)
    return table_scan(spark, name)


def upsert_listing_snapshots(spark: SparkSession, name: str, root: str, incoming: DataFrame) -> DataFrame:
    """Merge a listings scrape into the current listings kept below ``root`` and point view
    ``name`` at them (both created when missing); returns the current rows after the merge."""
    current = current_version(spark, f"{root.rstrip('/')}/{name}")
    if current:
        merged = merge.upsert_latest_listings(spark.read.parquet(current), incoming)
    else:
        merged = latest_listing_per_id(incoming.select(*LISTING_COLUMNS))
    publish_version(spark, merged, f"{root.rstrip('/')}/{name}", name)
    return table_scan(spark, name)


class PerformanceStore:
    """listing_performance kept current by merging review increments.

    Below ``root`` three datasets are partitioned by increment number ``inc``: the review
    facts first seen in each increment (one row per review id), the (listing, reviewer)
    pairs first seen in each increment, and one complete performance table per increment.
    A merge writes only increment N+1's new facts and pairs plus the new performance table
    (listing-sized), then commits by one row in ``commits``, where a later process finds it, and
    by replacing a one-row state view.  Every other view reads through the state view, so
    readers switch from N to N+1 at once; a merge that
    dies before the commit leaves N visible, and re-running it rewrites partition N+1.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = "listing_performance"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.table = prefix
        self.facts = f"{prefix}_review_facts"
        self.pairs = f"{prefix}_reviewer_pairs"
        self.state = f"{prefix}_state"
        shared_root(spark)

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _write(self, df: DataFrame, name: str, inc: int) -> None:
        # One folder per increment, replaced as a whole on a re-run.  Written without
        # partitionBy so that an empty increment still leaves a file carrying the schema.
        df.write.mode("overwrite").parquet(f"{self._path(name)}/inc={int(inc)}")

    def _define_views(self) -> None:
        current = f"(SELECT increment FROM {self.state})"
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.facts} AS SELECT id, listing_id, reviewer_id, day "
                       f"FROM parquet.`{self._path('facts')}` WHERE inc <= {current}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.pairs} AS SELECT listing_id, reviewer_id "
                       f"FROM parquet.`{self._path('pairs')}` WHERE inc <= {current}")
        cols = ", ".join(merge.PERFORMANCE_COLUMNS)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.table} AS SELECT {cols} "
                       f"FROM parquet.`{self._path('performance')}` WHERE inc = {current}")

    def _commit(self, inc: int) -> None:
        commit = self.spark.createDataFrame([(time.time_ns(), inc)], "number long, increment int")
        commit.coalesce(1).write.mode("append").parquet(self._path("commits"))
        self._point(inc)

    def _point(self, inc: int) -> None:
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.state} AS SELECT {int(inc)} AS increment")

    def increment(self) -> int:
        """The last committed increment number, found from files, to which this session's views then point."""
        commits = self.spark.read.schema("number long, increment int").parquet(self._path("commits"))
        inc = int(commits.agg(F.max_by("increment", "number")).first()[0])
        self._point(inc)
        self._define_views()
        return inc

    def create(self, grain: DataFrame, reviews: DataFrame) -> DataFrame:
        """Compute the table from scratch over ``reviews`` (increment 0)."""
        facts, pairs = merge.performance_state(reviews)
        facts = facts.checkpoint()
        pairs = pairs.checkpoint()
        self._write(facts, "facts", 0)
        self._write(pairs, "pairs", 0)
        self._write(merge.initial_performance(grain, facts, pairs), "performance", 0)
        self._commit(0)
        self._define_views()
        return table_scan(self.spark, self.table)

    def merge(self, increment: DataFrame) -> DataFrame:
        """Merge newly arrived review rows; repeated ids and repeated increments count once."""
        n = self.increment()
        facts = table_scan(self.spark, self.facts)
        pairs = table_scan(self.spark, self.pairs)
        new_facts = merge.new_review_facts(facts.select("id"), increment)
        new_facts = new_facts.checkpoint()
        delta, new_pairs = merge.activity_delta(new_facts, pairs)
        new_pairs = new_pairs.checkpoint()
        updated = merge.apply_activity(table_scan(self.spark, self.table), delta)
        self._write(new_facts, "facts", n + 1)
        self._write(new_pairs, "pairs", n + 1)
        self._write(updated, "performance", n + 1)
        self._commit(n + 1)
        return table_scan(self.spark, self.table)


def convert_review_files(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Read every review CSV file of ``source`` in one batch and write them once as
    Parquet with the name of the file each row came from; returns the written rows."""
    rows = csv_scan(spark, source, FEED_SCHEMA).select(
        *FEED_COLUMNS, F.col("_metadata.file_name").alias("source_file")
    )
    rows.write.mode("error").parquet(target)
    return spark.read.parquet(target)
