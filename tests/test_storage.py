"""Files, catalog tables and databases: round trips on made-up rows."""

import glob
import os

import duckdb
from pyspark.sql import functions as F
from lodgelake.schemas import FEED_COLUMNS, FEED_SCHEMA
from lodgelake.sources import catalog, files

# Made-up feed rows covering the CSV traps: quotes, commas, newlines, spaces, NULL versus ''.
FEED_ROWS = [
    (3000000000, 1, "2024-01-01", 7, "Ana ", 'Said "great", then\nleft'),
    (2, 2, None, None, None, None),
    (2, 3, " 2024/01/02", 8, "bo", ""),
    (2, 4, "2024-01-03", 9, "Cé", "  spaced  \r\n line "),
]


def test_csv_round_trip_keeps_every_value(spark, tmp_dir):
    df = spark.createDataFrame(FEED_ROWS, FEED_SCHEMA)
    files.csv_writer(df.coalesce(1)).csv(f"{tmp_dir}/feed")
    back = files.csv_scan(spark, f"{tmp_dir}/feed", FEED_SCHEMA)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[1]) == FEED_ROWS


def test_csv_chunks_of_2001_rows(spark, tmp_dir):
    df = spark.range(2001).select(F.col("id").alias("listing_id"), F.col("id"), F.lit("d").alias("date"),
                                  F.lit(None).cast("bigint").alias("reviewer_id"), F.lit("n").alias("reviewer_name"),
                                  F.lit("c").alias("comments"))
    files.csv_chunks(df, f"{tmp_dir}/chunks", rows=1000, order_by=["id"])
    parts = sorted(glob.glob(f"{tmp_dir}/chunks/chunk=*/*.csv"))
    assert len(parts) == 3
    sizes = [sum(1 for _ in open(p)) - 1 for p in parts]
    assert sizes == [1000, 1000, 1]
    assert all(open(p).readline().startswith("listing_id,id,date") for p in parts)
    back = files.read_chunks(spark, f"{tmp_dir}/chunks", FEED_SCHEMA)
    got = sorted((r["chunk"], r["line"], r["id"]) for r in back.collect())
    assert got == [(i // 1000, i % 1000 + 1, i) for i in range(2001)]


def test_global_positions_follow_the_order(spark):
    df = spark.range(5000).withColumn("k", (F.col("id") * 7919) % 5000).repartition(9)
    pos = files.global_positions(df, ["k"], "p").select("k", "p").collect()
    assert all(r["k"] == r["p"] for r in pos)


def test_publish_version_swaps_a_view(spark, tmp_dir):
    v1 = catalog.publish_version(spark, spark.range(3), f"{tmp_dir}/t", "swap_demo")
    cur = catalog.table_scan(spark, "swap_demo")
    v2 = catalog.publish_version(spark, cur.union(spark.range(10, 12)), f"{tmp_dir}/t", "swap_demo")
    assert v1 != v2 and catalog.table_scan(spark, "swap_demo").count() == 5
    assert os.path.isdir(v1.replace("file:", ""))


def test_feed_columns():
    assert [f.name for f in FEED_SCHEMA.fields] == FEED_COLUMNS


class _FakeReader:
    """Records JDBC reads instead of opening a connection (no database in tests)."""

    def __init__(self):
        self.calls = []

    def jdbc(self, url, table, predicates=None, properties=None):
        self.calls.append(dict(url=url, table=table, predicates=predicates, props=properties))
        return self

    def collect(self):
        query = self.calls[-1]["table"]
        con = duckdb.connect()
        con.sql("CREATE TABLE listings AS SELECT unnest([1, 2, 3, 4, 5, 3000000000, 3000000000, NULL]) AS id")
        return [{"top": top} for top, in con.sql(f"SELECT top FROM {query}").fetchall()]


class _FakeSpark:
    def __init__(self):
        self.read = _FakeReader()


def test_saved_tables_are_read_past_temporary_views(spark, tmp_path):
    spark.range(3).createOrReplaceTempView("hidden_demo")
    catalog.table_sink(spark.range(5), "hidden_demo", path=str(tmp_path / "hidden"))
    assert catalog.table_scan(spark, "hidden_demo").count() == 5
    spark.catalog.dropTempView("hidden_demo")
