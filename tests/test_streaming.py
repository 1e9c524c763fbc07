"""Review streams over small made-up feed files written by the test."""

import os
import time

import pytest

from lodgelake.config import lists_many_files


def write_feed(folder, name, rows, mtime):
    """Write one feed CSV file (header, quoted values, NULL as an empty unquoted field)."""
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as f:
        f.write("listing_id,id,date,reviewer_id,reviewer_name,comments\n")
        for r in rows:
            f.write(",".join("" if v is None else '"' + str(v).replace('"', '""') + '"' for v in r) + "\n")
    os.utime(path, (mtime, mtime))


def rows_of(spark, path):
    return sorted(tuple(r) for r in spark.read.parquet(path).select("listing_id", "id", "comments").collect())


def test_jobs_over_many_files_list_them_in_few_tasks(spark):
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    during = lists_many_files(lambda session: session.conf.get(setting))(spark)
    assert int(during) == 4 * spark.sparkContext.defaultParallelism < int(before)
    with pytest.raises(ZeroDivisionError):
        lists_many_files(lambda session: 1 / 0)(spark)
    assert spark.conf.get(setting) == before
