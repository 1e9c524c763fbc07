"""Run one named job: ``python -m lodgelake JOB FOLDER [options]``.

Reports and other batch jobs read listings.parquet, reviews.parquet and neighbourhoods.parquet
in FOLDER. The result is written as Parquet to ``--out`` (replacing it), or its first rows are printed.

These jobs keep their state below FOLDER, so that every run continues from the ones before it:

refresh        take new listings and review files, rebuild silver and gold, and export gold
land_reviews   stream review files into bronze, until stopped with ``--keep-running``
erase_guests   remove the guests that a Parquet table (``--guests``, column reviewer_id) names

Listings come from the database that ``--database-url`` names, with its password in the environment
variable LODGELAKE_DATABASE_PASSWORD, and gold goes back there. Without one, catalog tables below
FOLDER take its place, and ``--listings`` names the Parquet table to load into them first.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import DataFrame, SparkSession

from lodgelake.config import RECOMMENDED_CONF
from lodgelake.jobs import JOBS
from lodgelake.plans import refresh
from lodgelake.plans.bronze import load_listings
from lodgelake.sources.jdbc import CatalogDatabase, JdbcDatabase

LASTING_JOBS = ["refresh", "land_reviews", "erase_guests"]


def caller_database(args: argparse.Namespace):
    """The database that the options name."""
    if args.database_url:
        return JdbcDatabase(args.database_url, args.database_user, os.environ.get("LODGELAKE_DATABASE_PASSWORD"), args.database_driver)
    return CatalogDatabase("lodgelake", f"{args.folder.rstrip('/')}/database")


def run_lasting_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    if args.job == "erase_guests":
        return refresh.erase_guests(spark, args.folder, spark.read.parquet(args.guests))
    if args.job == "land_reviews":
        query = refresh.land_review_files(spark, args.folder, args.feed, args.day, available_now=not args.keep_running)
        query.awaitTermination()
        return None
    database = caller_database(args)
    if args.listings:
        load_listings(spark, spark.read.parquet(args.listings), database)
    return refresh.refresh(spark, args.folder, args.feed, database, args.day)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m lodgelake", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted([*JOBS, *LASTING_JOBS]))
    parser.add_argument("folder")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--feed", help="folder in which review CSV files land")
    parser.add_argument("--listings", help="Parquet table to load into the database first")
    parser.add_argument("--guests", help="Parquet table of the guests to erase")
    parser.add_argument("--day", help="processing day to stamp, YYYY-MM-DD (today if not given)")
    parser.add_argument("--keep-running", action="store_true", help="go on watching the feed folder")
    parser.add_argument("--database-url", help="JDBC URL")
    parser.add_argument("--database-user")
    parser.add_argument("--database-driver", help="JDBC driver class")
    args = parser.parse_args(argv)
    for option in {"refresh": ["feed"], "land_reviews": ["feed"], "erase_guests": ["guests"]}.get(args.job, []):
        if not getattr(args, option):
            parser.error(f"{args.job} needs --{option}")
    builder = SparkSession.builder.appName(f"lodgelake {args.job}")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result = run_lasting_job(spark, args) if args.job in LASTING_JOBS else JOBS[args.job](spark, args.folder)
    if result is None:
        return
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
