"""File sources and sinks: Parquet tables, date-partitioned landings, CSV exports."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lodgelake.schemas import DATE_PARTITIONS

# Marker for NULL when reading CSV written by :func:`write_csv`: an unquoted empty field
# is NULL, a quoted empty field ("") is the empty string.
CSV_NULL_MARKER = "\u0000"


def table_path(folder: str, name: str) -> str:
    """Location of the Parquet table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def csv_scan(spark: SparkSession, path: str | list[str], schema: StructType | None = None,
             na_values: Sequence[str] = ()) -> DataFrame:
    """Read CSV files with a header line and quoted, possibly multi-line fields.

    Quotes inside values are doubled (RFC 4180).  With a schema nothing is inferred;
    ``na_values`` lists extra markers (such as ``N/A``) that become NULL.  Multi-line
    files cannot be split, so parallelism comes from the number of files.
    """
    markers = list(na_values)
    # With a single marker and no schema, the reader itself treats the marker as NULL, so
    # type inference sees the column without it.
    native = len(markers) == 1 and schema is None
    reader = (
        spark.read.option("header", True).option("multiLine", True).option("escape", '"')
        .option("nullValue", markers[0] if native else CSV_NULL_MARKER).option("mode", "PERMISSIVE")
    )
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    df = reader.csv(path)
    if markers and not native:
        df = df.select(*[
            F.when(F.col(f.name).isin(markers), None).otherwise(F.col(f.name)).alias(f.name)
            if f.dataType.simpleString() == "string" else F.col(f.name)
            for f in df.schema.fields
        ])
    return df


def csv_writer(df: DataFrame):
    """A CSV writer that round-trips text exactly with :func:`csv_scan`: header line,
    doubled quotes, whitespace kept, NULL as an unquoted empty field and '' as ``""``."""
    return (
        df.write.option("header", True).option("escape", '"').option("quote", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", '""').option("nullValue", "")
    )


def rebalance(df: DataFrame, n: int | None = None) -> DataFrame:
    """Spread rows evenly: round-robin into ``n`` partitions, or, when ``n`` is unset, let
    adaptive execution size the partitions (the ``rebalance`` hint)."""
    return df.repartition(n) if n else df.hint("rebalance")


def partitioned_snapshot(df: DataFrame, path: str, by: Sequence[str] = DATE_PARTITIONS,
                         replace: str = "all") -> None:
    """Write ``df`` as Parquet partitioned by ``by``.

    ``replace='all'`` replaces the whole folder (earlier days vanish); ``replace='partitions'``
    replaces only the partitions present in ``df`` and keeps the others, so re-running one
    day is idempotent.
    """
    mode = "dynamic" if replace == "partitions" else "static"
    (
        df.write.mode("overwrite").option("partitionOverwriteMode", mode)
        .partitionBy(*by).parquet(path)
    )


def read_date_range(spark: SparkSession, path: str, first: dt.date | str, last: dt.date | str) -> DataFrame:
    """Rows of a ``year/month/day`` partitioned dataset whose processing day lies in
    ``[first, last]``.  The filter is on the partition columns only, so Spark lists and
    reads only the folders of the range."""
    first = dt.date.fromisoformat(str(first))
    last = dt.date.fromisoformat(str(last))
    df = spark.read.parquet(path)
    key = F.col("year") * 10000 + F.col("month") * 100 + F.col("day")
    lo = first.year * 10000 + first.month * 100 + first.day
    hi = last.year * 10000 + last.month * 100 + last.day
    # The year bounds are written out as well so that pruning applies even where the
    # combined key expression is not pushed to the catalog.
    cond = F.col("year").between(first.year, last.year) & key.between(lo, hi)
    return df.where(cond)


def global_positions(df: DataFrame, order_by: Sequence[str], name: str = "position") -> DataFrame:
    """``df`` with a 0-based ``name`` column numbering rows in ``order_by`` order.

    The rows are range-partitioned and sorted, numbered within each partition, and the
    partition offsets (one row per partition) are summed and broadcast back.  The sorted
    rows are checkpointed so that both passes see the same partitioning.  No window runs
    over all rows in one task.
    """
    from lodgelake.config import shared_root

    shared_root(df.sparkSession)
    ordered = df.orderBy(*order_by).withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright(F.col("_mid"), 33)
    local = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    counts = ordered.groupBy(part.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    from pyspark.sql import Window

    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).select("_pid", "_off")
    placed = ordered.join(F.broadcast(offsets), part == offsets["_pid"])
    return placed.withColumn(name, F.col("_off") + local).drop("_mid", "_pid", "_off")


def csv_chunks(df: DataFrame, path: str, rows: int = 1000, order_by: Sequence[str] | None = None) -> None:
    """Export ``df`` as consecutive CSV files of at most ``rows`` rows, each with a header.

    File k holds rows k*rows+1 .. (k+1)*rows of the ``order_by`` order and lies in folder
    ``chunk=<k, zero-padded>``; file names are unique and sort in chunk order too.  Each chunk is written by
    one task, in line order.
    """
    order_by = list(order_by or df.columns)
    placed = global_positions(df, order_by, "_pos")
    chunk = F.floor(F.col("_pos") / rows).cast("bigint")
    out = placed.withColumn("_chunk", chunk).withColumn("_line", (F.col("_pos") % rows).cast("int"))
    out = out.withColumn("chunk", F.lpad(F.col("_chunk").cast("string"), 12, "0"))
    # One task per chunk, numbered like it, so that the files' own names sort in chunk order.
    chunks = -(-out.count() // rows) or 1
    out = out.repartitionById(chunks, F.col("_chunk").cast("int")).sortWithinPartitions("chunk", "_line")
    csv_writer(out.select(*df.columns, "chunk")).mode("overwrite").partitionBy("chunk").csv(path)


def read_chunks(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by :func:`csv_chunks`: ``chunk`` (from the folder name), ``line``
    (1-based position in its file) and the values.  Each file holds at most one chunk of
    rows, so numbering lines per file is a bounded window."""
    from pyspark.sql import Window

    df = csv_scan(spark, path, schema).select(
        "*", F.col("_metadata.file_path").alias("_file"), F.monotonically_increasing_id().alias("_mid")
    )
    w = Window.partitionBy("_file").orderBy("_mid")
    return df.select(
        F.col("chunk").cast("bigint").alias("chunk"),
        F.row_number().over(w).cast("int").alias("line"),
        *[F.col(f.name) for f in schema.fields],
    )


def compact_partitions(spark: SparkSession, source: str, target: str, target_bytes: int = 128 << 20,
                       partition_by: Sequence[str] = DATE_PARTITIONS) -> None:
    """Rewrite a partitioned Parquet dataset into about ``bytes / target_bytes`` files per
    partition, at ``target`` (a new folder), without changing any row.

    Partition sizes come from a listing of the files (their contents are not read); each
    row is sent to one of its partition's files by a hash of its values, so a retried
    task rebuilds the same files.
    """
    df = spark.read.parquet(source)
    cols = [c for c in df.columns]
    listing = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(source)
    sizes = (
        listing.groupBy(*partition_by).agg(F.sum("length").alias("_bytes"))
        .withColumn("_files", F.greatest(F.lit(1), F.ceil(F.col("_bytes") / F.lit(target_bytes))).cast("int"))
        .select(*partition_by, "_files")
    )
    placed = df.join(F.broadcast(sizes), list(partition_by))
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.col("_files"))
    out = placed.withColumn("_bucket", bucket).repartition(*partition_by, "_bucket").drop("_bucket", "_files")
    out.select(*cols).write.mode("error").partitionBy(*partition_by).parquet(target)
