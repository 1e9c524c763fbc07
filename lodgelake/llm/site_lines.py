"""Boilerplate lines by how many of a site's pages carry them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelake.llm.tables import store


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate_lines(pages: DataFrame, max_ratio: float, min_pages: int) -> DataFrame:
    """The lines of each host that more than ``max_ratio`` of its pages and at least ``min_pages`` carry.

    ``pages`` has host and text. Copies of one page count as one page, since a page that was
    fetched often says nothing about its lines. A host has fewer than (mean lines a page /
    ``max_ratio``) such lines, so the array per host is small.
    """
    known = pages.where("host is not null and text is not null").withColumn("page", F.xxhash64("text"))
    lines = known.select("host", "page", F.explode(F.split("text", "\n")).alias("line"))
    carried = (
        lines.where(F.trim("line") != "")
        .select("host", "page", _line_key(F.col("line")).alias("line"))
        .groupBy("host", "line").agg(F.countDistinct("page").alias("carrying"))
        .where(F.col("carrying") >= min_pages)
    )
    totals = known.groupBy("host").agg(F.countDistinct("page").alias("total"))
    return (
        carried.join(totals, "host").where(F.col("carrying") > F.col("total") * max_ratio)
        .groupBy("host").agg(F.collect_set("line").alias("boilerplate"))
    )


def drop_boilerplate_lines(
    docs: DataFrame, host: str = "source", text: str = "text", max_ratio: float = 0.1, min_pages: int = 3
) -> DataFrame:
    """Remove each host's boilerplate lines from its pages and add ``lines_dropped``.

    The ratio holds for sites of any size, but a line must be on ``min_pages`` pages: two that share
    it may just be near copies of each other.
    Every row and column stays; an existing ``lines_dropped`` is replaced. Rows without host or
    text are unchanged, as are blank lines. Repeated rows are treated alike.
    """
    rows = docs.drop("lines_dropped")
    packed = rows.select(F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("row"),
                         F.col(host).alias("host"), F.col(text).alias("text"))
    # Stored, the table's true size decides whether it is broadcast; else the hosts are joined by key.
    found = store(boilerplate_lines(packed.select("host", "text"), max_ratio, min_pages), "boilerplate")
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda line: ~F.array_contains("boilerplate", _line_key(line)))
    changed = packed.join(found, "host", "left").withColumn("kept", F.when(F.col("boilerplate").isNotNull(), kept))
    return changed.select(*(
        F.coalesce(F.array_join("kept", "\n"), "text").alias(c) if c == text else F.col(f"row.`{c}`").alias(c)
        for c in rows.columns
    ), F.coalesce(F.size(lines) - F.size("kept"), F.lit(0)).alias("lines_dropped"))
