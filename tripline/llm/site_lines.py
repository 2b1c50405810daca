"""Removal of boilerplate lines: those that a large share of a site's pages repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.llm.components import components
from tripline.llm.near_duplicates import fingerprint, near_links
from tripline.llm.storage import stored


def site_boilerplate(docs: DataFrame, host_col: str = "source", text_col: str = "text",
                     max_ratio: float = 0.02, min_pages: int = 5) -> DataFrame:
    """(host, lines): per host, hashes of the lines on more than max_ratio of its pages, and on min_pages at least.

    Copies and near copies of a page count as one page, so that its lines
    aren't taken for boilerplate because it was copied.  Blank lines never
    count.  A host has at most (lines of a mean page) / max_ratio such lines,
    however many pages it has.
    """
    pages = docs.where(F.col(host_col).isNotNull()).select(
        F.col(host_col).alias("host"), fingerprint(text_col, 4).alias("page"), F.split(text_col, "\n").alias("lines"))
    # line 0 stands for the page itself, and gives the host's number of pages
    lines = F.array_append(F.transform(F.filter("lines", lambda x: F.trim(x) != ""), lambda x: F.xxhash64(x)), F.lit(0).cast("long"))
    found = stored(pages.select("host", "page", F.explode(F.coalesce(lines, F.array(F.lit(0).cast("long")))).alias("line")).distinct(), "pages")
    prints = stored(found.where("line = 0").select(F.col("page").alias("print"), F.col("page").alias("id")).distinct(), "prints")
    classes = components(near_links(prints))
    counts = (found.join(classes, found["page"] == classes["node"], "left").select("host", F.coalesce("component", "page").alias("page"), "line")
              .distinct().groupBy("host", "line").agg(F.count("*").alias("pages")))
    counts = stored(counts.where((F.col("pages") >= min_pages) | (F.col("line") == 0)), "lines")
    totals = counts.where("line = 0").select("host", F.col("pages").alias("total"))
    often = counts.where("line <> 0").join(totals, "host").where(F.col("pages") > max_ratio * F.col("total"))
    return often.groupBy("host").agg(F.collect_set("line").alias("lines"))


def drop_site_lines(docs: DataFrame, host_col: str = "source", text_col: str = "text", max_ratio: float = 0.02,
                    min_pages: int = 5, count_col: str | None = None) -> DataFrame:
    """The documents without the boilerplate lines of their site, in all columns and rows they had.

    count_col: also return the number of dropped lines under this name.
    Pages with a null host or text stay as they are; a page of boilerplate
    alone keeps its row with an empty text.
    """
    known = stored(site_boilerplate(docs, host_col, text_col, max_ratio, min_pages), "boilerplate")
    rows = docs.select(F.struct("*").alias("row")).join(known, F.col(f"row.`{host_col}`") == known["host"], "left")
    before = F.split(F.col(f"row.`{text_col}`"), "\n")
    after = F.filter(before, lambda x: ~F.array_contains("lines", F.xxhash64(x)))
    rows = rows.select("row", F.when(F.col("lines").isNull(), before).otherwise(after).alias("kept"), F.size(before).alias("n"))
    columns = [F.array_join("kept", "\n").alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns]
    dropped = [F.greatest(F.col("n") - F.size("kept"), F.lit(0)).alias(count_col)] if count_col else []
    return rows.select(*columns, *dropped)
