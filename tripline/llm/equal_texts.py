"""Exact duplicates by recipes of content-defined chunks.

A text is cut where its own characters say so, which makes equal texts fall
into equal chunks.  Each chunk gets a short identifier, and every chunk text
travels once to verify that no two texts share one.  From then on only the
ordered identifier lists, the recipes, are grouped and compared; the
documents themselves don't move again.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.llm.storage import stored

#: Characters that don't count when texts are compared.
SPACE = " \t\n\x0b\x0c\r"

#: A chunk ends at the first punctuation mark after 1024 characters, or after 8192.
CHUNKS = r"(?s).{1024,8192}?\p{Punct}|.{1,8192}"

#: More rows than one in this many make a group hot; there can't be more such groups than this.
HOT_GROUPS = 1000


def identifiers(chunks: Column, seed: int) -> Column:
    """Two 64-bit hashes of each chunk, as one list: all first ones, then all second ones."""
    return F.concat(F.transform(chunks, lambda c: F.xxhash64(F.lit(2 * seed), c)), F.transform(chunks, lambda c: F.xxhash64(F.lit(2 * seed + 1), c)))


def clashes(chunks: DataFrame, seed: int) -> DataFrame:
    """Identifiers that two different texts of the column chunk share."""
    named = chunks.select(identifiers(F.array("chunk"), seed).alias("name"), "chunk")
    return named.groupBy("name").agg(F.min("chunk").alias("low"), F.max("chunk").alias("high")).where("low <> high").select("name")


def equal_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every document, the one that stands for all documents with the same text.

    Texts are equal if they are identical without white space; null counts
    as empty, and all empty texts are equal.  Of each group the longest
    original text stays, then the smallest id; a missing id comes last, and
    of rows that repeat an id exactly one stays.  Further columns of docs are
    ignored.  Returns (id_col, keep_id, group_size, kept, text_sha256), one
    row per row of docs; an empty table gives no rows.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    bare = F.translate("text", SPACE, "")
    chunks = F.regexp_extract_all(bare, F.lit(CHUNKS), F.lit(0))
    seed = next(s for s in itertools.count() if clashes(texts.select(F.explode(chunks).alias("chunk")), s).isEmpty())

    rows = stored(texts.select(
        F.monotonically_increasing_id().alias("row"), "id", F.length("text").cast("long").alias("size"),
        identifiers(chunks, seed).alias("recipe"), F.sha2(bare, 256).alias("sha256")), "recipes")
    # the smallest: the longest text, a known id before none, the smallest id, the first row
    first = F.min(F.struct((-F.col("size")).alias("size"), F.col("id").isNull().alias("missing"), "id", "row")).alias("first")
    groups = stored(rows.groupBy("recipe").agg(first, F.count(F.lit(1)).alias("group_size")), "groups")
    found = groups.select("recipe", F.col("first.id").alias("keep_id"), F.col("first.row").alias("keep_row"), "group_size")

    limit = rows.count() / HOT_GROUPS
    hot = F.broadcast(found.where(F.col("group_size") > limit))  # at most HOT_GROUPS rows
    rest = rows.join(hot.select("recipe"), "recipe", "left_anti").join(found.where(F.col("group_size") <= limit), "recipe")
    return rows.join(hot, "recipe").unionByName(rest).select(
        F.col("id").alias(id_col), "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), F.col("sha256").alias("text_sha256"))
