"""Removal of boilerplate lines that many sites share.

Method: the spread of a line is the number of distinct sites that have it. A
HyperLogLog sketch of the sites is kept per line hash, and sketches merge as
rows are aggregated. Where the estimate is near the threshold, the sites are
counted exactly. Lines that reach the threshold are boilerplate; the document
with the smallest id keeps its first occurrence, so no text is lost from the
corpus, and all others lose theirs.

All steps are DataFrame expressions. Lines that occur in fewer rows than the
threshold can't reach it and are left out first, by a count that is combined
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.common import cut_lineage, whole_text

# Distinct sites from which a line is boilerplate.
SITES = 10

# Size of a sketch, as a power of two, and its standard error.
SKETCH_BITS = 10
SKETCH_ERROR = 1.04 / 2 ** (SKETCH_BITS / 2)


def line_rows(docs: DataFrame) -> DataFrame:
    """``row_key``, ``doc_id``, ``site``, ``line`` (a hash) and ``at`` of each line that is not blank. Lines are compared without the white space around them."""
    lines = docs.select("row_key", "doc.doc_id", F.col("doc.source").alias("site"), F.posexplode(F.split(whole_text("doc.text"), "\n")).alias("at", "words"))
    return lines.where(F.col("words").rlike(r"\S")).select("row_key", "doc_id", "site", F.xxhash64(F.btrim("words", F.lit(" \t\v\f\r"))).alias("line"), "at")


def boilerplate(lines: DataFrame, sites: int) -> DataFrame:
    """``line`` and ``spread`` of the lines on at least so many sites; null is no site."""
    near = 4 * SKETCH_ERROR
    sketched = lines.where("site is not null").groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("spread"))
    sketched = cut_lineage(sketched.where(F.col("spread") >= sites * (1 - near) - 1))
    sure = sketched.where(F.col("spread") > sites * (1 + near) + 1)
    unsure = sketched.join(sure, "line", "left_anti").select("line")
    # Pairs are made distinct before the join, so a line in very many rows costs a row per site there.
    pairs = lines.where("site is not null").groupBy("line", "site").agg(F.lit(1).alias("one"))
    exact = pairs.join(unsure, "line").groupBy("line").agg(F.count("site").alias("spread"))
    return sure.union(exact.where(F.col("spread") >= sites))


def drop_boilerplate(docs: DataFrame, sites: int = SITES) -> DataFrame:
    """Remove lines, of any length but blank ones, that are on at least ``sites`` distinct sites.

    ``docs`` has ``doc_id``, ``text`` and ``source`` (the site). Returns its
    rows and columns with the lines taken out of ``text``, and with
    ``n_lines`` and ``n_removed``; columns of ``docs`` with these names are
    replaced. A document that consists of boilerplate keeps an empty text.
    Null texts stay null and have no lines. Exact copies of a row are treated
    alike; rows without a source count for no site but lose lines too.
    """
    # Rows are told apart by id and text, as an id can repeat or be missing.
    # The caller's columns stay in a struct, apart from those that are added here.
    keyed = docs.select(F.xxhash64("doc_id", "text", F.lit(1)).alias("row_key"), F.struct("*").alias("doc"))
    lines = line_rows(keyed)
    # Tables that lines are joined to are written first. A join that reads both sides from a shuffle
    # can be split where one line has very many rows.
    frequent = cut_lineage(lines.groupBy("line").count().where(F.col("count") >= sites).select("line"))
    candidates = cut_lineage(lines.join(frequent, "line"))
    spread = cut_lineage(boilerplate(candidates, sites).select("line"))
    place = lambda: F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id"), F.col("row_key"), F.col("at"))
    # Taken from all candidates, so that rows of a line are combined before they are shuffled.
    first = candidates.groupBy("line").agg(F.min(place()).alias("first")).join(spread, "line")
    first = cut_lineage(first)
    removed = candidates.join(first, "line").where(place() != F.col("first"))
    removed = removed.groupBy("row_key").agg(F.collect_set("at").alias("removed_lines"))
    joined = keyed.join(removed, "row_key", "left").withColumn("lines", F.split("doc.text", "\n"))
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("removed_lines"))
    left = F.array_join(F.transform(stay, lambda at: F.col("lines")[at]), "\n")
    text = F.when(F.col("removed_lines").isNull(), F.col("doc.text")).otherwise(left)
    return joined.select(
        *((text if c == "text" else F.col("doc").getField(c)).alias(c) for c in docs.columns if c not in ("n_lines", "n_removed")),
        F.when(F.col("doc.text") == "", 0).otherwise(F.coalesce(F.array_size("lines"), F.lit(0))).cast("long").alias("n_lines"),
        F.coalesce(F.array_size("removed_lines"), F.lit(0)).cast("long").alias("n_removed"),
    )
