"""Removal of lines that many pages of a site repeat.

A line's frequency is the share of a host's different texts that contain it.
Menus, notices and slogans recur over a site, prose does not, so lines above a
ratio are dropped from all pages of that host.  Prose does recur in copies of a
page.  So equal texts count once, and a text counts for a line only if most of
it is its own: near copies share most of their lines, and those stay.  On sites
whose pages are mostly menu no such text may be left, but there most pages have
the menu, and each has something else besides.

Lines are counted by hash and summed before they are shuffled, so neither a
large host nor a line that every page has is a hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiload.llm.tables import stored

#: Prose lines of different texts hardly ever agree, and on a host of several languages a notice reaches few pages.
BOILERPLATE_RATIO = 0.005
#: On fewer pages than this a share above the ratio may be chance.
MIN_PAGES = 5
#: On this many pages a line is no chance if most of the host's pages have it.
MIN_OF_MOST = 3
#: A text counts for its lines if no more of it than this is repeated elsewhere on the host,
#: and for a line that most of the host's texts have if anything else is left of it.
MOSTLY = 0.5
#: The least share of a page that has to be left for its lines to be dropped.
LEAST_LEFT = 0.1


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _has_text(line: Column) -> Column:
    return F.trim(line) != ""


def _amount(lines: Column) -> Column:
    """Characters of the lines, without blanks."""
    return F.length(F.replace(F.array_join(lines, ""), F.lit(" ")))


def _is_frequent(ratio: float, min_pages: int) -> Column:
    return (F.col("n") >= min_pages) & (F.col("n") > ratio * F.col("pages")) | _most_have_it("n")


def _most_have_it(n: str) -> Column:
    return (F.col(n) >= MIN_OF_MOST) & (2 * F.col(n) > F.col("pages"))


def boilerplate_lines(pages: DataFrame, ratio: float = BOILERPLATE_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """``host`` and ``boilerplate``, the hashes of its frequent lines, from ``host`` and ``text``.

    Lines that are frequent with all copies counted come first; only these are
    then counted over different texts.
    """
    pages = pages.where("host is not null").withColumn("text_hash", F.xxhash64("text"))
    lines = F.split("text", "\n")
    hashes = lambda of: F.array_distinct(F.transform(of, _line_hash))
    totals = pages.select("host", "text_hash").distinct().groupBy("host").agg(F.count("*").alias("pages"))
    counts = pages.select("host", F.explode(hashes(F.filter(lines, _has_text))).alias("line")).groupBy("host", "line").agg(F.count("*").alias("n"))
    repeated = stored(counts.join(totals, "host").where(_is_frequent(ratio, min_pages))
                      .groupBy("host", "pages").agg(F.collect_list("line").alias("repeated")), "lines")

    shared = F.filter(lines, lambda line: _has_text(line) & F.array_contains("repeated", _line_hash(line)))
    own = pages.join(repeated, "host").where(_amount(shared) < _amount(lines))
    counts = (own.select("host", "pages", "text_hash", (_amount(shared) <= MOSTLY * _amount(lines)).alias("is_own"), F.explode(hashes(shared)).alias("line"))
              .distinct().groupBy("host", "pages", "line").agg(F.count_if("is_own").alias("n"), F.count("*").alias("n_with_more")))
    return (counts.where(_is_frequent(ratio, min_pages) | _most_have_it("n_with_more"))
            .groupBy("host").agg(F.collect_list("line").alias("boilerplate")))


def drop_boilerplate(documents: DataFrame, host_column: str = "source", text_column: str = "text",
                     ratio: float = BOILERPLATE_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """``row`` (the whole input row), ``text`` without boilerplate lines, ``n_lines`` and ``n_dropped_lines``.

    Lines are compared without surrounding blanks; blank lines stay.  Rows
    without a host keep their text, and a null text stays null with no lines.  A
    page of which less than ``LEAST_LEFT`` would be left stays whole, so that
    removing near duplicates can keep one of its kind.  Columns of any name
    survive inside ``row``; an empty table gives an empty result.
    """
    rows = documents.select(F.struct("*").alias("row"))
    pages = rows.select(F.col(f"row.{host_column}").alias("host"), F.col(f"row.{text_column}").alias("text"))
    frequent = stored(boilerplate_lines(pages, ratio, min_pages), "lines")
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda line: ~_has_text(line) | ~F.array_contains("boilerplate", _line_hash(line)))
    return (rows.withColumn("host", F.col(f"row.{host_column}")).withColumn("text", F.col(f"row.{text_column}"))
            .join(frequent, "host", "left")
            .select("row", lines.alias("lines"), F.when(F.col("boilerplate").isNull(), lines).otherwise(kept).alias("kept"))
            .select("row", "lines", F.when(_amount("kept") < LEAST_LEFT * _amount("lines"), F.col("lines")).otherwise(F.col("kept")).alias("kept"))
            .select("row", F.array_join("kept", "\n").alias("text"), F.coalesce(F.array_size("lines"), F.lit(0)).cast("long").alias("n_lines"),
                    F.coalesce(F.array_size("lines") - F.array_size("kept"), F.lit(0)).cast("long").alias("n_dropped_lines")))


def documents_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without the lines that its source repeats."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "source", "text")
    return drop_boilerplate(documents).select("row.doc_id", "text", "n_lines", "n_dropped_lines")


def strip_boilerplate(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """The documents with their own columns, boilerplate lines removed from ``text`` and ``n_chars`` counted anew."""
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long").alias("n_chars")}
    return drop_boilerplate(documents).select(*(changed.get(c, F.col("row")[c].alias(c)) for c in documents.columns))
