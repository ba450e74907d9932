"""Feed discovery: choose the COVID-19 datasets of the open-data catalog and what to fetch.

The selection is a keyword match on whole elements (``covid-19`` or
``coronavirus``, ignoring case); the landing file name is the title with
punctuation removed.  What is still to fetch is the manifest minus files already
landed, one dataset per file name (the smallest identifier wins).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiload.functions.text import fold_case, title_slug
from epiload.session import new_work_dir
from epiload.sources.catalog import catalog_scan
from epiload.sources.tables import read_raw

# Catalog keywords that mark a COVID-19 dataset (whole element, any case).
SELECTION_KEYWORDS = ("covid-19", "coronavirus")


def select_feeds(catalog: DataFrame, words: tuple[str, ...] = SELECTION_KEYWORDS) -> DataFrame:
    """Manifest rows: identifier, title, first download URL and landing file name."""
    first_url = F.get(F.col("distribution"), 0)["downloadURL"]
    chosen = catalog.where(
        (F.size("keyword") > 0)
        & (F.size("distribution") > 0)
        & F.exists("keyword", lambda k: fold_case(k).isin(*words))
        & first_url.isNotNull()
    )
    return chosen.select("identifier", "title", first_url.alias("url"), title_slug("title").alias("file_name"))


def _catalog(spark: SparkSession, raw_root: str) -> DataFrame:
    return catalog_scan(spark, f"{raw_root.rstrip('/')}/dataset_catalog.parquet")


def discover_feeds(spark: SparkSession, raw_root: str, manifest_dir: str | None = None) -> DataFrame:
    """Select the catalog's COVID-19 datasets and write the manifest of files they land as."""
    out = manifest_dir or new_work_dir(spark, "manifest")
    select_feeds(_catalog(spark, raw_root)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def pending_files(manifest: DataFrame, landed: DataFrame) -> DataFrame:
    """Files still to fetch: manifest rows not yet landed, one per file name (smallest identifier)."""
    todo = manifest.join(landed.select("file_name"), "file_name", "left_anti")
    one = todo.groupBy("file_name").agg(
        F.min_by(F.struct("identifier", "title", "url"), "identifier").alias("r")
    )
    return one.select("file_name", "r.identifier", "r.title", "r.url")


def pending_downloads(spark: SparkSession, raw_root: str) -> DataFrame:
    """List the files still to fetch: selected datasets whose file is not in the landing folder."""
    return pending_files(select_feeds(_catalog(spark, raw_root)), read_raw(spark, raw_root, "landed_files"))


def slug_collisions(spark: SparkSession, raw_root: str) -> DataFrame:
    """Landing file names that two or more selected datasets would write to."""
    manifest = select_feeds(_catalog(spark, raw_root))
    g = manifest.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("datasets"),
        F.array_sort(F.collect_list("identifier")).alias("identifiers"),
    )
    return g.where(F.col("datasets") >= 2)


def catalog_keyword_stats(spark: SparkSession, raw_root: str) -> DataFrame:
    """Datasets per normalized keyword, with how many of them are selected as COVID-19 feeds."""
    catalog = _catalog(spark, raw_root)
    words = catalog.select("identifier", F.explode("keyword").alias("kw")).select(
        "identifier", fold_case(F.regexp_replace("kw", r"(?U)^\s+|\s+$", "")).alias("keyword")
    ).where(F.col("keyword").isNotNull() & (F.col("keyword") != "")).distinct()
    selected = select_feeds(catalog).select("identifier").distinct().withColumn("sel", F.lit(1))
    tagged = words.join(selected, "identifier", "left")
    return tagged.groupBy("keyword").agg(
        F.count(F.lit(1)).alias("datasets"),
        F.count("sel").alias("selected"),
    )


def landed_file_inventory(spark: SparkSession, raw_root: str) -> DataFrame:
    """Landed files matched to selected datasets, flagged as orphan, empty or ok."""
    landed = read_raw(spark, raw_root, "landed_files")
    per_file = select_feeds(_catalog(spark, raw_root)).groupBy("file_name").agg(F.count(F.lit(1)).alias("datasets"))
    joined = landed.join(per_file, "file_name", "left").withColumn("datasets", F.coalesce("datasets", F.lit(0)).cast("bigint"))
    status = (
        F.when(F.col("datasets") == 0, F.lit("orphan"))
        .when(F.col("size_bytes") == 0, F.lit("empty"))
        .otherwise(F.lit("ok"))
    )
    return joined.select(
        "file_name", F.col("landed_at").cast("timestamp_ntz").alias("landed_at"), "size_bytes", "datasets",
        status.alias("status"),
    )


# ----- reference SQL (DuckDB, raw tables as views) ------------------------------

DISCOVER_FEEDS_SQL = """SELECT identifier, title, distribution[1].downloadURL AS url,
       regexp_replace(title, '[ \\-–,()''.:/]', '', 'g') || '.csv' AS file_name
FROM dataset_catalog
WHERE len(keyword) > 0 AND len(distribution) > 0 AND distribution[1].downloadURL IS NOT NULL
  AND len(list_filter(keyword, lambda k: lower(k) IN ('covid-19', 'coronavirus'))) > 0"""

PENDING_DOWNLOADS_SQL = f"""WITH m AS ({DISCOVER_FEEDS_SQL}),
todo AS (SELECT * FROM m WHERE file_name NOT IN (SELECT file_name FROM landed_files WHERE file_name IS NOT NULL))
SELECT file_name, identifier, title, url FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY identifier) AS rn FROM todo
) WHERE rn = 1"""

SLUG_COLLISIONS_SQL = f"""SELECT file_name, count(*) AS datasets, list_sort(list(identifier)) AS identifiers
FROM ({DISCOVER_FEEDS_SQL}) GROUP BY file_name HAVING count(*) >= 2"""

CATALOG_KEYWORD_STATS_SQL = f"""WITH k AS (
    SELECT DISTINCT identifier, lower(regexp_replace(kw, '^\\s+|\\s+$', '', 'g')) AS keyword
    FROM (SELECT identifier, unnest(keyword) AS kw FROM dataset_catalog)
    WHERE kw IS NOT NULL
)
SELECT keyword, count(*) AS datasets,
       count(*) FILTER (WHERE identifier IN (SELECT identifier FROM ({DISCOVER_FEEDS_SQL}))) AS selected
FROM k WHERE keyword <> '' GROUP BY keyword"""

LANDED_FILE_INVENTORY_SQL = f"""WITH m AS (SELECT file_name, count(*) AS n FROM ({DISCOVER_FEEDS_SQL}) GROUP BY file_name)
SELECT l.file_name, l.landed_at, l.size_bytes, COALESCE(m.n, 0) AS datasets,
       CASE WHEN COALESCE(m.n, 0) = 0 THEN 'orphan' WHEN l.size_bytes = 0 THEN 'empty' ELSE 'ok' END AS status
FROM landed_files l LEFT JOIN m USING (file_name)"""
