"""Column statistics and key counts that are kept for each load and merged for the whole table.

A load never changes once it is published, so what was counted about it stays
true.  A question about the table then costs a merge of small files, however
many rows the table has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiload.operators.warehouse import AuditRow, Warehouse, matching
from epiload.session import new_work_dir

STATISTICS = "column_name string, rows bigint, nulls bigint, sketch binary"
KEY_COUNTS = "load_id bigint, column_name string, key_value int, rows bigint"

#: A sketch of 2 ** 16 registers (64 KB when full) has a standard error of 0.4 %.
SKETCH_LOG2 = 16
#: First merges of the tasks' sketches, so that no task receives those of all others.
MERGERS = 64


def column_statistics(rows: DataFrame, columns: list[str], by: list[str] | None = None) -> DataFrame:
    """Rows, nulls and a sketch of the distinct values of each of ``columns``, for each group of ``by``."""
    by = by or []
    value = lambda c: F.when(F.col(f"`{c}`").isNotNull(), F.xxhash64(F.col(f"`{c}`")))  # one hash for every type, empty text included
    of_column = [F.struct(F.lit(c).alias("column_name"), F.count("*").alias("rows"), F.count_if(F.col(f"`{c}`").isNull()).alias("nulls"),
                          F.hll_sketch_agg(value(c), F.lit(SKETCH_LOG2)).alias("sketch")) for c in columns]
    dealt = rows.withColumn("__merger", F.pmod(F.spark_partition_id(), F.lit(MERGERS)))
    partial = dealt.groupBy(*by, "__merger").agg(F.array(*of_column).alias("found"))
    return merged_statistics(partial.select(*by, F.inline("found")), by)


def merged_statistics(statistics: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Statistics of all the rows that several ``statistics`` were taken from."""
    return statistics.groupBy(*(by or []), "column_name").agg(
        F.sum("rows").alias("rows"), F.sum("nulls").alias("nulls"), F.hll_union_agg("sketch").alias("sketch"))


def original_loads(warehouse: Warehouse, table: str) -> list[AuditRow]:
    """The loads that the table's present rows came with; a merged load stands for those it replaced."""
    by_id = {r.load_id: r for r in warehouse.rows_of(table)}

    def sources(row: AuditRow) -> list[AuditRow]:
        return [s for i in row.merged for s in sources(by_id[i])] if row.merged else [row]

    return [s for row in warehouse.published_loads(table) for s in sources(row)]


def table_statistics(warehouse: Warehouse, table: str, schema) -> DataFrame:
    """The merged statistics of a table's loads; only loads that were published without any are read."""
    loads = original_loads(warehouse, table)
    kept = [r.statistics for r in loads if r.statistics]
    unknown = [r for r in loads if not r.statistics]
    found = warehouse.spark.read.schema(STATISTICS).parquet(*kept) if kept else warehouse.spark.createDataFrame([], STATISTICS)
    if unknown:
        found = found.unionByName(column_statistics(warehouse.read_loads(unknown, schema), schema.names))
    return merged_statistics(found)


def key_counts(warehouse: Warehouse, table: str, schema, keys: list[str]) -> DataFrame:
    """(``column_name``, ``key_value``, ``rows``): how often each non-null key stands in the table's key columns.

    Counts are kept for each load, so only loads that came since the last call are read.
    """
    folder = f"{warehouse.root}/keys/{table}"
    loads = {r.load_id: r for r in original_loads(warehouse, table)}
    new = [loads[i] for i in sorted(loads.keys() - counted_loads(warehouse, table))]
    if new:
        out = f"{folder}/{new_work_dir(warehouse.spark, 'scan').rsplit('/', 1)[-1]}"
        ids = F.create_map(*[F.lit(x) for r in new for x in (r.path.rsplit("/", 1)[-1], r.load_id)])
        rows = warehouse.read_loads(new, schema).withColumn("load_id", ids[F.expr("element_at(split(_metadata.file_path, '/'), -2)")])
        cells = F.explode(F.array(*[F.struct(F.lit(k).alias("column_name"), F.col(k).alias("key_value")) for k in keys]))
        counts = rows.select("load_id", cells.alias("cell")).groupBy("load_id", "cell.column_name", "cell.key_value").agg(F.count("*").alias("rows"))
        counts.write.parquet(out)
    scans = _scans(warehouse, table)
    if not scans:
        return warehouse.spark.createDataFrame([], KEY_COUNTS).drop("load_id")
    found = warehouse.spark.read.schema(KEY_COUNTS).parquet(*scans)
    once = found.where(F.col("load_id").isin(*loads)).groupBy("load_id", "column_name", "key_value").agg(F.max("rows").alias("rows"))  # two checks at once count a load twice
    return once.where("key_value is not null").groupBy("column_name", "key_value").agg(F.sum("rows").alias("rows"))


def counted_loads(warehouse: Warehouse, table: str) -> set[int]:
    """The ids of the loads whose keys have been counted."""
    scans = _scans(warehouse, table)
    return {r[0] for r in warehouse.spark.read.schema(KEY_COUNTS).parquet(*scans).select("load_id").distinct().collect()} if scans else set()


def _scans(warehouse: Warehouse, table: str) -> list[str]:
    """Finished scans only: Spark marks a folder when all of it is written."""
    return [p.rsplit("/", 1)[0] for p in matching(warehouse.spark, f"{warehouse.root}/keys/{table}/*/_SUCCESS")]
