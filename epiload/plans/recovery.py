"""Load the rows that a feed lost because their state was misspelt.

A load drops rows whose state matches no jurisdiction exactly, and the watermark
then passes them.  A recovery finds those that match exactly one jurisdiction
once outer spaces and case are ignored, and appends them as a load of its own.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from epiload.functions.dates import parse_date_lenient, parse_date_strict
from epiload.functions.missing import na_to_null
from epiload.functions.text import fold_case
from epiload.operators.lookups import bounded_broadcast
from epiload.operators.warehouse import SEED_WATERMARK, AuditRow, PublishConflict, remove_own_folder
from epiload.plans.feeds import breaks_a_limit, stage_feed, violating_rows, with_broken_limits
from epiload.plans.jobs import FEEDS
from epiload.plans.loads import Run, open_run, refresh_all
from epiload.plans.specs import FeedSpec
from epiload.session import new_work_dir
from epiload.sources.deliveries import delivered_rows, partitioned_deliveries

REPORT = "table_name string, rows_unmatched bigint, rows_recovered bigint, rows_left bigint, rows_stored bigint, watermark date"


def recover_unmatched(run: Run, spec: FeedSpec, raw: DataFrame) -> tuple[int, int]:
    """Load an incremental feed's misspelt rows; how many rows had no exact match, and how many of them were loaded.

    Each recovery starts after the last day that the one before it covered, so
    no row is recovered twice.  The watermark stays.  The other rows go to
    quarantine, each with the column that keeps it out.
    """
    wh = run.warehouse
    key = next(c for c in spec.columns if c.kind == "state_key")
    covered = max((dt.date.fromisoformat(r.recovered_to) for r in wh.rows_of(spec.table) if r.recovered_to), default=SEED_WATERMARK)
    name = F.col(f"state_{key.by}")
    plain = lambda c: fold_case(F.trim(c))
    exact = bounded_broadcast(run.dims.states.select(name.alias("__exact")), known_rows=run.dims.state_rows)
    spelt = run.dims.states.groupBy(plain(name).alias("__plain")).agg(F.min(name).alias("__state"), F.count_distinct(name).alias("n")).where("n = 1").drop("n")
    state = F.col(f"`{key.source}`")

    rows = raw.select([na_to_null(F.col(f"`{s}`")).alias(s) for s in spec.sources()])
    rows = rows.withColumn("__day", parse_date_strict(F.col(f"`{spec.watermark_source}`"), spec.watermark_fmt)).where(F.col("__day") > F.lit(covered))
    lost = rows.join(exact, state == F.col("__exact"), "left_anti").join(bounded_broadcast(spelt, known_rows=run.dims.state_rows), plain(state) == F.col("__plain"), "left")
    first, last = run.dims.calendar.agg(F.min("calendar_date"), F.max("calendar_date")).first()
    reason = F.when(F.col("__state").isNull(), key.source)
    for c in spec.columns:
        if c.kind == "calendar_key":
            text = F.col(f"`{c.source}`")
            day = parse_date_strict(text, c.fmt) if c.fmt else parse_date_lenient(text)
            reason = reason.when(~F.coalesce(day.between(F.lit(first), F.lit(last)), F.lit(False)), c.source)
    found = f"{wh.root}/unmatched/{spec.table}/{new_work_dir(run.spark, 'rows').rsplit('/', 1)[-1]}"
    seen = Observation(f"unmatched_{spec.table}_{covered}")
    lost.drop("__plain").withColumn("__reason", reason).observe(seen, F.count("*").alias("rows"), F.max("__day").alias("last")).write.parquet(found)
    unmatched = int(seen.get["rows"])
    if not unmatched:
        return 0, 0

    lost = run.spark.read.parquet(found)
    staged = stage_feed(spec, lost.where("__reason is null").withColumn(key.source, F.col("__state")), run.dims, covered, run.now)
    head = wh.head(spec.table)
    path = wh.new_load_path(spec.table, head.load_id + 1)
    loaded = Observation(f"recovered_{spec.table}_{covered}")
    staged.where(~breaks_a_limit(spec)).observe(loaded, F.count("*").alias("rows")).select(*spec.target_columns()).write.parquet(path)
    recovered = int(loaded.get["rows"])
    if recovered:
        try:
            wh.append_audit(AuditRow(head.load_id + 1, spec.table, None, run.run_date, "recover", recovered, path, recovered_to=seen.get["last"].isoformat()))
        except PublishConflict:
            remove_own_folder(run.spark, path)
            return recover_unmatched(run, spec, raw)
    left = lost.where("__reason is not null").select(
        F.lit(spec.table).alias("feed"), F.col("__reason").alias("column_name"), F.lit("lookup").alias("rule"),
        F.to_json(F.struct(*[F.col(f"`{s}`") for s in spec.sources()])).alias("row"))
    left.unionByName(violating_rows(spec, with_broken_limits(spec, staged))).write.parquet(f"{wh.root}/quarantine/{spec.table}/{path.rsplit('/', 1)[-1]}")
    return unmatched, recovered


def recover_unmatched_rows(spark: SparkSession, raw_root: str, warehouse_root: str | None = None) -> DataFrame:
    """Load all feeds, then recover the misspelt rows of each incremental feed that was loaded and has a state."""
    run = open_run(spark, raw_root, warehouse_root)
    shared = partitioned_deliveries(spark, raw_root)
    loaded = {r.table_name for r in refresh_all(run, list(FEEDS.values()), raw_root, deliveries=shared) if r.status == "loaded"}
    specs = [s for s in FEEDS.values() if s.incremental and s.table in loaded and any(c.kind == "state_key" for c in s.columns)]
    return recovery_report(run, specs, partial(delivered_rows, spark, raw_root, deliveries=shared))


def recovery_report(run: Run, specs: list[FeedSpec], delivered, parallelism: int = 8) -> DataFrame:
    """Recover each feed's rows among ``delivered(spec)``; one row per feed.

    Feeds run as concurrent Spark jobs, so that no core waits for the last task of a single feed.
    """
    def one(spec: FeedSpec) -> tuple:
        unmatched, recovered = recover_unmatched(run, spec, delivered(spec))
        stored = sum(load.row_count for load in run.warehouse.published_loads(spec.table))
        return spec.table, unmatched, recovered, unmatched - recovered, stored, run.warehouse.watermark(spec.table)

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return run.spark.createDataFrame(list(pool.map(one, specs)), REPORT)
