"""Audited feed loads: incremental appends, full refreshes and the daily run over all feeds.

A load is one Spark job: the staged rows are written to the load's own folder
while an ``Observation`` counts rows, takes the newest watermark date and counts
every limit violation in the same pass.  Only then is the audit row appended,
which publishes the rows and advances the watermark together.  A load that
breaks a declared limit writes its violating rows to quarantine and publishes
nothing; an incremental load that finds no new row publishes nothing either.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiload.functions.dates import parse_date_strict
from epiload.functions.missing import na_to_null
from epiload.operators.dimensions import CALENDAR_START, calendar_dimension, state_dimension
from epiload.operators.lookups import Dimensions
from epiload.operators.state_names import STATE_NAMES, name_periods, names_held_twice, new_names
from epiload.operators.statistics import column_statistics
from epiload.operators.warehouse import SEED_WATERMARK, AuditRow, Head, PublishConflict, Warehouse, exists, remove_own_folder
from epiload.plans.feeds import BROKEN, UNREADABLE, WM, breaks_a_limit, stage_feed, violating_rows, violation_metrics, with_broken_limits
from epiload.plans.specs import FeedSpec
from epiload.session import new_work_dir
from epiload.sources.deliveries import delivered_rows
from epiload.sources.tables import read_raw

# The fixed run clock used when a caller does not pass one.
DEFAULT_CLOCK = dt.datetime(2024, 2, 1, 6, 0, 0)

# Rows of one file of a slice and of a merged load.
SLICE_FILE_ROWS = 1_000_000
MERGED_FILE_ROWS = 5_000_000

BROKEN_FIELD = T.StructField(BROKEN, T.ArrayType(T.StructType([T.StructField("column_name", T.StringType()), T.StructField("rule", T.StringType())])))

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("rows_dropped", T.LongType()),
        T.StructField("watermark", T.DateType()),
    ]
)


@dataclass
class LoadReport:
    table_name: str
    mode: str
    status: str
    rows_loaded: int
    watermark: dt.date | None
    load_id: int | None = None
    dropped: dict = field(default_factory=dict)
    violations: dict = field(default_factory=dict)
    error: str | None = None
    quarantined: int = 0

    def as_row(self) -> tuple:
        return (self.table_name, self.mode, self.status, int(self.rows_loaded), sum(self.dropped.values()), self.watermark)


@dataclass
class Run:
    """One warehouse run: the store, the dimensions, the run clock, and whether loads keep column statistics."""

    spark: SparkSession
    warehouse: Warehouse
    dims: Dimensions
    now: dt.datetime
    statistics: bool = False

    @property
    def run_date(self) -> dt.date:
        return self.now.date()


def open_run(
    spark: SparkSession,
    raw_root: str,
    warehouse_root: str | None = None,
    now: dt.datetime = DEFAULT_CLOCK,
    write_dimensions: bool = True,
    calendar_start: dt.date = CALENDAR_START,
    calendar_end: dt.date | None = None,
    statistics: bool = False,
) -> Run:
    """Open a warehouse (a fresh one under the shared folder by default) and bring its dimensions up to date.

    Stored dimensions only grow: states and days keep the keys that published
    facts refer to.
    """
    root = warehouse_root or new_work_dir(spark, "warehouse")
    wh = Warehouse(spark, root)
    jurisdictions = read_raw(spark, raw_root, "jurisdictions")
    calendar = calendar_dimension(spark, now, calendar_start, calendar_end)
    if write_dimensions:
        states = grow_dimension(spark, wh.dimension_path("states"), "state_key", lambda old: state_dimension(jurisdictions, now, old))
        calendar = grow_dimension(spark, wh.dimension_path("calendar"), "calendar_key", lambda _: calendar)
    else:
        states = state_dimension(jurisdictions, now)
    return Run(spark, wh, Dimensions(states, calendar, stored_names(wh)), now, statistics)


def stored_names(warehouse: Warehouse) -> DataFrame | None:
    """The periods of all state names, or None if no state of the warehouse was ever renamed."""
    path = warehouse.dimension_path("state_names")
    return name_periods(warehouse.spark.read.schema(STATE_NAMES).parquet(path)) if exists(warehouse.spark, path) else None


def adopt_names(run: Run, jurisdictions: DataFrame, day: dt.date) -> Run:
    """The run with the names of ``jurisdictions`` valid from ``day`` on; every state keeps its key.

    States that are new get their keys first.  Rejects names that two states
    would hold on one day.  Names that the warehouse already has change nothing.
    """
    wh = run.warehouse
    path = wh.dimension_path("state_names")
    states = grow_dimension(run.spark, wh.dimension_path("states"), "state_key", lambda old: state_dimension(jurisdictions, run.now, old))
    known = run.spark.read.schema(STATE_NAMES).parquet(path) if exists(run.spark, path) else run.spark.createDataFrame([], STATE_NAMES)
    new = new_names(known, states, jurisdictions, day).cache()
    clash = names_held_twice(name_periods(known.unionByName(new))).first()
    if clash:
        raise ValueError(f"state name {clash['state_name']!r} is in conflict with another one on {clash['day']}")
    if not new.isEmpty():
        new.coalesce(1).write.mode("append").parquet(path)
    new.unpersist()
    return replace(run, dims=Dimensions(states, run.dims.calendar, stored_names(wh)))


def grow_dimension(spark: SparkSession, path: str, key: str, build: Callable[[DataFrame | None], DataFrame]) -> DataFrame:
    """Add the rows of ``build(stored rows)`` whose key is new to the dimension stored at ``path``."""
    if not exists(spark, path):
        build(None).write.parquet(path)
    else:
        stored = spark.read.parquet(path)
        new = build(stored).join(stored.select(key), key, "left_anti").select(*stored.columns)
        if not new.isEmpty():
            new.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def record(run: Run, report: LoadReport) -> LoadReport:
    """Keep the report with the warehouse and return it."""
    run.warehouse.record_outcome(report.table_name, {
        "status": report.status, "load_id": report.load_id, "rows_loaded": report.rows_loaded,
        "dropped": report.dropped, "violations": report.violations, "error": report.error})
    return report


@dataclass(frozen=True)
class StagedLoad:
    """Checked rows in a folder that no reader sees yet, and the audit row they were chosen by."""

    spec: FeedSpec
    head: Head
    path: str
    rows: int
    watermark: dt.date | None
    dropped: dict
    fingerprint: str | None = None
    statistics: str | None = None


def run_feed_load(run: Run, spec: FeedSpec, raw: DataFrame, since: dt.date | None = None, publish: bool = True) -> LoadReport:
    """Load one feed: stage, write, check, then publish with one audit row.

    ``since`` overrides the stored watermark (incremental feeds).  With
    ``publish=False`` the rows are written but no audit row is appended, which is
    what a load that stops before its last step leaves behind.
    """
    staged = stage_load(run, spec, raw, since)
    if isinstance(staged, LoadReport):
        return staged
    if not publish:
        return LoadReport(spec.table, spec.mode, "written", staged.rows, staged.head.watermark or SEED_WATERMARK, staged.head.load_id + 1, staged.dropped)
    return publish_load(run, staged)


def stage_load(run: Run, spec: FeedSpec, raw: DataFrame, since: dt.date | None = None) -> StagedLoad | LoadReport:
    """Write a load's rows where no reader looks; a report instead if they break a limit or bring nothing new."""
    wh = run.warehouse
    raw = spread_small_input(raw)
    head = wh.head(spec.table)
    prior = (since or head.watermark or SEED_WATERMARK) if spec.incremental else None
    lookups: dict = {}
    staged = stage_feed(spec, raw, run.dims, prior, run.now, lookups)
    metrics = [F.count(F.lit(1)).alias("rows")]
    if spec.incremental and spec.watermark_source:
        metrics.append(F.max(WM).alias("wm"))
    if not spec.incremental:
        metrics += fingerprint(spec)
    metrics += violation_metrics(spec)
    obs = Observation(f"load_{spec.table}_{id(staged)}")
    observed = staged.observe(obs, *metrics)

    lid = head.load_id + 1
    path = wh.new_load_path(spec.table, lid)
    # the watermark date stays in the files, beside the columns that readers ask for
    observed.select(*spec.target_columns(), *[c for c in observed.columns if c == WM]).write.parquet(path)
    m = obs.get
    unreadable = int(lookups.pop(UNREADABLE).get["rows"]) if UNREADABLE in lookups else 0
    dropped = _lookup_drops(lookups)
    violations = {k[3:]: int(v) for k, v in m.items() if k.startswith("v::") and v}
    if unreadable:
        violations[f"{spec.watermark_source}::date"] = unreadable
    if violations:
        violating_rows(spec, with_broken_limits(spec, staged.where(breaks_a_limit(spec)))).write.parquet(f"{wh.root}/quarantine/{spec.table}/{path.rsplit('/', 1)[-1]}")
        remove_own_folder(run.spark, path)
        return record(run, LoadReport(spec.table, spec.mode, "failed", 0, prior, lid, dropped, violations))
    rows = int(m["rows"])
    contents = None if spec.incremental else f"{rows}:{m['sum_1']}:{m['sum_2']}"
    if spec.incremental and rows == 0 or contents and contents == head.fingerprint:
        remove_own_folder(run.spark, path)
        return record(run, LoadReport(spec.table, spec.mode, "unchanged", 0, prior, None, dropped))
    return StagedLoad(spec, head, path, rows, m.get("wm"), dropped, contents)


def fingerprint(spec: FeedSpec) -> list[Column]:
    """Two sums of row hashes: equal for the same rows in any order, each as often, whenever they were loaded."""
    cells = [x for c in spec.columns for x in (F.col(c.target), F.col(c.target).isNull())]  # a hash passes over nulls
    return [F.sum(F.xxhash64(F.lit(seed), *cells).cast("decimal(38,0)")).alias(f"sum_{seed}") for seed in (1, 2)]


def publish_load(run: Run, load: StagedLoad) -> LoadReport:
    """Append the load's audit row; if another writer was first, keep the rows after its watermark and try again."""
    spec, wh = load.spec, run.warehouse
    while True:
        lid = load.head.load_id + 1
        if run.statistics and not load.statistics:
            load = replace(load, statistics=wh.new_statistics_path(spec.table))
            rows = run.spark.read.schema(spec.target_schema()).parquet(load.path)
            column_statistics(rows, rows.columns).coalesce(1).write.parquet(load.statistics)
        try:
            wh.append_audit(AuditRow(lid, spec.table, load.watermark, run.run_date, spec.mode, load.rows, load.path,
                                     fingerprint=load.fingerprint, statistics=load.statistics))
            return record(run, LoadReport(spec.table, spec.mode, "loaded", load.rows, load.watermark, lid, load.dropped))
        except PublishConflict:
            load = _after_newest(run, load)
            if load.rows == 0 and spec.incremental:
                remove_own_folder(run.spark, load.path)
                return record(run, LoadReport(spec.table, spec.mode, "unchanged", 0, load.head.watermark, None, load.dropped))


def _after_newest(run: Run, load: StagedLoad) -> StagedLoad:
    """The load as it would be had it started from the table's present newest audit row."""
    head = run.warehouse.head(load.spec.table)
    if not load.spec.incremental or head.watermark == load.head.watermark:
        return replace(load, head=head)
    obs = Observation(f"newer_{load.spec.table}_{head.load_id}")
    newer = run.spark.read.parquet(load.path).where(F.col(WM) > F.lit(head.watermark))
    path = run.warehouse.new_load_path(load.spec.table, head.load_id + 1)
    newer.observe(obs, F.count(F.lit(1)).alias("rows"), F.max(WM).alias("wm")).write.parquet(path)
    remove_own_folder(run.spark, load.path)
    return replace(load, head=head, path=path, rows=int(obs.get["rows"]), watermark=obs.get["wm"], statistics=None)


def load_together(runs: list[Run], spec: FeedSpec, deliveries: list[DataFrame]) -> list[LoadReport]:
    """Load one table from several writers at once, each with its own run and delivery.

    All writers have staged their rows before the first one publishes.
    """
    with ThreadPoolExecutor(max_workers=len(runs)) as pool:
        staged = list(pool.map(lambda run, raw: stage_load(run, spec, raw), runs, deliveries))
        return list(pool.map(lambda run, load: load if isinstance(load, LoadReport) else publish_load(run, load), runs, staged))


def spread_small_input(raw: DataFrame) -> DataFrame:
    """Spread an input that arrives in fewer splits than the cluster has cores.

    A large delivery is read in many splits and needs nothing.  A delivery of a
    few large files (or few Parquet row groups) would otherwise run its whole
    parse-and-lookup stage on a few cores; a round-robin repartition to the
    default parallelism costs one shuffle of the raw rows and uses every core.
    """
    parallelism = raw.sparkSession.sparkContext.defaultParallelism
    if raw.rdd.getNumPartitions() * 2 <= parallelism:
        return raw.repartition(parallelism)
    return raw


def _lookup_drops(lookups: dict) -> dict:
    """Rows dropped by each lookup, from the row counts observed between lookups."""
    counts = [(name, int(obs.get.get("rows", 0))) for name, obs in lookups.items()]
    drops = {}
    for (_, before), (name, after) in zip(counts, counts[1:]):
        drops[name.replace("after_", "")] = before - after
    return drops


def refresh_all(run: Run, specs: list[FeedSpec], raw_root: str, parallelism: int = 8,
                deliveries: DataFrame | None = None) -> list[LoadReport]:
    """Load every feed once from the rows delivered under ``raw_root``; one failure stops no other feed.

    Feeds run as concurrent Spark jobs from a small thread pool so that small
    feeds do not wait behind large ones.
    """
    return load_each(run, specs, lambda spec: run_feed_load(run, spec, delivered_rows(run.spark, raw_root, spec, deliveries)), parallelism)


def load_each(run: Run, specs: list[FeedSpec], load: Callable[[FeedSpec], LoadReport], parallelism: int = 8) -> list[LoadReport]:
    """``load`` every feed; an error is reported as its failure and stops no other feed."""
    run.warehouse.seed_watermarks([s.table for s in specs if s.incremental])

    def one(spec: FeedSpec) -> LoadReport:
        try:
            return load(spec)
        except Exception as exc:
            prior = (run.warehouse.watermark(spec.table) or SEED_WATERMARK) if spec.incremental else None
            return record(run, LoadReport(spec.table, spec.mode, "failed", 0, prior, error=str(exc)))

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return list(pool.map(one, specs))


def load_in_slices(run: Run, spec: FeedSpec, raw: DataFrame) -> list[tuple[dt.date, LoadReport]]:
    """Load an incremental feed one publication slice at a time, oldest first, each its own audited load.

    Every slice is one value of the feed's watermark date.  Instead of one full
    job per slice, a single job writes the typed rows partitioned by slice, and
    the written files tell how many rows and limit violations each has.
    Publishing a slice then only appends the audit row that names its folder.  The
    incremental rule still holds per slice: a slice loads only if its date is
    after the watermark stored by then, whoever stored it.  A slice that breaks a
    declared limit publishes nothing, its bad rows go to quarantine, and the later
    slices wait: they load, in order, by a call that brings the corrected slice.
    Rows whose date can't be read belong to no slice, so they reject the whole
    delivery.
    """
    wh = run.warehouse
    start = wh.watermark(spec.table) or SEED_WATERMARK
    text = na_to_null(spec.watermark_source)
    days = (raw.groupBy(parse_date_strict(text, spec.watermark_fmt).alias("slice"))
            .agg(F.count("*").alias("rows"), F.count_if(text.isNotNull()).alias("dated")).collect())  # one row for each publication
    unreadable = sum(r["dated"] for r in days if r["slice"] is None)
    if unreadable:
        return [(None, record(run, LoadReport(spec.table, spec.mode, "failed", 0, start, violations={f"{spec.watermark_source}::date": unreadable})))]
    by_slice: dict[dt.date, dict] = {r["slice"]: {"rows": 0, "broken": 0} for r in days if r["slice"] and r["slice"] > start}
    if not by_slice:
        return []
    stage_dir = f"{wh.root}/tables/{spec.table}/{new_work_dir(run.spark, 'slices').rsplit('/', 1)[-1]}"
    staged = with_broken_limits(spec, stage_feed(spec, raw, run.dims, start, run.now)).select(*spec.target_columns(), BROKEN, F.col(WM).alias("__slice"))
    # a task holds whole slices, but several tasks share one that is large
    large = [F.lit(x) for r in days if r["slice"] and r["rows"] > SLICE_FILE_ROWS for x in (r["slice"], -(-r["rows"] // SLICE_FILE_ROWS))]
    files = F.coalesce(F.create_map(*large)[F.col("__slice")], F.lit(1)) if large else F.lit(1)
    staged.repartition("__slice", F.pmod(F.xxhash64(*spec.target_columns()), files)).write.partitionBy("__slice").parquet(stage_dir)

    written = run.spark.read.schema(T.StructType([*spec.target_schema(), BROKEN_FIELD, T.StructField("__slice", T.DateType())])).parquet(stage_dir)
    for r in written.groupBy("__slice").agg(F.count("*").alias("rows"), F.count(BROKEN).alias("broken")).collect():
        by_slice[r["__slice"]] = r.asDict()
    statistics = wh.new_statistics_path(spec.table) if run.statistics else None
    if statistics:
        column_statistics(written, spec.target_columns(), ["__slice"]).repartition("__slice").write.partitionBy("__slice").parquet(statistics)
    results: list[tuple[dt.date, LoadReport]] = []
    stopped = False
    for day in sorted(by_slice):
        rows, broken = by_slice[day]["rows"], by_slice[day]["broken"]
        if stopped:
            results.append((day, LoadReport(spec.table, spec.mode, "waiting", 0, wh.watermark(spec.table) or SEED_WATERMARK)))
        elif broken:
            stopped = True
            bad = violating_rows(spec, written.where(F.col("__slice") == F.lit(day)))
            path = f"{wh.root}/quarantine/{spec.table}/{stage_dir.rsplit('/', 1)[-1]}"
            bad.write.parquet(path)
            rules = run.spark.read.parquet(path).groupBy("column_name", "rule").count().collect()
            results.append((day, record(run, LoadReport(spec.table, spec.mode, "failed", 0, wh.watermark(spec.table) or SEED_WATERMARK,
                                                        violations={f"{r[0]}::{r[1]}": r[2] for r in rules}, quarantined=broken))))
        else:
            folder = f"__slice={day.isoformat()}"
            results.append((day, _publish_slice(run, spec, day, rows, f"{stage_dir}/{folder}", statistics and f"{statistics}/{folder}")))
    if not any(rep.status == "loaded" for _, rep in results):
        remove_own_folder(run.spark, stage_dir)
    return results


def _publish_slice(run: Run, spec: FeedSpec, day: dt.date, rows: int, path: str, statistics: str | None) -> LoadReport:
    while True:
        head = run.warehouse.head(spec.table)
        stored = head.watermark or SEED_WATERMARK
        if day <= stored or not rows:
            return LoadReport(spec.table, spec.mode, "unchanged", 0, stored)
        with suppress(PublishConflict):
            run.warehouse.append_audit(AuditRow(head.load_id + 1, spec.table, day, run.run_date, spec.mode, rows, path, statistics=statistics))
            return LoadReport(spec.table, spec.mode, "loaded", rows, day, head.load_id + 1)


def merge_loads(run: Run, spec: FeedSpec, period: Callable[[dt.date], object]) -> list[AuditRow]:
    """Merge an incremental table's loads whose newest date has the same ``period`` into one load each.

    Readers switch to a merged load when its audit row appears, which names the
    loads it replaces; their files stay, for readers that have begun.  Rows,
    load times and the watermark stay as they are.  A merge that stops before
    its audit row leaves the table as it was, and a period of one load is left alone.
    """
    wh = run.warehouse
    by_id = {r.load_id: r for r in wh.rows_of(spec.table)}

    def newest(row: AuditRow) -> dt.date | None:
        return row.pickup_criteria or max((newest(by_id[i]) for i in row.merged or []), default=None)

    groups: dict[object, list[AuditRow]] = {}
    for row in wh.published_loads(spec.table):
        if newest(row):
            groups.setdefault(period(newest(row)), []).append(row)
    done = []
    for rows in groups.values():
        if len(rows) < 2:
            continue
        count = sum(r.row_count for r in rows)
        path = wh.new_load_path(spec.table, max(by_id) + 1)
        wh.read_loads(rows, spec.target_schema()).coalesce(-(-count // MERGED_FILE_ROWS)).write.parquet(path)
        ids = [r.load_id for r in rows]
        while set(ids) <= {r.load_id for r in wh.published_loads(spec.table)}:  # else another merge was first
            merged = AuditRow(wh.next_load_id(spec.table), spec.table, None, run.run_date, "merge", count, path, ids)
            with suppress(PublishConflict):
                wh.append_audit(merged)
                done.append(merged)
                break
        else:
            remove_own_folder(run.spark, path)
    return done


def reports_frame(spark: SparkSession, reports: list[LoadReport]) -> DataFrame:
    return spark.createDataFrame([r.as_row() for r in reports], REPORT_SCHEMA)
