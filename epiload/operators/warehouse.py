"""An audited, append-only warehouse store on shared storage.

Layout under one root folder::

    tables/<table>/load-<id>-<attempt>/part-*.parquet    rows of one load attempt
    audit/load-<table>-<id>.json                         one audit row per published load
    outcomes/<table>-<attempt>.json                      what became of each load attempt

A load writes its rows first, into a folder of its own, and appends its audit
row, which names that folder, last.  Readers only ever see loads that have an
audit row, so a load that stops between the two writes is invisible, and its
retry takes the same id.  Ids count the loads of one table.  A load starts from
the table's newest audit row and publishes the next id; an audit file is never
replaced, so of two loads that started from the same row the later one gets a
``PublishConflict`` and can look at the table again.  Incremental tables are the
union of all their audited loads; a full-refresh table is its newest audited load,
so a failed refresh leaves the previous contents in place.

An audit row may also name the folder of its load's column statistics (see
``operators.statistics``), which are thus published with the rows.

Small loads can be merged: the audit row of a merge names the loads whose rows it
holds, and from then on readers take it in their place.

Each load lives in its own folder and each audit row in its own small JSON
file, committed by an atomic rename, so loads of different tables can run
concurrently without sharing a writer's temporary folder and publishing a load
costs no Spark job.  The audit holds one small row per load (a commit log);
reading it is metadata work.
"""

from __future__ import annotations

import datetime as dt
import json
import threading
import uuid
from contextlib import suppress
from dataclasses import asdict, dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEED_WATERMARK = dt.date(1900, 1, 1)

#: Shared file systems rename atomically; a local one checks first, so writers of one process take turns.
_RENAMES = threading.Lock()

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("load_id", T.LongType(), False),
        T.StructField("table_name", T.StringType(), False),
        T.StructField("pickup_criteria", T.DateType(), True),
        T.StructField("run_date", T.DateType(), True),
        T.StructField("mode", T.StringType(), False),
        T.StructField("row_count", T.LongType(), False),
        T.StructField("path", T.StringType(), True),
        T.StructField("merged", T.ArrayType(T.LongType()), True),
        T.StructField("fingerprint", T.StringType(), True),
        T.StructField("statistics", T.StringType(), True),
        T.StructField("recovered_to", T.StringType(), True),
    ]
)

#: New audit files up to this number are read one by one, more of them by a Spark job.
READ_SINGLY = 200

OUTCOME_SCHEMA = "table_name string, status string, load_id bigint, rows_loaded bigint, dropped map<string,bigint>, violations map<string,bigint>, error string"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created during the current run."""
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def rename_new(spark: SparkSession, src: str, dst: str) -> None:
    """Rename a file of this process to ``dst``; fails if ``dst`` exists."""
    jvm = spark.sparkContext._jvm
    _, hsrc = _fs(spark, src)
    _, hdst = _fs(spark, dst)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(hdst.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    no_overwrite = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    context.rename(hsrc, hdst, no_overwrite)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file through the cluster file system."""
    fs, hpath = _fs(spark, path)
    fs.mkdirs(hpath.getParent())
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file through the cluster file system."""
    fs, hpath = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def list_files(spark: SparkSession, path: str, prefix: str) -> list[str]:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath)
            if st.isFile() and st.getPath().getName().startswith(prefix)]


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that match a glob pattern, in order."""
    fs, hpath = _fs(spark, pattern)
    return sorted(st.getPath().toString() for st in fs.globStatus(hpath) or [])


@dataclass(frozen=True)
class AuditRow:
    load_id: int
    table_name: str
    pickup_criteria: dt.date | None
    run_date: dt.date | None
    mode: str
    row_count: int
    path: str | None = None
    merged: list[int] | None = None
    fingerprint: str | None = None
    statistics: str | None = None
    recovered_to: str | None = None


class PublishConflict(Exception):
    """Another writer has published the load id first."""


def publish_as(spark: SparkSession, own: str, path: str) -> None:
    """Rename a file or folder of this process to ``path``; if another writer has it, remove the own one and raise ``PublishConflict``."""
    try:
        with _RENAMES:
            rename_new(spark, own, path)
    except Py4JJavaError as error:
        if "FileAlreadyExistsException" not in str(error.java_exception):
            raise
        remove_own_folder(spark, own)
        raise PublishConflict(f"{path} was published by another writer") from None


@dataclass(frozen=True)
class Head:
    """What a load starts from: the table's newest load id (0 without any), its watermark and the contents' fingerprint."""

    load_id: int
    watermark: dt.date | None
    fingerprint: str | None


class Warehouse:
    """The warehouse under ``root``: load folders, the audit table and readers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._lock = threading.RLock()
        self._audit_rows: dict[str, AuditRow] = {}

    # ----- paths -------------------------------------------------------
    def new_load_path(self, table: str, load_id: int) -> str:
        """A folder for one attempt of a load, different each time."""
        return f"{self.root}/tables/{table}/load-{load_id:010d}-{uuid.uuid4().hex[:12]}"

    def new_statistics_path(self, table: str) -> str:
        """A folder for the column statistics of one attempt of a load."""
        return f"{self.root}/statistics/{table}/{uuid.uuid4().hex[:12]}"

    def audit_path(self, table: str, load_id: int) -> str:
        return f"{self.root}/audit/load-{table.lower()}-{load_id:010d}.json"

    def dimension_path(self, name: str) -> str:
        return f"{self.root}/dimensions/{name}"

    # ----- audit -------------------------------------------------------
    def audit(self) -> DataFrame:
        """All audit rows (empty with the audit schema when nothing was published yet)."""
        if not list_files(self.spark, f"{self.root}/audit", "load-"):
            return self.spark.createDataFrame([], AUDIT_SCHEMA)
        return self.spark.read.schema(AUDIT_SCHEMA).json(f"{self.root}/audit/load-*.json")

    def audit_rows(self) -> list[AuditRow]:
        """The audit rows of this moment, other writers' included.

        Audit files never change, so each is read once; the folder is listed anew
        each time.  The audit holds one small row per load, so this is metadata.
        """
        with self._lock:
            folder = f"{self.root}/audit"
            new = [name for name in list_files(self.spark, folder, "load-") if name not in self._audit_rows]
            if len(new) <= READ_SINGLY:
                found = {name: json.loads(read_text(self.spark, f"{folder}/{name}")) for name in new}
                day = lambda text: dt.date.fromisoformat(text) if text else None
                self._audit_rows |= {name: AuditRow(**r | {"pickup_criteria": day(r["pickup_criteria"]), "run_date": day(r["run_date"])})
                                     for name, r in found.items()}
            else:
                rows = self.spark.read.schema(AUDIT_SCHEMA).json([f"{folder}/{name}" for name in new]).collect()
                self._audit_rows |= {self.audit_path(r.table_name, r.load_id).rsplit("/", 1)[-1]: AuditRow(**r.asDict()) for r in rows}
            return list(self._audit_rows.values())

    def rows_of(self, table: str) -> list[AuditRow]:
        """The table's audit rows, oldest first."""
        return sorted((r for r in self.audit_rows() if r.table_name.lower() == table.lower()), key=lambda r: r.load_id)

    def head(self, table: str) -> Head:
        """The table's newest load id, watermark and fingerprint, all of one moment."""
        rows = self.rows_of(table)
        return Head(rows[-1].load_id if rows else 0, next((r.pickup_criteria for r in reversed(rows) if r.pickup_criteria), None),
                    next((r.fingerprint for r in reversed(rows) if r.mode != "seed"), None))

    def next_load_id(self, table: str) -> int:
        """One above the table's highest audited id; the retry of a stopped load therefore gets its id back."""
        return self.head(table).load_id + 1

    def append_audit(self, row: AuditRow) -> None:
        """Publish a load by appending its audit row: write a temporary file, then rename it into place.

        Raises ``PublishConflict`` if the table already has an audit row with this id.
        """
        day = lambda d: d.isoformat() if d else None
        record = asdict(row) | {"pickup_criteria": day(row.pickup_criteria), "run_date": day(row.run_date)}
        temp = f"{self.root}/audit/_tmp-{uuid.uuid4().hex}.json"
        write_text(self.spark, temp, json.dumps(record) + "\n")
        publish_as(self.spark, temp, self.audit_path(row.table_name, row.load_id))

    def current_watermarks(self) -> DataFrame:
        """Per table: newest non-null watermark by load id, last run date and load count."""
        return watermark_state(self.audit())

    def watermark(self, table: str) -> dt.date | None:
        """The stored watermark of one table, or None when the table has no audit row."""
        return self.head(table).watermark

    def seed_watermarks(self, tables: list[str]) -> list[str]:
        """Append a ``1900-01-01`` seed row for every table that has no audit row yet."""
        known = {r.table_name.lower() for r in self.audit_rows()}
        seeded = []
        for t in tables:
            if t.lower() not in known:
                with suppress(PublishConflict):  # another writer has just seeded it
                    self.append_audit(AuditRow(1, t, SEED_WATERMARK, None, "seed", 0))
                    seeded.append(t)
        return seeded

    # ----- readers -----------------------------------------------------
    def record_outcome(self, table: str, outcome: dict) -> None:
        """Keep what became of a load attempt: rows loaded and dropped, limit violations, the whole error text."""
        write_text(self.spark, f"{self.root}/outcomes/{table}-{uuid.uuid4().hex}.json", json.dumps({"table_name": table} | outcome) + "\n")

    def outcomes(self) -> DataFrame:
        if not exists(self.spark, f"{self.root}/outcomes"):
            return self.spark.createDataFrame([], OUTCOME_SCHEMA)
        return self.spark.read.schema(OUTCOME_SCHEMA).json(f"{self.root}/outcomes")

    def published_loads(self, table: str) -> list[AuditRow]:
        """The loads that make up the table now, oldest first: the newest full refresh, or all that no merge replaces."""
        rows = [r for r in self.rows_of(table) if r.mode != "seed"]
        newest = max((r.load_id for r in rows if r.mode == "replace"), default=0)
        merged = {load for r in rows for load in r.merged or []}
        return [r for r in rows if r.load_id >= newest and r.load_id not in merged]

    def read_table(self, table: str, schema: T.StructType) -> DataFrame:
        """The table as readers see it: audited loads only."""
        return self.read_loads(self.published_loads(table), schema)

    def read_loads(self, loads: list[AuditRow], schema: T.StructType) -> DataFrame:
        if not loads:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(r.path for r in loads))


def watermark_state(audit: DataFrame) -> DataFrame:
    """Current state per table of an append-only audit table.

    Table names compare after lower-casing.  ``watermark`` is the pickup date of
    the newest row (by load id) that has one; ``last_run_date`` the run date of
    the newest row that has one; ``loads`` counts the non-seed rows.  One
    aggregation, partially combined on each partition before the shuffle.
    """
    return audit.groupBy(F.lower("table_name").alias("table_name")).agg(
        F.max_by("pickup_criteria", F.when(F.col("pickup_criteria").isNotNull(), F.col("load_id"))).alias(
            "watermark"
        ),
        F.max_by("run_date", F.when(F.col("run_date").isNotNull(), F.col("load_id"))).alias("last_run_date"),
        F.count_if(F.col("mode") != "seed").alias("loads"),
    )


def watermark_regressions(audit: DataFrame) -> DataFrame:
    """Audit rows whose watermark is earlier than the table's previous non-null watermark."""
    w = Window.partitionBy("tn").orderBy("load_id")
    rows = audit.where(F.col("pickup_criteria").isNotNull()).select(
        F.lower("table_name").alias("tn"), "load_id", "pickup_criteria"
    )
    return (
        rows.withColumn("previous_watermark", F.lag("pickup_criteria").over(w))
        .where(F.col("pickup_criteria") < F.col("previous_watermark"))
        .select(F.col("tn").alias("table_name"), "load_id", "pickup_criteria", "previous_watermark")
    )
