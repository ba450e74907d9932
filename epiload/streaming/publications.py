"""Load publications whose files arrive one by one, over several runs of a stream.

The stream keeps what has arrived in a holding area in the shared folder.  A
publication leaves it when all its files are there and every older publication is
complete; it then loads whole, as one audited load.  Readers never see part of one.

A micro-batch that is repeated after a failure holds its files a second time, as
does a sender who delivers a file again, perhaps corrected.  Each file counts
once, with the rows of its newest copy.  Loading a publication again adds
nothing, because the table's watermark has passed it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiload.functions.dates import parse_date_strict
from epiload.functions.missing import na_to_null
from epiload.operators.warehouse import SEED_WATERMARK, matching
from epiload.plans.loads import LoadReport, Run, load_in_slices
from epiload.plans.specs import FeedSpec
from epiload.plans.upkeep import LOAD_FOLDER

FILE_NAME = "_metadata.file_name"


@dataclass(frozen=True)
class PublicationStream:
    """A feed whose publications arrive in files.

    ``schema`` is that of the files, ``file_key`` is SQL that names a file, a
    second copy like the first, and ``state`` is the stream's own folder.
    """

    run: Run
    spec: FeedSpec
    schema: T.StructType
    state: str
    file_key: str = FILE_NAME

    def drain(self, landing_dir: str, expected: DataFrame) -> list[tuple[dt.date, LoadReport]]:
        """Hold all files that have arrived since the last run and load what they complete.

        ``expected`` has a row for each publication: its date ``published`` and
        its number of ``files``.
        """
        reports: list[tuple[dt.date, LoadReport]] = []

        def each(batch: DataFrame, epoch: int) -> None:
            self._hold(batch, epoch)
            reports.extend(self._load_complete(expected))

        files = self.run.spark.readStream.schema(self.schema).option("recursiveFileLookup", True).parquet(landing_dir)
        (files.select("*", F.expr(self.file_key).alias("held_file")).writeStream.option("checkpointLocation", f"{self.state}/checkpoint")
         .foreachBatch(each).trigger(availableNow=True).start().awaitTermination())
        return reports

    def _hold(self, batch: DataFrame, epoch: int) -> None:
        day = parse_date_strict(na_to_null(self.spec.watermark_source), self.spec.watermark_fmt)
        copy = f"{epoch:012d}-{uuid.uuid4().hex}"
        held = batch.select("*", day.alias("held_day"), F.lit(copy).alias("held_copy"))
        held.repartition("held_day").sortWithinPartitions("held_day").write.parquet(f"{self.state}/held/{copy}")

    def held(self) -> DataFrame:
        """The newest copy of every file that has arrived, also of publications that have loaded."""
        arrived = [path.removesuffix("/_SUCCESS") for path in matching(self.run.spark, f"{self.state}/held/*/_SUCCESS")]
        kept = T.StructType([*self.schema, *(T.StructField(f"held_{n}", t) for n, t in (("file", T.StringType()), ("day", T.DateType()), ("copy", T.StringType())))])
        if not arrived:
            return self.run.spark.createDataFrame([], kept)
        rows = self.run.spark.read.schema(kept).parquet(*arrived)
        newest = rows.groupBy("held_day", "held_file").agg(F.max("held_copy").alias("held_copy"))
        return rows.join(newest, ["held_day", "held_file", "held_copy"], "left_semi")

    def _load_complete(self, expected: DataFrame) -> list[tuple[dt.date, LoadReport]]:
        start = self.run.warehouse.watermark(self.spec.table) or SEED_WATERMARK
        waiting = self.held().where(F.col("held_day") > F.lit(start))
        arrived = waiting.groupBy("held_day").agg(F.count_distinct("held_file").alias("arrived"))
        ready = []
        publications = expected.where(F.col("published") > F.lit(start)).join(arrived, F.col("published") == F.col("held_day"), "left")
        for p in publications.orderBy("published").select("published", "files", "arrived").collect():  # one row for each publication
            if (p.arrived or 0) < p.files:
                break
            ready.append(p.published)
        if not ready:
            return []
        return load_in_slices(self.run, self.spec, waiting.where(F.col("held_day").isin(ready)).select(self.schema.names))

    def report(self) -> DataFrame:
        """One row for each publication of which anything has arrived: files, rows delivered and loaded, and audited loads."""
        spec = self.spec
        (day,) = [c.target for c in spec.columns if c.source == spec.watermark_source and c.kind == "date"]
        delivered = self.held().groupBy(F.col("held_day").alias(day)).agg(F.count_distinct("held_file").alias("files"), F.count("*").alias("rows_delivered"))
        table = self.run.warehouse.read_table(spec.table, spec.target_schema())
        folder = F.expr(LOAD_FOLDER) if self.run.warehouse.published_loads(spec.table) else F.lit(None)
        loaded = table.groupBy(day).agg(F.count("*").alias("rows_loaded"), F.count_distinct(folder).alias("loads"))
        return delivered.join(loaded, day, "left").fillna(0, ["rows_loaded", "loads"])
