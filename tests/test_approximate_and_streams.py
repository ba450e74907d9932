"""Queries without exact SQL: sketches against brute force, the model against observed shares,
streams against their batch equivalents (including a restart that must add nothing)."""

from __future__ import annotations

from pyspark.sql import functions as F

from epiload.plans import cases, models
from epiload.sources.tables import read_raw
from epiload.streaming.case_counts import stream_case_counts


def test_approx_lag_quantiles_within_one_percent_rank(spark, data_root):
    root = f"{data_root}/sf0.01"
    lags = cases._lags(spark, root)
    approx = {r.report_month: r for r in cases.approx_report_lag_quantiles(spark, root).collect()}
    hist = {}
    for r in lags.groupBy("report_month", "lag").count().collect():
        hist.setdefault(r.report_month, []).append((r.lag, r["count"]))
    for month, pairs in hist.items():
        pairs.sort()
        n = sum(c for _, c in pairs)
        assert approx[month].rows == n
        for p, got in ((0.5, approx[month].p50), (0.9, approx[month].p90)):
            below = sum(c for v, c in pairs if v < got)
            upto = sum(c for v, c in pairs if v <= got)
            target = p * n
            # some rank of value `got` lies within 1% of n of the exact quantile's rank
            assert below - 0.01 * n <= target <= upto + 0.01 * n


def test_approx_distinct_profiles_within_five_percent(spark, data_root):
    root = f"{data_root}/sf0.01"
    approx = {r.report_month: r.profiles for r in cases.approx_distinct_case_profiles(spark, root).collect()}
    raw = read_raw(spark, root, "case_reports")
    month = F.date_format(F.try_to_timestamp("cdc_report_dt", F.lit("yyyy/M/d")), "yyyy-MM")
    exact = raw.withColumn("m", month).dropDuplicates(cases.CASE_COLUMNS).groupBy("m").count().collect()
    for r in exact:
        assert abs(approx[r.m] - r["count"]) <= 0.05 * r["count"]


def test_hospitalization_model_close_to_observed_shares(spark, data_root, work_dir):
    root = f"{data_root}/sf0.01"
    got = models.hospitalization_risk_by_profile(spark, root, f"{work_dir}/model")
    raw = read_raw(spark, root, "case_reports").where(F.col("hosp_yn").isin("Yes", "No"))
    share = raw.groupBy(*models.FEATURES).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.when(F.col("hosp_yn") == "Yes", 1.0).otherwise(0.0)).alias("share")
    )
    joined = got.join(share, [got[c].eqNullSafe(share[c]) for c in models.FEATURES]).collect()
    assert len(joined) == got.count() > 0
    for r in joined:
        assert r.rows == r.n and r.rows >= 500
        assert abs(r.probability - r.share) <= max(0.02, 0.1 * r.share)


def test_stream_counts_equal_batch_and_restart_adds_nothing(spark, data_root, work_dir):
    root = f"{data_root}/sf0.001"
    first = sorted(map(tuple, stream_case_counts(spark, root, work_dir).collect()))
    again = sorted(map(tuple, stream_case_counts(spark, root, work_dir).collect()))
    batch = sorted(map(tuple, cases.case_counts_by_report_date(spark, root).collect()))
    assert first == batch == again


def test_stream_counts_over_many_micro_batches(spark, data_root, work_dir):
    from epiload.streaming.case_counts import running_case_counts

    root = f"{data_root}/sf0.001"
    raw = read_raw(spark, root, "case_reports")
    raw.repartition(4).write.parquet(f"{work_dir}/arrivals")
    stream = spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", 1).parquet(f"{work_dir}/arrivals")
    running_case_counts(stream, f"{work_dir}/counts", f"{work_dir}/checkpoint")
    got = sorted(map(tuple, spark.read.parquet(f"{work_dir}/counts").collect()))
    batch = sorted(map(tuple, cases.case_counts_by_report_date(spark, root).collect()))
    assert got == batch


def test_stream_counts_merge_each_part_of_the_state_in_its_own_task(spark, data_root, work_dir):
    from pyspark.sql.streaming import StreamingQueryListener

    runs = []

    class Started(StreamingQueryListener):
        def onQueryStarted(self, event):
            runs.append(str(event.runId))

        def onQueryProgress(self, event):
            pass

        def onQueryIdle(self, event):
            pass

        def onQueryTerminated(self, event):
            pass

    listener = Started()
    spark.streams.addListener(listener)
    try:
        stream_case_counts(spark, f"{data_root}/sf0.001", work_dir)
    finally:
        spark.streams.removeListener(listener)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(runs[0]) for s in tracker.getJobInfo(job).stageIds]
    assert int(spark.conf.get("spark.sql.shuffle.partitions")) in [s.numTasks for s in stages if s]
