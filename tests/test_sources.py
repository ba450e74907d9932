"""Sources: the nested JSON catalog, landed CSV with quoted line breaks, and a JDBC round trip.

All rows here are made up for the test.
"""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from epiload.plans.catalog import select_feeds
from epiload.sources.catalog import catalog_scan
from epiload.sources.jdbc import jdbc_publish, jdbc_scan
from epiload.operators.warehouse import write_text


def test_catalog_document_selects_whole_keywords(spark, work_dir):
    doc = {"dataset": [
        {"identifier": "a", "title": "A-b (c), d/e: f.g", "keyword": ["COVID-19", "Coronavirus"],
         "distribution": [{"downloadURL": "https://example.invalid/a.csv"}, {"downloadURL": "https://x.invalid"}]},
        {"identifier": "b", "title": "B", "keyword": ["covid-19 vaccine", "COVID19"],
         "distribution": [{"downloadURL": "https://example.invalid/b.csv"}]},
        {"identifier": "c", "title": "C", "keyword": None, "distribution": None},
        {"identifier": "d", "title": "D", "keyword": ["coronavirus"], "distribution": [{"downloadURL": None}]},
        {"identifier": "e", "title": "E", "keyword": ["covid-19"], "distribution": []},
    ]}
    path = f"{work_dir}/catalog.json"
    write_text(spark, path, json.dumps(doc))
    got = select_feeds(catalog_scan(spark, path)).collect()
    assert [(r.identifier, r.url, r.file_name) for r in got] == [("a", "https://example.invalid/a.csv", "Abcdefg.csv")]


def test_jdbc_round_trip_embedded(spark):
    url = "jdbc:derby:memory:epiload_test;create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    df = spark.range(100).select(F.col("id").cast("int").alias("k"), (F.col("id") * 2).cast("int").alias("v"))
    jdbc_publish(df, url, "facts", "replace", props)
    jdbc_publish(df.where("k < 10"), url, "facts", "append", props)
    back = jdbc_scan(spark, url, "facts", props, partition_column="k", lower_bound=0, upper_bound=100,
                     num_partitions=4)
    assert back.count() == 110
    jdbc_publish(df.where("k < 5"), url, "facts", "replace", props)
    assert jdbc_scan(spark, url, "facts", props).count() == 5
