import pytest
from pyspark.sql import types as T

from blotter.schemas import METRICS_DOCUMENT_SCHEMA, TOP_CATEGORIES_SCHEMA
from blotter.sources import files


def test_result_csv_round_trip_keeps_text(spark, scratch):
    rows = [("Theft, petty", 3, 1.5), ('Said "hi"', 2, 2.25), ("Trailing ", 1, 0.5), ("Émeute", 4, 10.0),
            ("two\nlines", 5, 3.0)]
    df = spark.createDataFrame(rows, TOP_CATEGORIES_SCHEMA)
    files.write_result_csv(df, f"{scratch}/csv")
    parts = [f for f in spark.sparkContext.wholeTextFiles(f"{scratch}/csv").keys().collect() if f.endswith(".csv")]
    assert len(parts) == 1
    back = files.read_result_csv(spark, f"{scratch}/csv", TOP_CATEGORIES_SCHEMA)
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_missing_folders_read_empty(spark, scratch):
    assert files.read_result_csv(spark, f"{scratch}/none", TOP_CATEGORIES_SCHEMA).count() == 0
    assert files.read_metrics(spark, f"{scratch}/none").count() == 0


def test_metrics_round_trip(spark, scratch):
    doc = spark.createDataFrame([(7, (0.5, 0.4), (0.3, 0.2), None, (10, 5, 0.7, 0.3))], METRICS_DOCUMENT_SCHEMA)
    files.write_metrics(doc, f"{scratch}/m")
    assert files.read_metrics(spark, f"{scratch}/m").collect() == doc.collect()


def test_read_feed_csv_keeps_fields_intact(spark, scratch):
    import os

    from blotter.schemas import FEED_COLUMNS

    folder = f"{scratch}/delivered"
    os.makedirs(folder, exist_ok=True)
    header = ",".join(FEED_COLUMNS)
    # Made-up delivery lines: a quoted comma, doubled quotes, an embedded newline and a trailing space.
    first = ['"2024/1/5 1:05:00 PM"', "", "", "2024", "Friday", "", "100", "", "", "", "II", "",
             "true", "", '"Theft, petty"', "", '"He said ""stop""\nthen left"', "Closed ", ""] + [""] * 16
    second = ["", "", "", "2024", "Friday", "", "101"] + [""] * 28
    with open(f"{folder}/feed_20240105_b000.csv", "w", encoding="utf-8") as fh:
        fh.write(header + "\n" + ",".join(first) + "\n" + ",".join(second) + "\n")
    rows = files.read_feed_csv(spark, folder).orderBy("source_line").collect()
    assert [r.source_line for r in rows] == [2, 3] and rows[0].source_file == "feed_20240105_b000.csv"
    assert rows[0].incident_category == "Theft, petty"
    assert rows[0].incident_description == 'He said "stop"\nthen left'
    assert rows[0].resolution == "Closed " and rows[1].incident_category == ""


def test_delivered_lines_are_numbered_without_a_shuffle(spark, scratch):
    from blotter.schemas import FEED_COLUMNS

    spark.createDataFrame([("",) * len(FEED_COLUMNS)], FEED_COLUMNS).write.option("header", "true").csv(f"{scratch}/lines")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the files were large
    try:
        plan = files.read_feed_csv(spark, f"{scratch}/lines")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "SortMergeJoin" not in plan
