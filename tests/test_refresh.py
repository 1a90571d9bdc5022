import os

from blotter.operators.history import time_to_resolution
from blotter.plans import loading, refresh
from blotter.schemas import ARCHIVE_SCHEMA
from collections import defaultdict


def rows_of(df):
    return sorted(map(repr, map(tuple, df.collect())))


def test_shares_follow_the_version_history(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    cases = defaultdict(list)
    for v in loading.incident_version_history(spark, folder).orderBy("row_id", "version").collect():
        if v.report_datetime is not None:
            cases[v.row_id].append(v)
    latest = max(v.report_datetime for versions in cases.values() for v in versions)
    lengths = defaultdict(list)
    for versions in cases.values():
        ends = [v.report_datetime for v in versions if v.resolution not in (None, "Open or Active")]
        lengths[versions[0].incident_category].append((max(0, ((ends or [latest])[0] - versions[0].report_datetime) // 86_400_000), bool(ends)))
    want = {}
    for category, found in lengths.items():
        still_open = 1.0
        for days in sorted({length for length, resolved in found if resolved}):
            at_risk, resolved = sum(length >= days for length, _ in found), found.count((days, True))
            still_open *= 1 - resolved / at_risk
            want[category, days] = (at_risk, resolved, round(1 - still_open, 12))
    got = {(r.incident_category, r.days): (r.at_risk, r.resolved, round(r.resolved_share, 12)) for r in loading.time_to_resolution(spark, folder).collect()}
    assert got == want and len({days for _, days in got}) > 1


def test_open_cases_count_until_the_latest_report(spark):
    day = 86_400_000
    spans = [("a", 0, day + 5, day + 5), ("a", 0, None, 0), ("a", 9 * day, 8 * day, 9 * day), ("a", 0, 2 * day, 9 * day), ("b", 0, None, 0)]
    got = time_to_resolution(spark.createDataFrame(spans, "incident_category string, start long, resolved long, last long")).orderBy("days").collect()
    assert [tuple(r)[:4] for r in got] == [("a", 0, 4, 1), ("a", 1, 3, 1), ("a", 2, 2, 1)]
    assert [round(r.resolved_share, 9) for r in got] == [0.25, 0.5, 0.75]


def test_deliveries_one_by_one_equal_all_at_once(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    feed = loading.feed(spark, folder)
    archive = spark.read.parquet(f"{folder}/incident_archive.parquet")
    spark.sql("CREATE DATABASE IF NOT EXISTS t_refresh")
    history = loading.incident_version_history(spark, folder).where("is_current").select(*ARCHIVE_SCHEMA.names)
    names = [r.source_file for r in feed.select("source_file").distinct().orderBy("source_file").collect()]
    cuts = [names[len(names) // 3], names[2 * len(names) // 3], names[-1]]
    for cut in cuts:
        stepwise = refresh.take_in_deliveries(spark, feed.where(feed.source_file <= cut), archive, "t_refresh.stepwise")
    want = rows_of(history)
    assert rows_of(stepwise.select(*ARCHIVE_SCHEMA.names)) == want
    before = stepwise.inputFiles()
    again = refresh.take_in_deliveries(spark, feed, archive, "t_refresh.stepwise")
    assert again.inputFiles() == before
    whole = refresh.take_in_deliveries(spark, feed, archive, "t_refresh.whole")
    assert rows_of(whole.select(*ARCHIVE_SCHEMA.names)) == want


def test_new_files_are_found_without_a_shuffle(spark):
    done = spark.createDataFrame(spark.sparkContext.parallelize([("a.csv",)]), "source_file string")
    pending = refresh.not_taken_in(spark.createDataFrame([("a.csv", 2), ("b.csv", 2)], "source_file string, source_line long"), done)
    assert "hashpartitioning" not in pending._jdf.queryExecution().executedPlan().toString()
    assert [tuple(row) for row in pending.collect()] == [("b.csv", 2)]
