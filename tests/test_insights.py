import datetime as dt
import os

import duckdb
import pytest

from blotter.operators import insights as I
from blotter.operators.clean import CLEAN_INCIDENTS_SQL, clean_incidents

CLEAN_SCHEMA = ("row_id bigint, incident_datetime timestamp_ntz, incident_day_of_week string, "
                "incident_year int, incident_category string, police_district string, "
                "analysis_neighborhood string, resolution string, latitude double, longitude double")


def clean_rows(spark, rows):
    return spark.createDataFrame(rows, CLEAN_SCHEMA)


def row(i, cat="A", ts=dt.datetime(2024, 1, 1, 10), day="Monday", district="North", res="Closed", hood="Hill"):
    return (i, ts, day, 2024, cat, district, hood, res, 37.7, -122.4)


def test_top_categories_share_uses_all_groups(spark):
    rows = [row(i, cat=f"C{i % 12:02d}") for i in range(120)]
    out = I.top_categories(clean_rows(spark, rows)).collect()
    assert len(out) == 10 and sum(r.pct for r in out) < 100
    assert all(r.incident_count == 10 and r.pct == 8.33 for r in out)
    assert [r.incident_category for r in out] == [f"C{i:02d}" for i in range(10)]


def test_tie_at_cut_off_keeps_smaller_key(spark):
    rows = [row(1, cat="b"), row(2, cat="a"), row(3, cat="c"), row(4, cat="c")]
    out = I.top_categories(clean_rows(spark, rows), n=2).collect()
    assert [r.incident_category for r in out] == ["c", "a"]


def test_resolution_rate_counts_null_outcome_in_total_only(spark):
    rows = [row(1, res="Open or Active"), row(2, res="Closed"), row(3, res=None)]
    r = I.resolution_rate_top_categories(clean_rows(spark, rows)).first()
    assert (r.total, r.resolved, r.resolution_rate_pct) == (3, 1, 33.33)


def test_null_timestamp_absent_by_hour_counted_by_weekday(spark):
    df = clean_rows(spark, [row(1), row(2, ts=None)])
    assert [tuple(r) for r in I.incidents_by_hour(df).collect()] == [(10, 1)]
    assert [tuple(r) for r in I.incidents_by_weekday(df).collect()] == [("Monday", 2)]


def test_null_district_unknown_by_area_not_counted_in_summary(spark):
    df = clean_rows(spark, [row(1), row(2, district=None), row(3, district="Unknown")])
    by = {r.police_district: r.incident_count for r in I.incidents_by_district(df).collect()}
    assert by == {"North": 1, "Unknown": 2}
    s = I.summary_stats(df).first()
    assert (s.total_incidents, s.distinct_categories, s.distinct_districts) == (3, 1, 2)


@pytest.mark.parametrize("name,op,sql", [
    ("top_categories", I.top_categories, I.TOP_CATEGORIES_SQL),
    ("by_district", I.incidents_by_district, I.INCIDENTS_BY_DISTRICT_SQL),
    ("monthly", I.monthly_trend, I.MONTHLY_TREND_SQL),
    ("neighborhoods", I.top_neighborhoods, I.TOP_NEIGHBORHOODS_SQL),
    ("resolution", I.resolution_rate_top_categories, I.RESOLUTION_RATE_SQL),
    ("summary", I.summary_stats, I.SUMMARY_STATS_SQL),
])
def test_insights_on_odd_tables_match_sql(spark, data_dir, name, op, sql):
    path = os.path.join(data_dir, "odd", "incident_archive.parquet")
    got = sorted(tuple(r) for r in op(clean_incidents(spark.read.parquet(path))).collect())
    con = duckdb.connect()
    con.sql(f"CREATE VIEW incident_archive AS SELECT * FROM '{path}'")
    want = sorted(con.sql(sql).fetchall())
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert a == pytest.approx(b) if any(isinstance(x, float) for x in a) else a == b


def test_clean_table_on_odd_tables_matches_sql(spark, data_dir):
    path = os.path.join(data_dir, "odd", "incident_archive.parquet")
    got = sorted(tuple(r) for r in clean_incidents(spark.read.parquet(path)).collect())
    con = duckdb.connect()
    con.sql(f"CREATE VIEW incident_archive AS SELECT * FROM '{path}'")
    assert got == sorted(con.sql(CLEAN_INCIDENTS_SQL).fetchall())


def test_added_district_views(spark):
    df = clean_rows(spark, [row(1), row(2, district=None, res="Open or Active"), row(3, res=None)])
    rates = {r.police_district: (r.total, r.resolved, r.resolution_rate_pct) for r in I.resolution_by_district(df).collect()}
    assert rates == {"North": (2, 1, 50.0), "Unknown": (1, 0, 0.0)}
    trend = sorted(tuple(r) for r in I.district_trend(df).collect())
    assert trend == [("North", 2024, 1, 2), ("Unknown", 2024, 1, 1)]


def test_report_delay_close_to_exact(spark):
    import statistics

    rows = [(i, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1) + dt.timedelta(minutes=7 * i), "A") for i in range(500)]
    df = spark.createDataFrame(rows, "row_id bigint, incident_datetime timestamp_ntz, report_datetime timestamp_ntz, incident_category string")
    r = I.report_delay(df).first()
    hours = sorted(7 * i / 60 for i in range(500))
    assert r.n == 500 and abs(r.median_hours - statistics.median(hours)) <= 7 / 60 * 6


def test_approx_views_within_their_error_bounds(spark, data_dir):
    path = os.path.join(data_dir, "sf0.01", "incident_archive.parquet")
    clean = clean_incidents(spark.read.parquet(path))
    exact = I.summary_stats(clean).first()
    approx = I.approx_summary_stats(clean).first()
    assert approx.total_incidents == exact.total_incidents
    assert abs(approx.approx_categories - exact.distinct_categories) <= 0.15 * exact.distinct_categories
    assert abs(approx.approx_districts - exact.distinct_districts) <= 0.15 * exact.distinct_districts
    rows = clean.select("police_district", "latitude").collect()
    groups = {}
    for r in rows:
        groups.setdefault(r.police_district or "Unknown", []).append(r.latitude)
    for m in I.approx_median_coordinates(clean).collect():
        values = groups[m.district]
        assert m.n == len(values)
        below = sum(v < m.median_lat for v in values)
        above = sum(v > m.median_lat for v in values)
        assert below <= 0.51 * len(values) and above <= 0.51 * len(values) and m.median_lat in values
