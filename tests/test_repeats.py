import os

import duckdb
import pytest

from blotter.operators.repeats import NEAR_REPEATS_SQL, near_repeats, soon_pairs
from blotter.plans import analysis


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_repeats_equal_all_pairs(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    con = duckdb.connect()
    con.sql(f"CREATE VIEW incident_archive AS SELECT * FROM '{folder}/incident_archive.parquet'")
    want = {row[0]: row[1:] for row in con.sql(NEAR_REPEATS_SQL).fetchall()}
    got = {row[0]: tuple(row[1:]) for row in analysis.near_repeats(spark, folder).collect()}
    assert got.keys() == want.keys()
    for category, row in want.items():
        assert got[category][:4] == row[:4], category
        assert got[category][4] == (None if row[4] is None else pytest.approx(row[4]))
    assert sum(row[3] for row in got.values()) > 0


def test_limits_of_place_and_time(spark):
    fortnight, nan = 14 * 86400, float("nan")
    metre = 180 / 3.141592653589793 / 6_371_000
    rows = [
        ("edge", 10.0, 180.0 - 50 * metre, 0, 1), ("edge", 10.0, -180.0 + 50 * metre, fortnight, 2),  # near across the date line, just soon
        ("late", 0.0, 0.0, 5, 1), ("late", 199.9 * metre, 0.0, fortnight + 6, 1),  # near, but a second too late
        ("far", 0.0, 0.0, -7, 1), ("far", 200.1 * metre, 0.0, -7, 1),
        ("nowhere", nan, 1.0, 3, 2),
        ("once", 1.0, 1.0, 3, 1),
    ]
    counted = spark.createDataFrame(rows, "incident_category string, latitude double, longitude double, second long, n long")
    got = {r[0]: tuple(r[1:]) for r in near_repeats(counted).collect()}
    assert got == {"edge": (3, 3, 3, 3, 1.0), "late": (2, 1, 0, 0, None), "far": (2, 0, 1, 0, None), "nowhere": (2, 0, 1, 0, None), "once": (1, 0, 0, 0, None)}


def test_no_events(spark):
    counted = spark.createDataFrame([], "incident_category string, latitude double, longitude double, second long, n long")
    assert near_repeats(counted).collect() == []


def test_events_are_shuffled_once_to_be_counted(spark):
    counted = spark.createDataFrame([("a", "here", 5, 1), ("a", "here", 9, 2)], "incident_category string, place string, second long, n long")
    pairs = soon_pairs(counted, counted, ["incident_category", "place"])
    # The second shuffle adds up the categories.
    assert pairs._jdf.queryExecution().executedPlan().toString().count("hashpartitioning") == 2
    assert [tuple(row) for row in pairs.collect()] == [("a", 3)]
