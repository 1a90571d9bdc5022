import pytest

from blotter.operators import ingest as G
from blotter.plans.loading import QuarantineError, read_typed, run_ingest
from feedrows import feed, line


def test_admission_drops_silently(spark):
    df = feed(spark, [
        line(row_id="abc", source_line=2),
        line(row_id="101", incident_category="", source_line=3),
        line(row_id="102", incident_year="2017", source_line=4),
        line(row_id="103", incident_year="", source_line=5),
        line(row_id="104", source_line=6),
    ])
    checked = G.check_feed(df)
    assert sorted(r.row_id for r in checked.where("admitted").collect()) == [104]


def test_unparsable_year_is_quarantined_not_dropped(spark):
    checked = G.check_feed(feed(spark, [line(incident_year="20x4")]))
    r = checked.first()
    assert r.admitted and r.reasons == ["parse:incident_year"]


def test_first_delivered_line_wins(spark):
    df = feed(spark, [
        line("f2.csv", 2, row_id="7", resolution="Closed"),
        line("f1.csv", 9, row_id="7.0", resolution="Open or Active"),
        line("f1.csv", 3, row_id="8", incident_category=""),
        line("f1.csv", 4, row_id="8", resolution="Late valid"),
    ])
    out = {r.row_id: r.resolution for r in G.ingest(df).collect()}
    assert out == {7: "Open or Active", 8: "Late valid"}


def test_range_and_required_rules(spark):
    df = feed(spark, [
        line(row_id="1", latitude="37.0", source_line=2),
        line(row_id="2", latitude="38.5", source_line=3),
        line(row_id="3", latitude="", longitude="", source_line=4),
        line(row_id="4", latitude="36.9", source_line=5),
        line(row_id="5", incident_day_of_week="", source_line=6),
        line(row_id="6", report_type_code="ABCDEFGHIJK", source_line=7),
        line(row_id="7", latitude="abc", supervisor_district="40000", source_line=8),
    ])
    reasons = {r.row_id: r.reasons for r in G.quarantine_rows(G.check_feed(df)).collect()}
    assert reasons == {
        4: ["range:latitude"],
        5: ["required:incident_day_of_week"],
        6: ["length:report_type_code"],
        7: ["parse:latitude", "parse:supervisor_district"],
    }


def test_parse_feed_names_bad_columns_in_order(spark):
    df = feed(spark, [line(incident_time="25:61", incident_code="75639A", longitude="x"), line(source_line=3)])
    rows = G.parse_feed(df).orderBy("source_line").collect()
    assert rows[0].bad_columns == ["incident_time", "incident_code", "longitude"]
    assert rows[0].incident_time is None and rows[1].bad_columns == []


def test_rule_violations_list_every_rule(spark):
    df = feed(spark, [line(latitude="90.0", longitude="-120.5"), line(row_id="abc", source_line=3)])
    counts = {r.rule: r.violations for r in G.rule_violations(G.check_feed(df)).collect()}
    assert len(counts) == 21 and counts["range:latitude"] == 1 and counts["range:longitude"] == 1
    assert sum(counts.values()) == 2


def test_load_audit_accounts_for_every_line(spark):
    df = feed(spark, [
        line(row_id="1", source_line=2), line(row_id="1", source_line=2), line(row_id="1.0", source_line=3),
        line(row_id="2", latitude="36", source_line=4), line(row_id="", source_line=5), line(row_id="3", source_line=6),
    ])
    a = G.load_audit(G.check_feed(df)).first()
    assert (a.input_rows, a.dropped, a.quarantined, a.duplicates, a.loaded) == (6, 1, 1, 2, 2)
    assert a.input_rows == a.dropped + a.quarantined + a.duplicates + a.loaded


def test_duplicate_keys_report(spark):
    df = feed(spark, [
        line("f1.csv", 2, row_id="9"), line("f1.csv", 2, row_id="9"),
        line("f2.csv", 5, row_id="9.0", resolution="Closed"), line("f3.csv", 2, row_id="10"),
    ])
    r = G.duplicate_keys(G.check_feed(df)).collect()
    assert [(x.row_id, x.copies, x.versions, x.kept_file, x.kept_line) for x in r] == [(9, 3, 2, "f1.csv", 2)]


def test_run_ingest_fail_mode_and_quarantine(spark, scratch):
    df = feed(spark, [line(row_id="1"), line(row_id="2", latitude="99", source_line=3)])
    with pytest.raises(QuarantineError):
        run_ingest(df, f"{scratch}/t", on_error="fail")
    report = run_ingest(df, f"{scratch}/t", f"{scratch}/q")
    assert (report.input_rows, report.dropped, report.quarantined, report.loaded) == (2, 0, 1, 1)
    stored = read_typed(spark, f"{scratch}/t").collect()
    assert [r.row_id for r in stored] == [1] and stored[0].incident_time == "13:30"
    assert spark.read.parquet(f"{scratch}/q").count() == 1


@pytest.mark.parametrize("name", ["parse", "quarantine", "violations", "duplicates", "audit", "ingest", "profile"])
def test_odd_feed_matches_sql(spark, data_dir, name):
    import os

    import duckdb

    from blotter.operators import profile

    path = os.path.join(data_dir, "odd", "incident_feed.parquet")
    df = spark.read.parquet(path)
    checked = G.check_feed(df)
    ops = {
        "parse": (G.parse_feed(df), G.PARSE_FEED_SQL),
        "quarantine": (G.quarantine_rows(checked), G.QUARANTINE_FEED_ROWS_SQL),
        "violations": (G.rule_violations(checked), G.FEED_RULE_VIOLATIONS_SQL),
        "duplicates": (G.duplicate_keys(checked), G.DUPLICATE_KEYS_SQL),
        "audit": (G.load_audit(checked), G.LOAD_AUDIT_SQL),
        "ingest": (G.ingest(df), G.INGEST_FEED_SQL),
        "profile": (profile.column_profile(df), profile.COLUMN_PROFILE_SQL),
    }
    got_df, sql = ops[name]
    con = duckdb.connect()
    con.sql(f"CREATE VIEW incident_feed AS SELECT * FROM '{path}'")

    def norm(rows):
        return sorted((tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in rows), key=repr)

    got, want = norm(got_df.collect()), norm(con.sql(sql).fetchall())
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert a == (pytest.approx(b) if name == "profile" else b)
