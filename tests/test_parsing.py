import datetime as dt

from pyspark.sql import functions as F

from blotter.functions import parsing as P
from blotter.functions import temporal as TM


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"s {dtype}")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_blank_to_null_keeps_spaces(spark):
    assert one_col(spark, ["", " ", "x", None], P.blank_to_null) == [None, " ", "x", None]


def test_lenient_timestamp(spark):
    got = one_col(spark, [
        "2023/03/13 12:05:00 AM", "2023/3/5 1:05:00 PM", "2023/02/30 01:00:00 AM",
        "2023/03/13 13:05:00 PM", "", None, "2024/01/01 12:00:00 PM", "2024/01/01 11:59:59 pm",
    ], P.lenient_timestamp)
    assert got == [
        dt.datetime(2023, 3, 13, 0, 5), dt.datetime(2023, 3, 5, 13, 5), None, None, None, None,
        dt.datetime(2024, 1, 1, 12, 0), dt.datetime(2024, 1, 1, 23, 59, 59),
    ]


def test_lenient_timestamp_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        # 02:30 on this day does not exist in that zone; a wall-clock value keeps it.
        got = one_col(spark, ["2023/03/12 2:30:00 AM"], P.lenient_timestamp)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.datetime(2023, 3, 12, 2, 30)]


def test_lenient_bigint(spark):
    got = one_col(spark, ["12.0", "12.5", "-12.5", "1e3", "abc", "9223372036854775808", ""], P.lenient_bigint)
    assert got == [12, 13, -13, 1000, None, None, None]


def test_strict_parsers(spark):
    assert one_col(spark, ["2024/01/01", "2024/13/45", "2024/1/1"], P.strict_date) == [
        dt.date(2024, 1, 1), None, None]
    assert one_col(spark, ["07:24", "25:61", "23:59", "7:24"], P.strict_time) == ["07:24", None, "23:59", None]
    assert one_col(spark, ["2024", "20x4", "40000", "12.5"], P.strict_smallint) == [2024, None, None, None]
    assert one_col(spark, ["00123", "75639A"], P.strict_int) == [123, None]
    assert one_col(spark, ["37.5", "abc", ""], P.strict_double) == [37.5, None, None]


def test_flag(spark):
    assert one_col(spark, ["TRUE", "true", "True", "yes", "f", None, ""], P.parse_flag) == [
        True, True, True, False, False, False, False]


def test_strict_failed_only_for_non_empty_text(spark):
    df = spark.createDataFrame([("abc",), ("",), ("37.1",)], "s string")
    got = [r[0] for r in df.select(P.strict_failed("s", P.strict_double("s"))).collect()]
    assert got == [True, False, False]


def test_epoch_conversions_any_zone(spark):
    for zone in ["UTC", "Asia/Kolkata", "America/New_York"]:
        spark.conf.set("spark.sql.session.timeZone", zone)
        df = spark.createDataFrame([(1678750860999, 85260000)], "ms bigint, t bigint")
        r = df.select(TM.ms_to_timestamp("ms"), TM.ms_to_date("ms"), TM.ms_to_hhmm("t")).first()
        assert r[0] == dt.datetime(2023, 3, 13, 23, 41) and r[1] == dt.date(2023, 3, 13) and r[2] == "23:41"
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_hhmm(spark):
    df = spark.createDataFrame([(85260000,), (86399999,), (None,), (0,)], "t bigint")
    assert [r[0] for r in df.select(TM.ms_to_hhmm("t")).collect()] == ["23:41", "23:59", None, "00:00"]


def test_exchange_round_trip(spark):
    df = spark.createDataFrame([("2024-03-05 13:05:00", "2024-03-05", "13:05")], "ts string, d string, t string")
    df = df.select(F.col("ts").cast("timestamp_ntz").alias("ts"), F.col("d").cast("date").alias("d"), "t")
    ms = df.select(TM.timestamp_to_ms("ts").alias("a"), TM.date_to_ms("d").alias("b"), TM.hhmm_to_ms("t").alias("c"))
    back = ms.select(TM.ms_to_timestamp("a"), TM.ms_to_date("b"), TM.ms_to_hhmm("c")).first()
    assert back == (dt.datetime(2024, 3, 5, 13, 5), dt.date(2024, 3, 5), "13:05")


def test_lenient_timestamp_odd_text_gives_null(spark):
    odd = ["2024/01/01 ab:00:00 PM", "x/y/z a:b:c PM", "2024/01/01", "2024/01/01 12:61:00 PM", "///  ::"]
    assert one_col(spark, odd, P.lenient_timestamp) == [None] * len(odd)


def test_strict_parsers_reject_other_notations(spark):
    assert one_col(spark, ["37.5", "-1e2", ".5", "37.5d", "37.5f", "0x1p5", "NaN", "1_0"], P.strict_double) == [37.5, -100.0, 0.5] + [None] * 5
    assert one_col(spark, ["09:15", "09:15\n", "24:00"], P.strict_time) == ["09:15", None, None]
    assert one_col(spark, ["2024/01/02", "2024/01/02\n"], P.strict_date) == [dt.date(2024, 1, 2), None]
