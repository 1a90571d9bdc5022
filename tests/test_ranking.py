import random
import statistics

from pyspark.sql import functions as F

from blotter.ml.features import stratified_sample
from blotter.operators.ranking import exact_median, impute_median_coordinates, rank_within_groups, value_at_rank


def test_exact_median_even_and_odd(spark):
    even = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "v double")
    odd = spark.createDataFrame([(5.0,), (1.0,), (3.0,)], "v double")
    assert exact_median(even, "v").first()[0] == 2.5
    assert exact_median(odd, "v").first()[0] == 3.0


def test_exact_median_with_repeats_matches_sort(spark):
    rng = random.Random(7)
    values = [float(rng.randint(0, 50)) for _ in range(1001)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    s = sorted(values)
    assert exact_median(df, "v").first()[0] == s[500]


def test_rank_within_groups_matches_sorting(spark):
    rng = random.Random(3)
    # One group holds most of the rows, as a skewed class would.
    rows = [("big" if rng.random() < 0.8 else f"g{rng.randint(0, 3)}", rng.random()) for _ in range(3000)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {(r.g, r.v): r._rank for r in rank_within_groups(df, ["g"], ["v"], partitions=7).collect()}
    for g in {r[0] for r in rows}:
        ordered = sorted(v for gg, v in rows if gg == g)
        assert [got[(g, v)] for v in ordered] == list(range(1, len(ordered) + 1))


def test_impute_median(spark):
    df = spark.createDataFrame([(1, 1.0, 10.0), (2, None, 20.0), (3, 3.0, None), (4, 4.0, 30.0)],
                               "row_id bigint, latitude double, longitude double")
    got = {r.row_id: (r.latitude, r.longitude, r.imputed) for r in impute_median_coordinates(df).collect()}
    assert got == {1: (1.0, 10.0, False), 2: (3.0, 20.0, True), 3: (3.0, 20.0, True), 4: (4.0, 30.0, False)}


def test_stratified_sample_exact_quota_and_repeatable(spark):
    rows = [(i, "A" if i % 10 < 7 else ("B" if i % 10 < 9 else "C")) for i in range(1, 2001)]
    df = spark.createDataFrame(rows, "row_id bigint, label_raw string")
    got = stratified_sample(df, 0.1)
    counts = {r.label_raw: r["count"] for r in got.groupBy("label_raw").count().collect()}
    assert counts == {"A": 140, "B": 40, "C": 20}
    assert got.select("row_id").distinct().count() == 200
    again = sorted(r.row_id for r in stratified_sample(df.repartition(5), 0.1).collect())
    assert again == sorted(r.row_id for r in got.collect())
    ids = sorted(r.row_id for r in got.where(F.col("label_raw") == "A").collect())
    assert ids != [i for i in range(1, 2001) if i % 10 < 7][:140]


def test_ranks_hold_without_shuffle_reuse(spark):
    rng = random.Random(5)
    values = rng.sample(range(100_000), 5001)
    df = spark.createDataFrame([(float(v),) for v in values], "v double").repartition(6)
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        assert exact_median(df, "v").first()[0] == sorted(values)[2500]
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_a_rank_is_found_without_gathering_the_values(spark):
    rng = random.Random(11)
    half_equal = [1.0] * 3000 + [rng.random() * 4 for _ in range(3001)]
    few_values = [float(rng.randint(0, 3)) for _ in range(5000)]
    for values in (half_equal, few_values, [7.0] * 400, [-1.5] * 200 + [2.5] * 200):
        ordered = sorted(values)
        df = spark.createDataFrame([(v,) for v in rng.sample(values, len(values))], "v double").repartition(3)
        for rank in (1, 2, len(values) // 3, len(values) // 2, len(values) // 2 + 1, len(values)):
            assert value_at_rank(df, rank, len(values), gather=20) == ordered[rank - 1]
        assert exact_median(df, "v", gather=20).first()[0] == statistics.median(values)
    assert exact_median(spark.createDataFrame([(None,)], "v double"), "v").first()[0] is None


def test_stratified_sample_with_repeated_keys_and_small_classes(spark):
    rows = [(7, "A")] * 30 + [(i, "A") for i in range(100, 175)] + [(1, "B"), (2, "C"), (3, "C"), (4, "C"), (5, "C"), (6, "C")]
    df = spark.createDataFrame(rows, "row_id bigint, label_raw string")
    for fraction, want in ((0.1, {"A": 11, "C": 1}), (0.5, {"A": 53, "B": 1, "C": 3}), (1.0, {"A": 105, "B": 1, "C": 5}), (0.0, {})):
        assert {r.label_raw: r["count"] for r in stratified_sample(df, fraction).groupBy("label_raw").count().collect()} == want
    assert stratified_sample(df.limit(0)).count() == 0
