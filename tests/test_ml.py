import math

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from blotter.ml import features as MF
from blotter.plans import modeling
from blotter.plans.modeling import naive_bayes_parameters

FEATURE_SCHEMA = ("row_id bigint, incident_category string, hour int, day_of_week int, month int, year int, "
                  "latitude double, longitude double, police_district string, label_raw string")


def feature_rows(spark, n=400):
    districts = ["North", "South", "East", "West"]
    rows = []
    for i in range(n):
        d = districts[i % 4]
        label = {"North": "Theft", "South": "Fraud", "East": "Theft", "West": "Other"}[d] if i % 3 else "Fraud"
        rows.append((i, label, i % 24, i % 7 + 1, i % 12 + 1, 2018 + i % 7, 37.7 + (i % 4) * 0.01,
                     -122.4 - (i % 4) * 0.01, d, label))
    return spark.createDataFrame(rows, FEATURE_SCHEMA)


def test_split_is_repeatable_and_about_seventy_percent(spark):
    df = spark.range(1, 10001).withColumnRenamed("id", "row_id")
    a = MF.train_test_split(df)
    b = MF.train_test_split(df.repartition(7).orderBy(F.rand(1)))
    share = a.where("is_train").count() / 10000
    assert 0.68 <= share <= 0.72
    assert sorted(r.row_id for r in a.where("is_train").collect()) == sorted(r.row_id for r in b.where("is_train").collect())


def test_unseen_district_is_all_zero_and_ties_alphabetical(spark):
    train = spark.createDataFrame([(1, "b"), (2, "a"), (3, "c"), (4, "c")], "row_id bigint, police_district string")
    stages = MF.preparation_stages("none")[:2]
    model = Pipeline(stages=stages).fit(train)
    assert list(model.stages[0].labels) == ["c", "a", "b"]
    test = spark.createDataFrame([(5, "zzz"), (6, "a")], "row_id bigint, police_district string")
    got = {r.row_id: (r.district_idx, r.district_vec.toArray().tolist()) for r in model.transform(test).collect()}
    assert got[5] == (3.0, [0.0, 0.0, 0.0]) and got[6] == (1.0, [0.0, 1.0, 0.0])


def test_clamp_keeps_unit_interval(spark):
    df = spark.createDataFrame([([-0.5, 0.3, 1.7],)], "v array<double>").select(array_to_vector("v").alias("x"))
    out = MF.ClampUnitInterval(inputCol="x", outputCol="y").transform(df).first().y.toArray().tolist()
    assert out == [0.0, 0.3, 1.0]


def test_naive_bayes_closed_form_matches_fitted_model(spark):
    rows = [(float(i % 3), [float((i * 7) % 5) / 4, float(i % 2), 0.25]) for i in range(60)]
    df = spark.createDataFrame(rows, "label double, features array<double>")
    ours = {(r.label, r.feature): (r.log_prior, r.log_weight) for r in naive_bayes_parameters(df, 1.5).collect()}
    nb = NaiveBayes(smoothing=1.5, modelType="multinomial").fit(df.select("label", array_to_vector("features").alias("features")))
    pi, theta = nb.pi.toArray(), nb.theta.toArray()
    for c in range(3):
        for j in range(3):
            prior, weight = ours[(float(c), j)]
            assert prior == pytest.approx(pi[c]) and weight == pytest.approx(theta[c][j])
    assert math.isclose(sum(math.exp(ours[(0.0, j)][1]) for j in range(3)), 1.0)


def labelled_points(spark, n=2000):
    generator = np.random.default_rng(7)
    x = np.column_stack([generator.normal(size=(n, 3)), generator.integers(0, 2, n)])
    label = (x[:, 0] > 0).astype(int) + (x[:, 1] * x[:, 3] > 0.3)
    return spark.createDataFrame([(float(c), Vectors.dense(v)) for c, v in zip(label.tolist(), x.tolist())], ["label", "features"])


def test_backtest_learns_from_earlier_years_alone(spark):
    # Which category a district has turns round in 2020, so only a model that has seen 2020 can know it.
    rows = [(i, ("Theft", "Fraud")[(i % 2) ^ (year >= 2020)], 1, 1, 1, year, 37.7, -122.4, ("North", "South")[i % 2])
            for year in (2018, 2019, 2020) for i in range(1000 * year, 1000 * year + 60)]
    schema = "row_id long, incident_category string, hour int, day_of_week int, month int, year int, latitude double, longitude double, police_district string"
    got = modeling.backtest(spark, spark.createDataFrame(rows, schema), {"numTrees": 5, "maxDepth": 3}, parallelism=2)
    right = {row.year: row.share for row in got.groupBy("year").agg(F.avg((F.col("actual_category") == F.col("predicted_category")).cast("int")).alias("share")).collect()}
    assert right == {2019: 1.0, 2020: 0.0}


def test_indexes_keep_rows_without_a_usable_position(spark):
    rows = feature_rows(spark, 40).withColumn("latitude", F.when(F.col("row_id") == 3, float("nan")).otherwise(F.col("latitude")))
    assert Pipeline(stages=MF.preparation_stages("indexes")).fit(rows).transform(rows).count() == 40


def test_assembled_and_scaled_features_by_hand(spark):
    rows = spark.createDataFrame(
        [(1, "A", "x", 0, 1, 1, 2020, 37.0, -122.0), (2, "A", "x", 10, 3, 1, 2020, 37.0, -122.5), (3, "B", "y", 20, 5, 1, 2022, 38.0, -123.0)],
        "row_id long, police_district string, label_raw string, hour int, day_of_week int, month int, year int, latitude double, longitude double",
    )

    def scaled(scaling, column):
        model = Pipeline(stages=MF.preparation_stages(scaling)).fit(rows)
        return [list(r[0]) for r in model.transform(rows).orderBy("row_id").select(MF.as_array(column)).collect()]

    plain = scaled("none", "features_raw")
    assert MF.NUMERIC_FEATURES == ["hour", "day_of_week", "month", "year", "latitude", "longitude"]
    assert plain[1] == [10, 3, 1, 2020, 37.0, -122.5, 1, 0]
    assert plain[2] == [20, 5, 1, 2022, 38.0, -123.0, 0, 1]
    standard = scaled("standard", "features")
    # The sample deviations of 0, 10, 20 and of 1, 3, 5 are 10 and 2; a constant column becomes 0.
    assert standard[2][:3] == pytest.approx([2.0, 2.5, 0.0])
    assert standard[1][:2] == pytest.approx([1.0, 1.5])
    limits = scaled("minmax", "features")
    assert [row[0] for row in limits] == pytest.approx([0, 0.5, 1])
    assert [row[5] for row in limits] == pytest.approx([1, 0.5, 0])
