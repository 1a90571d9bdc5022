"""Classification jobs: features, split, preparation, tuned models, scoring and the classification stage.

Tuning the three families is the expensive step, so the tuned models of an
input are computed once and shared by every job that needs them: in memory
within an application, and as stored models under the shared folder across
applications, for as long as the input files are unchanged.
"""

from __future__ import annotations

import hashlib
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.labels import decode_index, fill_unknown
from blotter.ml import features as MF
from blotter.ml import store
from blotter.ml import training as TR
from blotter.ml.boosting import fit_boosted_trees
from blotter.operators import predictions as P
from blotter.operators.ingest import ingest
from blotter.plans.analysis import clean
from blotter.schemas import METRICS_DOCUMENT_SCHEMA
from blotter.session import scratch_path, shared_dir, use_utc
from blotter.sources import files

TOP_N = 10
FOLDS = 5
TRAIN_RATIO = 0.7

_TUNED: dict[tuple, TR.TunedFamilies] = {}


def features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MF.ml_features(clean(spark, tables_dir), TOP_N)


def split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MF.train_test_split(features(spark, tables_dir), TRAIN_RATIO)


def tuned(
    spark: SparkSession, tables_dir: str, grids: dict = TR.FULL_GRIDS, tuning_fraction: float | None = None,
    families: list[str] = TR.FAMILIES,
) -> TR.TunedFamilies:
    """The tuned ``families`` for this input, each fitted once, when first asked for.

    Tuning is by far the most expensive step.  Within one application the
    result is kept in memory; across applications the winners and grid
    scores are stored under the shared folder, keyed by a digest of the input
    files and the tuning settings, and reused while the input is unchanged.
    """
    source = f"{tables_dir.rstrip('/')}/incident_archive.parquet"
    settings = f"{files.fingerprint(spark, [source])}|{sorted(grids.items())!r}|{FOLDS}|{TOP_N}|{TRAIN_RATIO}"
    if tuning_fraction is not None:
        settings += f"|sample {tuning_fraction}"
    digest = hashlib.sha256(settings.encode()).hexdigest()[:24]
    key = (spark.sparkContext.applicationId, digest)
    known = _TUNED.get(key)
    missing = [family for family in families if known is None or family not in known.best]
    if not missing:
        return known
    store = f"{shared_dir(spark)}/blotter/tuned/{digest}"
    result = TR.tune_families(split(spark, tables_dir), grids, FOLDS, families=missing, store=store, tuning_fraction=tuning_fraction)
    if known is None:
        known = _TUNED[key] = result
    known.best.update(result.best)
    known.grids.update(result.grids)
    return known


def ml_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features(spark, tables_dir)


def label_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MF.label_distribution(features(spark, tables_dir))


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split(spark, tables_dir).select("row_id", "is_train")


def stratified_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MF.stratified_sample(features(spark, tables_dir), 0.1)


def _prepared(spark: SparkSession, tables_dir: str, scaling: str) -> DataFrame:
    """All feature rows transformed by preparation fitted on the training rows only."""
    rows = split(spark, tables_dir)
    prep = Pipeline(stages=MF.preparation_stages(scaling)).fit(rows.where("is_train"))
    return prep.transform(rows)


def district_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _prepared(spark, tables_dir, "indexes").select("row_id", "police_district", "district_idx")


def district_one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _prepared(spark, tables_dir, "indexes").select("row_id", MF.as_array("district_vec"))


def label_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _prepared(spark, tables_dir, "indexes").select("row_id", "label_raw", "label")


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _prepared(spark, tables_dir, "none").select("row_id", MF.as_array("features_raw"))


def standard_scale_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _prepared(spark, tables_dir, "standard").select("row_id", MF.as_array("features"))


def minmax_scale_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _prepared(spark, tables_dir, "minmax_unclamped").select("row_id", MF.as_array("features"))


def naive_bayes_parameters(train: DataFrame, smoothing: float = 1.5) -> DataFrame:
    """Closed-form multinomial naive Bayes parameters from (label, features array) training rows.

    log_prior = ln((n_c + s) / (N + K s)); log_weight = ln((S_cj + s) / (S_c + D s)).
    The per-(class, feature) sums are one partial aggregate over the exploded
    features, so no class is gathered in one place.
    """
    s = float(smoothing)
    exploded = train.select("label", F.posexplode("features").alias("feature", "value"))
    sums = exploded.groupBy("label", "feature").agg(F.sum("value").alias("s_cj"))
    per_class = train.groupBy("label").agg(F.count(F.lit(1)).alias("n_c"))
    n, k, d = train.agg(
        F.count(F.lit(1)), F.count_distinct("label"), F.max(F.size("features"))
    ).first()
    class_sums = sums.groupBy("label").agg(F.sum("s_cj").alias("s_c"))
    joined = sums.join(class_sums, "label").join(per_class, "label")
    return joined.select(
        "label", F.col("feature").cast("int").alias("feature"),
        F.log((F.col("n_c") + s) / F.lit(n + k * s)).alias("log_prior"),
        F.log((F.col("s_cj") + s) / (F.col("s_c") + F.lit(d * s))).alias("log_weight"),
    )


def naive_bayes_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _prepared(spark, tables_dir, "minmax").where("is_train")
    return naive_bayes_parameters(rows.select("label", MF.as_array("features")), 1.5)


def model_root(spark: SparkSession) -> str:
    """The folder of the model store."""
    return f"{shared_dir(spark)}/blotter/models"


def _made_from(spark: SparkSession, tables_dir: str) -> str:
    return files.fingerprint(spark, [f"{tables_dir.rstrip('/')}/incident_archive.parquet"])


def _publish(spark: SparkSession, tables_dir: str, name: str, model: PipelineModel) -> str:
    """Make a model current in the store, with a digest of its input and the categories it tells apart."""
    top = MF.most_frequent(MF.time_and_place(clean(spark, tables_dir)), "incident_category", TOP_N)
    facts = {"archive": _made_from(spark, tables_dir), "categories": sorted(row[0] for row in top.collect())}
    return store.save_version(spark, model_root(spark), name, model, facts)


def _trained(spark: SparkSession, tables_dir: str, family: str) -> DataFrame:
    t = tuned(spark, tables_dir, families=[family])
    model = t.best_model(family)
    _publish(spark, tables_dir, family, model)
    return TR.decoded_predictions(model, t.test)


def classify(spark: SparkSession, incidents: DataFrame, version: str, categories: list[str]) -> DataFrame:
    """Score typed incidents with a stored model; those without time or position are left out.

    ``actual_category`` is the incident's own category if it is one of ``categories``, else ``Other``.
    """
    rows = MF.time_and_place(incidents.where("latitude is not null and longitude is not null"))
    kept = spark.createDataFrame([(name,) for name in categories], "incident_category string")
    return TR.decoded_predictions(store.load_version(version), MF.bucket_rare(rows, "incident_category", kept=kept))


def classify_new_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the category of delivered incidents that the archive doesn't have, with the stored forest.

    The forest is trained first if the store has none that was fitted on this archive.
    """
    def find():
        return store.current_version(spark, model_root(spark), "random_forest", archive=_made_from(spark, tables_dir))

    if find() is None:
        train_random_forest(spark, tables_dir)
    version, facts = find()
    known = files.read_table(spark, tables_dir, "incident_archive").select("row_id")
    new = ingest(files.read_table(spark, tables_dir, "incident_feed")).join(known, "row_id", "left_anti")
    return classify(spark, new, version, facts["categories"])


def train_boosted_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class-weighted boosted trees with neighbourhood and latitude by hour as further features, on held-out rows."""
    rows = MF.time_and_place(clean(spark, tables_dir), carry=[fill_unknown("analysis_neighborhood").alias("analysis_neighborhood")])
    rows = MF.train_test_split(MF.bucket_rare(rows, "incident_category", TOP_N), TRAIN_RATIO)
    rows = rows.withColumn("latitude_hour", F.col("latitude") * F.col("hour"))
    model = fit_boosted_trees(rows.where("is_train"))
    _publish(spark, tables_dir, "boosted_trees", model)
    labels = F.array(*map(F.lit, model.stages[1].labels))
    return model.transform(rows.where("not is_train")).select(
        "row_id", F.col("label_raw").alias("actual_category"), decode_index(labels, "prediction").alias("predicted_category"))


#: The forest that every year of a backtest is scored with.
BACKTEST_FOREST = {"numTrees": 200, "maxDepth": 15}


def backtest(spark: SparkSession, rows: DataFrame, forest: dict = BACKTEST_FOREST, parallelism: int | None = None) -> DataFrame:
    """Score each year of ``rows`` but the first with a forest that knows the years before it alone.

    The categories told apart are the most frequent ones of those earlier years.
    """
    years = [row.year for row in rows.select("year").distinct().orderBy("year").collect()]

    @inheritable_thread_target(spark)
    def score(year: int) -> DataFrame:
        earlier = rows.where(F.col("year") < year)
        kept = [(row[0],) for row in MF.most_frequent(earlier, "incident_category", TOP_N).collect()]
        kept = spark.createDataFrame(kept, "incident_category string")
        model = TR.fit_point(MF.bucket_rare(earlier, "incident_category", kept=kept), "random_forest", forest)
        scored = TR.decoded_predictions(model, MF.bucket_rare(rows.where(F.col("year") == year), "incident_category", kept=kept))
        return scored.select("row_id", F.lit(year).alias("year"), "actual_category", "predicted_category")

    with ThreadPool(parallelism or TR.grid_parallelism(spark, "random_forest")) as pool:
        scored = pool.map(score, years[1:], chunksize=1)
    return reduce(DataFrame.union, scored, spark.createDataFrame([], "row_id long, year int, actual_category string, predicted_category string"))


def backtest_classifier(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Backtest over the years of the archive; accuracy and weighted F1 of each year are saved beside the rows."""
    out = out or scratch_path(spark, "backtest")
    rows = MF.time_and_place(clean(spark, tables_dir)).persist()
    backtest(spark, rows).write.parquet(f"{out}/predictions")
    rows.unpersist()
    scored = spark.read.parquet(f"{out}/predictions")
    named = scored.select("year", F.col("actual_category").alias("label"), F.col("predicted_category").alias("prediction"))
    files.write_result_csv(P.evaluate(named, ["year"]).orderBy("year"), f"{out}/scores")
    return scored


def train_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _trained(spark, tables_dir, "random_forest")


def train_linear_svc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _trained(spark, tables_dir, "linear_svc")


def train_naive_bayes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _trained(spark, tables_dir, "naive_bayes")


def cross_validated_grid_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tuned(spark, tables_dir).grid_frame(spark)


def best_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tuned(spark, tables_dir).best_params_frame(spark)


def _scored(t: TR.TunedFamilies) -> DataFrame:
    frames = [
        TR.score(t.best_model(fam), t.test).select(
            F.lit(fam).alias("model"), "row_id", "label", "prediction"
        )
        for fam in TR.FAMILIES
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def score_test_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scored(tuned(spark, tables_dir))


def model_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save each fitted model, load it back and score the held-out rows with both."""
    t = tuned(spark, tables_dir)
    out = []
    for fam in TR.FAMILIES:
        path = scratch_path(spark, f"round_trip_{fam}")
        before = TR.score(t.best_model(fam), t.test).select("row_id", F.col("prediction").alias("prediction_before"))
        TR.save_model(t.best_model(fam), path)
        after = TR.score(TR.load_model(path), t.test).select("row_id", F.col("prediction").alias("prediction_after"))
        out.append(before.join(after, "row_id").select(F.lit(fam).alias("model"), "row_id",
                                                        "prediction_before", "prediction_after"))
    result = out[0]
    for f in out[1:]:
        result = result.unionByName(f)
    return result


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tuned forest's normalised importances, named by input feature."""
    model = tuned(spark, tables_dir, families=["random_forest"]).best_model("random_forest")
    names = MF.NUMERIC_FEATURES + [f"police_district={d}" for d in TR.district_names(model)]
    values = model.stages[-1].featureImportances.toArray().tolist()
    return spark.createDataFrame(list(zip(names, [float(v) for v in values])), "feature string, importance double")


def classification_stage(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Features, split, three tuned models saved, sample predictions and the metrics document.

    Returns accuracy and weighted F1 of each model on its held-out rows.
    """
    use_utc(spark)
    out = out or scratch_path(spark, "classification")
    t = tuned(spark, tables_dir)
    for fam in TR.FAMILIES:
        model = t.best_model(fam)
        TR.save_model(model, f"{out}/models/{fam}")
        labels = F.array(*[F.lit(x) for x in TR.label_names(model)])
        first = t.test.orderBy("row_id").limit(5)
        sample = TR.score(model, first).select(
            F.col("label_raw").alias("actual_category"),
            decode_index(labels, "prediction").alias("predicted_category"),
            "hour", "day_of_week", "police_district", "latitude", "longitude",
        )
        files.write_result_csv(sample, f"{out}/predictions/{fam}")
    metrics = P.evaluate(_scored(t), ["model"]).select("model", "accuracy", "weighted_f1")
    rows = {r.model: (r.accuracy, r.weighted_f1) for r in metrics.collect()}
    test_ratio = round(1.0 - TRAIN_RATIO, 10)
    document = spark.createDataFrame(
        [(None, *[rows.get(f) for f in TR.FAMILIES], (TOP_N, FOLDS, TRAIN_RATIO, test_ratio))],
        METRICS_DOCUMENT_SCHEMA,
    )
    files.write_metrics(document, f"{out}/metrics")
    return metrics

