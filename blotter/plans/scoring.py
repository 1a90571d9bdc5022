"""Jobs over recorded training runs and their scored held-out rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import predictions as P
from blotter.operators import reports as R
from blotter.schemas import MODEL_NAMES
from blotter.session import scratch_path
from blotter.sources import catalog, files

NAMESPACE = "incidents"


def runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.read_table(spark, tables_dir, "training_runs")


def scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.read_table(spark, tables_dir, "model_predictions")


def decode_prediction_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = P.decode_prediction_labels(scored(spark, tables_dir), runs(spark, tables_dir))
    return d.select("run_id", "model", "row_id", "actual_category", "predicted_category")


def union_model_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.union_model_predictions(scored(spark, tables_dir), runs(spark, tables_dir))


def flag_correct_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.flag_correct(P.decode_prediction_labels(scored(spark, tables_dir), runs(spark, tables_dir)))


def evaluate_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.evaluate(scored(spark, tables_dir))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.confusion_matrix(scored(spark, tables_dir))


def class_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.class_report(scored(spark, tables_dir), runs(spark, tables_dir))


def majority_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.majority_baseline(scored(spark, tables_dir))


def sample_predictions(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Five decoded examples per run and model; one headed CSV file per model is written."""
    out = out or scratch_path(spark, "sample_predictions")
    samples = P.sample_predictions(scored(spark, tables_dir), runs(spark, tables_dir))
    for model in MODEL_NAMES:
        files.write_result_csv(samples.where(samples.model == model), f"{out}/{model}")
    return samples


def record_run_metrics(spark: SparkSession, tables_dir: str, namespace: str = NAMESPACE) -> DataFrame:
    """Merge evaluated scores into the run table and commit it as one catalog update.

    The merged table is written to a new folder and the catalog table is
    pointed at it in one statement; evaluating the same predictions again
    gives the same table.
    """
    merged = P.record_run_metrics(runs(spark, tables_dir), scored(spark, tables_dir))
    catalog.ensure_namespace(spark, namespace)
    path = scratch_path(spark, "training_runs")
    files.write_parquet(merged, path)
    table = f"{namespace}.training_runs"
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=path, source="parquet")
    return spark.table(table)


def metrics_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.metrics_table(runs(spark, tables_dir))


def model_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.model_leaderboard(runs(spark, tables_dir))


def model_metric_maxima(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.model_metric_maxima(runs(spark, tables_dir))


def metrics_document(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the latest complete run's metrics as one JSON document and read it back."""
    out = out or scratch_path(spark, "metrics")
    files.write_metrics(R.metrics_document(runs(spark, tables_dir)), out)
    return files.read_metrics(spark, out)
