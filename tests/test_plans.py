import os
import subprocess
import sys

from pyspark.sql import functions as F

from blotter.plans import analysis, loading, scoring
from blotter.sources import files


def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_analysis_stage_writes_nine_results(spark, data_dir, scratch):
    out = analysis.analysis_stage(spark, tables(data_dir), out=f"{scratch}/insights", namespace="t_analysis")
    counts = {r.result_name: r.row_count for r in out.collect()}
    assert len(counts) == 9 and counts["summary_stats"] == 1
    top = files.read_result_csv(spark, f"{scratch}/insights/insight1_top_categories",
                                "incident_category string, incident_count bigint, pct double")
    assert top.count() == counts["insight1_top_categories"]
    view = spark.sql("SHOW VIEWS IN t_analysis").collect()
    assert any(r.viewName == "incident_summary" for r in view)


def test_clean_by_year_prunes_partitions(spark, data_dir, scratch):
    out = f"{scratch}/by_year"
    back = analysis.clean_by_year_export(spark, tables(data_dir), out=out)
    assert back.count() == analysis.clean(spark, tables(data_dir)).count()
    plan = spark.read.parquet(out).where(F.col("incident_year") == 2020)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(incident_year" in plan and "(incident_year#" in plan
    folders = [f for f in os.listdir(out) if not f.startswith((".", "_"))]
    assert folders and all(f.startswith("incident_year=") for f in folders)


def test_incremental_merge_keeps_existing_and_reruns_cleanly(spark, data_dir, scratch):
    d = tables(data_dir)
    base = files.read_table(spark, d, "incident_archive")
    feed = loading.feed(spark, d)
    table = "t_merge.archive"
    spark.sql("CREATE DATABASE IF NOT EXISTS t_merge")
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    loading.start_archive(spark, base, table, scratch)
    first = loading.merge_new_incidents(spark, feed, table, scratch, "first")
    n1 = first.count()
    assert first.select("row_id").distinct().count() == n1
    kept = first.join(base.select("row_id", F.col("resolution").alias("old")), "row_id")
    assert kept.where(~F.col("resolution").eqNullSafe(F.col("old"))).count() == 0
    assert n1 > base.count()
    assert spark.read.parquet(f"{scratch}/quarantine/first").count() > 0
    second = loading.merge_new_incidents(spark, feed, table, scratch, "second")
    assert second.count() == n1
    assert [r.partition for r in spark.sql(f"SHOW PARTITIONS {table}").collect()] == ["delivery=base", "delivery=first"]


def test_record_run_metrics_commit_is_repeatable(spark, data_dir):
    d = tables(data_dir)
    a = sorted(map(str, scoring.record_run_metrics(spark, d, namespace="t_runs").collect()))
    b = sorted(map(str, scoring.record_run_metrics(spark, d, namespace="t_runs").collect()))
    assert a == b and len(a) == files.read_table(spark, d, "training_runs").count()


def test_managed_tables_survive_a_new_catalog(spark, data_dir, scratch):
    """Two applications that share a warehouse folder but no catalog."""
    script = (
        "import sys; from pyspark.sql import SparkSession; from blotter.plans import analysis, reporting\n"
        "s = SparkSession.builder.master('local[2]').config('spark.ui.enabled', 'false').config('spark.sql.shuffle.partitions', '2')"
        ".config('spark.sql.warehouse.dir', sys.argv[1]).config('spark.checkpoint.dir', sys.argv[2]).getOrCreate()\n"
        "analysis.analysis_stage(s, sys.argv[3]).collect(); reporting.publish_results(s, sys.argv[3]).collect()"
    )
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    for _ in range(2):
        done = subprocess.run(
            [sys.executable, "-c", script, f"{scratch}/warehouse", f"{scratch}/shared", tables(data_dir)],
            env=os.environ | {"PYTHONPATH": root}, capture_output=True, text=True,
        )
        assert done.returncode == 0, done.stderr[-2000:]
