"""Analysis jobs over the exported archive: the clean table, insights and the analysis stage.

Every function here takes ``(spark, tables_dir)``, where ``tables_dir``
holds the input tables as ``<name>.parquet``, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import insights as I
from blotter.operators import history, ranking, repeats, reports
from blotter.operators.clean import clean_incidents as clean_table
from blotter.operators.hotspots import hotspots
from blotter.schemas import ARCHIVE_SCHEMA, TOP_CATEGORIES_SCHEMA
from blotter.session import scratch_path, use_utc
from blotter.sources import catalog, files

NAMESPACE = "incidents"

# The per-category summary view, over the saved clean table.
SUMMARY_VIEW_SQL = """
SELECT incident_category,
       COUNT(*) AS total_incidents,
       COUNT(DISTINCT police_district) AS districts_affected,
       MIN(incident_datetime) AS first_seen,
       MAX(incident_datetime) AS last_seen,
       AVG(latitude) AS avg_lat,
       AVG(longitude) AS avg_lon
FROM {clean}
GROUP BY incident_category
"""

# Saved insight results: folder name and the operator that computes it.
INSIGHTS = [
    ("insight1_top_categories", I.top_categories),
    ("insight2_by_hour", I.incidents_by_hour),
    ("insight3_by_day_of_week", I.incidents_by_weekday),
    ("insight4_by_district", I.incidents_by_district),
    ("insight5_monthly_trend", I.monthly_trend),
    ("insight6_resolution_rate", I.resolution_rate_top_categories),
    ("insight7_top_neighborhoods", I.top_neighborhoods),
    ("insight8_hour_day_heatmap", I.hour_weekday_heatmap),
    ("summary_stats", I.summary_stats),
]


def archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.read_table(spark, tables_dir, "incident_archive")


def clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_table(archive(spark, tables_dir))


def clean_incidents(spark: SparkSession, tables_dir: str, namespace: str = NAMESPACE) -> DataFrame:
    """Save the clean table as a managed Snappy Parquet table (replacing it) and scan it."""
    catalog.ensure_namespace(spark, namespace)
    name = f"{namespace}.clean_incidents"
    catalog.save_table(clean(spark, tables_dir), name)
    return spark.table(name)


def top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.top_categories(clean(spark, tables_dir))


def top_category_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.top_category_rows(clean(spark, tables_dir))


def incidents_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.incidents_by_hour(clean(spark, tables_dir))


def incidents_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.incidents_by_weekday(clean(spark, tables_dir))


def incidents_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.incidents_by_district(clean(spark, tables_dir))


def monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.monthly_trend(clean(spark, tables_dir))


def resolution_rate_top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.resolution_rate_top_categories(clean(spark, tables_dir))


def top_neighborhoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.top_neighborhoods(clean(spark, tables_dir))


def hour_weekday_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.hour_weekday_heatmap(clean(spark, tables_dir))


def summary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.summary_stats(clean(spark, tables_dir))


def district_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.district_trend(clean(spark, tables_dir))


def resolution_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.resolution_by_district(clean(spark, tables_dir))


def report_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.report_delay(clean(spark, tables_dir))


def approx_summary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.approx_summary_stats(clean(spark, tables_dir))


def approx_median_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.approx_median_coordinates(clean(spark, tables_dir))


def impute_median_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.impute_median_coordinates(archive(spark, tables_dir))


def heatmap_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.heatmap_pivot(I.hour_weekday_heatmap(clean(spark, tables_dir)))


def heatmap_intensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.heatmap_intensity(I.hour_weekday_heatmap(clean(spark, tables_dir)))


def yearly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.yearly_trend(I.monthly_trend(clean(spark, tables_dir)))


def monthly_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_periods(I.monthly_trend(clean(spark, tables_dir)))


def district_map_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    centroids = files.read_table(spark, tables_dir, "district_centroids")
    return reports.district_map_points(I.incidents_by_district(clean(spark, tables_dir)), centroids)


def register_raw_table(spark: SparkSession, tables_dir: str, namespace: str = NAMESPACE) -> DataFrame:
    """Expose the archive files as an external table with the declared schema, and scan it."""
    catalog.ensure_namespace(spark, namespace)
    path = f"{tables_dir.rstrip('/')}/incident_archive.parquet"
    return catalog.register_external_table(spark, f"{namespace}.raw_incidents", path, ARCHIVE_SCHEMA)


def incident_summary_view(spark: SparkSession, tables_dir: str, namespace: str = NAMESPACE) -> DataFrame:
    """The per-category summary, stored as a named view over the saved clean table."""
    clean_incidents(spark, tables_dir, namespace)
    return catalog.create_view(
        spark, f"{namespace}.incident_summary", SUMMARY_VIEW_SQL.format(clean=f"{namespace}.clean_incidents")
    )


def clean_by_year_export(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the clean table with one folder per incident_year and read it back.

    Reading one year then touches only that year's folder (partition pruning).
    """
    out = out or scratch_path(spark, "clean_by_year")
    files.write_parquet(clean(spark, tables_dir), out, partition_by=["incident_year"])
    back = spark.read.parquet(out)
    return back.select(*[F.col(c).cast("int") if c == "incident_year" else F.col(c) for c in clean(spark, tables_dir).columns])


def result_csv_round_trip(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the top categories as one headed CSV file and read the folder back with its schema."""
    out = out or scratch_path(spark, "top_categories_csv")
    files.write_result_csv(I.top_categories(clean(spark, tables_dir)), out)
    return files.read_result_csv(spark, out, TOP_CATEGORIES_SCHEMA)


def write_counted(df: DataFrame, path: str) -> int:
    """Write a result as one headed CSV file and return its row count, read from the written file."""
    files.write_result_csv(df, path)
    return files.read_result_csv(df.sparkSession, path, df.schema).count()


def analysis_stage(
    spark: SparkSession, tables_dir: str, out: str | None = None, namespace: str = NAMESPACE
) -> DataFrame:
    """Raw table, clean table, summary view and the nine saved insight results.

    Each insight is computed once, from the saved clean table; its row count
    is read back from the small file it was written to.
    """
    use_utc(spark)
    out = out or scratch_path(spark, "analysis")
    register_raw_table(spark, tables_dir, namespace)
    catalog.save_table(clean_table(spark.table(f"{namespace}.raw_incidents")), f"{namespace}.clean_incidents")
    catalog.create_view(
        spark, f"{namespace}.incident_summary", SUMMARY_VIEW_SQL.format(clean=f"{namespace}.clean_incidents")
    )
    saved = spark.table(f"{namespace}.clean_incidents")
    counts = [(name, write_counted(op(saved), f"{out}/{name}")) for name, op in INSIGHTS]
    return spark.createDataFrame(counts, "result_name string, row_count bigint")


def incident_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per incident of the archive."""
    return history.incident_cases(files.read_table(spark, tables_dir, "incident_archive"))


def incident_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid cells of the clean incidents with their Gi* statistic."""
    return hotspots(clean(spark, tables_dir))


def near_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which categories tend to repeat nearby within two weeks."""
    path = scratch_path(spark, "events")
    files.write_parquet(repeats.events(clean(spark, tables_dir)), path)
    return repeats.near_repeats(spark.read.parquet(path))
