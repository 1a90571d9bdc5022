"""The daily job: take in new deliveries and bring the current incidents and the dashboards up to date."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import ingest as G
from blotter.operators.clean import clean_incidents
from blotter.plans.analysis import INSIGHTS
from blotter.plans.loading import feed, store_checked
from blotter.plans.reporting import CHARTS, insight_points
from blotter.schemas import ARCHIVE_SCHEMA
from blotter.session import scratch_path
from blotter.sources import catalog, files

NAMESPACE = "incidents"
DASHBOARDS = "dashboards"


def latest_rows(lines: DataFrame) -> DataFrame:
    """The row that each key was last delivered with; an archived one, without a file, comes before all."""
    content = F.struct(*[c for c in lines.columns if c != "row_id"])
    latest = lines.groupBy("row_id").agg(F.max_by(content, F.struct("from_file", "from_line")).alias("_last"))
    return latest.select(*[F.col(c) if c == "row_id" else F.col(f"_last.{c}").alias(c) for c in lines.columns])


def bring_up_to_date(current: DataFrame, new: DataFrame) -> DataFrame:
    """Current rows with new ones in place of older ones of their key.

    ``new`` may hold a key more than once. Only delivered rows and those whose key was
    delivered again are compared; all others pass by, and aren't shuffled while ``new`` is small
    enough for Spark to send it to every task.
    """
    keys = new.select("row_id")
    again = current.join(keys, "row_id", "left_semi").select(*new.columns)
    return current.join(keys, "row_id", "left_anti").select(*new.columns).union(latest_rows(again.union(new)))


def not_taken_in(feed_df: DataFrame, done: DataFrame) -> DataFrame:
    """Lines of files that ``done`` doesn't name. It has one row for each file, so every task gets it and no line is shuffled."""
    return feed_df.join(F.broadcast(done), "source_file", "left_anti")


def take_in_deliveries(spark: SparkSession, feed_df: DataFrame, archive: DataFrame, table: str) -> DataFrame:
    """Bring ``table`` up to date with the delivery files that it hasn't taken in yet.

    The table starts with the archived rows. Each version of it lies in a folder
    of its own, with the names of the files taken in and the quarantined lines of
    its run. Pointing the table there is the commit, so a run that was cut off is
    simply repeated. Without new files the table stays as it is. A file is taken
    in once: lines added to it later are not seen.
    """
    exists = spark.catalog.tableExists(table)
    if exists:
        current = spark.table(table)
        location = spark.sql(f"DESCRIBE FORMATTED {table}").where("col_name = 'Location'").first().data_type
        done = spark.read.parquet(f"{location.rpartition('/')[0]}/deliveries")
    else:
        current = archive.select(*ARCHIVE_SCHEMA.names, F.lit(None).cast("string").alias("from_file"), F.lit(None).cast("long").alias("from_line"))
        done = spark.createDataFrame([], "source_file string")
    pending = not_taken_in(feed_df, done)
    if exists and pending.isEmpty():
        return current
    version = scratch_path(spark, "current")
    checked = store_checked(pending)
    files.write_parquet(G.quarantine_rows(checked.where("verdict = 'quarantined'")), f"{version}/quarantine")
    delivered = G.to_exchange_form(checked.where("verdict = 'valid'"), carry=["source_file", "source_line"])
    delivered = delivered.withColumnsRenamed({"source_file": "from_file", "source_line": "from_line"})
    files.write_parquet(done.union(checked.select("source_file")).distinct(), f"{version}/deliveries")
    files.write_parquet(bring_up_to_date(current, delivered), f"{version}/table")
    if exists:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{version}/table'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=f"{version}/table", source="parquet")
    return spark.table(table)


def daily_refresh(spark: SparkSession, tables_dir: str, namespace: str = NAMESPACE, dashboards: str = DASHBOARDS) -> DataFrame:
    """Take in new deliveries, publish the eight insights anew and return the points of their charts."""
    catalog.ensure_namespace(spark, namespace)
    archive = f"{tables_dir.rstrip('/')}/incident_archive.parquet"
    table = f"{namespace}.current_{files.fingerprint(spark, [archive])}"
    clean = clean_incidents(take_in_deliveries(spark, feed(spark, tables_dir), spark.read.parquet(archive), table))
    results = {name: op(clean) for name, op in INSIGHTS if name in CHARTS}
    published = {row.table_name for row in catalog.publish_results(spark, results, dashboards).collect()}
    saved = {name: spark.table(f"`{dashboards}`.`{name}`") if name in published else rows for name, rows in results.items()}
    path = scratch_path(spark, "chart_points")
    files.write_parquet(reduce(DataFrame.unionByName, insight_points(saved)), path)
    return spark.read.parquet(path)
