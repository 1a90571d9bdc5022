"""Load jobs: delivered lines to the typed incident table, and the table to and from storage.

Functions named like a query take ``(spark, tables_dir)`` and return a
DataFrame; the ``run_*`` functions are the jobs themselves and take explicit
paths.
"""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import ingest as G
from blotter.operators import history, profile
from blotter.operators.clean import readable_times
from blotter.schemas import ARCHIVE_SCHEMA, TYPED_COLUMNS
from blotter.session import scratch_path
from blotter.sources import catalog, files, jdbc

NAMESPACE = "incidents"
DEFAULT_JDBC_URL = "jdbc:derby:memory:incidents;create=true"

# Declared relational types of the archive's key, number and flag columns; text
# columns keep the dialect's unbounded text type, so no stored value is cut.
ARCHIVE_COLUMN_TYPES = ", ".join(
    f"{f.name} {sql}" for f in ARCHIVE_SCHEMA.fields
    for sql in [{"bigint": "BIGINT", "int": "INTEGER", "double": "DOUBLE", "boolean": "BOOLEAN"}.get(
        f.dataType.simpleString())]
    if sql
)


class QuarantineError(RuntimeError):
    """Raised in fail mode when a delivered line breaks a rule."""


@dataclass
class LoadReport:
    input_rows: int
    dropped: int
    quarantined: int
    loaded: int


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.read_table(spark, tables_dir, "incident_feed")


def store_checked(feed_df: DataFrame) -> DataFrame:
    """Parse and check the lines once, and store them by ``verdict``: dropped, quarantined or valid."""
    spark = feed_df.sparkSession
    path = scratch_path(spark, "checked")
    verdict = F.when(~F.col("admitted"), "dropped").when(F.size("reasons") > 0, "quarantined").otherwise("valid")
    checked = G.check_feed(feed_df).drop("raw").withColumn("verdict", verdict)
    checked.write.partitionBy("verdict").parquet(path)
    return spark.read.schema(checked.schema).parquet(path)


def run_ingest(
    feed_df: DataFrame, table_path: str, quarantine_path: str | None = None, on_error: str = "quarantine"
) -> LoadReport:
    """Load delivered lines into the typed table, stored in the exchange form.

    ``on_error="fail"`` aborts on the first line that breaks a rule, before
    any result is written; ``"quarantine"`` writes such lines, with their
    reasons, to ``quarantine_path``.  The feed is parsed once: the checked lines
    are stored by verdict, and table, quarantine and counts come from there.
    """
    spark = feed_df.sparkSession
    checked = store_checked(feed_df)
    bad = G.quarantine_rows(checked.where("verdict = 'quarantined'"))
    if on_error == "fail":
        first = bad.limit(1).collect()
        if first:
            r = first[0]
            raise QuarantineError(f"{r.source_file} line {r.source_line}: {', '.join(r.reasons)}")
    if quarantine_path:
        files.write_parquet(bad, quarantine_path)
    files.write_parquet(G.to_exchange_form(G.first_per_key(checked.where("verdict = 'valid'"))), table_path)
    counts = {row.verdict: row["count"] for row in checked.groupBy("verdict").count().collect()}
    loaded = spark.read.parquet(table_path).count()
    return LoadReport(sum(counts.values()), counts.get("dropped", 0), counts.get("quarantined", 0), loaded)


def load_deliveries(spark: SparkSession, folder: str, table_path: str, quarantine_path: str, on_error: str = "quarantine") -> LoadReport:
    """Load the CSV files of a folder into the typed table, stored in the exchange form."""
    return run_ingest(files.read_feed_csv(spark, folder), table_path, quarantine_path, on_error)


def read_typed(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored exchange-form table with readable times again (27 columns)."""
    return readable_times(spark.read.parquet(table_path).select(*ARCHIVE_SCHEMA.names)).select(*TYPED_COLUMNS)


def ingest_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the load into a fresh folder and return the stored table."""
    out = scratch_path(spark, "ingest")
    run_ingest(feed(spark, tables_dir), f"{out}/table", f"{out}/quarantine")
    return read_typed(spark, f"{out}/table")


def parse_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.parse_feed(feed(spark, tables_dir))


def quarantine_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.quarantine_rows(G.check_feed(feed(spark, tables_dir)))


def feed_rule_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.rule_violations(G.check_feed(feed(spark, tables_dir)))


def duplicate_keys_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.duplicate_keys(G.check_feed(feed(spark, tables_dir)))


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.load_audit(G.check_feed(feed(spark, tables_dir)))


def _folders(spark: SparkSession, path: str) -> dict[str, object]:
    """The folders in a folder, by name; none if it doesn't exist."""
    fs, p = files.filesystem(spark, path)
    return {s.getPath().getName(): s.getPath() for s in fs.listStatus(p) if s.isDirectory()} if fs.exists(p) else {}


def run_resumable_ingest(spark: SparkSession, feed_df: DataFrame, out_dir: str, stop_after: int | None = None) -> DataFrame:
    """Load delivery files in name order, committing each file on its own.

    The files that aren't committed yet are checked in one job: a key's first
    valid line wins unless an earlier commit has the key.  Then each file's
    lines are moved into the table in name order; that move is its commit.  A
    restart takes up the remaining files, and those that have arrived since.
    ``stop_after`` commits at most that many files in this call (to exercise
    restarts).
    """
    table, done = f"{out_dir}/table", f"{out_dir}/done"
    committed = spark.read.parquet(done) if files.path_exists(spark, done) else spark.createDataFrame([], "source_file string")
    # A file's lines may be in the table though the call ended before it was noted as done.
    moved = spark.createDataFrame([(unquote(name.partition("=")[2]),) for name in _folders(spark, table)], "source_file string")
    pending = feed_df.join(committed.union(moved), "source_file", "left_anti")
    if stop_after is not None:
        pending = pending.join(pending.select("source_file").distinct().orderBy("source_file").limit(stop_after), "source_file", "left_semi")
    batch = scratch_path(spark, "pending")
    checked = G.check_feed(pending)
    files.write_parquet(G.quarantine_rows(checked), f"{out_dir}/quarantine/{batch.rpartition('/')[2]}")
    kept = G.first_per_key(G.valid_rows(checked), columns=[*TYPED_COLUMNS, "source_file"])
    if _folders(spark, table):
        kept = kept.join(spark.read.schema(ARCHIVE_SCHEMA).parquet(table).select("row_id"), "row_id", "left_anti")
    staged = G.to_exchange_form(kept.withColumnRenamed("source_file", "delivery"), carry=["delivery"])
    staged.hint("rebalance", "delivery").write.partitionBy("delivery").parquet(f"{batch}/table")
    pending.select("source_file").distinct().write.parquet(f"{batch}/done")
    fs, target = files.filesystem(spark, table)
    fs.mkdirs(target)
    for name, folder in sorted(_folders(spark, f"{batch}/table").items()):
        if not fs.rename(folder, files.filesystem(spark, f"{table}/{name}")[1]):
            raise OSError(f"{folder} could not be moved to {table}")
    spark.read.parquet(f"{batch}/done").write.mode("append").parquet(done)
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(table).select(*ARCHIVE_SCHEMA.names)


def resume_feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "resumable_ingest")
    stored = run_resumable_ingest(spark, feed(spark, tables_dir), out)
    return readable_times(stored).select(*TYPED_COLUMNS)


def start_archive(spark: SparkSession, base: DataFrame, table: str, work_dir: str) -> None:
    """Create the archive table from its first rows; later deliveries are added as partitions.

    Only a table with these first rows is complete: a call that follows one cut off before adding them does so.
    """
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ARCHIVE_SCHEMA.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}, delivery string) USING parquet PARTITIONED BY (delivery) LOCATION '{work_dir}/table'")
    if spark.sql(f"SHOW PARTITIONS {table}").where("partition = 'delivery=base'").isEmpty():
        files.write_parquet(base.select(*ARCHIVE_SCHEMA.names), f"{work_dir}/base")
        spark.sql(f"ALTER TABLE {table} ADD PARTITION (delivery = 'base') LOCATION '{work_dir}/base'")


def merge_new_incidents(spark: SparkSession, feed_df: DataFrame, table: str, work_dir: str, delivery: str) -> DataFrame:
    """Add newly delivered incidents to the archive table in one commit.

    New rows pass the same checks as the load, and rejected lines are stored
    with their reasons under ``work_dir``.  Keys that the table has keep their
    row, so no stored row is ever rewritten: the new ones are written beside
    them and become visible together, as one partition.  If there are none, as
    in a rerun, the table stays as it is.
    """
    checked = G.check_feed(feed_df)
    files.write_parquet(G.quarantine_rows(checked), f"{work_dir}/quarantine/{delivery}")
    new = G.to_exchange_form(G.first_per_key(G.valid_rows(checked)))
    path = f"{work_dir}/{delivery}"
    files.write_parquet(new.join(spark.table(table).select("row_id"), "row_id", "left_anti").select(*ARCHIVE_SCHEMA.names), path)
    if not spark.read.parquet(path).isEmpty():
        spark.sql(f"ALTER TABLE {table} ADD PARTITION (delivery = '{delivery}') LOCATION '{path}'")
    return spark.table(table).select(*ARCHIVE_SCHEMA.names)


def incremental_merge_feed(spark: SparkSession, tables_dir: str, namespace: str = NAMESPACE) -> DataFrame:
    """Merge the feed into an archive table, which is created when these archive files are first seen."""
    catalog.ensure_namespace(spark, namespace)
    work = scratch_path(spark, "archive")
    archive = f"{tables_dir.rstrip('/')}/incident_archive.parquet"
    table = f"{namespace}.archive_{files.fingerprint(spark, [archive])}"
    start_archive(spark, spark.read.parquet(archive), table, work)
    return merge_new_incidents(spark, feed(spark, tables_dir), table, work, work.rpartition("-")[2])


def incident_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each archived or delivered row."""
    valid = G.valid_rows(G.check_feed(feed(spark, tables_dir)))
    return history.version_history(files.read_table(spark, tables_dir, "incident_archive"), valid)


def time_to_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long incidents of each category take to be resolved, by what all deliveries say."""
    path = scratch_path(spark, "resolution_spans")
    files.write_parquet(history.resolution_spans(incident_version_history(spark, tables_dir)), path)
    return history.time_to_resolution(spark.read.parquet(path))


def jdbc_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace a relational table with the archive rows and extract it back in four key ranges.

    The connection URL comes from ``spark.blotter.jdbc.url``; without one, a
    database private to this process (embedded, in memory) is used.
    """
    url = spark.conf.get("spark.blotter.jdbc.url", DEFAULT_JDBC_URL)
    table = "INCIDENT_ARCHIVE"
    rows = files.read_table(spark, tables_dir, "incident_archive")
    jdbc.write_jdbc(rows, url, table, column_types=ARCHIVE_COLUMN_TYPES)
    back = jdbc.read_jdbc(spark, url, table, split_by="row_id", parts=4, fetch_size=10_000)
    return back.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ARCHIVE_SCHEMA.fields])


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.column_profile(feed(spark, tables_dir))


def value_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.value_distribution(feed(spark, tables_dir))
