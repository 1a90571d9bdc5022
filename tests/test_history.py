import os

import duckdb
import pytest
from pyspark.sql import functions as F

from blotter.operators.history import INCIDENT_CASES_SQL
from blotter.operators.hotspots import HOTSPOTS_SQL, hotspots
from blotter.operators.history import version_history
from blotter.plans import analysis, loading
from blotter.schemas import ARCHIVE_SCHEMA, TYPED_COLUMNS, TYPED_LAYOUT
from blotter.sources import files


def sql_rows(folder, sql):
    con = duckdb.connect()
    con.sql(f"CREATE VIEW incident_archive AS SELECT * FROM '{folder}/incident_archive.parquet'")
    return con.sql(sql).fetchall()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_cases_equal_sql(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    got = analysis.incident_cases(spark, folder)
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, sql_rows(folder, INCIDENT_CASES_SQL)))


def test_hotspots_equal_sql_and_add_up(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = {(r.cell_y, r.cell_x): r for r in analysis.incident_hotspots(spark, folder).collect()}
    want = sql_rows(folder, HOTSPOTS_SQL)
    assert len(got) == len(want) > 10
    for y, x, latitude, longitude, count, z in want:
        row = got[y, x]
        assert (row.latitude, row.longitude, row.incident_count) == (latitude, longitude, count)
        assert row.z_score == pytest.approx(z)
    assert sum(r.incident_count for r in got.values()) == analysis.clean(spark, folder).count()


def test_a_single_cell_has_no_score(spark):
    rows = spark.createDataFrame([(37.7, -122.4)] * 3, "latitude double, longitude double")
    (cell,) = hotspots(rows).collect()
    assert cell.incident_count == 3 and cell.z_score is None


def typed_line(spark, key, resolution, file, line):
    values = {"row_id": key, "resolution": resolution, "incident_time": "01:30"}
    return spark.range(1).select(*[F.lit(values.get(name)).cast(kind).alias(name) for name, kind, _ in TYPED_LAYOUT],
                                 F.lit(file).alias("source_file"), F.lit(line).cast("long").alias("source_line"))


def test_versions_follow_changes(spark):
    archived = {"row_id": 1, "resolution": "Open", "incident_time": 5_400_000}
    archive = spark.createDataFrame([tuple(archived.get(name) for name in ARCHIVE_SCHEMA.names)], ARCHIVE_SCHEMA)
    lines = [(1, "Open", "a", 2), (1, "Closed", "b", 9), (1, "Closed", "b", 9), (1, "Closed", "c", 2), (1, "Open", "c", 3), (2, None, "a", 7), (2, None, "b", 1)]
    valid = typed_line(spark, *lines[0])
    for line in lines[1:]:
        valid = valid.union(typed_line(spark, *line))
    got = version_history(archive, valid).orderBy("row_id", "version").collect()
    assert [(r.row_id, r.version, r.resolution, r.from_file, r.from_line, r.replaced_by_file, r.is_current) for r in got] == [
        (1, 1, "Open", None, None, "b", False), (1, 2, "Closed", "b", 9, "c", False), (1, 3, "Open", "c", 3, None, True), (2, 1, None, "a", 7, None, True)]


def test_split_files_have_line_numbers(spark, scratch):
    lines = 3000
    os.makedirs(scratch)
    for name in ("a.csv", "b.csv"):
        with open(f"{scratch}/{name}", "w", encoding="utf-8") as out:
            out.write("header\n" + "".join("," * 6 + f"{i}" + "," * 28 + "\n" for i in range(2, lines + 2)))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = files.read_feed_csv(spark, scratch, multi_line=False)
        assert rows.rdd.getNumPartitions() > 2
        assert rows.where("source_line = cast(row_id as long)").count() == 2 * lines
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_archive_follows_its_files(spark, data_dir, scratch):
    source = os.path.join(data_dir, "sf0.001")
    spark.read.parquet(f"{source}/incident_feed.parquet").limit(50).write.parquet(f"{scratch}/incident_feed.parquet")
    archive = spark.read.parquet(f"{source}/incident_archive.parquet").orderBy("row_id")
    for rows in (10, 600):
        archive.limit(rows).write.mode("overwrite").parquet(f"{scratch}/incident_archive.parquet")
        merged = loading.incremental_merge_feed(spark, scratch, namespace="t_grown")
        assert merged.join(spark.read.parquet(f"{scratch}/incident_archive.parquet"), TYPED_COLUMNS[0], "left_semi").count() == rows


def test_archive_cut_off_while_created_is_completed(spark, data_dir, scratch):
    base = spark.read.parquet(os.path.join(data_dir, "sf0.001", "incident_archive.parquet"))
    spark.sql("CREATE DATABASE IF NOT EXISTS t_cut")
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ARCHIVE_SCHEMA.fields)
    spark.sql(f"CREATE TABLE t_cut.archive ({columns}, delivery string) USING parquet PARTITIONED BY (delivery) LOCATION '{scratch}/table'")
    loading.start_archive(spark, base, "t_cut.archive", scratch)
    loading.start_archive(spark, base, "t_cut.archive", f"{scratch}/again")
    assert spark.table("t_cut.archive").count() == base.count()
