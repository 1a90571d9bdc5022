"""Where incidents cluster: counts on a grid and how far each cell's surroundings stand out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.clean import CLEAN_INCIDENTS_SQL

#: Grid cells per degree.
CELLS = 256


def hotspots(clean: DataFrame, cells: int = CELLS) -> DataFrame:
    """Incidents per grid cell and the Getis-Ord Gi* statistic over all cells that hold any.

    Each cell gives its count to itself and its eight neighbours, and what a cell
    received is added up, so neighbours need no join and a crowded cell costs no
    more than an empty one.
    """
    counts = clean.groupBy(
        F.floor(F.col("latitude") * cells).cast("int").alias("cell_y"), F.floor(F.col("longitude") * cells).cast("int").alias("cell_x"),
    ).agg(F.count(F.lit(1)).alias("incident_count"))
    around = F.array(*[F.struct(F.lit(y).alias("y"), F.lit(x).alias("x")) for y in (-1, 0, 1) for x in (-1, 0, 1)])
    given = counts.withColumn("to", F.explode(around)).select(
        (F.col("cell_y") + F.col("to.y")).alias("cell_y"), (F.col("cell_x") + F.col("to.x")).alias("cell_x"), "incident_count",
        ((F.col("to.y") == 0) & (F.col("to.x") == 0)).alias("own"),
    )
    sums = given.groupBy("cell_y", "cell_x").agg(
        F.max(F.when(F.col("own"), F.col("incident_count"))).alias("incident_count"),
        F.count(F.lit(1)).cast("double").alias("m"), F.sum("incident_count").cast("double").alias("s"),
    ).where("incident_count is not null")
    count = F.col("incident_count").cast("double")
    total = counts.agg(F.struct(F.count(F.lit(1)).cast("double").alias("n"), F.sum(count).alias("t"), F.sum(count * count).alias("q"))).scalar()
    n, t, q, m, s = total["n"], total["t"], total["q"], F.col("m"), F.col("s")
    root = F.when(n > 1, F.sqrt((n * q - t * t) * m * (n - m) / (n - 1)))
    return sums.select(
        "cell_y", "cell_x", ((F.col("cell_y") + 0.5) / cells).alias("latitude"), ((F.col("cell_x") + 0.5) / cells).alias("longitude"),
        "incident_count", F.when(root > 0, (n * s - t * m) / root).alias("z_score"),
    )


# The same grid with a join to the neighbouring cells, in DuckDB.
HOTSPOTS_SQL = f"""
WITH cells AS (SELECT CAST(floor(latitude * 256) AS INTEGER) AS cell_y, CAST(floor(longitude * 256) AS INTEGER) AS cell_x, count(*) AS incident_count
               FROM ({CLEAN_INCIDENTS_SQL}) GROUP BY 1, 2),
total AS (SELECT CAST(count(*) AS DOUBLE) AS n, CAST(sum(incident_count) AS DOUBLE) AS t, CAST(sum(incident_count * incident_count) AS DOUBLE) AS q FROM cells),
near AS (SELECT a.cell_y, a.cell_x, any_value(a.incident_count) AS incident_count, CAST(count(*) AS DOUBLE) AS m, CAST(sum(b.incident_count) AS DOUBLE) AS s
         FROM cells a JOIN cells b ON abs(a.cell_y - b.cell_y) <= 1 AND abs(a.cell_x - b.cell_x) <= 1 GROUP BY 1, 2)
SELECT cell_y, cell_x, (cell_y + 0.5) / 256 AS latitude, (cell_x + 0.5) / 256 AS longitude, incident_count,
       CASE WHEN n > 1 THEN (n * s - t * m) / nullif(sqrt((n * q - t * t) * m * (n - m) / (n - 1)), 0) END AS z_score
FROM near, total
"""
