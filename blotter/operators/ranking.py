"""Exact ranks inside groups without gathering a group into one task.

A window ``row_number() OVER (PARTITION BY g ORDER BY o)`` sorts each group
in a single task, which breaks when one group holds a third of all rows.
Here rows are range-partitioned on (g, o) instead, so a large group is
spread over many tasks in order; each task numbers its own slice, and a
small table of per-slice counts gives every slice its offset.  The slices are
stored first: counts and numbers must come from the same division of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.session import scratch_path

#: Quantile sketches are off by at most one part in ACCURACY; MARGIN is the distance of both ends from the wanted rank.
ACCURACY = 10_000
MARGIN = 2 / ACCURACY
#: As many values may be sorted in one task.
GATHERED = 10_000


def rank_within_groups(
    df: DataFrame, groups: list[str], order: list[str | Column], partitions: int | None = None
) -> DataFrame:
    """Adds ``_rank`` (1-based) by ``order`` inside each group, exact and distributed.

    ``order`` must be a total order inside a group for ranks to be unique.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = scratch_path(spark, "ranked")
    df.repartitionByRange(n, *groups, *order).withColumn("_slice", F.spark_partition_id()).write.parquet(path)
    ranged = spark.read.parquet(path)
    local = Window.partitionBy("_slice", *groups).orderBy(*order)
    numbered = ranged.withColumn("_local", F.row_number().over(local))
    sizes = ranged.groupBy("_slice", *groups).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_slice", *groups, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    ranked = numbered.join(offsets, ["_slice", *groups])
    return ranked.withColumn("_rank", F.col("_offset") + F.col("_local")).drop("_slice", "_local", "_offset")


def value_at_rank(values: DataFrame, rank: int, n: int, gather: int = GATHERED) -> float:
    """The value at a 1-based ``rank`` among the ``n`` non-NULL values of a one-column table.

    A quantile sketch brackets the rank, a second pass counts what lies below, on
    and between the two ends, and the search goes on in the part that holds the
    rank. Each turn leaves a few ten-thousandths of the rows, so that three or four
    turns do for any table, and no row is shuffled or stored.
    """
    v = F.col(values.columns[0])
    while n > gather:
        shares = [max(rank / n - MARGIN, 0.0), min(rank / n + MARGIN, 1.0)]
        low, high = values.agg(F.percentile_approx(v, shares, ACCURACY)).first()[0]
        below, to_low, inside, to_high = values.agg(
            F.count_if(v < low), F.count_if(v <= low), F.count_if(v < high), F.count_if(v <= high)
        ).first()
        if rank <= below:
            values, n = values.where(v < low), below
        elif rank <= to_low:
            return low
        elif rank <= inside:
            values, rank, n = values.where((v > low) & (v < high)), rank - to_low, inside - to_low
        elif rank <= to_high:
            return high
        else:
            values, rank, n = values.where(v > high), rank - to_high, n - to_high
    return values.agg(F.sort_array(F.collect_list(v))[rank - 1]).first()[0]


def exact_median(df: DataFrame, column: str, gather: int = GATHERED) -> DataFrame:
    """One row, one column ``median``: the middle non-NULL value, or the mean of the two middle ones."""
    values = df.select(F.col(column).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    n = values.count()
    median = None
    if n:
        rank = (n + 1) // 2
        median = value_at_rank(values, rank, n, gather)
        if n % 2 == 0:
            upto, above = values.agg(F.count_if(F.col("_v") <= median), F.min(F.when(F.col("_v") > median, F.col("_v")))).first()
            median = median if upto > rank else (median + above) / 2.0
    return df.sparkSession.createDataFrame([(median,)], "median double")


def impute_median_coordinates(raw: DataFrame) -> DataFrame:
    """Every incident, with a missing latitude or longitude filled by that column's exact median."""
    lat = exact_median(raw, "latitude").first()[0]
    lon = exact_median(raw, "longitude").first()[0]
    return raw.select(
        "row_id",
        F.coalesce(F.col("latitude"), F.lit(lat).cast("double")).alias("latitude"),
        F.coalesce(F.col("longitude"), F.lit(lon).cast("double")).alias("longitude"),
        (F.col("latitude").isNull() | F.col("longitude").isNull()).alias("imputed"),
    )


IMPUTE_MEDIAN_COORDINATES_SQL = """
WITH m AS (SELECT median(latitude) AS lat, median(longitude) AS lon FROM incident_archive)
SELECT row_id, coalesce(latitude, m.lat) AS latitude, coalesce(longitude, m.lon) AS longitude,
       (latitude IS NULL OR longitude IS NULL) AS imputed
FROM incident_archive, m
"""
