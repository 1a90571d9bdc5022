"""Aggregate insights over the clean incident table.

Every operator takes the clean table and returns a lazy DataFrame.  All are
hash aggregates with a partial (map-side) phase, so a category or district
that holds a third of all rows is combined before the shuffle; top-k results
use ``orderBy(...).limit(k)``, which Spark plans as a per-partition top-k
(``TakeOrderedAndProject``) rather than a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.labels import fill_unknown, percent
from blotter.operators.clean import CLEAN_INCIDENTS_SQL

OPEN_RESOLUTION = "Open or Active"


def top_k(df: DataFrame, measure: str, key: str, k: int) -> DataFrame:
    """The k largest groups; ties go to the smaller key (code-point order)."""
    return df.orderBy(F.col(measure).desc(), F.col(key).asc()).limit(k)


def category_counts(clean: DataFrame, key: str = "incident_category") -> DataFrame:
    return clean.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("incident_count"))


def top_categories(clean: DataFrame, key: str = "incident_category", n: int = 10) -> DataFrame:
    """Top n categories with their share of all clean rows (all groups, not only the n)."""
    counts = category_counts(clean, key)
    total = counts.agg(F.sum("incident_count")).scalar()
    return top_k(counts, "incident_count", key, n).select(
        key, "incident_count", percent("incident_count", total).alias("pct")
    )


def top_category_rows(clean: DataFrame, key: str = "incident_category", n: int = 10) -> DataFrame:
    """Clean rows whose category is among the top n.

    The top-n list has at most n rows, so broadcasting it is bounded by n.
    """
    top = top_k(category_counts(clean, key), "incident_count", key, n).select(key)
    return clean.join(F.broadcast(top), key, "left_semi").select(
        "row_id", key, "police_district", "resolution"
    )


def incidents_by_hour(clean: DataFrame, ts: str = "incident_datetime") -> DataFrame:
    return (
        clean.where(F.col(ts).isNotNull())
        .groupBy(F.hour(ts).cast("int").alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("incident_count"))
        .orderBy("hour_of_day")
    )


def incidents_by_weekday(clean: DataFrame, day: str = "incident_day_of_week") -> DataFrame:
    """Counts per stored day name; rows with a NULL timestamp still count."""
    return (
        clean.where(F.col(day).isNotNull())
        .groupBy(day)
        .agg(F.count(F.lit(1)).alias("incident_count"))
        .orderBy(F.col("incident_count").desc(), F.col(day))
    )


def incidents_by_district(
    clean: DataFrame, area: str = "police_district", lat: str = "latitude", lon: str = "longitude"
) -> DataFrame:
    return (
        clean.groupBy(fill_unknown(area).alias(area))
        .agg(
            F.count(F.lit(1)).alias("incident_count"),
            F.round(F.avg(lat), 4).alias("avg_lat"),
            F.round(F.avg(lon), 4).alias("avg_lon"),
        )
        .orderBy(F.col("incident_count").desc(), F.col(area))
    )


def monthly_trend(
    clean: DataFrame, year: str = "incident_year", ts: str = "incident_datetime", min_year: int = 2018
) -> DataFrame:
    return (
        clean.where(F.col(ts).isNotNull() & (F.col(year) >= min_year))
        .groupBy(F.col(year).cast("int").alias("incident_year"), F.month(ts).cast("int").alias("month"))
        .agg(F.count(F.lit(1)).alias("incident_count"))
        .orderBy("incident_year", "month")
    )


def resolution_rate_top_categories(
    clean: DataFrame,
    key: str = "incident_category",
    outcome: str = "resolution",
    open_value: str = OPEN_RESOLUTION,
    n: int = 10,
) -> DataFrame:
    """Resolved share of the top n categories, in one scan.

    Totals per category are the same counts that rank the categories, so the
    top n and their resolved counts come from one aggregate; no join back to
    the fact table is needed.  A NULL outcome counts in ``total`` only.
    """
    per_key = clean.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col(outcome).isNotNull() & (F.col(outcome) != F.lit(open_value))).alias("resolved"),
    )
    top = top_k(per_key, "total", key, n)
    return top.select(
        key, "total", "resolved", percent("resolved", "total").alias("resolution_rate_pct")
    ).orderBy(F.col("resolution_rate_pct").desc(), F.col(key))


def top_neighborhoods(clean: DataFrame, area: str = "analysis_neighborhood", n: int = 15) -> DataFrame:
    counts = clean.groupBy(fill_unknown(area).alias("neighborhood")).agg(
        F.count(F.lit(1)).alias("incident_count")
    )
    return top_k(counts, "incident_count", "neighborhood", n)


def hour_weekday_heatmap(
    clean: DataFrame, ts: str = "incident_datetime", day: str = "incident_day_of_week"
) -> DataFrame:
    return (
        clean.where(F.col(ts).isNotNull() & F.col(day).isNotNull())
        .groupBy(F.hour(ts).cast("int").alias("hour_of_day"), F.col(day).alias("incident_day_of_week"))
        .agg(F.count(F.lit(1)).alias("incident_count"))
        .orderBy("hour_of_day", "incident_day_of_week")
    )


def summary_stats(clean: DataFrame) -> DataFrame:
    """Row count and two exact distinct counts in one scan (NULL districts not counted)."""
    return clean.agg(
        F.count(F.lit(1)).alias("total_incidents"),
        F.count_distinct("incident_category").alias("distinct_categories"),
        F.count_distinct("police_district").alias("distinct_districts"),
    )


def approx_summary_stats(clean: DataFrame, rsd: float = 0.05) -> DataFrame:
    """Headline totals with HyperLogLog++ distinct counts, for tables too large for exact ones."""
    return clean.agg(
        F.count(F.lit(1)).alias("total_incidents"),
        F.approx_count_distinct("incident_category", rsd).alias("approx_categories"),
        F.approx_count_distinct("police_district", rsd).alias("approx_districts"),
    )


def approx_median_coordinates(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate per-district median position (rank error 1 / accuracy), with exact counts."""
    return clean.groupBy(fill_unknown("police_district").alias("district")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("latitude", 0.5, accuracy).alias("median_lat"),
        F.percentile_approx("longitude", 0.5, accuracy).alias("median_lon"),
    )


def district_trend(
    clean: DataFrame, ts: str = "incident_datetime", year: str = "incident_year", min_year: int = 2018
) -> DataFrame:
    """Clean incident counts per police district (Unknown when missing), stored year and month."""
    return (
        clean.where(F.col(ts).isNotNull() & (F.col(year) >= min_year))
        .groupBy(
            fill_unknown("police_district").alias("police_district"),
            F.col(year).cast("int").alias("incident_year"),
            F.month(ts).cast("int").alias("month"),
        )
        .agg(F.count(F.lit(1)).alias("incident_count"))
    )


def resolution_by_district(clean: DataFrame, outcome: str = "resolution", open_value: str = OPEN_RESOLUTION) -> DataFrame:
    """Resolved share per police district (Unknown when missing), in one scan."""
    per = clean.groupBy(fill_unknown("police_district").alias("police_district")).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col(outcome).isNotNull() & (F.col(outcome) != F.lit(open_value))).alias("resolved"),
    )
    return per.select("police_district", "total", "resolved", percent("resolved", "total").alias("resolution_rate_pct"))


def report_delay(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Hours from incident to report per category: rows with both times, and the approximate
    median and 90th percentile (rank error 1 / accuracy), from one partial aggregate."""
    hours = F.timestamp_diff("SECOND", F.col("incident_datetime"), F.col("report_datetime")) / 3600.0
    timed = clean.where(F.col("incident_datetime").isNotNull() & F.col("report_datetime").isNotNull())
    return timed.groupBy("incident_category").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(hours, 0.5, accuracy).alias("median_hours"),
        F.percentile_approx(hours, 0.9, accuracy).alias("p90_hours"),
    )


_CLEAN = f"WITH clean AS ({CLEAN_INCIDENTS_SQL})\n"

TOP_CATEGORIES_SQL = _CLEAN + """
, counts AS (SELECT incident_category, count(*) AS incident_count FROM clean
             WHERE incident_category IS NOT NULL GROUP BY 1),
  total AS (SELECT sum(incident_count) AS n FROM counts)
SELECT incident_category, incident_count,
       CAST((incident_count * 10000 * 2 + n) // (2 * n) AS DOUBLE) / 100 AS pct
FROM counts, total
ORDER BY incident_count DESC, incident_category
LIMIT 10
"""

TOP_CATEGORY_ROWS_SQL = _CLEAN + """
, top AS (SELECT incident_category FROM clean GROUP BY 1
          ORDER BY count(*) DESC, incident_category LIMIT 10)
SELECT row_id, incident_category, police_district, resolution
FROM clean WHERE incident_category IN (SELECT incident_category FROM top)
"""

INCIDENTS_BY_HOUR_SQL = _CLEAN + """
SELECT CAST(hour(incident_datetime) AS INTEGER) AS hour_of_day, count(*) AS incident_count
FROM clean WHERE incident_datetime IS NOT NULL GROUP BY 1 ORDER BY 1
"""

INCIDENTS_BY_WEEKDAY_SQL = _CLEAN + """
SELECT incident_day_of_week, count(*) AS incident_count
FROM clean WHERE incident_day_of_week IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1
"""

INCIDENTS_BY_DISTRICT_SQL = _CLEAN + """
SELECT coalesce(police_district, 'Unknown') AS police_district, count(*) AS incident_count,
       round(avg(latitude), 4) AS avg_lat, round(avg(longitude), 4) AS avg_lon
FROM clean GROUP BY 1 ORDER BY 2 DESC, 1
"""

MONTHLY_TREND_SQL = _CLEAN + """
SELECT CAST(incident_year AS INTEGER) AS incident_year, CAST(month(incident_datetime) AS INTEGER) AS month,
       count(*) AS incident_count
FROM clean WHERE incident_datetime IS NOT NULL AND incident_year >= 2018
GROUP BY 1, 2 ORDER BY 1, 2
"""

RESOLUTION_RATE_SQL = _CLEAN + """
, per AS (SELECT incident_category, count(*) AS total,
                 count(*) FILTER (WHERE resolution IS NOT NULL AND resolution <> 'Open or Active') AS resolved
          FROM clean WHERE incident_category IS NOT NULL GROUP BY 1
          ORDER BY total DESC, incident_category LIMIT 10)
SELECT incident_category, total, resolved,
       CAST((resolved * 10000 * 2 + total) // (2 * total) AS DOUBLE) / 100 AS resolution_rate_pct
FROM per ORDER BY resolution_rate_pct DESC, incident_category
"""

TOP_NEIGHBORHOODS_SQL = _CLEAN + """
SELECT coalesce(analysis_neighborhood, 'Unknown') AS neighborhood, count(*) AS incident_count
FROM clean GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 15
"""

HOUR_WEEKDAY_HEATMAP_SQL = _CLEAN + """
SELECT CAST(hour(incident_datetime) AS INTEGER) AS hour_of_day, incident_day_of_week,
       count(*) AS incident_count
FROM clean WHERE incident_datetime IS NOT NULL AND incident_day_of_week IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""

SUMMARY_STATS_SQL = _CLEAN + """
SELECT count(*) AS total_incidents, count(DISTINCT incident_category) AS distinct_categories,
       count(DISTINCT police_district) AS distinct_districts
FROM clean
"""

INCIDENT_SUMMARY_SQL = _CLEAN + """
SELECT incident_category, count(*) AS total_incidents,
       count(DISTINCT police_district) AS districts_affected,
       min(incident_datetime) AS first_seen, max(incident_datetime) AS last_seen,
       avg(latitude) AS avg_lat, avg(longitude) AS avg_lon
FROM clean GROUP BY 1
"""


DISTRICT_TREND_SQL = _CLEAN + """
SELECT coalesce(police_district, 'Unknown') AS police_district, CAST(incident_year AS INTEGER) AS incident_year,
       CAST(month(incident_datetime) AS INTEGER) AS month, count(*) AS incident_count
FROM clean WHERE incident_datetime IS NOT NULL AND incident_year >= 2018 GROUP BY ALL
"""

RESOLUTION_BY_DISTRICT_SQL = _CLEAN + """
, per AS (SELECT coalesce(police_district, 'Unknown') AS police_district, count(*) AS total,
                 count(*) FILTER (WHERE resolution IS NOT NULL AND resolution <> 'Open or Active') AS resolved
          FROM clean GROUP BY 1)
SELECT police_district, total, resolved,
       CAST((resolved * 10000 * 2 + total) // (2 * total) AS DOUBLE) / 100 AS resolution_rate_pct
FROM per
"""
