"""Near repeats: incidents followed by another of their kind close by and soon after."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.temporal import timestamp_to_ms
from blotter.operators.clean import CLEAN_INCIDENTS_SQL

EARTH_RADIUS = 6_371_000.0
#: Metres within which two events are near, and seconds within which they are soon.
NEAR = 200.0
SOON = 14 * 86_400


def events(clean: DataFrame) -> DataFrame:
    """One event per incident and category, with the place and second of its first row, counted by place and second.

    A row without an ``incident_id`` is an event of its own; rows without a time are none.
    """
    second = F.floor(timestamp_to_ms("incident_datetime") / 1000).cast("long")
    alone = F.when(F.col("incident_id").isNull(), F.col("row_id"))
    first = clean.where("incident_datetime is not null").groupBy("incident_category", "incident_id", alone.alias("_alone")).agg(
        F.min_by(F.struct("latitude", "longitude", second.alias("second")), "row_id").alias("first"))
    return first.groupBy("incident_category", "first.latitude", "first.longitude", "first.second").agg(F.count(F.lit(1)).alias("n"))


def close_places(places: DataFrame, near: float = NEAR) -> DataFrame:
    """Pairs of places at most ``near`` metres apart, in both directions and each with itself.

    Places are cells of a grid through the globe, so the date line and the poles
    need no care. Two points are near if the straight line between them is short
    enough. NaN and infinite coordinates are near nothing.
    """
    y, x = F.radians("latitude"), F.radians("longitude")
    point = [F.cos(y) * F.cos(x), F.cos(y) * F.sin(x), F.sin(y)]
    finite = (F.abs("latitude") < float("inf")) & (F.abs("longitude") < float("inf"))
    placed = places.where(finite).select("latitude", "longitude", *[(c * EARTH_RADIUS).alias(name) for name, c in zip("xyz", point, strict=True)])
    cells = {f"c{name}": F.floor(F.col(name) / near) for name in "xyz"}
    steps = F.array(*[F.struct(*[F.lit(v).alias(k) for k, v in zip("xyz", (a, b, c), strict=True)])
                      for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1)])
    others = placed.withColumn("step", F.explode(steps)).select(
        F.col("latitude").alias("other_latitude"), F.col("longitude").alias("other_longitude"),
        *[F.col(name).alias(f"other_{name}") for name in "xyz"], *[(cells[f"c{name}"] + F.col(f"step.{name}")).alias(f"c{name}") for name in "xyz"])
    apart = sum(((F.col(name) - F.col(f"other_{name}")) ** 2 for name in "xyz"), F.lit(0.0))
    longest = (2 * EARTH_RADIUS * F.sin(F.lit(near / (2 * EARTH_RADIUS)))) ** 2
    return placed.withColumns(cells).join(others, list(cells)).where(apart <= longest).select(
        "latitude", "longitude", "other_latitude", "other_longitude")


def soon_pairs(own: DataFrame, others: DataFrame, keys: list[str], soon: int = SOON) -> DataFrame:
    """Pairs of events at most ``soon`` seconds apart, per category (``pairs``).

    Each event of ``own`` is paired with those of ``others`` under the same keys,
    which have it too, and the other way round. No pair is ever formed: an event
    enters a running count and leaves it after ``soon`` seconds, and who comes in
    between adds the count. Time is cut into stretches of that length, so that no
    category or place has to be counted in one task.
    """
    stretch = F.floor(F.col("second") / soon)

    def row(*values: F.Column) -> F.Column:
        return F.struct(*[value.alias(name) for name, value in zip(("stretch", "second", "own", "change", "same"), values, strict=True)])

    none, n, second = F.lit(0).cast("long"), F.col("n"), F.col("second")
    visits = F.array(
        row(stretch, second, none, n, n),
        row(stretch + 1, (stretch + 1) * soon, none, n, none),
        row(stretch + 1, second + soon + 1, none, -n, none),
    )
    timeline = own.select(*keys, F.inline(F.array(row(stretch, second, n, none, none)))).union(others.select(*keys, F.inline(visits)))
    # The sums by second and the running counts need the same stretches together, so one shuffle serves both.
    # Spark deals rows out again if a key is a double.
    timeline = timeline.repartition(*keys, "stretch").groupBy(*keys, "stretch", "second").agg(*[F.sum(c).alias(c) for c in ("own", "change", "same")])
    so_far = Window.partitionBy(*keys, "stretch").orderBy("second").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = timeline.withColumn("present", F.sum("change").over(so_far)).where("own > 0")
    # Events of the same second see each other twice and themselves once.
    return counted.groupBy("incident_category").agg(
        F.expr("sum(own * present) - (sum(own * same) + sum(own)) div 2").alias("pairs"))


def near_repeats(counted: DataFrame, near: float = NEAR, soon: int = SOON) -> DataFrame:
    """Per category: its events, the pairs of them that are near, soon, and both, and the Knox ratio.

    ``counted`` comes from :func:`events`. The ratio compares the pairs that are
    both with what independence of place and time would give; above 1, incidents
    of the category tend to repeat. It is NULL where no pair is near or none soon.
    """
    place = ["latitude", "longitude"]
    close = close_places(counted.select(*place).distinct(), near)
    back = [F.col(f"other_{c}").alias(c) for c in place]

    totals = counted.groupBy("incident_category").agg(F.sum("n").alias("events"))
    here = counted.groupBy("incident_category", *place).agg(F.sum("n").alias("n"))
    around = here.join(close, place).groupBy("incident_category", *back).agg(F.sum("n").alias("around"))
    near_pairs = here.join(around, ["incident_category", *place]).groupBy("incident_category").agg(
        F.expr("(sum(n * around) - sum(n)) div 2").alias("near_pairs"))
    soon_ones = soon_pairs(counted, counted, ["incident_category"], soon).withColumnRenamed("pairs", "soon_pairs")
    visitors = counted.join(close, place).select("incident_category", *back, "second", "n")
    finite = counted.where((F.abs("latitude") < float("inf")) & (F.abs("longitude") < float("inf")))
    both = soon_pairs(finite, visitors, ["incident_category", *place], soon).withColumnRenamed("pairs", "near_soon_pairs")

    joined = totals
    for part in (near_pairs, soon_ones, both):
        joined = joined.join(part, "incident_category", "left")
    joined = joined.fillna(0, ["near_pairs", "soon_pairs", "near_soon_pairs"])
    n, a, b, c = (F.col(name).cast("double") for name in ("events", "near_pairs", "soon_pairs", "near_soon_pairs"))
    return joined.withColumn("ratio", F.when((a > 0) & (b > 0), c * (n * (n - 1) / 2) / (a * b)))


# The same with every pair of events formed, in DuckDB.
NEAR_REPEATS_SQL = f"""
WITH events AS (
  SELECT incident_category, min(row_id) AS id, arg_min(radians(latitude), row_id) AS y, arg_min(radians(longitude), row_id) AS x,
         arg_min(epoch(incident_datetime), row_id) AS t
  FROM ({CLEAN_INCIDENTS_SQL}) WHERE incident_datetime IS NOT NULL
  GROUP BY incident_category, incident_id, CASE WHEN incident_id IS NULL THEN row_id END),
pairs AS (
  SELECT a.incident_category, abs(a.t - b.t) <= 1209600 AS soon,
         2 * 6371000 * asin(sqrt(sin((a.y - b.y) / 2) ** 2 + cos(a.y) * cos(b.y) * sin((a.x - b.x) / 2) ** 2)) <= 200 AS near
  FROM events a JOIN events b ON a.incident_category = b.incident_category AND a.id < b.id),
counts AS (
  SELECT incident_category, count(*) FILTER (WHERE near) AS near_pairs, count(*) FILTER (WHERE soon) AS soon_pairs,
         count(*) FILTER (WHERE near AND soon) AS near_soon_pairs
  FROM pairs GROUP BY 1),
totals AS (SELECT incident_category, count(*) AS events FROM events GROUP BY 1)
SELECT incident_category, events, coalesce(near_pairs, 0) AS near_pairs, coalesce(soon_pairs, 0) AS soon_pairs,
       coalesce(near_soon_pairs, 0) AS near_soon_pairs,
       CASE WHEN near_pairs > 0 AND soon_pairs > 0
            THEN near_soon_pairs * (events * (events - 1) / 2) / (CAST(near_pairs AS DOUBLE) * soon_pairs) END AS ratio
FROM totals LEFT JOIN counts USING (incident_category)
"""
