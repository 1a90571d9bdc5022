"""Every version of each incident row, and incidents put together from their offence lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.temporal import MS_PER_DAY, ms_to_timestamp
from blotter.operators.ingest import to_exchange_form
from blotter.schemas import TYPED_COLUMNS

OPEN = "Open or Active"


def version_history(archive: DataFrame, valid: DataFrame) -> DataFrame:
    """The versions of each row: its archived form, then what later deliveries made of it.

    ``archive`` is in the exchange form; ``valid`` has the typed lines that a load
    accepts, with ``source_file`` and ``source_line``.  A line that says the same
    as the one before it starts no version; a return to older content does.
    """
    columns = [F.col(c) for c in TYPED_COLUMNS]
    old = archive.select(*columns, F.lit(None).cast("string").alias("from_file"), F.lit(None).cast("bigint").alias("from_line"))
    new = to_exchange_form(valid, carry=["source_file", "source_line"])
    lines = old.union(new)
    delivered = Window.partitionBy("row_id").orderBy(F.col("from_file").asc_nulls_first(), "from_line")
    content = F.struct(*[F.col(c) for c in TYPED_COLUMNS if c != "row_id"])
    changed = F.row_number().over(delivered) == 1
    versions = lines.withColumn("_new", changed | ~F.lag(content).over(delivered).eqNullSafe(content)).where("_new").drop("_new")
    following = F.lead(F.struct("from_file")).over(delivered)
    return versions.select(
        *columns, F.row_number().over(delivered).alias("version"), "from_file", "from_line",
        following["from_file"].alias("replaced_by_file"), following.isNull().alias("is_current"),
    )


def incident_cases(archive: DataFrame) -> DataFrame:
    """One row per incident, with its number of offence lines, their categories and codes, and how many are resolved.

    Lines without an ``incident_id`` are cases of their own.  The lists hold
    distinct values, so a case with very many lines stays small.
    """
    alone = F.when(F.col("incident_id").isNull(), F.col("row_id"))
    resolved = F.col("resolution").isNotNull() & (F.col("resolution") != OPEN)
    cases = archive.groupBy("incident_id", alone.alias("_alone")).agg(
        F.min("row_id").alias("first_row_id"), F.count(F.lit(1)).alias("row_count"),
        F.array_sort(F.collect_set("incident_category")).alias("categories"),
        F.array_sort(F.collect_set("incident_code")).alias("codes"),
        F.min("report_datetime").alias("first_report"), F.max("report_datetime").alias("last_report"),
        F.count_if(resolved).alias("resolved_rows"),
    )
    return cases.select("first_row_id", "incident_id", "row_count", "categories", "codes",
                        ms_to_timestamp("first_report").alias("first_report"), ms_to_timestamp("last_report").alias("last_report"), "resolved_rows")


def resolution_spans(versions: DataFrame) -> DataFrame:
    """One row per case: its category, start, first resolution (NULL while open) and last known report.

    A case is a ``row_id`` with a report time in some version; times are epoch milliseconds.
    """
    dated = versions.where("report_datetime is not null")
    resolved = F.when(F.col("resolution") != OPEN, F.col("version"))
    return dated.groupBy("row_id").agg(
        F.min_by(F.struct("incident_category", F.col("report_datetime").alias("start")), "version").alias("first"),
        F.min_by("report_datetime", resolved).alias("resolved"), F.max("report_datetime").alias("last"),
    ).select("first.*", "resolved", "last")


def time_to_resolution(spans: DataFrame) -> DataFrame:
    """The Kaplan-Meier estimate of the share resolved within so many days, per category.

    Open cases count as long as they are known: up to the latest report of all
    cases. ``spans`` comes from :func:`resolution_spans`. Cases are counted by
    length first, so a category's window holds one row per day.
    """
    latest = spans.agg(F.max("last")).scalar()
    length = F.floor((F.coalesce("resolved", latest) - F.col("start")) / MS_PER_DAY).cast("int")
    days = spans.groupBy("incident_category", F.greatest(length, F.lit(0)).alias("days")).agg(
        F.count(F.lit(1)).alias("cases"), F.count("resolved").alias("resolved"))
    longest_first = Window.partitionBy("incident_category").orderBy(F.desc("days"))
    at_risk = days.withColumn("at_risk", F.sum("cases").over(longest_first)).where("resolved > 0")
    up_to = Window.partitionBy("incident_category").orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    still_open = F.product(1 - F.col("resolved") / F.col("at_risk")).over(up_to)
    return at_risk.select("incident_category", "days", "at_risk", "resolved", (1 - still_open).alias("resolved_share"))


# One row per incident, in DuckDB.
INCIDENT_CASES_SQL = """
SELECT min(row_id) AS first_row_id, incident_id, count(*) AS row_count,
       list_sort(list(DISTINCT incident_category)) AS categories,
       coalesce(list_sort(list(DISTINCT incident_code) FILTER (WHERE incident_code IS NOT NULL)), []) AS codes,
       make_timestamp(min(report_datetime) // 1000 * 1000000) AS first_report, make_timestamp(max(report_datetime) // 1000 * 1000000) AS last_report,
       count(*) FILTER (WHERE resolution <> 'Open or Active') AS resolved_rows
FROM incident_archive GROUP BY incident_id, CASE WHEN incident_id IS NULL THEN row_id END
"""
