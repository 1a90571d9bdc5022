"""From the exported archive (exchange form) to the clean analysis table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.temporal import ms_to_date, ms_to_hhmm, ms_to_timestamp
from blotter.schemas import CLEAN_COLUMNS


def readable_times(raw: DataFrame) -> DataFrame:
    """Exchange form to typed form: epoch ms become timestamps, a date and ``HH:mm``."""
    converted = {
        "incident_datetime": ms_to_timestamp("incident_datetime"),
        "report_datetime": ms_to_timestamp("report_datetime"),
        "incident_date": ms_to_date("incident_date"),
        "incident_time": ms_to_hhmm("incident_time"),
    }
    return raw.select(*[converted[c].alias(c) if c in converted else F.col(c) for c in raw.columns])


def clean_incidents(raw: DataFrame) -> DataFrame:
    """The clean table: readable times, no ``point``, only rows with a category and both coordinates.

    The filter is on stored columns, so it is pushed into the Parquet scan.
    """
    kept = raw.where(
        F.col("incident_category").isNotNull()
        & F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
    )
    return readable_times(kept).select(*CLEAN_COLUMNS)


CLEAN_INCIDENTS_SQL = """
SELECT row_id,
       make_timestamp((incident_datetime // 1000) * 1000000) AS incident_datetime,
       CAST(make_timestamp((incident_date // 86400000) * 86400000000) AS DATE) AS incident_date,
       CASE WHEN incident_time IS NOT NULL THEN
         lpad(CAST(incident_time // 3600000 AS VARCHAR), 2, '0') || ':' ||
         lpad(CAST((incident_time % 3600000) // 60000 AS VARCHAR), 2, '0') END AS incident_time,
       incident_year, incident_day_of_week,
       make_timestamp((report_datetime // 1000) * 1000000) AS report_datetime,
       incident_id, incident_number, cad_number, report_type_code, report_type_description,
       filed_online, incident_code, incident_category, incident_subcategory, incident_description,
       resolution, intersection, cnn, police_district, analysis_neighborhood,
       supervisor_district, supervisor_district_2012, latitude, longitude
FROM incident_archive
WHERE incident_category IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
"""
