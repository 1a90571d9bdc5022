"""Builders of delivered feed lines for tests.  Every value here is made up for the tests."""

from blotter.schemas import FEED_COLUMNS, FEED_SCHEMA

BASE = {
    "incident_datetime": "2024/01/05 01:30:00 PM", "incident_date": "2024/01/05", "incident_time": "13:30",
    "incident_year": "2024", "incident_day_of_week": "Friday", "report_datetime": "2024/01/05 02:00:00 PM",
    "row_id": "100", "incident_id": "1", "incident_number": "240001", "cad_number": "", "report_type_code": "II",
    "report_type_description": "Initial", "filed_online": "false", "incident_code": "06244",
    "incident_category": "Larceny", "incident_subcategory": "Other", "incident_description": "made up",
    "resolution": "Open or Active", "intersection": "A ST \\ B ST", "cnn": "123", "police_district": "North",
    "analysis_neighborhood": "Hill", "supervisor_district": "3", "supervisor_district_2012": "3",
    "latitude": "37.7", "longitude": "-122.4", "point": "POINT (-122.4 37.7)",
}


def line(source_file="f1.csv", source_line=2, **overrides):
    values = {c: "" for c in FEED_COLUMNS}
    values.update(BASE)
    values.update(overrides)
    return tuple(values[c] for c in FEED_COLUMNS) + (source_file, source_line)


def feed(spark, lines):
    return spark.createDataFrame(lines, FEED_SCHEMA)
