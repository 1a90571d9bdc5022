"""Declared schemas of every form the incident table takes.

The delivered CSV has 35 text columns bound by position.  The typed table
keeps 27 of them with the record key first.  The archive (exchange) form
stores temporal columns as epoch milliseconds, and the clean analysis table
has readable times and no ``point`` column.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Delivered CSV columns, in file order.
FEED_COLUMNS = [
    "incident_datetime", "incident_date", "incident_time", "incident_year",
    "incident_day_of_week", "report_datetime", "row_id", "incident_id",
    "incident_number", "cad_number", "report_type_code", "report_type_description",
    "filed_online", "incident_code", "incident_category", "incident_subcategory",
    "incident_description", "resolution", "intersection", "cnn", "police_district",
    "analysis_neighborhood", "supervisor_district", "supervisor_district_2012",
    "latitude", "longitude", "point",
    # Area overlays: read, then discarded by the load.
    "neighborhoods", "esncag_boundary", "central_market_boundary",
    "civic_center_boundary", "hsoc_zones", "iin_areas", "current_supervisor_dist",
    "current_police_dist",
]

OVERLAY_COLUMNS = FEED_COLUMNS[27:]

# Where a delivered line came from.
PROVENANCE_COLUMNS = ["source_file", "source_line"]

FEED_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in FEED_COLUMNS])

FEED_SCHEMA = T.StructType(
    FEED_TEXT_SCHEMA.fields
    + [T.StructField("source_file", T.StringType()), T.StructField("source_line", T.LongType())]
)

# Typed table: column, Spark type, parse kind.
#   lenient_id / lenient_ts: bad text becomes NULL
#   strict_*: bad non-empty text is a violation
#   text: kept as delivered (empty becomes NULL)
#   flag: true only for case-insensitive 'true'
TYPED_LAYOUT = [
    ("row_id", T.LongType(), "lenient_id"),
    ("incident_datetime", T.TimestampNTZType(), "lenient_ts"),
    ("incident_date", T.DateType(), "strict_date"),
    ("incident_time", T.StringType(), "strict_time"),
    ("incident_year", T.IntegerType(), "strict_smallint"),
    ("incident_day_of_week", T.StringType(), "text"),
    ("report_datetime", T.TimestampNTZType(), "lenient_ts"),
    ("incident_id", T.LongType(), "lenient_id"),
    ("incident_number", T.LongType(), "lenient_id"),
    ("cad_number", T.LongType(), "lenient_id"),
    ("report_type_code", T.StringType(), "text"),
    ("report_type_description", T.StringType(), "text"),
    ("filed_online", T.BooleanType(), "flag"),
    ("incident_code", T.IntegerType(), "strict_int"),
    ("incident_category", T.StringType(), "text"),
    ("incident_subcategory", T.StringType(), "text"),
    ("incident_description", T.StringType(), "text"),
    ("resolution", T.StringType(), "text"),
    ("intersection", T.StringType(), "text"),
    ("cnn", T.LongType(), "lenient_id"),
    ("police_district", T.StringType(), "text"),
    ("analysis_neighborhood", T.StringType(), "text"),
    ("supervisor_district", T.IntegerType(), "strict_smallint"),
    ("supervisor_district_2012", T.IntegerType(), "strict_smallint"),
    ("latitude", T.DoubleType(), "strict_double"),
    ("longitude", T.DoubleType(), "strict_double"),
    ("point", T.StringType(), "text"),
]

TYPED_COLUMNS = [name for name, _, _ in TYPED_LAYOUT]

STRICT_COLUMNS = [name for name, _, kind in TYPED_LAYOUT if kind.startswith("strict_")]

# Text length limits of the typed table (characters).
LENGTH_LIMITS = [
    ("incident_day_of_week", 10),
    ("report_type_code", 10),
    ("report_type_description", 100),
    ("incident_category", 100),
    ("incident_subcategory", 150),
    ("resolution", 100),
    ("intersection", 250),
    ("police_district", 50),
    ("analysis_neighborhood", 100),
    ("point", 100),
]

# Valid coordinate box, inclusive.
LATITUDE_RANGE = (37.0, 38.5)
LONGITUDE_RANGE = (-123.5, -122.0)

# Earliest incident year the load admits.
MIN_YEAR = 2018

# Columns the exchange form stores as epoch milliseconds.
EPOCH_MS_COLUMNS = ["incident_datetime", "incident_date", "incident_time", "report_datetime"]

ARCHIVE_SCHEMA = T.StructType([
    T.StructField(name, T.LongType() if name in EPOCH_MS_COLUMNS else dtype)
    for name, dtype, _ in TYPED_LAYOUT
])

TYPED_SCHEMA = T.StructType([T.StructField(name, dtype) for name, dtype, _ in TYPED_LAYOUT])

CLEAN_COLUMNS = [c for c in TYPED_COLUMNS if c != "point"]

MODEL_SCORE = T.StructType([
    T.StructField("accuracy", T.DoubleType()),
    T.StructField("weighted_f1", T.DoubleType()),
])

MODEL_NAMES = ["random_forest", "linear_svc", "naive_bayes"]

RUN_CONFIG = T.StructType([
    T.StructField("top_n_categories", T.IntegerType()),
    T.StructField("cv_folds", T.IntegerType()),
    T.StructField("train_ratio", T.DoubleType()),
    T.StructField("test_ratio", T.DoubleType()),
])

METRICS_DOCUMENT_SCHEMA = T.StructType(
    [T.StructField("run_id", T.LongType())]
    + [T.StructField(m, MODEL_SCORE) for m in MODEL_NAMES]
    + [T.StructField("config", RUN_CONFIG)]
)

TOP_CATEGORIES_SCHEMA = T.StructType([
    T.StructField("incident_category", T.StringType()),
    T.StructField("incident_count", T.LongType()),
    T.StructField("pct", T.DoubleType()),
])
