"""Profiles of the delivered text: per-column types, emptiness, cardinality and parse failures.

Both operators unpivot the chosen columns into (column_name, value) pairs and
count each distinct pair once with a partial aggregate, so repeated values
collapse before the shuffle.  Per-column figures are then computed from the
distinct pairs: parsing runs once per distinct value, not once per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.parsing import PARSERS
from blotter.schemas import FEED_COLUMNS, TYPED_LAYOUT

# Target type of each parse kind, as the load types it.
TARGET_TYPES = {
    "lenient_id": "bigint", "lenient_ts": "timestamp", "strict_date": "date", "strict_time": "time",
    "strict_smallint": "smallint", "strict_int": "integer", "strict_double": "double", "flag": "boolean",
    "text": "string",
}

KIND_OF = {name: kind for name, _, kind in TYPED_LAYOUT}

# Columns that hold categories, places and outcomes.
CATEGORICAL_COLUMNS = [
    "incident_category", "police_district", "analysis_neighborhood", "resolution",
    "incident_day_of_week", "report_type_code", "filed_online",
]


def value_counts(feed: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value, count) for every distinct raw value of each column."""
    pairs = feed.select(*columns).unpivot([], columns, "column_name", "value")
    return pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))


def value_distribution(feed: DataFrame, columns: list[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    return value_counts(feed, columns)


def _fails_to_parse(value: Column, column: Column) -> Column:
    """True when the column's load parser turns a non-empty value into NULL."""
    checks = None
    for name, kind in KIND_OF.items():
        if kind in ("text", "flag"):
            continue
        failed = PARSERS[kind](value).isNull()
        checks = (F.when(column == name, failed) if checks is None else checks.when(column == name, failed))
    return checks.otherwise(F.lit(False))


def column_profile(feed: DataFrame) -> DataFrame:
    """One row per delivered column: target type, share of empty values, distinct non-empty values
    and non-empty values the load cannot type."""
    counts = value_counts(feed, FEED_COLUMNS)
    empty = F.col("value") == F.lit("")
    filled = F.col("value") != F.lit("")
    per_column = counts.groupBy("column_name").agg(
        F.sum("count").alias("_rows"),
        F.sum(F.when(empty, F.col("count")).otherwise(0)).alias("_empty"),
        F.count_if(filled).alias("n_distinct"),
        F.sum(F.when(filled & _fails_to_parse(F.col("value"), F.col("column_name")), F.col("count"))
              .otherwise(0)).alias("n_uncastable"),
    )
    kinds = F.create_map(*[x for c in FEED_COLUMNS for x in (F.lit(c), F.lit(TARGET_TYPES[KIND_OF.get(c, "text")]))])
    return per_column.select(
        "column_name",
        kinds[F.col("column_name")].alias("target_type"),
        (F.col("_empty") / F.col("_rows")).alias("null_rate"),
        F.col("n_distinct").cast("bigint").alias("n_distinct"),
        F.col("n_uncastable").cast("bigint").alias("n_uncastable"),
    )


VALUE_DISTRIBUTION_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS count FROM incident_feed GROUP BY {c}"
    for c in CATEGORICAL_COLUMNS
)


def _column_profile_sql() -> str:
    from blotter.operators.ingest import typed_sql

    parts = []
    for c in FEED_COLUMNS:
        kind = KIND_OF.get(c, "text")
        if kind in ("text", "flag"):
            bad = "0"
        else:
            bad = f"count(*) FILTER (WHERE {c} <> '' AND {typed_sql(c, kind)} IS NULL)"
        parts.append(
            f"SELECT '{c}' AS column_name, '{TARGET_TYPES[kind]}' AS target_type, "
            f"count(*) FILTER (WHERE {c} = '') / count(*) AS null_rate, "
            f"count(DISTINCT {c}) FILTER (WHERE {c} <> '') AS n_distinct, CAST({bad} AS BIGINT) AS n_uncastable "
            f"FROM incident_feed"
        )
    return " UNION ALL ".join(parts)


COLUMN_PROFILE_SQL = _column_profile_sql()
