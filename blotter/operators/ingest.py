"""Typing, admitting, validating and de-duplicating delivered incident lines.

The load runs as one Spark job per output: parse every line with native
expressions, drop lines without a key, category or admissible year, set
aside (quarantine) lines that break a rule, and keep the first delivered line
of every key.  The only shuffle is the de-duplication on ``row_id``; it is a
``min_by`` aggregate with a map-side phase, so a key that arrives many times
is reduced to one candidate per map task before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.parsing import PARSERS, blank_to_null, strict_failed
from blotter.functions.temporal import date_to_ms, hhmm_to_ms, timestamp_to_ms
from blotter.schemas import (
    FEED_COLUMNS, LATITUDE_RANGE, LENGTH_LIMITS, LONGITUDE_RANGE, MIN_YEAR, STRICT_COLUMNS,
    TYPED_COLUMNS, TYPED_LAYOUT,
)

# Every rule a load can quarantine a line for, in report order.
RULES = (
    [f"parse:{c}" for c in STRICT_COLUMNS]
    + ["range:latitude", "range:longitude", "required:incident_day_of_week"]
    + [f"length:{c}" for c, _ in LENGTH_LIMITS]
)


def _typed_columns(feed: DataFrame) -> list[Column]:
    return [PARSERS[kind](F.col(name)).cast(dtype).alias(name) for name, dtype, kind in TYPED_LAYOUT]


def parse_feed(feed: DataFrame) -> DataFrame:
    """Type every delivered line, dropping nothing, and name the strict columns that failed.

    Output: source_file, source_line, the 27 typed columns, ``bad_columns``.
    """
    typed = _typed_columns(feed)
    failures = [
        F.when(strict_failed(F.col(name), parsed), F.lit(name))
        for (name, _, kind), parsed in zip(TYPED_LAYOUT, typed)
        if kind.startswith("strict_")
    ]
    return feed.select(
        "source_file", "source_line", *typed,
        F.array_compact(F.array(*failures)).alias("bad_columns"),
    )


def check_feed(feed: DataFrame) -> DataFrame:
    """Parsed lines with ``admitted`` (not silently dropped), sorted rule ``reasons``
    and ``raw``, the 35 delivered text columns as one struct for exact comparison.
    """
    typed = _typed_columns(feed)
    by_name = dict(zip(TYPED_COLUMNS, typed))
    reasons: list[Column] = []
    for (name, _, kind), parsed in zip(TYPED_LAYOUT, typed):
        if kind.startswith("strict_"):
            reasons.append(F.when(strict_failed(F.col(name), parsed), F.lit(f"parse:{name}")))
    lat, lon = by_name["latitude"], by_name["longitude"]
    reasons.append(F.when(~lat.between(*LATITUDE_RANGE), F.lit("range:latitude")))
    reasons.append(F.when(~lon.between(*LONGITUDE_RANGE), F.lit("range:longitude")))
    reasons.append(F.when(blank_to_null("incident_day_of_week").isNull(), F.lit("required:incident_day_of_week")))
    for name, limit in LENGTH_LIMITS:
        reasons.append(F.when(F.length(F.col(name)) > limit, F.lit(f"length:{name}")))
    year_text = blank_to_null("incident_year")
    admitted = (
        by_name["row_id"].isNotNull()
        & blank_to_null("incident_category").isNotNull()
        & year_text.isNotNull()
        & F.coalesce(by_name["incident_year"] >= MIN_YEAR, F.lit(True))
    )
    return feed.select(
        "source_file", "source_line", *typed,
        admitted.alias("admitted"),
        F.array_sort(F.array_compact(F.array(*reasons))).alias("reasons"),
        F.struct(*[F.col(c) for c in FEED_COLUMNS]).alias("raw"),
    )


def quarantine_rows(checked: DataFrame) -> DataFrame:
    """Admitted lines with at least one rule broken, with their sorted reasons."""
    return checked.where(F.col("admitted") & (F.size("reasons") > 0)).select(
        "source_file", "source_line", "row_id", "reasons"
    )


def valid_rows(checked: DataFrame) -> DataFrame:
    """Admitted lines that break no rule: the candidates for the table."""
    return checked.where(F.col("admitted") & (F.size("reasons") == 0))


def first_per_key(rows: DataFrame, key: str = "row_id", columns: list[str] = TYPED_COLUMNS) -> DataFrame:
    """One row per key: the earliest by (source_file, source_line).

    ``min_by`` is an aggregate with a partial phase, so duplicates collapse
    before the shuffle; whole repeats are identical, so any of them may win.
    """
    payload = F.struct(*[F.col(c) for c in columns if c != key])
    order = F.struct(F.col("source_file"), F.col("source_line"))
    kept = rows.groupBy(key).agg(F.min_by(payload, order).alias("_kept"))
    return kept.select(key, *[F.col(f"_kept.{c}").alias(c) for c in columns if c != key]).select(*columns)


def ingest(feed: DataFrame) -> DataFrame:
    """The typed table: one row per key, first delivered valid line winning."""
    return first_per_key(valid_rows(check_feed(feed)))


def rule_violations(checked: DataFrame) -> DataFrame:
    """Admitted lines breaking each rule (a line can count under several); all rules listed."""
    admitted = checked.where("admitted")
    counts = admitted.agg(*[
        F.count_if(F.array_contains("reasons", rule)).alias(f"r{i}") for i, rule in enumerate(RULES)
    ])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.col(f"r{i}").alias("violations")) for i, rule in enumerate(RULES)
    ])).alias("_v"))
    return stacked.select("_v.rule", F.col("_v.violations").cast("bigint").alias("violations"))


def duplicate_keys(checked: DataFrame) -> DataFrame:
    """Keys delivered on two or more valid lines, with the number of distinct contents and the kept line."""
    rows = valid_rows(checked)
    per_key = rows.groupBy("row_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("raw").alias("versions"),
        F.min(F.struct("source_file", "source_line")).alias("_first"),
    )
    return per_key.where(F.col("copies") >= 2).select(
        "row_id", "copies", "versions",
        F.col("_first.source_file").alias("kept_file"), F.col("_first.source_line").alias("kept_line"),
    )


def load_audit(checked: DataFrame) -> DataFrame:
    """Account for every line: dropped, quarantined, later duplicate, or loaded (one scan)."""
    valid = F.col("admitted") & (F.size("reasons") == 0)
    counts = checked.agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(~F.col("admitted")).alias("dropped"),
        F.count_if(F.col("admitted") & (F.size("reasons") > 0)).alias("quarantined"),
        F.count_if(valid).alias("_valid"),
        F.count_distinct(F.when(valid, F.col("row_id"))).alias("loaded"),
    )
    return counts.select(
        "input_rows", "dropped", "quarantined",
        (F.col("_valid") - F.col("loaded")).alias("duplicates"), "loaded",
    )


def to_exchange_form(typed: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Typed table to the exchange form: temporal columns as epoch milliseconds.

    ``carry`` names extra columns to keep after the 27.
    """
    conv = {
        "incident_datetime": timestamp_to_ms("incident_datetime"),
        "report_datetime": timestamp_to_ms("report_datetime"),
        "incident_date": date_to_ms("incident_date"),
        "incident_time": hhmm_to_ms("incident_time"),
    }
    return typed.select(*[conv[c].alias(c) if c in conv else F.col(c) for c in TYPED_COLUMNS], *(carry or []))


def typed_sql(name: str, kind: str) -> str:
    s = f"NULLIF({name}, '')"
    if kind == "lenient_id":
        return f"TRY_CAST(TRY_CAST({s} AS DECIMAL(38,0)) AS BIGINT)"
    if kind == "lenient_ts":
        pat = r"'^(\d{4})/(\d{1,2})/(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2}) ([AaPp][Mm])$'"
        g = [f"CAST(regexp_extract({s}, {pat}, {i}) AS INTEGER)" for i in range(1, 7)]
        pm = f"upper(regexp_extract({s}, {pat}, 7)) = 'PM'"
        h24 = f"({g[3]} % 12 + CASE WHEN {pm} THEN 12 ELSE 0 END)"
        text = f"printf('%04d-%02d-%02d %02d:%02d:%02d', {g[0]}, {g[1]}, {g[2]}, {h24}, {g[4]}, {g[5]})"
        return (f"CASE WHEN regexp_full_match({s}, {pat}) AND {g[3]} BETWEEN 1 AND 12 "
                f"THEN try_strptime({text}, '%Y-%m-%d %H:%M:%S') END")
    if kind == "strict_date":
        return (f"CASE WHEN regexp_full_match({s}, '^\\d{{4}}/\\d{{2}}/\\d{{2}}$') "
                f"THEN CAST(try_strptime({s}, '%Y/%m/%d') AS DATE) END")
    if kind == "strict_time":
        return f"CASE WHEN regexp_full_match({s}, '^([01]\\d|2[0-3]):([0-5]\\d)$') THEN {s} END"
    if kind in ("strict_int", "strict_smallint"):
        t = "INTEGER" if kind == "strict_int" else "SMALLINT"
        return f"CAST(CASE WHEN regexp_full_match({s}, '^\\s*[+-]?\\d+\\s*$') THEN TRY_CAST({s} AS {t}) END AS INTEGER)"
    if kind == "strict_double":
        return f"TRY_CAST({s} AS DOUBLE)"
    if kind == "flag":
        return f"coalesce(lower({name}) = 'true', false)"
    return s


def reasons_sql() -> str:
    parts = []
    for name, _, kind in TYPED_LAYOUT:
        if kind.startswith("strict_"):
            parts.append(f"CASE WHEN NULLIF({name}, '') IS NOT NULL AND {typed_sql(name, kind)} IS NULL "
                         f"THEN 'parse:{name}' END")
    lat, lon = typed_sql("latitude", "strict_double"), typed_sql("longitude", "strict_double")
    parts.append(f"CASE WHEN NOT ({lat} BETWEEN {LATITUDE_RANGE[0]} AND {LATITUDE_RANGE[1]}) THEN 'range:latitude' END")
    parts.append(f"CASE WHEN NOT ({lon} BETWEEN {LONGITUDE_RANGE[0]} AND {LONGITUDE_RANGE[1]}) THEN 'range:longitude' END")
    parts.append("CASE WHEN NULLIF(incident_day_of_week, '') IS NULL THEN 'required:incident_day_of_week' END")
    for name, limit in LENGTH_LIMITS:
        parts.append(f"CASE WHEN length({name}) > {limit} THEN 'length:{name}' END")
    return "list_sort(list_filter([" + ", ".join(parts) + "], lambda x: x IS NOT NULL))"


# The checked feed in DuckDB: typed columns, admission and reasons, as in check_feed.
CHECKED_FEED_SQL = (
    "SELECT source_file, source_line, "
    + ", ".join(f"{typed_sql(n, k)} AS {n}" for n, _, k in TYPED_LAYOUT)
    + f", ({typed_sql('row_id', 'lenient_id')} IS NOT NULL AND NULLIF(incident_category, '') IS NOT NULL"
    + f" AND NULLIF(incident_year, '') IS NOT NULL"
    + f" AND coalesce({typed_sql('incident_year', 'strict_smallint')} >= {MIN_YEAR}, true)) AS admitted"
    + f", {reasons_sql()} AS reasons"
    + ", row(" + ", ".join(FEED_COLUMNS) + ") AS raw"
    + " FROM incident_feed"
)

_CHECKED = f"WITH checked AS ({CHECKED_FEED_SQL})\n"

PARSE_FEED_SQL = (
    "SELECT source_file, source_line, "
    + ", ".join(f"{typed_sql(n, k)} AS {n}" for n, _, k in TYPED_LAYOUT)
    + ", list_filter(["
    + ", ".join(
        f"CASE WHEN NULLIF({n}, '') IS NOT NULL AND {typed_sql(n, k)} IS NULL THEN '{n}' END"
        for n, _, k in TYPED_LAYOUT if k.startswith("strict_")
    )
    + "], lambda x: x IS NOT NULL) AS bad_columns FROM incident_feed"
)

QUARANTINE_FEED_ROWS_SQL = _CHECKED + """
SELECT source_file, source_line, row_id, reasons FROM checked WHERE admitted AND len(reasons) > 0
"""

INGEST_FEED_SQL = _CHECKED + """
SELECT * EXCLUDE (source_file, source_line, admitted, reasons, raw, rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY source_file, source_line) AS rn
  FROM checked WHERE admitted AND len(reasons) = 0) WHERE rn = 1
"""

FEED_RULE_VIOLATIONS_SQL = _CHECKED + """
, rules AS (SELECT unnest([""" + ", ".join(f"'{r}'" for r in RULES) + """]) AS rule)
SELECT rule, CAST(count(c.source_line) AS BIGINT) AS violations
FROM rules LEFT JOIN (SELECT * FROM checked WHERE admitted) c ON list_contains(c.reasons, rules.rule)
GROUP BY rule
"""

DUPLICATE_KEYS_SQL = _CHECKED + """
SELECT row_id, count(*) AS copies, count(DISTINCT raw) AS versions,
       arg_min(source_file, (source_file, source_line)) AS kept_file,
       arg_min(source_line, (source_file, source_line)) AS kept_line
FROM checked WHERE admitted AND len(reasons) = 0
GROUP BY row_id HAVING count(*) >= 2
"""

LOAD_AUDIT_SQL = _CHECKED + """
SELECT count(*) AS input_rows,
       count(*) FILTER (WHERE NOT admitted) AS dropped,
       count(*) FILTER (WHERE admitted AND len(reasons) > 0) AS quarantined,
       count(*) FILTER (WHERE admitted AND len(reasons) = 0)
         - count(DISTINCT row_id) FILTER (WHERE admitted AND len(reasons) = 0) AS duplicates,
       count(DISTINCT row_id) FILTER (WHERE admitted AND len(reasons) = 0) AS loaded
FROM checked
"""

# The archive after inserting, in exchange form, every loaded key it lacks.
INCREMENTAL_MERGE_SQL = _CHECKED + """
, loaded AS (SELECT * EXCLUDE (source_file, source_line, admitted, reasons, raw, rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY source_file, source_line) AS rn
    FROM checked WHERE admitted AND len(reasons) = 0) WHERE rn = 1)
SELECT * FROM incident_archive
UNION ALL
SELECT row_id,
       CAST(epoch_ms(incident_datetime) AS BIGINT) AS incident_datetime,
       CAST(epoch_ms(CAST(incident_date AS TIMESTAMP)) AS BIGINT) AS incident_date,
       CAST(substr(incident_time, 1, 2) AS BIGINT) * 3600000 + CAST(substr(incident_time, 4, 2) AS BIGINT) * 60000
         AS incident_time,
       incident_year, incident_day_of_week,
       CAST(epoch_ms(report_datetime) AS BIGINT) AS report_datetime,
       incident_id, incident_number, cad_number, report_type_code, report_type_description, filed_online,
       incident_code, incident_category, incident_subcategory, incident_description, resolution, intersection,
       cnn, police_district, analysis_neighborhood, supervisor_district, supervisor_district_2012,
       latitude, longitude, point
FROM loaded WHERE row_id NOT IN (SELECT row_id FROM incident_archive)
"""
