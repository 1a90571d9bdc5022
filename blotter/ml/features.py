"""Time-and-place features, the bucketed target, the split and the feature preparation stages.

Feature rows are built with native expressions; the only shuffle besides
the scan is the category count that picks the top categories, which is a
partial aggregate.  The top list has at most ``top_n`` rows and is
broadcast.  The split and the folds are hashes of the record key, so the
same rows train on every run whatever the partitioning.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, Transformer
from pyspark.ml.feature import MinMaxScaler, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.labels import fill_unknown
from blotter.operators.insights import top_k

NUMERIC_FEATURES = ["hour", "day_of_week", "month", "year", "latitude", "longitude"]
OTHER = "Other"
SEED = 42


def most_frequent(df: DataFrame, column: str, n: int = 10) -> DataFrame:
    """The n most frequent values of ``column`` (ties to the smaller value): a partial-aggregated count cut to n rows."""
    return top_k(df.groupBy(column).agg(F.count(F.lit(1)).alias("_n")), "_n", column, n).select(column)


def bucket_rare(
    df: DataFrame, column: str, n: int = 10, other: str = OTHER, output: str = "label_raw", kept: DataFrame | None = None
) -> DataFrame:
    """Keeps the n most frequent values of ``column``, or those in ``kept``, and relabels the rest.

    The list has n rows, so broadcasting it is bounded by n.  A real value
    spelled like ``other`` merges with the bucket.
    """
    top = (most_frequent(df, column, n) if kept is None else kept).select(column, F.col(column).alias("_top"))
    joined = df.join(F.broadcast(top), column, "left")
    return joined.withColumn(output, F.coalesce(F.col("_top"), F.lit(other))).drop("_top")


FEATURE_COLUMNS = ["row_id", "incident_category", "hour", "day_of_week", "month", "year",
                   "latitude", "longitude", "police_district"]


def time_and_place(clean: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Hour, weekday (Sunday 1), month, stored year, position and filled district of each timestamped incident.

    ``carry`` names further columns to keep.
    """
    return clean.where(F.col("incident_datetime").isNotNull()).select(
        "row_id", "incident_category",
        F.hour("incident_datetime").cast("int").alias("hour"),
        F.dayofweek("incident_datetime").cast("int").alias("day_of_week"),
        F.month("incident_datetime").cast("int").alias("month"),
        F.col("incident_year").cast("int").alias("year"),
        "latitude", "longitude",
        fill_unknown("police_district").alias("police_district"),
        *(carry or []),
    )


def ml_features(clean: DataFrame, top_n: int = 10, other: str = OTHER) -> DataFrame:
    """One row per clean, timestamped incident with its time and place features and the
    category bucketed into the ``top_n`` most frequent plus ``other``."""
    return bucket_rare(time_and_place(clean), "incident_category", top_n, other).select(*FEATURE_COLUMNS, "label_raw")


def label_distribution(features: DataFrame) -> DataFrame:
    return features.groupBy("label_raw").agg(F.count(F.lit(1)).alias("count")).orderBy(
        F.col("count").desc(), "label_raw"
    )


def key_hash_unit(key: str, salt: str) -> F.Column:
    """A pseudo-random number in [0, 1) from the key alone: first 4 hex digits of md5('<salt>:<key>')."""
    digest = F.md5(F.concat_ws(":", F.lit(salt), F.col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 4), 16, 10).cast("int") / 65536.0


def train_test_split(features: DataFrame, train_ratio: float = 0.7, seed: int = SEED, key: str = "row_id") -> DataFrame:
    """Adds ``is_train``: a key-hash split that repeats whatever the partitioning or row order."""
    return features.withColumn("is_train", key_hash_unit(key, str(seed)) < F.lit(train_ratio))


def with_folds(df: DataFrame, folds: int, seed: int = SEED, key: str = "row_id") -> DataFrame:
    """Adds an integer ``fold`` in [0, folds) from a key hash with its own salt."""
    unit = key_hash_unit(key, f"fold:{seed}")
    return df.withColumn("fold", F.floor(unit * folds).cast("int"))


def stratified_sample(features: DataFrame, fraction: float = 0.1, seed: int = SEED, label: str = "label_raw") -> DataFrame:
    """Exactly floor(fraction * n_c + 0.5) rows of every class, chosen by a seeded key hash.

    Counts per class and hash range tell in which of 65,536 ranges a class
    reaches its quota. Rows of lower ranges are taken as they are, and only
    those of that one range are ranked, so a class holding a third of all rows is
    neither sorted nor shuffled. There is one such range per class, which bounds the broadcast.
    """
    exact_fraction = F.lit(repr(float(fraction))).cast("decimal(20,12)")
    digest = F.md5(F.concat_ws(":", F.lit(f"sample:{seed}"), F.col("row_id").cast("string")))
    hashed = features.select("row_id", label, digest.alias("_h")).withColumn(
        "_range", F.conv(F.substring("_h", 1, 4), 16, 10).cast("int")
    )
    counts = hashed.groupBy(label, "_range").agg(F.count(F.lit(1)).alias("_n"))
    in_class = Window.partitionBy(label)
    total = F.sum("_n").over(in_class).cast("decimal(20,0)")
    quotas = counts.select(
        label, F.col("_range").alias("_last"), "_n",
        (F.sum("_n").over(in_class.orderBy("_range")) - F.col("_n")).alias("_before"),
        F.floor(total * exact_fraction + F.lit(0.5)).cast("bigint").alias("_quota"),
    )
    reached = quotas.where((F.col("_before") < F.col("_quota")) & (F.col("_quota") <= F.col("_before") + F.col("_n")))
    divided = hashed.join(F.broadcast(reached.select(label, "_last", (F.col("_quota") - F.col("_before")).alias("_left"))), label)
    within = F.row_number().over(in_class.orderBy("_h", "row_id"))
    edge = divided.where(F.col("_range") == F.col("_last")).withColumn("_rank", within).where(F.col("_rank") <= F.col("_left"))
    return divided.where(F.col("_range") < F.col("_last")).select("row_id", label).unionByName(edge.select("row_id", label))


class ClampUnitInterval(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Limits every vector element to [0, 1], so min-max scaled held-out rows never fail naive Bayes."""

    def __init__(self, inputCol: str = "features_unclamped", outputCol: str = "features"):
        super().__init__()
        self._set(inputCol=inputCol, outputCol=outputCol)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        arr = vector_to_array(F.col(self.getInputCol()))
        clamped = F.transform(arr, lambda x: F.least(F.greatest(x, F.lit(0.0)), F.lit(1.0)))
        return dataset.withColumn(self.getOutputCol(), array_to_vector(clamped))


def preparation_stages(scaling: str = "standard") -> list:
    """District index, one-hot district, label index, assembled vector, then scaling.

    With ``scaling="indexes"`` only the first three, which accept rows without a usable position.

    ``handleInvalid="keep"`` gives unseen districts one shared index, which the
    one-hot encoder's dropped last slot turns into all zeros.
    """
    stages = [
        StringIndexer(inputCol="police_district", outputCol="district_idx", handleInvalid="keep",
                      stringOrderType="frequencyDesc"),
        OneHotEncoder(inputCols=["district_idx"], outputCols=["district_vec"], dropLast=True),
        StringIndexer(inputCol="label_raw", outputCol="label", handleInvalid="keep",
                      stringOrderType="frequencyDesc"),
        VectorAssembler(inputCols=[*NUMERIC_FEATURES, "district_vec"], outputCol="features_raw",
                        handleInvalid="skip"),
    ]
    if scaling == "indexes":
        return stages[:3]
    if scaling == "standard":
        stages.append(StandardScaler(inputCol="features_raw", outputCol="features", withStd=True, withMean=False))
    elif scaling == "minmax":
        stages.append(MinMaxScaler(inputCol="features_raw", outputCol="features_unclamped"))
        stages.append(ClampUnitInterval(inputCol="features_unclamped", outputCol="features"))
    elif scaling == "minmax_unclamped":
        stages.append(MinMaxScaler(inputCol="features_raw", outputCol="features"))
    return stages


def as_array(c: str) -> F.Column:
    return vector_to_array(F.col(c)).alias(c)


def _features_sql() -> str:
    from blotter.operators.clean import CLEAN_INCIDENTS_SQL

    return f"""
WITH clean AS ({CLEAN_INCIDENTS_SQL}),
rows AS (SELECT row_id, incident_category, CAST(hour(incident_datetime) AS INTEGER) AS hour,
                CAST(dayofweek(incident_datetime) + 1 AS INTEGER) AS day_of_week,
                CAST(month(incident_datetime) AS INTEGER) AS month, CAST(incident_year AS INTEGER) AS year,
                latitude, longitude, coalesce(police_district, 'Unknown') AS police_district
         FROM clean WHERE incident_datetime IS NOT NULL),
top AS (SELECT incident_category FROM rows GROUP BY 1 ORDER BY count(*) DESC, incident_category LIMIT 10)
SELECT r.*, CASE WHEN r.incident_category IN (SELECT incident_category FROM top)
                 THEN r.incident_category ELSE 'Other' END AS label_raw
FROM rows r
"""


# Feature rows, in DuckDB.
ML_FEATURES_SQL = _features_sql()

LABEL_DISTRIBUTION_SQL = f"SELECT label_raw, count(*) AS count FROM ({ML_FEATURES_SQL}) GROUP BY 1"

_SPLIT_SQL = f"""
SELECT *, CAST(('0x' || substr(md5('42:' || CAST(row_id AS VARCHAR)), 1, 4)) AS INTEGER) / 65536.0 < 0.7 AS is_train
FROM ({ML_FEATURES_SQL})
"""

TRAIN_TEST_SPLIT_SQL = f"SELECT row_id, is_train FROM ({_SPLIT_SQL})"


def _index_sql(column: str, output: str) -> str:
    return f"""
WITH split AS ({_SPLIT_SQL}),
ranked AS (SELECT {column} AS v, row_number() OVER (ORDER BY count(*) DESC, {column}) - 1 AS idx
           FROM split WHERE is_train GROUP BY {column})
SELECT s.row_id, s.{column}, CAST(coalesce(r.idx, (SELECT count(*) FROM ranked)) AS DOUBLE) AS {output}
FROM split s LEFT JOIN ranked r ON s.{column} = r.v
"""


DISTRICT_INDEX_SQL = _index_sql("police_district", "district_idx")
LABEL_INDEX_SQL = _index_sql("label_raw", "label")
