"""Prepare documents for language-model training, from raw texts to token ids.

``run`` applies the stages in order. Each one gets what the stage before it
kept, as a stored table, so a lost executor or a failed stage costs no earlier
work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import byte_bpe, decontaminate, near_duplicates, quality, surrogates
from blotter.session import scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject, with cutoffs from the labelled ones.

    A null text counts as empty and goes. Rows travel packed, so they may have columns of any name.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    packed = docs.select("text", "lang", F.struct(*[c for c in docs.columns if c not in ("text", "lang")]).alias("row"))
    kept = quality.judge(packed, quality.fit_cutoffs(docs, labels)).where("quality_kept")
    return kept.select(*[F.col(c) if c in ("text", "lang") else F.col("row")[c].alias(c) for c in docs.columns])


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def keep_unseen(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that consist of benchmark passages to a notable part."""
    return decontaminate.remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put surrogates in place of personal data and secrets; ``n_chars`` follows the text, and other columns stay."""
    packed = docs.select("text", F.struct(*[c for c in docs.columns if c != "text"]).alias("row"))
    replaced = surrogates.replace_entities(packed, surrogates.surrogate_key(spark))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return replaced.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document in place of its text."""
    return byte_bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS)).drop("text")


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", keep_distinct),
    ("benchmark decontamination", keep_unseen),
    ("personal data", hide_personal_data),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for place, (name, stage) in enumerate(STAGES, 1):
        path = scratch_path(spark, f"corpus-{place}-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
