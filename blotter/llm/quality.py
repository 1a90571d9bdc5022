"""Quality rules with cutoffs that keep good documents: risk-controlled thresholds.

Each rule rejects a document whose value lies above a cutoff. The cutoffs come
from labelled documents that no rule was fitted to. Per stratum (the language),
whole sets of cutoffs are put in order from loose to strict by what they reject
of the bad documents alone. Then they are tried on the good ones in that order,
until an exact binomial test no longer shows that all rules of a set together
reject at most the stated share. As the order doesn't depend on the good
documents and ends with the first failure, each test may use the whole level of
its stratum; only the number of strata divides it. Among the allowed sets, that
which separates bad from good documents best is used. Where too few labels
exist to prove anything, the rules reject nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from blotter.llm.batches import bound_batches
from blotter.llm.components import stored
from blotter.llm.words import _CODES, SPACED, find_words, per_row, slices, span_hashes, windows

MIN_WORDS = 50
MAX_REPEATED = 0.5
#: Values above which documents may be rejected, loosest first.
CUTOFFS = {
    "symbols": [3.0, 2.0, 1.5, 1.0, 0.75, 0.5, 0.4, 0.3, 0.2, 0.15, 0.1, 0.05],
    "repeated_lines": [0.9, 0.75, 0.6, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.05],
    "repeated_words": [0.45, 0.4, 0.35, 0.3, 0.25, 0.2, 0.15, 0.1, 0.05],
    "capitals": [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2],
    "word_length": [30.0, 25.0, 20.0, 17.0, 15.0, 13.0, 12.0, 11.0, 10.0],
}
FALSE_REJECTION = 0.02
CONFIDENCE = 0.95

_BYTES = np.arange(256)
_SYMBOL = np.isin(_BYTES, [ord(c) for c in "#*$%&|<>"])
_CAPITAL = (_BYTES >= 65) & (_BYTES <= 90)
_LINE = _BYTES != ord("\n")

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")


def _equal_to_earlier(row: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries equal an earlier one of the same row, and which equal any other."""
    key = key + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    later, repeated = np.zeros(len(key), bool), np.zeros(len(key), bool)
    later[order[1:]] = same
    repeated[order[1:]] = same
    repeated[order[:-1]] |= same
    return later, repeated


def _measure(texts: pa.Array) -> Iterator[np.ndarray]:
    for piece in slices(texts):
        data, words = piece.data, find_words(piece)
        rows = len(piece.offsets) - 1
        start, key = windows(words, 3)
        row = words.row
        _, repeated = _equal_to_earlier(row[start], key)
        covered = np.zeros(len(row) + 3, bool)
        for shift in range(3):
            covered[start[repeated] + shift] = True
        lines = find_words(piece, _LINE)
        spoken = np.diff(np.searchsorted(words.start, np.append(lines.start, len(data)))) > 0
        spoken &= np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
        later, _ = _equal_to_earlier(lines.row[spoken], span_hashes(_CODES[data], lines.start[spoken], lines.end[spoken]))
        counts = [
            np.diff(words.bounds),
            per_row(SPACED[data] & ((data & 0xC0) != 0x80), piece.offsets),
            per_row(_SYMBOL[data], piece.offsets),
            np.bincount(lines.row[spoken][later], minlength=rows),
            per_row(covered[: len(row)], words.bounds),
            np.bincount(lines.row[spoken], minlength=rows),
            per_row(_CAPITAL[data], piece.offsets),
        ]
        yield np.stack(counts).astype(np.int64)


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in MEASURES]))
def measure(texts: pa.Array) -> pa.Array:
    """Counts of words, characters in words, symbols, repeated lines and words, lines and capitals of a text."""
    found = np.concatenate([np.zeros((len(MEASURES), 0), np.int64), *_measure(texts)], axis=1)
    return pa.StructArray.from_arrays([pa.array(values) for values in found], list(MEASURES))


def base_failed(m: Column) -> Column:
    """Too short, or mostly made of repeated phrases."""
    return (m["n_words"] < MIN_WORDS) | (m["n_repeat_words"] > MAX_REPEATED * m["n_words"])


def rule_values(m: Column) -> dict[str, Column]:
    """What each rule looks at; higher is worse."""

    def ratio(a: str, b: str) -> Column:
        return F.coalesce(F.try_divide(m[a].cast("double"), m[b]), F.lit(0.0))

    return {
        "symbols": ratio("n_symbols", "n_words"),
        "repeated_lines": ratio("n_dup_lines", "n_lines"),
        "repeated_words": ratio("n_repeat_words", "n_words"),
        "capitals": ratio("n_capitals", "word_chars"),
        "word_length": ratio("word_chars", "n_words"),
    }


def binomial_tail(n: int, k: int, share: float) -> float:
    """Exact probability of at most ``k`` successes in ``n`` trials."""
    if k >= n:
        return 1.0
    log = [math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(share) + (n - i) * math.log1p(-share) for i in range(k + 1)]
    top = max(log)
    return min(1.0, math.exp(top) * sum(math.exp(x - top) for x in log))


def stricter_sets(steps: np.ndarray, counts: np.ndarray) -> Iterator[np.ndarray]:
    """Sets of cutoffs, each stricter than the one before, until no more bad documents can be rejected.

    ``steps`` has a row for each kind of bad document and a column for each rule:
    the place of the loosest cutoff that rejects it. ``counts`` says how many
    there are. A set has the place of each rule's cutoff, -1 for none. The rule
    that rejects the most further documents for each step is tightened next.
    """
    places = np.full(len(CUTOFFS), -1)
    while True:
        left = np.where((steps <= places).any(axis=1), 0, counts)
        most, tightened, target = 0.0, 0, 0
        for rule, cutoffs in enumerate(CUTOFFS.values()):
            caught = np.cumsum(np.bincount(steps[:, rule], weights=left, minlength=len(cutoffs) + 1))
            for place in range(places[rule] + 1, len(cutoffs)):
                if caught[place] / (place - places[rule]) > most:
                    most, tightened, target = caught[place] / (place - places[rule]), rule, place
        if not most:
            return
        while places[tightened] < target:
            places[tightened] += 1
            yield places.copy()


def choose_cutoffs(good: tuple[np.ndarray, np.ndarray], bad: tuple[np.ndarray, np.ndarray], share: float, level: float) -> dict[str, float | None]:
    """The best set of cutoffs that provably rejects at most ``share`` of good documents.

    ``good`` and ``bad`` are steps and counts as in ``stricter_sets``.
    """
    n, n_bad, best, chosen = int(good[1].sum()), int(bad[1].sum()), 0.0, np.full(len(CUTOFFS), -1)
    for places in stricter_sets(*bad):
        wrong, right = (int(counts[(steps <= places).any(axis=1)].sum()) for steps, counts in (good, bad))
        if not n or wrong > share * n or binomial_tail(n, wrong, share) > level:
            break
        gain = right / n_bad - wrong / n
        if gain > best:
            best, chosen = gain, places
    return {rule: cutoffs[place] if place >= 0 else None for (rule, cutoffs), place in zip(CUTOFFS.items(), chosen.tolist(), strict=True)}


def fit_cutoffs(
    documents: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    false_rejection: float = FALSE_REJECTION,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Cutoffs per stratum from ``labels`` (doc_id, quality: 1 good, 0 bad): columns ``stratum`` and one per rule.

    Labels of 1 and 0 count; rows with another or no quality, or without a
    document, don't. A cutoff is null where the rule must not reject anything.
    """
    bound_batches(documents.sparkSession)
    m = F.col("m")
    known = labels.select(F.col("doc_id").alias("id"), "quality").where("quality in (0, 1)").groupBy("id").agg(F.min("quality").alias("quality"))
    scored = documents.select(F.col("doc_id").alias("id"), F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"), measure("text").alias("m"))
    scored = scored.where(~base_failed(m)).join(known, "id")
    steps = [sum((value <= cutoff).cast("int") for cutoff in CUTOFFS[rule]).alias(rule) for rule, value in rule_values(m).items()]
    counts = scored.select("stratum", "quality", *steps).groupBy("stratum", "quality", *CUTOFFS).count()
    counts = counts.withColumn("n_strata", F.size(F.collect_set("stratum").over(Window.partitionBy(F.lit(1)))))
    columns = ["stratum", *CUTOFFS]

    def choose(found: pd.DataFrame) -> pd.DataFrame:
        good, bad = ((part[list(CUTOFFS)].to_numpy(), part["count"].to_numpy()) for part in (found[found["quality"] == quality] for quality in (1, 0)))
        level = (1 - confidence) / int(found["n_strata"].iloc[0])
        chosen = {"stratum": found["stratum"].iloc[0], **choose_cutoffs(good, bad, false_rejection, level)}
        return pd.DataFrame([chosen], columns=columns).astype({rule: "float64" for rule in CUTOFFS})

    return counts.groupBy("stratum").applyInPandas(choose, "stratum string, " + ", ".join(f"{rule} double" for rule in CUTOFFS))


def judge(documents: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Every document with its measures in ``quality_measures``, and whether it is kept in ``quality_kept``.

    Rows stay as they are, repeated ones too. A null text counts as empty and
    fails for its length; a null stratum is a stratum of its own, and one
    without labels has no cutoffs.
    """
    bound_batches(documents.sparkSession)
    # As a stored table the cutoffs have a known size: Spark sends these few rows to the documents instead of moving texts.
    limits = stored(cutoffs, "cutoffs").select(F.col("stratum").alias("quality_stratum"), F.struct(*CUTOFFS).alias("quality_cutoffs"))
    m = F.col("quality_measures")
    found = documents.withColumns({"quality_measures": measure("text"), "quality_stratum": F.coalesce(F.col(stratum).cast("string"), F.lit(""))})
    found = found.join(limits, "quality_stratum", "left")
    above = [F.coalesce(value > F.col("quality_cutoffs")[rule], F.lit(False)) for rule, value in rule_values(m).items()]
    rejected = base_failed(m)
    for rule in above:
        rejected = rejected | rule
    return found.withColumn("quality_kept", ~rejected).drop("quality_stratum", "quality_cutoffs")


def judge_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures and verdict of every document, with cutoffs from the labelled ones."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    m = F.col("quality_measures")
    return judge(documents, fit_cutoffs(documents, labels)).select(
        "doc_id", *[m[name].alias(name) for name in MEASURES[:5]], base_failed(m).alias("base_failed"), F.col("quality_kept").alias("kept")
    )
