"""Group spelling variants: words one edit apart, each pointing to its most frequent neighbour.

Comparing all pairs of a vocabulary isn't possible, and neither is writing down
every word one edit away over a full alphabet.  So letters are reduced to a few
symbols first.  One edit of a word is at most one edit of its reduced form, so
the full one-edit neighbourhood of each distinct reduced form, joined with the
reduced vocabulary, finds every pair; the original words decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.components import stored
from blotter.llm.words import mix

RUN = r"[A-Za-zÀ-ÿ]+"
MIN_LENGTH = 6
MIN_COUNT = 5
#: How many times as frequent a word's neighbour must be to count as its form.
RATIO = 5
SYMBOLS = 8
#: Neighbours that are written at a time, about.
BATCH = 1 << 17
#: One run in so many loses a letter.
SLIP = 199

_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def count_words(documents: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, slip: int | None = SLIP) -> DataFrame:
    """Words of all texts with their number of occurrences: ``word``, ``n``.

    A word is a longest run of Latin letters with A-Z in lower case.  With
    ``slip``, a run loses the letter at place ``h % length`` if ``slip`` divides
    h, the CRC-32 of ``<doc_id>:<run>``; that puts repeatable typing errors in.
    Null texts have no words; a null ``doc_id`` counts as empty text.
    """
    runs = documents.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(RUN), F.lit(0))).alias("run"))
    lower = F.translate("run", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = runs.select("doc_id", lower.alias("word"))
    if slip:
        h = F.crc32(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), "word").cast("binary"))
        words = words.select("word", h.alias("h"))
        place = (F.col("h") % F.length("word")).cast("int")
        cut = F.concat(F.substring("word", F.lit(1), place), F.substring("word", place + 2, F.length("word")))
        words = words.select(F.when(F.col("h") % slip == 0, cut).otherwise(F.col("word")).alias("word"))
    counts = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= min_count)


def _neighbourhood(symbols: np.ndarray, alphabet: int) -> tuple[int, np.ndarray]:
    """Hash of a string of symbols, and the hashes of all strings at most one edit away.

    The hash is a polynomial, so that of an edited string follows from those of
    the parts before and behind the edit, and long words need no string for each edit.
    """
    n = len(symbols)
    power = np.cumprod(np.append(np.uint64(1), np.full(n, _BASE)))
    terms = (symbols.astype(np.uint64) + np.uint64(1)) * power[:n]
    before = np.append(np.uint64(0), np.cumsum(terms))
    whole = before[-1]
    letters = np.arange(1, alphabet + 1, dtype=np.uint64)
    deleted = before[:-1] + (whole - before[1:]) * _INVERSE
    replaced = (before[:-1] + whole - before[1:])[:, None] + letters * power[:n, None]
    inserted = (before + (whole - before) * _BASE)[:, None] + letters * power[:, None]
    near = [mix(deleted + np.uint64(n - 1)), mix(replaced.ravel() + np.uint64(n)), mix(inserted.ravel() + np.uint64(n + 1))]
    own = mix(np.array([whole + np.uint64(n)]))
    return int(own.view(np.int64)[0]), np.unique(np.concatenate([*near, own])).view(np.int64)


def _reduce(word: str, alphabet: int) -> np.ndarray:
    """Each letter hashed to one of a few symbols."""
    letters = np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(np.uint64)
    return mix(letters) % np.uint64(alphabet)


def _hash_reduced(alphabet: int):
    @F.arrow_udf("long")
    def reduced(words: pa.Array) -> pa.Array:
        return pa.array([_neighbourhood(_reduce(word, alphabet), 0)[0] for word in words.to_pylist()], pa.int64())

    return reduced


def _reach(alphabet: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, near, size = [], [], 0
            for word in [*batch["word"].to_pylist(), None]:
                if size > BATCH or word is None and size:  # a very long word has many neighbours
                    yield pa.RecordBatch.from_pydict({"reduced": pa.array(np.repeat(own, list(map(len, near)))), "near": pa.array(np.concatenate(near))})
                    own, near, size = [], [], 0
                if word is not None:
                    key, hashes = _neighbourhood(_reduce(word, alphabet), alphabet)
                    own.append(key)
                    near.append(hashes)
                    size += len(hashes)

    return run


def near_words(words: DataFrame, alphabet: int = SYMBOLS) -> DataFrame:
    """Every ordered pair of different ``words`` that one inserted, deleted or replaced letter turns into each other: ``word``, ``other``."""
    reduced = stored(words.select("word", _hash_reduced(alphabet)("word").alias("reduced")), "reduced-words")
    forms = reduced.groupBy("reduced").agg(F.min("word").alias("word"))
    reach = forms.select("word").mapInArrow(_reach(alphabet), "reduced long, near long").where("reduced <= near")
    found = reach.join(forms.select(F.col("reduced").alias("near")), "near")
    left, right = reduced.select("reduced", "word"), reduced.select(F.col("reduced").alias("near"), F.col("word").alias("other"))
    pairs = found.join(left, "reduced").join(right, "near").where("reduced < near or word < other")
    pairs = pairs.where(F.levenshtein("word", "other", 1) == 1).select("word", "other")
    return pairs.union(pairs.select("other", "word"))


def group_variants(counts: DataFrame, ratio: int = RATIO, alphabet: int = SYMBOLS) -> DataFrame:
    """The form of each word, and the root at the end of its chain of forms.

    ``counts`` has distinct words and their number ``n``.  A word's form is its
    near word of largest ``n`` (ties: the first in code-point order) if that is
    at least ``ratio`` times its own.  Returns ``word``, ``form``, ``root``,
    ``n``, ``n_near`` and ``form_n``; without words, no rows.
    """
    counts = stored(counts.select("word", "n"), "word-counts")
    pairs = near_words(counts, alphabet).join(counts.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")
    best = pairs.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("minus"), "other")).alias("best"))
    held = -F.col("best.minus") >= ratio * F.col("n")
    words = counts.join(best, "word", "left").select(
        "word", F.when(held, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(held, -F.col("best.minus")).alias("form_n"),
    )
    words = stored(words, "word-forms")
    # Each look doubles the distance covered. Forms are ratio times as frequent each, so chains are short.
    ahead = words.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = stored(ahead.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if ahead.where("moved").isEmpty():
            break
        ahead = ahead.drop("moved")
    return words.join(ahead.select("word", "root"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def group_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Spelling variants among the frequent words of all documents."""
    return group_variants(count_words(spark.read.parquet(f"{sf_dir}/documents.parquet")))
