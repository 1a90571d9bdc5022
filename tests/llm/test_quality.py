import random
import re
from collections import Counter

import numpy as np
import pytest

from blotter.llm import quality


def measured(text):
    """The same counts, worked out word by word."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    triples = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if triples[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(covered),
        "n_lines": len(lines),
        "n_capitals": len(re.findall("[A-Z]", text)),
    }


def test_measures_equal_a_plain_count(spark):
    rng = random.Random(11)
    texts = ["", None, " \n ", "one", "a b c a b c", "x\nx\n x\nx", "é漢 #*$ A", "w " * 3000, "a b\nc a b\nc", "\n\n\n"]
    texts += ["".join(rng.choice(["a", "b", "é", " ", " ", "\n", "#", "Q"]) for _ in range(rng.randint(0, 80))) for _ in range(1500)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in rows.select("doc_id", quality.measure("text").alias("m")).collect():
        assert row.m.asDict() == measured(texts[row.doc_id]), repr(texts[row.doc_id])


def prose(rng, words=80, symbol=""):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) + symbol for _ in range(words))


def test_cutoffs_reject_bad_documents_and_keep_good_ones(spark):
    rng = random.Random(2)
    docs, labels = [], []
    for i in range(4000):
        bad = i % 4 == 0
        docs.append((i, prose(rng, symbol="$$" if bad else ""), "en"))
        labels.append((i, 0 if bad else 1))
    docs += [(5000, prose(rng), "xx"), (5001, prose(rng, symbol="$$"), "xx"), (5002, prose(rng, 49), "en"), (5003, None, None), (5003, None, None)]
    documents = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    cutoffs = quality.fit_cutoffs(documents, spark.createDataFrame(labels, "doc_id long, quality int"))
    found = {(row.doc_id): row.quality_kept for row in quality.judge(documents, cutoffs).collect()}
    assert all(found[i] == (i % 4 != 0) for i in range(4000))
    assert found[5000] and found[5001]  # nothing is known of this language
    assert not found[5002] and not found[5003]
    assert quality.judge(documents, cutoffs).count() == len(docs)


def test_too_few_labels_prove_nothing(spark):
    rng = random.Random(2)
    documents = spark.createDataFrame([(i, prose(rng, symbol="$$" if i % 2 else ""), "en") for i in range(20)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(20)] + [(None, None), (3, 5)], "doc_id long, quality int")
    assert quality.judge(documents, quality.fit_cutoffs(documents, labels)).where("quality_kept").count() == 20
    assert quality.judge(documents, quality.fit_cutoffs(documents, labels.limit(0))).where("quality_kept").count() == 20


def test_some_hundred_labels_suffice_in_each_of_four_languages(spark):
    rng = random.Random(4)
    docs = [(i, prose(rng, symbol="$$" if i % 10 == 0 else ""), ("de", "en", "es", "fr")[i % 4]) for i in range(1120)]
    documents = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    labels = documents.selectExpr("doc_id", "int(doc_id % 10 > 0) AS quality")
    kept = quality.judge(documents, quality.fit_cutoffs(documents, labels)).where("quality_kept AND lang IN ('de', 'es')")
    assert kept.where("doc_id % 10 = 0").count() == 0
    assert kept.count() == sum(i % 10 > 0 and lang in ("de", "es") for i, _, lang in docs)


def test_all_rules_together_keep_to_the_share():
    # Each rule alone rejects 1.5% of the good documents, and half of the bad ones.
    none = [len(cutoffs) for cutoffs in quality.CUTOFFS.values()]
    one, other = [0, *none[1:]], [none[0], 0, *none[2:]]
    good = np.array([none, one, other]), np.array([9700, 150, 150])
    chosen = quality.choose_cutoffs(good, (np.array([one, other]), np.array([50, 50])), 0.02, 0.05)
    assert sum(cutoff is not None for cutoff in chosen.values()) == 1


def test_binomial_tail_is_exact():
    assert quality.binomial_tail(3, 1, 0.5) == pytest.approx(0.5)
    assert quality.binomial_tail(10, 0, 0.1) == pytest.approx(0.9**10)
    assert quality.binomial_tail(5, 5, 0.1) == 1.0


def test_empty_table_and_clashing_columns(spark):
    documents = spark.createDataFrame([], "doc_id long, text string, lang string, stratum string, quality_kept string, m string")
    labels = spark.createDataFrame([], "doc_id long, quality int, stratum string")
    assert quality.judge(documents, quality.fit_cutoffs(documents, labels)).collect() == []
