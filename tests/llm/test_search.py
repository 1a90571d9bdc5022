import math
import random
import re
from collections import Counter

import pytest

from blotter.llm import search

TERM = re.compile("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain_search(documents, items, k):
    counted = [(i, Counter(terms(text))) for i, text in documents if i is not None]
    n_docs, total = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    out = set()
    for item, text in set(items):
        ranked = []
        for i, c in counted:
            m = 25 + 75 * c.total() * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if t in c)
            ranked.append((-score, i))
        out |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(ranked)[:k], 1) if score}
    return out


@pytest.mark.parametrize("shard_bytes,k", [(1 << 20, 10), (3000, 3)])
def test_ranks_equal_those_of_a_full_scan(spark, shard_bytes, k):
    random.seed(shard_bytes)
    words = [f"w{int(random.paretovariate(0.6))}" for _ in range(6000)]
    documents = [(i, " ".join(random.choices(words, k=random.choice([1, 5, 40, 200])))) for i in range(700)]
    documents += [(i + 1000, documents[5][1]) for i in range(20)]  # ties
    documents += [(2000, None), (2001, ""), (2002, "W1 ÉLAN élan, w2-W2_w3" * 3), (2003, "w1 " * 70000), (None, "w1 w2")]
    items = [(i, " ".join(random.choices(words, k=random.choice([1, 3, 30])))) for i in range(25)]
    items += [(50, "Élan W2 w1"), (50, "Élan W2 w1"), (51, None), (52, "unknown"), (None, "w3")]
    rows = spark.createDataFrame([(i, text, 1) for i, text in documents], "doc_id long, text string, term int").repartition(2)
    found = search.search(search.build_index(rows, shard_bytes), spark.createDataFrame([(i, text, "x") for i, text in items], "item_id long, text string, rank string"), k)
    assert {tuple(row) for row in found.collect()} == plain_search(documents, items, k)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert search.search(search.build_index(none), some).count() == 0
    index = search.build_index(some.withColumnRenamed("item_id", "doc_id"))
    assert search.search(index, some.limit(0)).count() == 0
