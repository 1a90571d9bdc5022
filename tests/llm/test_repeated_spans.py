import random
import re

import numpy as np
import pytest

from blotter.llm import repeated_spans


def expected(docs, size=13):
    words = [(doc_id, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc_id, text in docs]
    first = {}
    for doc_id, own in words:
        for i in range(len(own) - size + 1):
            key = tuple(own[i : i + size])
            first[key] = min(first.get(key, doc_id), doc_id)
    found = {}
    for doc_id, own in words:
        gone = {i + k for i in range(len(own) - size + 1) if first[tuple(own[i : i + size])] < doc_id for k in range(size)}
        found[doc_id] = (len(own), len(gone), " ".join(word for i, word in enumerate(own) if i not in gone))
    return found


@pytest.mark.parametrize("group_bytes", [1 << 30, 3000])
def test_equals_looking_up_every_run(spark, group_bytes):
    rng = random.Random(12)
    words = [f"w{i}" for i in range(300)] + ["é", "日本"]
    passages = [[rng.choice(words) for _ in range(rng.randint(12, 40))] for _ in range(8)]
    docs = [(-5, None), (0, ""), (1, " \n "), (2, "one"), (3, "a " * 60), (4, "a " * 13), (5, "a " * 12)]
    for doc_id in range(10, 160):
        text = []
        for _ in range(rng.randint(0, 4)):
            text += rng.choice(passages) if rng.random() < 0.5 else [rng.choice(words) for _ in range(rng.randint(1, 30))]
        docs.append((doc_id, rng.choice([" ", "\n ", "  "]).join(text)))
    rng.shuffle(docs)
    documents = spark.createDataFrame([(*doc, 1) for doc in docs], "doc_id long, text string, part int")
    rows = repeated_spans.remove_repeated(documents, group_bytes=group_bytes).collect()
    assert {row.doc_id: (row.n_words, row.n_removed, row.text) for row in rows} == expected(docs)
    assert len(rows) == len(docs)
    assert all(row.n_removed == sum(run.end - run.begin for run in row.removed) for row in rows)


def test_rows_of_equal_or_no_id(spark):
    text = " ".join(f"w{i}" for i in range(20))
    rows = [(1, text), (1, text), (None, text), (None, text)]
    found = repeated_spans.remove_repeated(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((row.doc_id or 99, row.n_removed) for row in found) == [(1, 0), (1, 0), (99, 20), (99, 20)]
    assert repeated_spans.remove_repeated(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_packed_hashes_come_back():
    keys = np.unique(np.random.default_rng(0).integers(0, 2**64, 1000, np.uint64))
    assert repeated_spans._unpack(repeated_spans._pack(keys)).tolist() == keys.tolist()
