import random
from itertools import combinations

import pytest

from blotter.llm import near_duplicates
from blotter.llm.components import components


def shingles(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(docs, threshold):
    """Compare every pair of documents."""
    sets = {doc_id: shingles(text) for doc_id, text in docs}
    linked = {doc_id: set() for doc_id, _ in docs}
    for a, b in combinations(linked, 2):
        if sets[a] and sets[b] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]) - 1e-9:
            linked[a].add(b)
            linked[b].add(a)
    classes = {}
    for doc_id in sorted(linked):
        todo = [doc_id] if doc_id not in classes else []
        while todo:
            one = todo.pop()
            if one not in classes:
                classes[one] = doc_id
                todo.extend(linked[one])
    return {doc_id: (classes[doc_id], len(linked[doc_id])) for doc_id in linked}


def corpus(seed=8, groups=25):
    """Copies of made-up texts with more and more of their words changed."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(500)]
    texts = ["", None, " \n", "one two", "one two", "one two three four five six"]
    for _ in range(groups):
        text = [rng.choice(words) for _ in range(rng.randint(60, 200))]
        for _ in range(rng.randint(1, 12)):
            copy = list(text)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    return [(7 * i + 1, text) for i, text in enumerate(texts)]


@pytest.mark.parametrize("block", [512, 3])
def test_equals_comparing_every_pair(spark, block):
    docs = corpus()
    found = near_duplicates.group_duplicates(spark.createDataFrame(docs, "doc_id long, text string"), block=block).collect()
    assert {row.doc_id: (row.class_id, row.n_links) for row in found} == expected(docs, 0.8)
    assert len(found) == len(docs)


def test_one_of_each_class_stays_with_its_columns(spark):
    docs = corpus(groups=4)
    rows = [(doc_id, text, "x", 1) for doc_id, text in docs] + [(1, docs[0][1], "x", 1), (None, "one two", "y", 2), (None, None, "y", 2)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, content string, copies int")
    kept = near_duplicates.keep_one_of_each(documents)
    assert kept.columns == documents.columns
    found = [row.doc_id for row in kept.collect()]
    assert sorted(x for x in found if x is not None) == sorted({class_id for class_id, _ in expected(docs, 0.8).values()})
    assert found.count(None) == 2
    assert near_duplicates.keep_one_of_each(documents.limit(0)).collect() == []


def test_prefixes_are_shortened_to_the_target_recall():
    assert near_duplicates.prefix_length(0.8, 28, 0.998) == 7
    assert near_duplicates.prefix_length(0.99, 28, 0.998) == 12
    assert near_duplicates.prefix_length(0.1, 2, 0.999) == 1


def test_components_of_paths_and_stars(spark):
    path = [(i, i + 1) for i in range(100, 140)]
    star = [(i, 7) for i in range(10, 50)]
    edges = spark.createDataFrame([*path, *star, (3, 3), (None, 4), *path], "a long, b long")
    found = {row.node: row.component for row in components(edges).collect()}
    assert found == {i: 100 for i in range(100, 141)} | {i: 7 for i in (7, *range(10, 50))}
