import random
import re

from blotter.llm import decontaminate


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items, size=13):
    """The same by trying every window at every word."""
    words, hit, found = words_of(text), set(), set()
    for item, passage in items:
        own = words_of(passage)
        for i in range(max(1, len(own) - size + 1) if own else 0):
            window = own[i : i + size]
            for at in range(len(words) - len(window) + 1):
                if words[at : at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found.add("" if item is None else str(item))
    return len(words), len(hit), sorted(found)


def check(spark, docs, items, **options):
    documents = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = decontaminate.find_passages(documents, benchmark, **options).collect()
    assert len(rows) == len(docs)
    for row in rows:
        assert (row.n_words, row.n_hit, row["items"]) == expected(docs[row.doc_id], items)
        assert row.n_hit == sum(run.end - run.begin for run in row.passages)
        assert row.contaminated == (row.n_hit > 0 and 20 * row.n_hit >= row.n_words)


def test_equals_trying_every_window(spark):
    rng = random.Random(4)
    items = [(i, " ".join(rng.choice("ab") for _ in range(rng.randint(12, 20)))) for i in range(30)]
    items += [(100, None), (101, ""), (102, "Zeta eta, THETA"), (None, "one two three four"), (103, items[0][1]), (103, items[1][1])]
    docs = [" ".join(rng.choice("aabbc") for _ in range(rng.randint(0, 60))) for _ in range(300)]
    docs += ["", None, "zeta-eta theta", "x " * 500 + "zeta eta theta", "one two three", "four one Two three FOUR", items[3][1].upper(), "é " + items[2][1]]
    check(spark, docs, items)
    check(spark, docs, items, block_bytes=100)


def test_a_one_word_item(spark):
    check(spark, ["the end", "end", "theend", None], [(1, "end")])


def test_without_benchmark_and_with_clashing_columns(spark):
    documents = spark.createDataFrame([(1, "a b", "x", 2)], "doc_id long, text string, items string, n_hit int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.remove_contaminated(documents, benchmark).collect() == documents.collect()
    assert decontaminate.find_passages(documents, benchmark).first().n_words == 2
    assert decontaminate.find_passages(documents.limit(0), benchmark).collect() == []
