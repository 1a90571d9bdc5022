import random
import re
import zlib
from collections import Counter

from blotter.llm import spelling


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    short, long = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_groups(counts, ratio=5):
    near = {w: [o for o in counts if one_edit(w, o)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[word] = best if best and counts[best] >= ratio * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_groups_equal_those_of_all_pairs(spark):
    random.seed(4)
    base = ["grammar", "kitchen", "straße", "éclair", "aaaaaa", "aaaaaaa", "bananas"]
    words = set(base)
    for word in base * 8:
        at = random.randrange(len(word) + 1)
        words |= {word[:at] + random.choice("aeé") + word[at:], word[:at] + word[at + 1 :], word[:at] + "x" + word[at + 1 :]}
    counts = {word: random.choice([1, 4, 5, 26, 130, 700]) for word in sorted(words)}
    rows = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert {tuple(row) for row in spelling.group_variants(rows).collect()} == plain_groups(counts)


def test_a_very_long_word_has_its_variant(spark):
    long = "abcdefg" * 700
    rows = spark.createDataFrame([(long, 50), (long[:2000] + long[2001:], 5), ("single", 9)], "word string, n long")
    got = {row.word: row.root for row in spelling.group_variants(rows).collect()}
    assert got == {long: long, long[:2000] + long[2001:]: long, "single": "single"}


def test_words_are_counted_with_slips(spark):
    texts = [(i, f"Bananas élan{chr(0xd7)}Xyz 42 bananas_kitchen İstanbul") for i in range(300)] + [(None, "kitchen"), (9, None), (9, "")]
    rows = spark.createDataFrame([(i, text, "extra") for i, text in texts], "doc_id long, text string, word string")
    expected = Counter()
    for i, text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            h = zlib.crc32(f"{'' if i is None else i}:{run}".encode())
            expected[run[: h % len(run)] + run[h % len(run) + 1 :] if h % 199 == 0 else run] += 1
    got = {row.word: row.n for row in spelling.count_words(rows, min_count=2).collect()}
    assert got == {word: n for word, n in expected.items() if len(word) >= 6 and n >= 2}
    assert spelling.group_variants(spelling.count_words(rows.limit(0))).count() == 0
