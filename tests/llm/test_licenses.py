import itertools
import random
import re
from re import _parser

from blotter.llm import licenses


def base(text):
    """Fixed phrases, found word by word."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [
        (i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()
    ]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))


def scan(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {row.doc_id: row.license for row in licenses.with_licenses(rows).collect()}


def test_phrases_equal_a_plain_search(spark):
    rng = random.Random(6)
    parts = ["cc", "by", "CC-BY", "general", "public", "License", "all", "rights", "reserved.", "é", "\n"]
    texts = ["", None, "cc", "by", "CC", "BY cc by", "All rights reserved"] + [" ".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(800)]
    for doc_id, row in scan(spark, texts).items():
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == base(texts[doc_id])
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(","))
        assert 0 <= row.score < 1 and (row.score > 0) == (row.labels != "")


def test_rules_and_their_order(spark):
    texts = {
        "Licensed under the Apache License, Version 2.0.": "apache-2.0",
        "the GNU General Public License, version 3.": "gpl,gpl-3.0",
        "GNU Lesser General Public License v2.1": "gpl,lgpl-2.1",
        "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc-4.0",
        "under the MIT License": "mit",
        "Alle Rechte vorbehalten": "reserved",
        "Apache helicopters need a license": "",
        "permit a licence": "",
    }
    found = scan(spark, list(texts))
    assert [found[i].labels for i in range(len(texts))] == list(texts.values())


def test_rules_are_gated_by_words():
    for rule in licenses.rules():
        assert rule.keywords
        for keyword in rule.keywords:
            assert re.fullmatch(r"[^\W_]+", keyword) and keyword == keyword.lower()


def written_out(parsed):
    """Texts that an expression matches: each alternative, with and without each optional part."""
    parts = []
    for kind, value in parsed:
        match str(kind):
            case "LITERAL":
                parts.append([chr(value)])
            case "ANY":
                parts.append(["x"])
            case "IN":
                parts.append([{"RANGE": "a", "CATEGORY": "1"}.get(str(k)) or chr(v) for k, v in value])
            case "BRANCH":
                parts.append([text for branch in value[1] for text in written_out(branch)])
            case "SUBPATTERN":
                parts.append(written_out(value[3]))
            case "MAX_REPEAT":
                least, most, inner = value
                parts.append([text * n for n in sorted({least, min(most, least + 1)}) for text in written_out(inner)])
            case "AT" | "ASSERT_NOT":
                pass
            case _:
                raise ValueError(kind)
    return sorted({"".join(choice) for choice in itertools.product(*parts)})


def test_each_alternative_opens_its_rule():
    closed = []
    for rule in licenses.rules():
        texts = written_out(_parser.parse(rule.pattern.pattern))
        assert any(rule.pattern.fullmatch(text) for text in texts), rule
        closed += [(rule.label, text) for text in texts if not rule.keywords & set(text.split())]
    assert closed == []


def test_notices_in_one_word_or_in_quotes(spark):
    texts = {
        "Released as AGPLv3.": "agpl-3.0",
        "LGPLv3": "lgpl-3.0",
        "LGPLv2.1": "lgpl-2.1",
        "for noncommercial use only": "non-commercial",
        "the FreeBSD license": "bsd-2-clause",
        "under the \u201cMIT License\u201d": "mit",
    }
    found = scan(spark, list(texts))
    assert [found[i].labels for i in range(len(texts))] == list(texts.values())
    assert all(row.score > 0 for row in found.values())


def test_detections_within_others_go():
    d = licenses.Detection
    assert licenses.resolve([d(0, 3, 5, "a"), d(1, 3, 1, "b"), d(0, 3, 2, "c"), d(2, 5, 9, "d")]) == [d(0, 3, 2, "c"), d(2, 5, 9, "d")]


def test_empty_table_and_clashing_columns(spark):
    assert licenses.with_licenses(spark.createDataFrame([], "text string, license string, labels string")).collect() == []


def test_a_very_long_text_of_notices(spark):
    notice = "Licensed under the Apache License, Version 2.0. All rights reserved. "
    one, many = (licenses.with_licenses(spark.createDataFrame([(notice * n,)], "text string")).first().license for n in (1, 60_000))
    assert many.labels == one.labels and many.n_base == 60_000 * one.n_base
