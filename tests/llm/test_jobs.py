"""The jobs over tables in a folder, compared with plain Python on whole texts."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import sentencepiece
import tiktoken
import tokenizers

from blotter.llm import byte_bpe, decontaminate, repeated_spans, token_counts, token_files
from blotter.session import scratch_path

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def made_up():
    """Texts and benchmark items that share passages, with odd ones among them."""
    rng = random.Random(21)
    words = [f"{letter}{i}" for letter in "abÉж" for i in range(40)]
    items = {i: " ".join(rng.choices(words, k=rng.randint(5, 40))) for i in range(12)} | {12: None, 13: "", 14: "one two three"}
    texts = []
    for i in range(120):
        text = rng.choices(words, k=rng.randint(0, 120))
        if i % 3 == 0:
            text[len(text) // 2 : len(text) // 2] = re.sub("[a-z]", lambda m: m[0].upper(), items[i % 12]).split()
        if i % 5 == 0 and i:
            text += (texts[rng.randrange(i)] or "").split()[:60]
        texts.append((" " if i % 2 else "\n").join(text))
    texts += ["", None, "One, two; THREE", "a<|endoftext|>b <s> </s>", "it's  x\t\n 12", texts[3], "word " * 30_000, "日本語" * 500]
    return {3 * i + 1: text for i, text in enumerate(texts)}, items


TEXTS, ITEMS = made_up()


@pytest.fixture(scope="module")
def tables(spark):
    folder = scratch_path(spark, "tables")
    rows = random.Random(1).sample(list(TEXTS.items()), len(TEXTS))
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(ITEMS.items()), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sha256(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def results(rows, *columns):
    found = [(row.doc_id, tuple(row[column] for column in columns)) for row in rows.collect()]
    assert len(found) == len(TEXTS)
    return dict(found)


def test_contamination_report(spark, tables):
    def words_of(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    wanted = {}
    for item, text in ITEMS.items():
        words = words_of(text)
        for i in range(max(1, len(words) - 12) if words else 0):
            wanted.setdefault(tuple(words[i : i + 13]), set()).add(str(item))
    expected = {}
    for doc, text in TEXTS.items():
        words, hit, items = words_of(text), set(), set()
        for size in {len(window) for window in wanted}:
            for i in range(len(words) - size + 1):
                if found := wanted.get(tuple(words[i : i + size])):
                    hit.update(range(i, i + size))
                    items |= found
        digest = sha256(",".join(sorted(items)))
        expected[doc] = (len(words), len(hit), len(items), digest, bool(hit) and 20 * len(hit) >= len(words))
    report = decontaminate.contamination_report(spark, tables)
    assert results(report, "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == expected
    assert sum(row[-1] for row in expected.values()) > 30


def test_removal_of_repeated_passages(spark, tables):
    seen, expected = {}, {}
    for doc, text in sorted(TEXTS.items()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        removed = set()
        for i in range(len(words) - 12):
            if seen.setdefault(tuple(words[i : i + 13]), doc) < doc:
                removed.update(range(i, i + 13))
        kept = " ".join(word for i, word in enumerate(words) if i not in removed)
        expected[doc] = (len(words), len(removed), sha256(kept))
    assert results(repeated_spans.deduplicate_corpus(spark, tables), "n_words", "n_removed", "kept_sha256") == expected


def test_encoding_and_decoding(spark, tables):
    ranks = byte_bpe.read_ranks(tokenizer_file(byte_bpe.RANKS))
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    expected = {}
    for doc, text in TEXTS.items():
        ids = library.encode_ordinary(text or "")
        expected[doc] = (len(ids), sha256(",".join(map(str, ids))), sha256(text or ""))
    assert results(byte_bpe.encode_corpus(spark, tables), "n_tokens", "ids_sha256", "decoded_sha256") == expected


def test_token_counts(spark, tables):
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(token_counts.MODEL))
    expected = {}
    for doc, text in TEXTS.items():
        n = len(library.encode(text or ""))
        expected[doc] = (len((text or "").encode()), n, n > 4096)
    assert results(token_counts.count_corpus(spark, tables), "n_bytes", "n_tokens", "over_limit") == expected


def test_token_files(spark, tables):
    library = tokenizers.Tokenizer.from_file(tokenizer_file(token_files.TOKENIZER))
    library.encode_special_tokens = True  # their strings in a text are ordinary text
    expected, start = {}, 0
    for doc, text in sorted(TEXTS.items()):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        expected[doc] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert results(token_files.token_file_round_trip(spark, tables), "start", "n_tokens", "ids_crc32") == expected
