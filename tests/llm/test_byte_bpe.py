import os
import random

import pyarrow as pa
import pytest
import tiktoken

from blotter.llm import byte_bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS = [
    "", None, "'s", "it's 'street 're'd  x\n\n y \t'll", "  a", "a  ", "\n", "a\n b", "''s !'s", "aaaaaaaaaaaaaaaaaaa  bbbbbbb",
    "日本語テキスト 123abc", "\x85\x1c a b", "I'LL they've 'v", "x" * 3000, "<|endoftext|>", "é" * 50, "a b  c   d",
]


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS)


@pytest.fixture(scope="module")
def library(ranks_path):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=byte_bpe.read_ranks(ranks_path), special_tokens={})


def test_encodes_as_the_library_does(spark, ranks_path, library):
    rng = random.Random(5)
    texts = TEXTS + ["".join(rng.choice(" \n\tabst'rel12!?é漢  ") for _ in range(rng.randint(0, 60))) for _ in range(2000)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = byte_bpe.encode_documents(rows, ranks_path).withColumn("data", byte_bpe.decode("ids", ranks_path)).collect()
    for row in found:
        text = texts[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text)
        assert row.n_tokens == len(row.ids)
        assert bytes(row.data).decode() == text


def test_empty_table_and_clashing_columns(spark, ranks_path):
    rows = spark.createDataFrame([], "ids string, n_tokens string, text string")
    assert byte_bpe.encode_documents(rows, ranks_path).collect() == []


def test_last_token_of_each_prefix(ranks_path, library):
    encoder = byte_bpe._table(ranks_path)[1]
    data = b" internationalisation"
    last = encoder.last_tokens(data)
    assert last == [library.encode_single_token(library.decode_bytes(library.encode_ordinary(data[:n].decode())[-1:])) for n in range(1, len(data) + 1)]
    assert encoder.last_tokens(data, last[:8]) == last


def test_edits_equal_a_new_encoding(ranks_path, library):
    encoder = byte_bpe._table(ranks_path)[1]
    rng = random.Random(7)
    for _ in range(300):
        text = byte_bpe.TextEncoding(encoder, "".join(rng.choice("ab st'r  \n1!") for _ in range(30)))
        for _ in range(5):
            size = len(text.data)
            begin = rng.randint(0, size)
            text.replace(begin, rng.randint(begin, size), "".join(rng.choice("ab st'r  \n1!") for _ in range(rng.randint(0, 6))))
            assert text.ids == library.encode_ordinary(text.data.decode())
        text.append("ing 'tis")
        assert text.ids == library.encode_ordinary(text.data.decode())


def test_tables_start_anew_when_full(monkeypatch, ranks_path, library):
    monkeypatch.setattr("blotter.llm.pretokens.TABLE_ENTRIES", 3)
    table = byte_bpe.PieceTable(byte_bpe._table(ranks_path)[1].encode)
    texts = ["one two three four", "five six", "one seven"]
    for text in texts:
        (ids, _), = table.column(pa.array([text]))
        assert ids.tolist() == library.encode_ordinary(text)
