import os
import random

import pytest
import sentencepiece

from blotter.llm import token_counts


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL)


def test_counts_as_the_library_does(spark, model_path):
    rng = random.Random(3)
    texts = ["", None, " ", "  ", "   ", "a", " a", "a ", "a  ", "▁", "a▁b", "▁ ▁", "the  cat\n\n sat", "<s>a</s>", "a\0b", "日本 語", "x" * 5000]
    texts += ["".join(rng.choice("  the cat▁\n1é漢") for _ in range(rng.randint(0, 40))) for _ in range(3000)]
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in token_counts.with_token_counts(rows, model_path, limit=20).collect():
        text = texts[row.doc_id] or ""
        assert row.n_tokens == len(library.encode(text)), repr(text)
        assert row.n_bytes == len(text.encode())
        assert row.over_limit == (row.n_tokens > 20)


def test_empty_table_and_clashing_columns(spark, model_path):
    rows = spark.createDataFrame([], "n_tokens string, over_limit string, text string")
    assert token_counts.with_token_counts(rows, model_path).collect() == []


def test_every_whole_token_is_one_token(model_path):
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    words = token_counts.whole_tokens(library)
    assert len(words) > 10_000
    assert all(len(library.encode(word)) == 1 for word in words[::50])
