"""Token counts of whole texts with a shortcut for words that are one token.

A BPE model that never joins across a word's leading space encodes each word,
with the spaces in front of it, on its own. Which vocabulary strings encode
alone as one token is established once, before any text is read. Words among
them count as one; only the others are merged, each distinct one once per table.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterable

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.batches import bound_batches

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
LIMIT = 4096
#: Words that a worker keeps before it starts its table anew.
TABLE_ENTRIES = 600_000


def whole_tokens(processor: sentencepiece.SentencePieceProcessor) -> list[str]:
    """Words, without the space in front, that encode as exactly one token.

    Fails for a model whose tokens reach over a space behind other characters,
    as words could not be counted one by one then, and for one that rewrites texts.
    """
    vocabulary = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
    if any(SPACE in piece.lstrip(SPACE) for piece in vocabulary):
        raise ValueError("tokens of this model reach across words")
    probe = "  ﬁ  Á \n\t "
    if processor.decode(processor.encode(probe)) != probe:
        raise ValueError("this model rewrites texts before encoding them")
    words = [piece[1:] for piece in vocabulary if piece.startswith(SPACE) and SPACE not in piece[1:] and len(piece) > 1]
    return [word for word, ids in zip(words, processor.encode(words, num_threads=1), strict=True) if len(ids) == 1]


class WordCounts(dict):
    """Tokens by word, the space in front included; a missing word is merged when first asked for."""

    def __init__(self, path: str):
        self.processor = sentencepiece.SentencePieceProcessor(model_file=path)
        self.whole = dict.fromkeys(whole_tokens(self.processor), 1)
        # A single space at the end of a text is an empty word of its own.
        self.whole[""] = len(self.processor.encode("a ")) - len(self.processor.encode("a"))
        super().__init__(self.whole)

    def __missing__(self, word: str) -> int:
        count = self[word] = len(self.processor.encode(word, num_threads=1))
        return count

    def count(self, text: str) -> int:
        """Tokens of a whole text: a sum over its words, runs of spaces joining the word behind them."""
        if not text:
            return 0
        if len(self) > TABLE_ENTRIES:
            self.clear()
            self.update(self.whole)
        words: Iterable[str] = text.replace(SPACE, " ").split(" ")
        if "" in words:
            words = _with_spaces(words)
        return sum(map(self.__getitem__, words))


def _with_spaces(words: Iterable[str]) -> list[str]:
    """Join each empty word, which stands for one more space, to the word behind it."""
    joined, spaces = [], 0
    for word in words:
        if word:
            joined.append(" " * spaces + word)
            spaces = 0
        else:
            spaces += 1
    if spaces:  # the last of them is the space in front of an empty word
        joined.append(" " * (spaces - 1) if spaces > 1 else "")
    return joined


@functools.cache
def _counts(path: str) -> WordCounts:
    """One for each worker process and model."""
    return WordCounts(path)


def count_tokens(text: Column | str, model_path: str) -> Column:
    """How many tokens a text has, without begin and end tokens; 0 for an empty or null one.

    Every executor must be able to open the model's file.
    """

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        table = _counts(model_path)
        return pa.array([table.count(text.as_py() or "") for text in texts], pa.int64())

    return count(text)


def with_token_counts(documents: DataFrame, model_path: str, limit: int = LIMIT) -> DataFrame:
    """Every document with ``n_bytes``, ``n_tokens`` and whether it exceeds ``limit`` tokens."""
    bound_batches(documents.sparkSession)
    return documents.withColumns(
        {
            "n_bytes": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"),
            "n_tokens": count_tokens("text", model_path),
        }
    ).withColumn("over_limit", F.col("n_tokens") > limit)


def count_corpus(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for a context window."""
    model_path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL)
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return with_token_counts(documents, model_path).select("doc_id", "n_bytes", "n_tokens", "over_limit")
