import os
import random
import zlib

import numpy as np
import pytest
import tokenizers

from blotter.llm import token_files


def test_packed_runs_come_back():
    rng = np.random.default_rng(1)
    runs = [np.zeros(0, int), np.array([7]), rng.integers(0, 50_257, 1000), np.full(300, 9), np.array([0] * 127 + [2**32 - 1]), rng.integers(0, 2**32, 500)]
    runs.append(np.where(rng.random(5000) < 0.05, 50_000, rng.integers(100, 140, 5000)))
    packed = token_files.pack(np.concatenate(runs).astype(np.uint32), np.array(list(map(len, runs))))
    assert token_files.unpack_all(packed) == [run.astype("<u4").tobytes() for run in runs]
    for run, data in zip(runs, packed, strict=True):
        assert token_files.unpack(data).tolist() == run.tolist()
        assert token_files.unpack(data, 1, 3).tolist() == run[128:384].tolist()
    assert len(packed[-1]) < 0.6 * 2 * len(runs[-1])  # one width for all ids of a block would need two bytes each


@pytest.mark.parametrize("rows", [0, 400])
def test_files_hold_what_the_library_encodes(spark, scratch, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER)
    library = tokenizers.Tokenizer.from_file(path)
    rng = random.Random(9)
    texts = ["", None, "it's 'street\n\n x", "\x85\x1c a b", "日本語 123abc", "word " * 3000]
    texts = (texts + ["".join(rng.choice(" \nabst'rel12!?é漢") for _ in range(rng.randint(0, 90))) for _ in range(rows)])[:rows]
    docs = [(3 * i - 50, text, "x") for i, text in enumerate(texts)]
    rng.shuffle(docs)
    token_files.write_tokens(spark.createDataFrame(docs, "doc_id long, text string, shard string"), scratch, path)
    found = {row.doc_id: row for row in token_files.read_tokens(spark, scratch).collect()}
    assert len(found) == len(docs)
    start = 0
    for doc_id, text, _ in sorted(docs, key=lambda doc: doc[0]):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        row = found[doc_id]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert zlib.crc32(row.ids) == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
