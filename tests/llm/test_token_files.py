"""Token files against the tokenizer library, and the number coding against every length of number."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from casefeed.llm.token_files import decode, encode, read_token_files, stored_documents, write_token_files

# Made up for these tests: null, empty and long texts, other scripts, a special token's name, repeated rows and ids.
ROWS = [
    (7, "A plain text, of words."), (-3, None), (5, ""), (5, "same id"), (5, "same id"), (None, "no id"), (12, "日本語 und Größe 😀"),
    (1, "<|endoftext|> in a text"), (2, " \n\t"), (40, "long words again and again " * 20_000), (41, "x" * 5000),
]


@pytest.mark.parametrize("sizes", [[0], [1], [3, 0, 4, 5], [1000, 1, 1]])
def test_numbers_survive_the_coding(sizes):
    edges = [0, 255, 256, 65_535, 65_536, 2**24 - 1, 2**24, 2**32 - 1]
    sizes = np.array(sizes)
    numbers = np.resize(np.array(edges, dtype=np.uint32), sizes.sum())
    control, data = encode(numbers, sizes)
    assert [len(c) for c in control.to_pylist()] == [-(-n // 4) for n in sizes]
    rows = np.split(numbers, np.cumsum(sizes)[:-1])
    assert [len(d) for d in data.to_pylist()] == [sum(max(1, (int(x).bit_length() + 7) // 8) for x in row) for row in rows]
    assert decode(control, data, sizes).tolist() == numbers.tolist()


def expected(rows: list[tuple], tokenizer: str) -> list[tuple]:
    library, start, out = Tokenizer.from_file(tokenizer), 0, []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        out.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes())))
        start += len(ids)
    return out


def test_files_hold_every_token_in_order(spark, scratch):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in ROWS], "doc_id long, text string, part int, ids int").repartition(3)
    write_token_files(docs, tokenizer, f"{scratch}/set")
    found = read_token_files(spark, f"{scratch}/set").withColumn("crc", F.crc32("ids")).orderBy("start").collect()
    got, want = [(r.doc_id, r.start, r.n_tokens, r.crc) for r in found], expected(ROWS, tokenizer)
    same_id = lambda rows: sorted((r[0], r[2], r[3]) for r in rows if r[0] == 5)  # these may stand in any order
    assert same_id(got) == same_id(want)
    assert [r for r in got if r[0] != 5] == [r for r in want if r[0] != 5]
    assert all(a.start + a.n_tokens == b.start for a, b in zip(found, found[1:]))
    stored = spark.read.parquet(f"{scratch}/set/documents")
    bytes_used = stored.agg(F.sum(F.length("control") + F.length("data"))).first()[0]
    assert bytes_used < 1.5 * sum(r.n_tokens for r in found)


def test_an_empty_table_gives_an_empty_dataset(spark, scratch):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), tokenizer, f"{scratch}/none")
    assert read_token_files(spark, f"{scratch}/none").count() == 0


def test_stored_documents_equal_the_library(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert sorted(map(tuple, stored_documents(spark, folder).collect())) == sorted(expected(rows, tokenizer))
