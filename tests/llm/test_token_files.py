"""Exact round trips of the coder and of whole files."""

import zlib

import numpy as np
import pytest

from glint.llm.token_files import END_ID, compress, expand, read_token_files, write_token_files
from glint.llm.tokens import _load, tokenizer_path


@pytest.mark.parametrize("n", [0, 1, 2, 255, 256, 5000, 300_000])
def test_coder_round_trip(n):
    rng = np.random.default_rng(n)
    for ids in (rng.integers(0, 50_257, n), np.full(n, 50_256), rng.zipf(1.3, n) % 50_257, np.arange(n) % 7, np.tile(rng.integers(0, 900, 60), n // 60 + 1)[:n]):
        assert np.array_equal(expand(compress(ids)), ids)


def test_predictable_ids_take_little_room():
    ids = np.tile(np.random.default_rng(1).integers(0, 50_000, 500), 600)
    assert len(compress(ids)) < len(ids) * 0.5


def test_files_round_trip(spark, tmp_path):
    texts = ["a small text", None, "", "x " * 40_000, "Été, <|endoftext|> ok", "a small text"]
    rows = [(90 - 7 * i, t, 1) for i, t in enumerate(texts * 30)] + [(None, "no id", 1), (90, "a small text", 1)]
    docs = spark.createDataFrame(rows, "id long, text string, part int").repartition(4)
    write_token_files(docs, f"{tmp_path}/files", tokenizer_path(), id_col="id")

    def whole(doc_ids, starts, lengths, ids):
        begins = np.cumsum(lengths) - lengths
        return {"id": doc_ids, "start": starts, "crc": [zlib.crc32(ids[b:b + n].astype("<u4").tobytes()) for b, n in zip(begins, lengths, strict=True)], "n": lengths}

    got = sorted((r["start"], r["id"], r["n"], r["crc"]) for r in read_token_files(spark, f"{tmp_path}/files", whole, "id long, start long, crc long, n long").collect())
    tokenizer, start, expected = _load(tokenizer_path()), 0, []
    for key, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [END_ID], "<u4")
        expected.append((start, key, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert got == expected


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    write_token_files(docs, f"{tmp_path}/none", tokenizer_path())
    assert read_token_files(spark, f"{tmp_path}/none", lambda *a: {}, "id long").collect() == []
