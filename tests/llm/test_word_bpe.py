"""Prefix-sharing encoding against the tokenizers library."""

import hashlib
import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from glint.llm.word_bpe import TOKENIZER_FILE, decode_documents, encode, encode_documents, load, word_bpe_digests

PATH = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(PATH)


def _texts():
    # Made-up strings: random letters, joined tokens, runs of one mark, and fragments with odd characters.
    rng = random.Random(1)
    tokens = sorted(t for t in load(PATH).inner if t.isascii())
    parts = ["a", " ", "  ", "\n", "\t", "don't", "'s", "É", "ß!", "12", "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "\x0b", "\x1c",
             "\x85", "漢字", "🙂", "The", ",", "x" * 50, "é", "́", "İ", "ΑΣ", ".,", "'.s", "'t|", "\x00", "　", "ﬁ", "가", "I'M"]
    for _ in range(3000):
        yield "".join(rng.choice("aabeinorstthl") for _ in range(rng.randrange(1, 14)))
        yield "".join(rng.choice(tokens) for _ in range(rng.randrange(1, 4)))
        yield rng.choice("ahe.!-") * rng.randrange(1, 40)
        yield "".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randrange(12)))
    yield from (None, "", " ", "lo" * 20_000)


def test_ids_equal_the_library(tokenizer):
    texts = list(_texts())
    expected = [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert encode(pa.array(texts), load(PATH)).to_pylist() == expected
    assert encode(pa.array(texts).slice(7, 50), load(PATH)).to_pylist() == expected[7:57]


def test_documents_round_trip(spark, tokenizer):
    rows = [(1, "A day, twice. A day!", 0), (1, "A day, twice. A day!", 0), (None, "no id", 0), (3, None, 0), (4, "", 0)]
    docs = spark.createDataFrame(rows, "id long, text string, ids int")
    got = decode_documents(encode_documents(docs, PATH, id_col="id"), PATH, id_col="id").collect()
    coded = [tokenizer.encode(t or "", add_special_tokens=False).ids for _, t, _ in rows]
    key = str
    assert sorted(map(tuple, got), key=key) == sorted(((r[0], c, tokenizer.decode(c, skip_special_tokens=False)) for r, c in zip(rows, coded)), key=key)
    assert encode_documents(docs.limit(0), PATH, id_col="id").collect() == []


def test_query_equals_the_library(spark, sf0001, tokenizer):
    got = {r["doc_id"]: tuple(r)[1:] for r in word_bpe_digests(spark, sf0001).collect()}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = {}
    for row in spark.read.parquet(f"{sf0001}/documents.parquet").collect():
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        expected[row["doc_id"]] = (len(ids), digest(" ".join(map(str, ids))), digest(tokenizer.decode(ids, skip_special_tokens=False)))
    assert got == expected
