"""Aligned tokens against a byte-by-byte version."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from glint.llm.token_alignment import (BYTE_FILE, PIECE_FILE, Aligner, align_documents, count_links, last_of_group,
                                       rate_links, token_alignment)

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in (BYTE_FILE, PIECE_FILE)]


def _plain(texts):
    """Per text (n_a, n_b, groups, links), found by walking over the bytes."""
    aligner, out = Aligner(*FILES), []
    for text in texts:
        whole = (" " + (text or "")).encode()
        sides = [(aligner.a.encode(" " + (text or ""), add_special_tokens=False).ids, aligner.a_bytes), (aligner.b.encode(text or ""), aligner.b_bytes)]
        if not text or any(b"".join(table[i] for i in ids) != whole for ids, table in sides):
            out.append((0, 0, "", []))
            continue
        spans = [list(zip(ids, np.cumsum([0] + [len(table[i]) for i in ids]).tolist(), np.cumsum([len(table[i]) for i in ids]).tolist()))
                 for ids, table in sides]
        cuts = sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]})
        groups = ["|".join(",".join(str(i) for i, _, e in side if low < e <= high) for side in spans)
                  for low, high in zip([0] + cuts, cuts)]
        links = [(a, b) for a, s, e in spans[0] for b, t, f in spans[1] if s < f and t < e]
        out.append((len(spans[0]), len(spans[1]), ";".join(groups), links))
    return out


def test_alignment_equals_the_bytewise_version(spark):
    # Made-up fragments with odd spaces, special tokens, letters of several bytes and the mark that stands for a space.
    rng = random.Random(5)
    parts = ["the", "unfold", "ing", " ", " ", " ", "  ", "\n", "\t", "don't", "É", "12", "<|endoftext|>", "<s>", "<0x41>", "漢字", "🙂", ",", "\x00", "\x85"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(12))) for _ in range(600)] + [None, "", " ", "a ▁b", "x" * 3000, "a b"] * 2
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").withColumn("n_a", F.lit("same name"))
    aligned = align_documents(docs, *FILES, id_col="id")
    plain = _plain(texts)
    got = {r["id"]: r for r in aligned.collect()}
    assert [(got[i]["n_a"], got[i]["n_b"], got[i]["groups"]) for i in range(len(texts))] == [p[:3] for p in plain]
    assert [got[i]["n_groups"] for i in range(len(texts))] == [len(p[2].split(";")) if p[0] else 0 for p in plain]

    counts = Counter(link for p in plain for link in p[3])
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    expected = {i: (len(p[3]), sum(counts[k] == most[k[1]] for k in p[3]), sum(counts[k] for k in p[3])) for i, p in enumerate(plain)}
    for sent in (10**6, 0):  # counts sent to the workers, and joined by a shuffle
        rated = rate_links(aligned, count_links(aligned), id_col="id", sent_pairs=sent).collect()
        assert {r["id"]: (r["n_links"], r["n_best"], r["count_sum"]) for r in rated} == expected


def test_pointers_lead_to_the_end_of_each_group():
    a, b = np.array([2, 5, 6, 9]), np.array([1, 3, 6, 7, 8, 9])
    assert last_of_group(a, b).tolist() == [2, 2, 2, 3, 2, 2, 2, 3, 3, 3]
    assert last_of_group(a[:0], b[:0]).tolist() == []


def test_empty_table(spark):
    aligned = align_documents(spark.createDataFrame([], "doc_id long, text string"), *FILES)
    assert rate_links(aligned, count_links(aligned)).collect() == []


def test_query_covers_every_document(spark, sf0001):
    rows = {r["doc_id"]: r for r in token_alignment(spark, sf0001).collect()}
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").collect()
    assert len(rows) == len(docs)
    for doc, (n_a, n_b, groups, links) in zip(docs[:60], _plain([d["text"] for d in docs[:60]]), strict=True):
        row = rows[doc["doc_id"]]
        assert (row["n_a"], row["n_b"], row["n_links"]) == (n_a, n_b, len(links))
        assert row["groups_sha256"] == (hashlib.sha256(groups.encode()).hexdigest() if n_a else "")
