"""Bucket choice against every possible choice, and batches within their budget."""

from collections import defaultdict
from itertools import combinations

import numpy as np

from glint.llm.packing import optimal_buckets, pack, packed_batches
from glint.llm.tokens import tokenizer_path


def _padding(tops, lengths, counts):
    return sum(c * (min(t for t in tops if t >= n) - n) for n, c in zip(lengths, counts, strict=True))


def test_buckets_are_optimal():
    rng = np.random.default_rng(2)
    for k in (1, 2, 3, 4):
        lengths = np.sort(rng.choice(np.arange(1, 60), 11, replace=False))
        counts = rng.integers(1, 50, 11)
        chosen = optimal_buckets(lengths, counts, lengths * counts, k)
        best = min(_padding((*c, lengths[-1]), lengths, counts) for c in combinations(lengths[:-1], k - 1))
        assert len(chosen) <= k and _padding(chosen, lengths, counts) == best
    assert optimal_buckets(np.array([]), np.array([]), np.array([]), 3) == []


def test_batches_hold_every_document_once(spark):
    rng = np.random.default_rng(4)
    rows = [(int(i), int(n)) for i, n in enumerate(np.exp(rng.normal(5, 1.5, 4000)).astype(int) + 1)] + [(7, 30), (7, 30), (None, 5), (9000, 300_000)]
    packed = pack(spark.createDataFrame(rows, "id long, n_tokens long"), buckets=6, batch_tokens=4096).collect()
    assert sorted((r[0] or -1, r[1]) for r in packed) == sorted((i or -1, n) for i, n in rows)
    batches = defaultdict(list)
    for r in packed:
        assert r["n_tokens"] <= r["bucket_tokens"]
        batches[r["batch_id"]].append(r["bucket_tokens"])
    assert all(len(set(b)) == 1 and (sum(b) <= 4096 or len(b) == 1) for b in batches.values())
    assert len({r["bucket_tokens"] for r in packed}) <= 6


def test_odd_texts_and_empty_table(spark):
    rows = [(1, None, 1), (2, "", 2), (3, "word " * 100_000, 3), (3, "a", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens long")
    got = packed_batches(docs, tokenizer_path())
    assert sorted((r[0], r[1]) for r in got.collect())[:2] == [(1, 1), (2, 1)] and got.count() == 4
    assert packed_batches(docs.limit(0), tokenizer_path()).collect() == []
