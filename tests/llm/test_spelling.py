"""Spelling variants against comparisons of all words."""

import random
import re
import zlib
from collections import Counter

import pytest

from glint.llm import spelling
from glint.llm.spelling import count_words, near_words, pairs_in_sorted_list, spelling_forms, spelling_variants


def _near(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _plain_forms(counts):
    out, forms = {}, {}
    for word, n in counts.items():
        near = [w for w in counts if _near(word, w)]
        top = min(near, key=lambda w: (-counts[w], w), default=None)
        forms[word] = top if top and counts[top] >= 5 * n else None
        out[word] = [n, len(near), counts[top] if forms[word] else None]
    for word in out:
        root = word
        while forms[root]:
            root = forms[root]
        out[word] = (forms[word], root, *out[word])
    return out


def test_sorted_scan_finds_all_pairs():
    rng = random.Random(2)
    for _ in range(300):
        words = sorted({"".join(rng.choice("abc"[:rng.choice([1, 2, 3])]) for _ in range(rng.randrange(7))) for _ in range(40)})
        expected = [(i, j) for i in range(len(words)) for j in range(i + 1, len(words)) if _near(words[i], words[j])]
        assert sorted(pairs_in_sorted_list(words)) == expected


@pytest.mark.parametrize("group_words", [100, 3])
def test_forms_equal_all_comparisons(spark, monkeypatch, group_words):
    monkeypatch.setattr(spelling, "GROUP_WORDS", group_words)  # a small limit splits the groups again and again
    rng = random.Random(group_words)
    words = {"".join(rng.choice("aeé") for _ in range(rng.randrange(6, 9))) for _ in range(250)} | {"e" * 3000, "e" * 3001}
    counts = {w: rng.choice([5, 5, 6, 30, 40, 200, 1500, 9000]) for w in words}
    got = spelling_forms(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert {r["word"]: tuple(r)[1:] for r in got} == _plain_forms(counts)


def test_words_are_counted_over_whole_texts(spark):
    rows = [(i, t, "x") for i, t in enumerate([None, "", "Élan vital, ÉLAN! shouldn't" * 40, "Misspelt misspelt\nseparate calendar necessary×÷ received believe " * 300, "one-line"] * 90)] + [(None, "without-number " * 5, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string")
    expected = Counter()
    for key, text, _ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            h = zlib.crc32(f"{'' if key is None else key}:{run}".encode())
            at = h % len(run)
            expected[run[:at] + run[at + 1:] if h % 199 == 0 else run] += 1
    expected = {w: n for w, n in expected.items() if len(w) >= 6 and n >= 5}
    assert len(expected) > 5
    assert {r["word"]: r["n"] for r in count_words(docs).collect()} == expected


def test_empty_table(spark):
    assert near_words(spark.createDataFrame([], "word string, n long")).collect() == []


def test_query_columns(spark, sf0001):
    variants = spelling_variants(spark, sf0001)
    assert variants.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    counts = {r["word"]: r["n"] for r in count_words(spark.read.parquet(f"{sf0001}/documents.parquet")).collect()}
    assert {r["word"]: r["n"] for r in variants.collect()} == counts
