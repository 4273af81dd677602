"""Near-copy groups against a comparison of all pairs of sets."""

import random

from glint.llm.shingle_join import choose_boundary, near_copy_groups, required_overlap


def _sets(texts, width=5):
    out = []
    for text in texts:
        folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = [w for w in __import__("re").split("[ \t-\r]+", folded) if w]
        out.append({tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    return out


def _groups(rows):
    ids, sets = [r[0] for r in rows], _sets([r[1] for r in rows])
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if sets[i] and 100 * both >= 80 * len(sets[i] | sets[j]):
                root[find(i)] = find(j)
    smallest = {}
    for i, key in enumerate(ids):
        smallest[find(i)] = min(key, smallest.get(find(i), key))
    return sorted((key, len(sets[i]), smallest[find(i)]) for i, key in enumerate(ids))


def _edited(rng, words, edits, vocabulary):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = rng.choice(vocabulary)
    return " ".join(words)


def test_groups_equal_the_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(60)] + ["É", "ß", "x'y", "the"]
    rows = []
    for length in [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 15, 17, 20, 24, 30, 60, 150, 400]:
        base = [rng.choice(vocabulary) for _ in range(length)]
        for edits in [0, 0, 1, 1, 1, 2, 2, 3, 5]:
            extra = [rng.choice(vocabulary) for _ in range(rng.choice([0, 0, 1, 2]))]
            rows.append(_edited(rng, base, edits if length > 4 else edits % 2, vocabulary) + " " + " ".join(extra))
    rows += ["", None, " \t\n ", "THE  the the", "the the the", "a" * 200_000]
    rng.shuffle(rows)
    rows = [(i * 3 + 1, text) for i, text in enumerate(rows)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert sorted(tuple(r) for r in near_copy_groups(df).collect()) == _groups(rows)


def test_empty_table_and_clashing_columns(spark):
    rows = [(1, "a b c d e f", 3, 4), (2, "a b c d e f", None, 5), (None, "a b", 1, 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n int, node long")
    assert sorted(map(tuple, near_copy_groups(df).collect())) == [(1, 2, 1), (2, 2, 1)]
    assert near_copy_groups(df.limit(0)).collect() == []


def test_boundary_follows_cost():
    assert choose_boundary({}, 80) == 0
    assert choose_boundary({3: 1000, 5: 1000}, 80) >= 5
    assert required_overlap(9, 9, 80) == 8 and required_overlap(10, 8, 80) == 8
