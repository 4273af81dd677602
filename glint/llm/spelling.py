"""Spelling variants: words that differ by one character, each tied to a much more frequent form.

The words that can be near each other are gathered in groups, and a group is scanned in sorted order with a banded edit
matrix. The rows of the matrix that belong to the prefix shared with the word before are reused, and a whole range of
words is skipped once its shared prefix is more than one edit away.

Two near words share their first or their second half, so the halves are the keys of the groups. A group that is too
large for one task is split again by the halves of the part that its words do not share. In the end all words of a
group agree in all but a character or two, so no group can stay large.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glint.session import materialize
from glint.sources.tables import read_table

LETTERS = "[A-Za-z\\u00C0-\\u00FF]+"
MIN_LENGTH, MIN_COUNT = 6, 5
# A form is at least so many times as frequent as its variant.
FORM_RATIO = 5
# One in so many words of a document loses a character.
DROP_RATE = 199
# Groups with more words are split while their words still differ in more than a character or two.
GROUP_WORDS = 100
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def count_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", drop_rate: int = DROP_RATE,
                min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n): runs of letters, A-Z lower-cased, with their occurrences in all texts.

    To have misspelt words to work on, one in ``drop_rate`` pairs of document and word loses a character; which one
    depends only on the id and the word. NULL texts have no words; a NULL id counts as an empty one.
    """
    words = docs.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("id"),
                        F.explode(F.regexp_extract_all(F.translate(text_col, _UPPER, _LOWER), F.lit(LETTERS), F.lit(0))).alias("run"))
    h = F.crc32(F.concat("id", F.lit(":"), "run").cast("binary"))
    at = (h % F.length("run")).cast("int")
    word = F.when(h % drop_rate == 0, F.concat(F.col("run").substr(F.lit(1), at), F.col("run").substr(at + 2, F.length("run")))).otherwise(F.col("run"))
    return (words.select(word.alias("word")).filter(F.length("word") >= min_length)
            .groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= min_count))


def pairs_in_sorted_list(words: list[str]) -> list[tuple[int, int]]:
    """The places (i < j) of all words of a sorted list of distinct words that differ by exactly one edit."""
    shared = [0] * (len(words) + 1)
    for j in range(1, len(words)):
        a, b, k = words[j - 1], words[j], 0
        while k < len(a) and k < len(b) and a[k] == b[k]:
            k += 1
        shared[j] = k
    found = []
    for i, word in enumerate(words):
        length = len(word)
        # rows[k]: edits from word[:k-1], word[:k] and word[:k+1] to the first k characters of the other word.
        rows, j = [(2, 0, 1)], i + 1
        known = shared[j]  # rows that hold for the next word
        for k in range(known):
            rows.append((1, 0, 1 if k + 2 <= length else 2))
        while j < len(words):
            other = words[j]
            del rows[known + 1:]
            low, same, high = rows[-1]
            for k in range(known, len(other)):
                letter = other[k]
                # The cells of the new row: word[:k], word[:k+1] and word[:k+2].
                new_low = min(low + (k == 0 or k > length or word[k - 1] != letter), same + 1)
                new_same = min(same + (k >= length or word[k] != letter), new_low + 1, high + 1)
                new_high = min(high + (k + 1 >= length or word[k + 1] != letter), new_same + 1)
                low, same, high = new_low, new_same if k < length else 2, new_high if k + 1 < length else 2
                if low > 1 and same > 1 and high > 1:
                    break
                rows.append((low, same, high))
            else:
                k = len(other)
                if abs(length - k) <= 1 and rows[k][length - k + 1] <= 1:
                    found.append((i, j))
            # Words that share the prefix at which the matrix went beyond one edit are passed over.
            dead, j = len(rows), j + 1
            known = shared[j]
            while known >= dead:
                j += 1
                known = shared[j]
    return found


_KEY = ["length", "head", "tail", "head_length", "tail_length"]


def _with_halves(words: DataFrame, length: Column, head: Column, tail: Column) -> DataFrame:
    """Each word twice: keyed by its first ``head`` letters and the tail so far, and by its last ``tail`` letters."""
    was_head, was_tail = (F.col(c) if c in words.columns else F.lit(0) for c in ("head_length", "tail_length"))
    keys = [F.struct(length.alias("length"), h.cast("int").alias("head_length"), t.cast("int").alias("tail_length"))
            for h, t in ((head, was_tail), (was_head, tail))]
    keyed = words.select("word", "n", F.inline(F.array(*keys)))
    return keyed.select("*", F.left("word", F.col("head_length")).alias("head"), F.right("word", F.col("tail_length")).alias("tail"))


def _groups(words: DataFrame) -> DataFrame:
    """(members): sorted groups of words, at least one of which holds any two near words."""
    spark = words.sparkSession
    own = F.length("word")
    # The shorter of two near words has the length of this word or one less.
    lengths = words.select("word", "n", F.explode(F.array(own, own - 1)).alias("length")).filter(F.col("length") >= MIN_LENGTH)
    length, half = F.col("length"), F.floor(F.col("length") / 2)
    open_groups, closed = _with_halves(lengths, length, half, length - half), []
    while True:
        rest = length - F.col("head_length") - F.col("tail_length")
        large = open_groups.groupBy(_KEY).count().filter((F.col("count") > GROUP_WORDS) & (rest > 1)).select(_KEY)
        large = materialize(large, spark, "large-word-groups")
        if large.isEmpty():
            break
        closed.append(open_groups.join(large, _KEY, "left_anti"))
        half = F.floor(rest / 2)
        open_groups = _with_halves(open_groups.join(large, _KEY, "left_semi"), length, F.col("head_length") + half,
                                   F.col("tail_length") + rest - half)
    for group in closed:
        open_groups = open_groups.unionByName(group)
    members = F.sort_array(F.collect_set(F.struct("word", "n"))).alias("members")
    return open_groups.groupBy(_KEY).agg(members).filter(F.size("members") > 1).select("members")


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): all pairs of words that differ by one inserted, deleted or replaced character, both ways.

    ``words`` holds distinct words of at least ``MIN_LENGTH`` characters and their counts n.
    """
    def scan(batches):
        for batch in batches:
            out = []
            for members in batch["members"]:
                names = [m["word"] for m in members]
                for i, j in pairs_in_sorted_list(names):
                    out += (names[i], names[j], members[j]["n"]), (names[j], names[i], members[i]["n"])
            yield pd.DataFrame(out, columns=["word", "near", "near_n"])

    return _groups(words).mapInPandas(scan, "word string, near string, near_n long").distinct()


def spelling_forms(words: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for distinct words with counts n.

    ``form`` is the most frequent near word (the smallest of equals) if it is at least ``FORM_RATIO`` times as
    frequent as the word, else NULL. ``root`` is the end of the chain of forms.
    """
    spark = words.sparkSession
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("top"))
    top_n = -F.col("top.col1")
    is_form = top_n >= F.col("n") * FORM_RATIO
    found = words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("top.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(is_form, top_n).alias("form_n"))
    found = materialize(found, spark, "spelling-forms")
    # Counts grow by the ratio with every form, which bounds the chains; each round doubles the steps taken.
    most = found.agg(F.max("n")).first()[0] or 1
    links = found.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(2.0, math.log(most, FORM_RATIO))))):
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        links = links.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root"))
    return found.join(links, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the spellings of all frequent words of the documents, some of them misspelt on purpose."""
    return spelling_forms(materialize(count_words(read_table(spark, data_dir, "documents")), spark, "word-counts"))
