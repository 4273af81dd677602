"""Licence scan with a positional index of rare words.

Licence notices are short templates. Each template has a key phrase that every match must hold, and the phrase's
rarest words, by document frequency over all scanned texts, are its entries in the index. A text looks up only
those words. Every entry proposes where the template would begin; places on which the entries agree are checked
for the whole key phrase, and scored by how much of the template stands around it.

The templates are a fixed, short list, so the index is part of the query's expressions and no text is moved.
Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glint.llm.quality_rules import _let
from glint.sources.tables import read_table


@dataclass(frozen=True)
class Template:
    label: str
    text: str
    key: str
    base: bool = False


# Base phrases, then opening words of common notices. A key stands in its text.
TEMPLATES = (
    Template("mit", "mit license", "mit license", base=True),
    Template("apache", "apache license", "apache license", base=True),
    Template("gpl", "general public license", "general public license", base=True),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted free of charge"),
    Template("apache", "licensed under the apache license version 2 0", "apache license version 2 0"),
    Template("gpl", "licensed under the gnu general public license version 3", "gnu general public license"),
    Template("lgpl", "gnu lesser general public license", "gnu lesser general public license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use in source and binary forms"),
    Template("mpl", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Template("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Template("cc-by", "licensed under cc by 4 0", "cc by 4 0"),
    Template("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Template("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
)
ENTRIES_PER_KEY = 2
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"


def _pieces(text_col: str) -> Column:
    """Words of the text, with an empty piece before or after them where the text begins or ends with none."""
    return F.split(F.translate(F.coalesce(F.col(text_col), F.lit("")), _UPPER, _LOWER), _BETWEEN)


def _strings(values) -> Column:
    return F.array(*[F.lit(v) for v in values])


def document_frequencies(docs: DataFrame, text_col: str, words: list[str]) -> dict[str, int]:
    """In how many texts each of ``words`` occurs."""
    found = docs.select(F.explode(F.array_intersect(_strings(words), _pieces(text_col))).alias("word"))
    return {r[0]: r[1] for r in found.groupBy("word").count().collect()}


def _index(templates, frequencies: dict[str, int]) -> dict[str, list[tuple[int, int]]]:
    """For each entry word: (template, place of the word in it) of every key that it is rarest in."""
    index: dict[str, list[tuple[int, int]]] = {}
    for number, template in enumerate(templates):
        words, key = template.text.split(), template.key.split()
        start = next(i for i in range(len(words)) if words[i:i + len(key)] == key)
        places = sorted(range(len(key)), key=lambda i: (frequencies.get(key[i], 0), key[i], i))[:ENTRIES_PER_KEY]
        for place in places:
            index.setdefault(key[place], []).append((number, start + place))
    return index


def scan(docs: DataFrame, text_col: str = "text", templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """Each row as struct ``doc``, with ``n_words`` and ``matches``: (template number, first word, share of the
    template in place) of every verified place.

    Words are runs of ASCII letters and digits and of all other characters beyond ASCII, with A-Z lower-cased.
    NULL and empty texts have no words. A template may begin before the text does; its key phrase may not.
    """
    keys = sorted({w for t in templates for w in t.key.split()})
    index = _index(templates, document_frequencies(docs, text_col, keys))
    place = "struct<template:int,place:int>"
    postings = F.create_map(*[c for word, entries in sorted(index.items()) for c in (
        F.lit(word), F.array(*[F.struct(F.lit(t).alias("template"), F.lit(p).alias("place")) for t, p in entries]).cast(f"array<{place}>"))])
    texts = F.array(*[_strings(t.text.split()) for t in templates])
    phrases = F.array(*[_strings(t.key.split()) for t in templates])
    shifts = [next(i for i in range(len(t.text.split())) if t.text.split()[i:i + len(t.key.split())] == t.key.split()) for t in templates]
    needed = F.array(*[F.lit(min(ENTRIES_PER_KEY, len(t.key.split()))) for t in templates])
    starts_of_keys = F.array(*[F.lit(s) for s in shifts])

    def find(w: Column) -> Column:
        spots = F.filter(F.sequence(F.lit(0), F.size(w) - 1), lambda i: F.get(w, i).isin(sorted(index)))
        proposed = F.flatten(F.transform(spots, lambda i: F.transform(F.element_at(postings, F.get(w, i)), lambda p: F.struct(
            p["template"].alias("template"), (i - p["place"]).alias("start")))))

        def agreed(c: Column) -> Column:
            """The first of each run of equal proposals that is long enough."""
            return F.filter(c, lambda x, k: F.coalesce(F.get(c, k - 1) != x, F.lit(True)) & F.coalesce(
                F.get(c, k + F.get(needed, x["template"]) - 1) == x, F.lit(False)))

        def verified(c: Column) -> Column:
            def key_stands(x: Column) -> Column:
                first = x["start"] + F.get(starts_of_keys, x["template"])
                return (first >= 0) & F.forall(F.transform(F.get(phrases, x["template"]), lambda word, k: F.coalesce(
                    F.get(w, first + k) == word, F.lit(False))), lambda ok: ok)

            def share(x: Column) -> Column:
                words = F.get(texts, x["template"])
                there = F.filter(words, lambda word, k: F.coalesce(F.get(w, x["start"] + k) == word, F.lit(False)))
                return F.size(there) / F.size(words)

            return F.transform(F.filter(c, key_stands), lambda x: F.struct(
                x["template"].alias("template"), (x["start"] + F.get(starts_of_keys, x["template"])).alias("first"), share(x).alias("share")))

        return _let(F.sort_array(proposed), lambda c: _let(agreed(c), verified))

    def result(w: Column) -> Column:
        lead = (F.get(w, F.lit(0)) == "").cast("int")
        trail = ((F.size(w) > 1) & (F.element_at(w, -1) == "")).cast("int")
        return F.struct((F.size(w) - lead - trail).cast("long").alias("n_words"), F.transform(find(w), lambda m: F.struct(
            m["template"].alias("template"), (m["first"] - lead).cast("long").alias("first"), m["share"].alias("share"))).alias("matches"))

    found = docs.select(F.struct("*").alias("doc"), _let(_pieces(text_col), result).alias("r"))
    return found.select("doc", "r.n_words", "r.matches")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of every document, with the places of the base phrases."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _strings([t.label for t in TEMPLATES])
    base = F.array(*[F.lit(i) for i, t in enumerate(TEMPLATES) if t.base])
    found = scan(docs).select("doc.doc_id", "n_words", "matches",
                              F.filter("matches", lambda m: F.array_contains(base, m["template"])).alias("own"))

    def joined(matches: str) -> Column:
        return F.concat_ws(",", F.array_sort(F.array_distinct(F.transform(matches, lambda m: F.get(labels, m["template"])))))

    return found.select("doc_id", "n_words", F.size("own").cast("long").alias("n_base"),
                        F.array_min(F.transform("own", lambda m: m["first"])).alias("first_word"),
                        F.array_max(F.transform("own", lambda m: m["first"])).alias("last_word"),
                        joined("own").alias("base_labels"), joined("matches").alias("labels"),
                        F.coalesce(F.array_max(F.transform("matches", lambda m: m["share"])), F.lit(0.0)).alias("score"))
