"""Alignment of the tokens of two tokenizers, by pointer jumping over overlapping byte ranges.

Each token points to the token of the other tokenizer that overlaps it and reaches farthest to the right. Doubling
the pointers leads every token to the last one of its group, the smallest run of bytes on whose end both tokenizers
agree. Overlapping tokens are linked, and the corpus-wide number of links of two ids tells how well they correspond.

Neither tokenizer merges across a space after another character. So a text is cut there, each distinct piece of a
batch is aligned once, and its result is reused wherever the piece occurs.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glint.llm.shingles import slices
from glint.session import materialize
from glint.sources.tables import read_table

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
# Up to so many id pairs are sent to every worker (16 bytes each); beyond that, counts are joined by a shuffle.
SENT_PAIRS = 4_000_000
# Texts in which a space stands beside other white space, or at an end, are one piece.
_WHOLE = r"^ | $|[\s\v\x{1c}-\x{1f}\x{85}\p{Z}] | [\s\v\x{1c}-\x{1f}\x{85}\p{Z}]"
_SLICE_BYTES = 2 << 20
_ROWS = 500  # rows of a result batch
_ID_SPACE = 1 << 32


def _letters_of_bytes() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte: itself if it is printable, else one from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass
class Aligned:
    """Alignments of pieces of text, one after the other."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    groups: pa.Array  # "a1,a2|b1;a3|b2,b3" per piece; NULL where the tokens do not spell the piece
    pairs: np.ndarray  # linked ids as a * 2^32 + b
    n_links: np.ndarray


class Aligner:
    def __init__(self, byte_file: str, piece_file: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.a = Tokenizer.from_file(byte_file)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=piece_file)
        letters = _letters_of_bytes()
        names = {i: t for t, i in self.a.get_vocab(with_added_tokens=False).items()}
        self.a_bytes = [bytes(letters[c] for c in names.get(i, "")) for i in range(max(names) + 1)]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in ((i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size()))]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in table]) for table in (self.a_bytes, self.b_bytes))

    def align(self, pieces: list[str]) -> Aligned:
        """Align the tokens of a space and each piece."""
        a = [e.ids for at in range(0, len(pieces), 10_000)
             for e in self.a.encode_batch_fast([" " + p for p in pieces[at:at + 10_000]], add_special_tokens=False)]
        b = self.b.encode(pieces, num_threads=1)
        a_bytes, b_bytes = self.a_bytes.__getitem__, self.b_bytes.__getitem__
        sound = np.zeros(len(pieces), bool)
        for i, piece in enumerate(pieces):
            text = b" " + piece.encode()
            sound[i] = b"".join(map(a_bytes, a[i])) == text == b"".join(map(b_bytes, b[i]))
            if not sound[i]:
                a[i] = b[i] = ()
        n_a, n_b = (np.fromiter(map(len, ids), np.int64, len(ids)) for ids in (a, b))
        a, b = (np.fromiter((i for ids in all_ids for i in ids), np.int64, int(n.sum())) for all_ids, n in ((a, n_a), (b, n_b)))
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        last = last_of_group(a_ends, b_ends)
        is_last = last[:len(a)] == np.arange(len(a))
        first = np.searchsorted(b_ends, a_ends - self.a_sizes[a], side="right")
        links = np.searchsorted(b_ends, a_ends) + 1 - first  # the B tokens that overlap an A token are neighbours
        link_of = np.repeat(np.arange(len(a)), links)
        partner = np.arange(len(link_of)) - np.repeat(np.cumsum(links) - links - first, links)
        n_groups = _sums(is_last, n_a)
        sides = [_joined(ids, np.bincount(group, minlength=int(is_last.sum())), ",")
                 for ids, group in ((a, np.cumsum(is_last) - is_last), (b, np.cumsum(is_last)[last[len(a):]] - 1))]
        texts = pc.binary_join_element_wise(*sides, pa.scalar("|", pa.large_string()))
        groups = pc.if_else(pa.array(sound), _joined(texts, n_groups, ";"), None)
        return Aligned(n_a, n_b, n_groups, groups, a[link_of] * _ID_SPACE + b[partner], _sums(links, n_a))


def last_of_group(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """For all A tokens, then all B tokens, the A token that ends their group. Both sequences cover the same bytes."""
    over_a = np.searchsorted(b_ends, a_ends)
    successor = np.concatenate([np.where(b_ends[over_a] > a_ends, len(a_ends) + over_a, np.arange(len(a_ends))),
                                np.searchsorted(a_ends, b_ends)]) if len(a_ends) else np.zeros(0, np.int64)
    while True:
        farther = successor[successor]
        if np.array_equal(farther, successor):
            return successor
        successor = farther


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums over consecutive runs of the given sizes."""
    total, ends = np.concatenate([[0], np.cumsum(values)]), np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


def _joined(values, sizes: np.ndarray, mark: str) -> pa.Array:
    """Consecutive runs of values as texts."""
    texts = pa.array(values).cast(pa.large_string())
    return pc.binary_join(pa.LargeListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64), texts),
                          pa.scalar(mark, pa.large_string()))


@lru_cache(maxsize=1)
def _aligner(byte_file: str, piece_file: str) -> Aligner:
    return Aligner(byte_file, piece_file)


def _aligned_texts(texts: pa.Array, aligner: Aligner):
    """Aligned rows of a string array as batches (n_a, n_b, n_groups, groups, links)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    whole = pc.match_substring_regex(texts, _WHOLE)
    pieces = pc.split_pattern(pc.if_else(whole, "", texts), " ")
    coded = pieces.flatten().dictionary_encode()
    rows, sizes = coded.indices.to_numpy().astype(np.int64), np.diff(pieces.offsets.to_numpy())
    others = texts.filter(whole).to_pylist()
    rows[(np.cumsum(sizes) - sizes)[whole.to_numpy(zero_copy_only=False)]] = len(coded.dictionary) + np.arange(len(others))
    found = aligner.align(coded.dictionary.to_pylist() + others)
    missing = found.groups.is_null().to_numpy(zero_copy_only=False)
    sound = _sums(missing[rows], sizes) == 0
    rows, sizes = rows[np.repeat(sound, sizes)], sizes * sound
    links = pa.LargeListArray.from_arrays(np.concatenate([[0], np.cumsum(found.n_links)]), found.pairs)
    stops = np.concatenate([[0], np.cumsum(sizes)])
    for first in range(0, len(texts), _ROWS):
        ends = stops[first:first + _ROWS + 1]
        some, ends = rows[ends[0]:ends[-1]], ends - ends[0]
        own, parts = links.take(pa.array(some)), found.groups.take(pa.array(some))
        yield first, [*(_sums(n[some], np.diff(ends)) for n in (found.n_a, found.n_b, found.n_groups)),
                      pc.binary_join(pa.LargeListArray.from_arrays(ends, parts), pa.scalar(";", pa.large_string())).cast(pa.string()),
                      pa.ListArray.from_arrays(own.offsets.to_numpy()[ends].astype(np.int32), own.flatten())]


_COLUMNS = ("n_a long", "n_b long", "n_groups long", "groups string", "links array<long>")


def align_documents(docs: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: its id, token counts, aligned groups as "a1,a2|b1;a3|b2,b3", and one link per overlapping pair.

    A link is ``a * 2^32 + b``. The tokens are those of a space and the text, without special tokens. NULL and empty
    texts, and texts that the tokens do not spell exactly, have no tokens. Rows may repeat; other columns are left out.
    """
    def run(batches):
        aligner = _aligner(byte_file, piece_file)
        for batch in batches:
            for first, texts in slices(batch.column(1), _SLICE_BYTES):
                for start, columns in _aligned_texts(texts, aligner):
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(first + start, len(columns[0])), *columns],
                                                     names=[id_col, *(c.split()[0] for c in _COLUMNS)])

    rows = docs.select(F.col(id_col), F.col(text_col).alias(f"{id_col}_text"))
    return rows.mapInArrow(run, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, " + ", ".join(_COLUMNS))


def count_links(aligned: DataFrame) -> DataFrame:
    """(link, n, is_best): how often each pair of ids is linked, and whether no other partner of its B id has more."""
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n"))
    b = (F.col("link") % _ID_SPACE).alias("b")
    best = counts.groupBy(b).agg(F.max("n").alias("most"))
    return counts.withColumn("b", b).join(best, "b").select("link", "n", (F.col("n") == F.col("most")).alias("is_best"))


def rate_links(aligned: DataFrame, counts: DataFrame, id_col: str = "doc_id", sent_pairs: int = SENT_PAIRS) -> DataFrame:
    """Replace ``links`` by their number, the number of best ones, and the sum of their counts.

    Ids must be unique if there are more than ``sent_pairs`` pairs; the counts then reach the links by a shuffle.
    """
    others = [c for c in aligned.columns if c != "links"]
    if counts.count() > sent_pairs:
        sums = (aligned.select(id_col, F.explode("links").alias("link")).groupBy(id_col, "link").agg(F.count("*").alias("k"))
                .join(counts, "link").groupBy(id_col)
                .agg(F.sum(F.when(F.col("is_best"), F.col("k")).otherwise(0)).alias("n_best"), F.sum(F.col("k") * F.col("n")).alias("count_sum")))
        return aligned.join(sums, id_col, "left").select(*others, F.size("links").cast("long").alias("n_links"),
                                                         *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("n_best", "count_sum")])
    table = counts.toArrow().sort_by("link")
    sent = aligned.sparkSession.sparkContext.broadcast([table[c].to_numpy() for c in ("link", "n", "is_best")])

    def run(batches):
        links, n, best = sent.value
        for batch in batches:
            for first in range(0, batch.num_rows, _ROWS):
                some = batch.slice(first, _ROWS)
                own = some.column("links")
                at, sizes = np.searchsorted(links, own.flatten().to_numpy()), np.diff(own.offsets.to_numpy())
                yield pa.RecordBatch.from_arrays([*(some.column(c) for c in others), sizes.astype(np.int64), _sums(best[at], sizes),
                                                  _sums(n[at], sizes)], names=[*others, "n_links", "n_best", "count_sum"])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.schema if f.name != "links")
    return aligned.mapInArrow(run, f"{kept}, n_links long, n_best long, count_sum long")


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the tokens of every document, and rate its links by how often they occur in all documents."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in (BYTE_FILE, PIECE_FILE)]
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    aligned = align_documents(read_table(spark, data_dir, "documents"), *files)
    aligned = materialize(aligned.select("doc_id", "n_a", "n_b", "n_groups", digest, "links"), spark, "token-alignment")
    return (rate_links(aligned, materialize(count_links(aligned), spark, "token-links"))
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))
