"""Compressed token-id files: a context-mixing range coder over self-contained blocks.

A dataset of blocks is written with Spark, one row per block: the ids of whole documents in ascending document
order, their lengths, and a checksum. The coder starts anew in every block, so blocks are read in parallel.

For each id the coder mixes three predictions into one distribution: the id that last followed the same two
ids (order 2), the id that last followed the same id (order 1), and the frequencies of ids so far (order 0).
How much weight the first two get depends on how often predictions of their age came true so far in the block.
The distribution drives a range coder.

A block is cut into lanes that advance together, one id each per step, so that numpy codes thousands of ids per
call. Lanes share what the model learns and have a byte stream each.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glint.llm.shingles import slices
from glint.llm.tokens import encode, tokenizer_path
from glint.session import job_dir
from glint.sources.tables import read_table

END_ID = 2
VOCABULARY = 50_257
BLOCK_IDS = 1 << 21
MAX_LANES = 4096
# A lane has at least so many ids, unless its block is shorter.
LANE_IDS = 256
_REFRESH = 16  # steps between updates of the order-0 frequencies
_CONTEXT_BITS = 20
_LITERAL_BITS = 20
_TOTAL_BITS = 28
_AGES = 4
_U = np.uint64
_LOW_WORD = _U(0xFFFFFFFF)
_SMALL = _U(1 << 40)


class _Model:
    """What both directions know before each step; ``update`` tells it the ids of the step."""

    def __init__(self, lanes: int, vocabulary: int):
        self.vocabulary = vocabulary
        self.last = np.zeros(lanes, np.int64)
        self.slot = np.zeros(lanes, np.int64)
        # Each entry packs a predicted id and its age, the number of times in a row that it was right.
        self.after_one = np.zeros(vocabulary, np.int64)
        self.after_two = np.zeros(1 << _CONTEXT_BITS, np.int64)
        self.hits = np.ones((2, _AGES))
        self.tries = np.full((2, _AGES), 4.0)
        self.counts = np.zeros(vocabulary, np.int64)
        self.steps = 0

    def predict(self):
        """(order-2 ids, order-1 ids, end of their intervals); the rest of the total is order 0."""
        if self.steps % _REFRESH == 0 and (self.steps < 16 * _REFRESH or self.steps % (8 * _REFRESH) == 0):
            weights = np.cumsum(self.counts * 64 + 1)
            free = (1 << _LITERAL_BITS) - self.vocabulary
            self.ends = np.concatenate([[0], weights * free // weights[-1] + np.arange(1, self.vocabulary + 1)])
            self.ids_at = None
            share = np.minimum(self.hits / self.tries, 0.93)  # every other id keeps an interval
            first = (share[0] * (1 << _TOTAL_BITS) * 0.96).astype(np.int64) + 1
            rest = ((1 << _TOTAL_BITS) - first) * 0.96
            self.first_share, self.second_share = first, (rest[:, None] * share[1][None, :]).astype(np.int64).ravel() + 1
        self.two, self.one = self.after_two[self.slot], self.after_one[self.last]
        self.age_two, self.age_one = self.two & (_AGES - 1), self.one & (_AGES - 1)
        a = self.first_share[self.age_two]
        return self.two // _AGES, self.one // _AGES, a, a + self.second_share[self.age_two * _AGES + self.age_one]

    def find(self, at: np.ndarray) -> np.ndarray:
        """The ids whose order-0 intervals hold the places ``at``."""
        if self.ids_at is None:
            self.ids_at = np.repeat(np.arange(self.vocabulary, dtype=np.int32), np.diff(self.ends))
        return self.ids_at[np.minimum(at, (1 << _LITERAL_BITS) - 1)].astype(np.int64)

    def update(self, ids: np.ndarray) -> None:
        right_two, right_one = self.two // _AGES == ids, self.one // _AGES == ids
        self.tries[0] += np.bincount(self.age_two, minlength=_AGES)
        self.hits[0] += np.bincount(self.age_two[right_two], minlength=_AGES)
        missed = ~right_two
        self.tries[1] += np.bincount(self.age_one[missed], minlength=_AGES)
        self.hits[1] += np.bincount(self.age_one[missed & right_one], minlength=_AGES)
        self.after_two[self.slot] = ids * _AGES + np.where(right_two, np.minimum(self.age_two + 1, _AGES - 1), 0)
        self.after_one[self.last] = ids * _AGES + np.where(right_one, np.minimum(self.age_one + 1, _AGES - 1), 0)
        self.slot = (self.last * 0x9E3779B1 + ids * 0x85EBCA77) >> 7 & ((1 << _CONTEXT_BITS) - 1)
        self.last = ids
        self.counts += np.bincount(ids, minlength=self.vocabulary) if self.steps % 4 == 0 else 0
        self.steps += 1


def _ready(low: np.ndarray, width: np.ndarray) -> np.ndarray:
    """Lanes whose leading word is settled, after cutting intervals that are too small to go on.

    An interval runs from ``low`` to ``low + width``, both included.
    """
    settled = (low ^ (low + width)) <= _LOW_WORD
    small = np.flatnonzero((width < _SMALL) & ~settled)
    if len(small):
        width[small] = np.minimum(width[small], _LOW_WORD - (low[small] & _LOW_WORD))
        settled[small] = True
    return np.flatnonzero(settled)


def compress(ids: np.ndarray, vocabulary: int = VOCABULARY) -> bytes:
    """Code ids below ``vocabulary``; ``expand`` gives them back."""
    n = len(ids)
    lanes = int(np.clip(n // LANE_IDS, 1, MAX_LANES))
    steps = -(-n // lanes)
    table = np.zeros(lanes * steps, np.int64)
    table[:n] = ids
    table = np.ascontiguousarray(table.reshape(lanes, steps).T)
    model = _Model(lanes, vocabulary)
    low, width = np.zeros(lanes, _U), np.full(lanes, ~_U(0))
    out_lanes, out_words = [], []
    for row in table:
        two, one, a, b = model.predict()
        rest = (1 << _TOTAL_BITS) - b
        begin = b + (model.ends[row] * rest >> _LITERAL_BITS)
        end = b + (model.ends[row + 1] * rest >> _LITERAL_BITS)
        hit = one == row
        begin, end = np.where(hit, a, begin), np.where(hit, b, end)
        hit = two == row
        begin, end = np.where(hit, 0, begin), np.where(hit, a, end)
        unit = width >> _U(_TOTAL_BITS)
        low = low + unit * begin.astype(_U)
        width = unit * (end - begin).astype(_U) - _U(1)
        ready = _ready(low, width)
        while len(ready):
            own_low, own_width = low[ready], width[ready]
            out_lanes.append(ready)
            out_words.append((own_low >> _U(32)).astype(np.uint32))
            own_low, own_width = own_low << _U(32), own_width << _U(32) | _LOW_WORD
            more = _ready(own_low, own_width)
            low[ready], width[ready] = own_low, own_width
            ready = ready[more]
        model.update(row)
    for _ in range(2):
        out_lanes.append(np.arange(lanes))
        out_words.append((low >> _U(32)).astype(np.uint32))
        low = low << _U(32)
    which, words = np.concatenate(out_lanes), np.concatenate(out_words)
    sizes = np.bincount(which, minlength=lanes).astype("<u4")
    return (np.array([n, lanes], "<u8").tobytes() + sizes.tobytes()
            + words[np.argsort(which, kind="stable")].astype("<u4").tobytes())


def expand(data: bytes, vocabulary: int = VOCABULARY) -> np.ndarray:
    """The ids that ``compress`` coded."""
    n, lanes = (int(v) for v in np.frombuffer(data, "<u8", 2))
    sizes = np.frombuffer(data, "<u4", lanes, 16).astype(np.int64)
    words = np.append(np.frombuffer(data, "<u4", offset=16 + 4 * lanes).astype(_U), _U(0))
    place = np.cumsum(sizes) - sizes
    code = words[place] << _U(32) | words[place + 1]
    place = place + 2
    steps = -(-n // lanes)
    table = np.zeros((steps, lanes), np.int64)
    model = _Model(lanes, vocabulary)
    low, width = np.zeros(lanes, _U), np.full(lanes, ~_U(0))
    for row in table:
        two, one, a, b = model.predict()
        rest = (1 << _TOTAL_BITS) - b
        unit = width >> _U(_TOTAL_BITS)
        at = np.minimum((code - low) // unit, _U((1 << _TOTAL_BITS) - 1)).astype(np.int64)
        literal = model.find(((np.maximum(at - b, 0) + 1 << _LITERAL_BITS) - 1) // rest)
        begin = b + (model.ends[literal] * rest >> _LITERAL_BITS)
        end = b + (model.ends[literal + 1] * rest >> _LITERAL_BITS)
        hit = at < b
        ids, begin, end = np.where(hit, one, literal), np.where(hit, a, begin), np.where(hit, b, end)
        hit = at < a
        row[:], begin, end = np.where(hit, two, ids), np.where(hit, 0, begin), np.where(hit, a, end)
        low = low + unit * begin.astype(_U)
        width = unit * (end - begin).astype(_U) - _U(1)
        ready = _ready(low, width)
        while len(ready):
            own_low, own_width = low[ready] << _U(32), width[ready] << _U(32) | _LOW_WORD
            code[ready] = code[ready] << _U(32) | words[np.minimum(place[ready], len(words) - 1)]
            place[ready] += 1
            more = _ready(own_low, own_width)
            low[ready], width[ready] = own_low, own_width
            ready = ready[more]
        model.update(row)
    return table.T.reshape(-1)[:n].astype(np.uint32)


_BLOCK = "part int, part_start long, doc_ids array<long>, lengths array<long>, checksum long, data binary"


def write_token_files(docs: DataFrame, out_dir: str, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                      partitions: int | None = None) -> None:
    """Encode all texts and write them to ``out_dir`` as blocks, in ascending order of ids.

    Each document ends with ``END_ID``. NULL and empty texts hold only that id. Rows that share an id follow
    each other; rows without an id come first. A block holds whole documents.
    """
    spark = docs.sparkSession
    n = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)

    def blocks(batches):
        part, start = TaskContext.get().partitionId(), 0
        names, lengths, ids, held = [], [], [], 0

        def block():
            nonlocal start, names, lengths, ids, held
            values = np.concatenate(ids)
            row = pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "part_start": pa.array([start], pa.int64()),
                "doc_ids": pa.array([names], pa.list_(pa.int64())), "lengths": pa.array([np.concatenate(lengths)], pa.list_(pa.int64())),
                "checksum": pa.array([zlib.crc32(values.astype("<u4").tobytes())], pa.int64()), "data": pa.array([compress(values)], pa.binary())})
            start, names, lengths, ids, held = start + held, [], [], [], 0
            return row

        for batch in batches:
            for first, texts in slices(batch.column(1), 4 << 20):
                values, counts = encode(texts, tokenizer_file, END_ID)
                names += batch.column(0).slice(first, len(texts)).to_pylist()
                lengths.append(counts)
                ids.append(values)
                held += len(values)
                if held >= BLOCK_IDS:
                    yield block()
        if names:
            yield block()

    (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
     .repartitionByRange(n, "id").sortWithinPartitions("id").mapInArrow(blocks, _BLOCK).write.parquet(out_dir))


def read_token_files(spark: SparkSession, path: str, reader, schema: str) -> DataFrame:
    """Decode all blocks under ``path`` and map each with ``reader(doc_ids, starts, lengths, ids)``.

    ``reader`` returns the columns of ``schema`` as a dict. A block whose ids do not match its checksum stops
    the job.
    """
    blocks = spark.read.parquet(path)
    # One total per written partition reaches the driver.
    totals = {r[0]: r[1] for r in blocks.groupBy("part").agg(
        F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x))).collect()}
    offsets, so_far = {}, 0
    for part in sorted(totals):
        offsets[part] = so_far
        so_far += totals[part]

    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = expand(row["data"])
                if zlib.crc32(ids.astype("<u4").tobytes()) != row["checksum"]:
                    raise ValueError(f"damaged block in part {row['part']} at id {row['part_start']}")
                lengths = np.array(row["lengths"], np.int64)
                starts = np.cumsum(lengths) - lengths
                yield pa.RecordBatch.from_pydict(reader(row["doc_ids"], starts + row["part_start"] + offsets[row["part"]], lengths, ids))

    return blocks.mapInArrow(read, schema)


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and return each document's place and checksum."""
    out = job_dir(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), out, tokenizer_path())

    def digest(doc_ids, starts, lengths, ids):
        data, begins = memoryview(ids.astype("<u4").tobytes()), (np.cumsum(lengths) - lengths).tolist()
        return {"doc_id": pa.array(doc_ids, pa.int64()), "start": starts, "n_tokens": lengths,
                "ids_crc32": pa.array([zlib.crc32(data[4 * b:4 * (b + n)]) for b, n in zip(begins, lengths.tolist(), strict=True)], pa.int64())}

    return read_token_files(spark, out, digest, "doc_id long, start long, n_tokens long, ids_crc32 long")
