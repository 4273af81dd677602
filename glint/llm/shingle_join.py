"""Near-copy groups: an exact Jaccard self-join of word-shingle sets, split into light and heavy sets.

Two texts link when their sets of distinct shingles overlap by ``percent`` of their union. Equal sets are
one node of the join, so exact copies never meet each other.

- Light sets (few shingles) enumerate their fixed-size subsets. Two sets link exactly when they share a
  subset of the smallest sufficient overlap, so a shared subset is a proven link, and one leader per subset
  connects all its sets.
- Heavy sets post their rarest shingles to inverted lists and scan them. In a global order of shingles, two
  sets that link must share one among the first ``n - required overlap + 1`` of each.
- The boundary between the two is the size at which the expected number of rows is smallest.

Only connectivity is asked for, so a list is scanned in two steps: every member is compared with the list's
leader (the member with the fewest rarer shingles), and afterwards only members of different components are
compared with each other. Large groups of near copies are connected by the first step and never compared
pair by pair. The order of shingles puts common ones last. It comes from a fixed-size table of counts over all
texts; any order gives the same links, and a good one gives short lists.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glint.llm.shingles import mix, shingle_sets, slices
from glint.operators.joins import broadcast_if_small
from glint.session import materialize
from glint.sources.tables import read_table

# log2 of the number of counters that estimate how common a shingle is.
COUNTER_BITS = 20
_CHUNK = 1 << 16
# The largest set that may be treated as light, and the rows that one posting of a heavy set is worth.
LIGHT_LIMIT = 14
POSTING_COST = 4.0


def required_overlap(n: int, m: int, percent: int) -> int:
    """The smallest overlap with which sets of n and m elements reach ``percent`` of their union."""
    return -(-percent * (n + m) // (100 + percent))


def choose_boundary(sizes: dict[int, int], percent: int) -> int:
    """The largest light size (0: none) for which subsets plus postings make the fewest rows.

    ``sizes`` counts the sets of each size up to ``LIGHT_LIMIT``.
    """
    def cost(boundary: int) -> float:
        subsets = sum(count * comb(n, k) for n, count in sizes.items() if n <= boundary
                      for _, k in _partners(n, boundary, percent))
        posted = sum(count * (n - -(-percent * n // 100) + 1) for n, count in sizes.items()
                     if 100 * n >= percent * (boundary + 1))
        return subsets + POSTING_COST * posted

    return min(range(LIGHT_LIMIT + 1), key=cost)


def _partners(n: int, boundary: int, percent: int):
    """Light sizes that can link with size n, each with the overlap it takes."""
    for m in range(1, boundary + 1):
        need = required_overlap(n, m, percent)
        if need <= min(n, m):
            yield m, need


def _common_levels(docs: DataFrame, text_col: str, width: int) -> np.ndarray:
    """How many texts share each counter: a rough measure of how common its shingles are."""
    size = 1 << COUNTER_BITS

    def count(batches):
        total = np.zeros(size, np.int64)
        for batch in batches:
            for _, texts in slices(batch.column(0)):
                sets = [s for s in shingle_sets(texts, width) if len(s)]
                if sets:
                    total += np.bincount((np.concatenate(sets) >> np.uint64(64 - COUNTER_BITS)).astype(np.int64),
                                         minlength=size)
        if total.any():
            parts = total.reshape(-1, _CHUNK)
            narrow = np.min_scalar_type(total.max())
            yield pa.RecordBatch.from_pydict({
                "part": pa.array(range(len(parts)), pa.int32()), "width": pa.array([narrow.itemsize] * len(parts), pa.int32()),
                "counts": pa.array([p.astype(narrow).tobytes() for p in parts], pa.binary())})

    def add(batches):
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, item, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                total[part] = total.get(part, 0) + np.frombuffer(counts, f"u{item}").astype(np.int64)
        if total:
            yield pa.RecordBatch.from_pydict({
                "part": pa.array(list(total), pa.int32()), "width": pa.array([8] * len(total), pa.int32()),
                "counts": pa.array([v.tobytes() for v in total.values()], pa.binary())})

    schema = "part int, width int, counts binary"
    summed = docs.select(text_col).mapInArrow(count, schema).repartition("part").mapInArrow(add, schema)
    counts = np.zeros(size, np.int64)
    for row in summed.collect():  # one fixed-size table, whatever the input
        counts[row["part"] * _CHUNK:(row["part"] + 1) * _CHUNK] = np.frombuffer(row["counts"], np.int64)
    return np.minimum(counts, np.iinfo(np.uint32).max).astype(np.uint32)


def _bitmap(hashes: np.ndarray) -> bytes:
    """Which of 2n to 4n positions the hashes take; two bitmaps bound the overlap of their sets."""
    size = max(64, 1 << (2 * len(hashes)).bit_length())
    marks = np.zeros(size, bool)
    marks[(mix(hashes) & np.uint64(size - 1)).astype(np.int64)] = True
    return np.packbits(marks).tobytes()


def _overlap_bound(a: bytes, n: int, b: bytes, m: int) -> int:
    x, y = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
    while len(x) > len(y):
        x = x[:len(x) // 2] | x[len(x) // 2:]
    while len(y) > len(x):
        y = y[:len(y) // 2] | y[len(y) // 2:]
    return min(n - int(np.bitwise_count(x & ~y).sum()), m - int(np.bitwise_count(y & ~x).sum()))


def _node(hashes: np.ndarray) -> int | None:
    """A 64-bit name of a whole set; None for the empty set."""
    if not len(hashes):
        return None
    both = np.bitwise_xor.reduce(mix(hashes + np.uint64(len(hashes)))) + np.add.reduce(mix(hashes))
    return int(mix(np.array([both], np.uint64)).view(np.int64)[0])


def _sign(docs: DataFrame, id_col: str, text_col: str, width: int, percent: int) -> DataFrame:
    """One row per document: set size, node (a hash of the whole set), and, for the first document of a
    node in a batch, its rarest shingles in order and its bitmap."""
    levels = docs.sparkSession.sparkContext.broadcast(_common_levels(docs, text_col, width))

    def sign(batches):
        for batch in batches:
            for start, texts in slices(batch.column(1)):
                nodes, keys, bitmaps, sizes, seen = [], [], [], [], set()
                for hashes in shingle_sets(texts, width):
                    n = len(hashes)
                    sizes.append(n)
                    node = _node(hashes)
                    nodes.append(node)
                    if node is None or node in seen:
                        keys.append(None)
                        bitmaps.append(None)
                        continue
                    seen.add(node)
                    level = levels.value[(hashes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)]
                    wanted = n if n <= LIGHT_LIMIT else n - -(-percent * n // 100) + 1
                    keys.append(hashes[np.lexsort((mix(hashes), level))[:wanted]].view(np.int64))
                    bitmaps.append(_bitmap(hashes))
                yield pa.RecordBatch.from_pydict({
                    "id": batch.column(0).slice(start, len(texts)), "n": pa.array(sizes, pa.int32()),
                    "node": pa.array(nodes, pa.int64()), "keys": pa.array(keys, pa.list_(pa.int64())),
                    "bitmap": pa.array(bitmaps, pa.binary())})

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(
        sign, "id long, n int, node long, keys array<long>, bitmap binary")


def _light_links(nodes: DataFrame, boundary: int, percent: int) -> DataFrame:
    """Links (a, b) among light sets: sets that share a subset of the required overlap."""
    def subsets(batches):
        for batch in batches:
            out: dict[str, list] = {"subset": [], "node": [], "smaller": []}
            for node, n, keys in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                hashes = sorted(keys)
                for m, need in _partners(n, boundary, percent):
                    chosen = np.array(list(combinations(hashes, need)), np.int64).view(np.uint64)
                    salt = np.uint64(min(n, m) * (LIGHT_LIMIT + 1) + max(n, m))
                    total = np.full(len(chosen), salt, np.uint64)
                    for column in chosen.T:
                        total = mix(total + column)
                    out["subset"] += total.view(np.int64).tolist()
                    out["node"] += [node] * len(chosen)
                    out["smaller"] += [n <= m] * len(chosen)
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema(
                [("subset", pa.int64()), ("node", pa.int64()), ("smaller", pa.bool_())]))

    rows = (nodes.where(F.col("n") <= boundary).select("node", "n", "keys")
            .mapInArrow(subsets, "subset long, node long, smaller boolean"))
    # Any two of the smaller sets in a group link with each other, and every larger one with each of them.
    leaders = rows.groupBy("subset").agg(F.min(F.when(F.col("smaller"), F.col("node"))).alias("b"),
                                         F.min("node").alias("lo"), F.max("node").alias("hi"))
    leaders = leaders.where(F.col("b").isNotNull() & (F.col("lo") < F.col("hi"))).select("subset", "b")
    return (rows.join(leaders, "subset").where(F.col("node") != F.col("b"))
            .select(F.greatest("node", "b").alias("a"), F.least("node", "b").alias("b")).distinct())


def _can_link(percent: int):
    """Whether sets that first share the shingles at these places can still overlap enough."""
    rest = F.least(F.col("x.n") - F.col("x.place"), F.col("y.n") - F.col("y.place"))
    return rest * (100 + percent) >= percent * (F.col("x.n") + F.col("y.n"))


def _ordered_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.greatest("x.node", "y.node").alias("a"), F.least("x.node", "y.node").alias("b")).distinct()


def _proven(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, id_col: str, text_col: str, width: int,
            percent: int) -> DataFrame:
    """The pairs that link: bitmaps rule out most others, whole sets decide the rest."""
    spark = docs.sparkSession

    def possible(batches):
        for batch in batches:
            c = batch.to_pydict()
            keep = [_overlap_bound(p, n, q, m) * (100 + percent) >= percent * (n + m)
                    for p, n, q, m in zip(c["p"], c["n"], c["q"], c["m"], strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = nodes.select("node", "n", "bitmap")
    pairs = (pairs.join(side.select(F.col("node").alias("a"), "n", F.col("bitmap").alias("p")), "a")
             .join(side.select(F.col("node").alias("b"), F.col("n").alias("m"), F.col("bitmap").alias("q")), "b")
             .select("a", "b", "n", "p", "m", "q").mapInArrow(possible, "a long, b long"))
    pairs = materialize(pairs, spark, "near-copy-pairs")
    needed = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes, "node").select("node", "id")

    def sets(batches):
        for batch in batches:
            for start, texts in slices(batch.column(1)):
                nodes = batch.column(0).slice(start, len(texts)).to_pylist()
                # An id may stand on rows with different texts; only the node's own text counts.
                own = [(k, s.tobytes()) for k, s in zip(nodes, shingle_sets(texts, width), strict=True) if _node(s) == k]
                yield pa.RecordBatch.from_pydict({"node": pa.array([k for k, _ in own], pa.int64()),
                                                  "hashes": pa.array([s for _, s in own], pa.binary())})

    whole = docs.select(F.col(id_col).cast("long").alias("id"), text_col).join(broadcast_if_small(needed), "id")
    whole = materialize(whole.select("node", text_col).mapInArrow(sets, "node long, hashes binary"), spark,
                        "near-copy-sets")

    def linked(batches):
        for batch in batches:
            keep = []
            for p, q in zip(batch.column(2), batch.column(3), strict=True):
                x, y = np.frombuffer(p.as_buffer(), np.uint64), np.frombuffer(q.as_buffer(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(whole.select(F.col("node").alias("a"), F.col("hashes").alias("p")), "a")
            .join(whole.select(F.col("node").alias("b"), F.col("hashes").alias("q")), "b")
            .select("a", "b", "p", "q").mapInArrow(linked, "a long, b long"))


def connected_components(edges: DataFrame, spark: SparkSession) -> DataFrame:
    """(node, root) of every node in ``edges`` (a, b), where root is the smallest node it is connected to.

    Alternates large-star and small-star steps: each hangs the neighbours of a node on the smallest of them,
    until every component is one star. Links stay in shared storage between steps.
    """
    edges = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a <> b").distinct(), spark, "components")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
                 .where("a <> b").distinct())
        edges = materialize(small, spark, "components")
        row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if tuple(row) == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = tuple(row)


def near_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                     percent: int = 80) -> DataFrame:
    """(id, n_shingles, component_id) of every document; component_id is the smallest id of its group.

    A group holds the documents that are reachable from each other by links. A text with fewer than
    ``width`` words is one shingle, its whole word sequence. A NULL, empty or white text has no shingles and
    links with nothing. Rows that repeat an id are copies of one document only if their texts are equal;
    every row is returned. Rows without an id are left out. Other columns are not read.
    """
    spark = docs.sparkSession
    docs = docs.where(F.col(id_col).isNotNull())
    signed = materialize(_sign(docs, id_col, text_col, width, percent), spark, "near-copy-signatures")
    nodes = (signed.where(F.col("keys").isNotNull()).groupBy("node")
             .agg(F.first("n").alias("n"), F.min("id").alias("id"), F.first("bitmap").alias("bitmap"),
                  F.first(F.when(F.col("n") <= LIGHT_LIMIT, F.col("keys"))).alias("keys")))
    nodes = materialize(nodes, spark, "near-copy-nodes")
    sizes = {r[0]: r[1] for r in nodes.where(F.col("n") <= LIGHT_LIMIT).groupBy("n").count().collect()}
    boundary = choose_boundary(sizes, percent)

    # Light sets that can link with heavy ones are posted as well.
    posted = (F.col("n") - F.ceil(F.col("n") * percent / 100) + 1).cast("int")
    postings = (signed.where(F.col("keys").isNotNull() & (100 * F.col("n") >= percent * (boundary + 1)))
                .select("node", "n", F.posexplode(F.slice("keys", F.lit(1), posted)).alias("place", "shingle")))
    repeated = postings.groupBy("shingle").count().where("count > 1").select("shingle")
    members = materialize(postings.join(repeated, "shingle"), spark, "near-copy-lists")
    leaders = (members.groupBy("shingle")
               .agg(F.min(F.struct("place", "node", "n")).alias("y"), F.min("node").alias("lo"), F.max("node").alias("hi"))
               .where("lo < hi").select("shingle", "y"))
    led = (members.join(leaders, "shingle").select(F.struct("node", "n", "place").alias("x"), "y")
           .where((F.col("x.node") != F.col("y.node")) & _can_link(percent)))
    links = materialize(_proven(_ordered_pairs(led), nodes, docs, id_col, text_col, width, percent)
                        .union(_light_links(nodes, boundary, percent)), spark, "near-copy-links")
    roots = connected_components(links, spark)

    # What the leaders left apart: members of one list in different components.
    placed = (members.select("shingle", "node", "n", "place").join(roots, "node", "left")
              .withColumn("root", F.coalesce("root", "node")))
    split = placed.groupBy("shingle").agg(F.min("root").alias("lo"), F.max("root").alias("hi")).where("lo < hi")
    placed = materialize(placed.join(split.select("shingle"), "shingle"), spark, "near-copy-apart")
    rest = (placed.alias("x").join(placed.alias("y"), F.expr("x.shingle = y.shingle AND x.root < y.root")
                                   & _can_link(percent)))
    late = _proven(_ordered_pairs(rest), nodes, docs, id_col, text_col, width, percent)
    roots = connected_components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(late), spark)

    grouped = signed.select("id", "n", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    first = grouped.where(F.col("root").isNotNull()).groupBy("root").agg(F.min("id").alias("component_id"))
    return (grouped.join(first, "root", "left")
            .select(F.col("id").alias(id_col), F.col("n").cast("long").alias("n_shingles"),
                    F.coalesce("component_id", "id").alias("component_id")))


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of their near-copy group, with their columns unchanged.

    Rows without an id stay. Of rows that repeat an id, all stay or go together.
    """
    groups = near_copy_groups(docs, id_col, text_col)
    copies = groups.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("copy")).distinct()
    return docs.join(broadcast_if_small(copies), F.col(id_col).cast("long") == F.col("copy"), "left_anti")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copy groups of all documents: five-word shingles, Jaccard similarity of at least 0.8."""
    return near_copy_groups(read_table(spark, data_dir, "documents"))
