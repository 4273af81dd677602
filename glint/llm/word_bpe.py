"""Encoding and decoding with a word-level BPE tokenizer, one trie traversal for all new words of a batch.

The last token of a prefix fixes its whole encoding: what stands before that token is the encoding of the shorter
prefix. So the words go into a trie, and a depth-first traversal notes the last token at every depth. Words that
share a prefix share its tokens, and each prefix is encoded once. A token may follow another if the merges would
leave the border between them open.

The tokenizer file (of the ``tokenizers`` library) must mark word ends with a suffix and drop white space, so that
texts can be cut at white space. Its own normaliser and word splitter are used; the merging is done here.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from glint.llm.shingles import slices
from glint.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
_NEVER = 1 << 40
# A Python worker remembers the ids of pieces up to this length, and forgets them all at this number.
_KEPT_LENGTH, _KEPT_PIECES = 64, 500_000


class PrefixBpe:
    """BPE by last tokens of prefixes. Ids rise in the order of merges, as in every trained file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.end, vocabulary = model["end_of_word_suffix"], model["vocab"]
        self.splitter = Tokenizer.from_file(path)
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.specials)) + ")") if self.specials else None
        names = {i: t for t, i in (vocabulary | self.specials).items()}
        self.names = [names.get(i, "") for i in range(max(names) + 1)]
        # Tokens by their characters, apart for the inside and the end of words.
        self.inner = {t: i for t, i in vocabulary.items() if not t.endswith(self.end)}
        self.final = {t[:-len(self.end)]: i for t, i in vocabulary.items() if t.endswith(self.end)}
        self.merged, self.parts = {}, {}
        for rank, pair in enumerate(model["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            a, b, whole = vocabulary[a], vocabulary[b], vocabulary[a + b]
            self.merged[a, b] = rank
            self.parts[whole] = (a, b, rank)
        # Some tokens never come out of the merges, since earlier ones take their characters apart.
        sound = set(range(len(self.names))) - set(self.parts)
        for token, (a, b, rank) in self.parts.items():
            if a in sound and b in sound and self._stay_apart(a, b, rank):
                sound.add(token)
        self.inner, self.final = _with_tails(self.inner, sound), _with_tails(self.final, sound)
        self.open: dict[tuple[int, int], bool] = {}
        self.known: dict[str, list[int]] = {}

    def _stay_apart(self, left: int, right: int, until: int = _NEVER) -> bool:
        """Whether no merge before ``until`` joins the tokens on both sides of the border.

        Goes back in time: undoes the later merge of the two tokens at the border, until both are characters.
        """
        left_until = right_until = until
        while True:
            rank = self.merged.get((left, right))
            # Equal merges run from left to right.
            if rank is not None and rank < left_until and (rank < right_until or rank == right_until < until):
                return False
            a, b = self.parts.get(left), self.parts.get(right)
            if a is None and b is None:
                return True
            if b is None or (a is not None and a[2] > b[2]):
                left, left_until = a[1], a[2]
            else:
                right, right_until = b[0], b[2]

    def _last_token(self, prefix: str, depth: int, last: list[int], tokens: dict[str, int]) -> int:
        """The last token of the first ``depth`` characters, given those of all shorter prefixes. Only one fits."""
        for start in range(depth - 1, 0, -1):
            token = tokens.get(prefix[start:depth])
            if token is None:
                break
            if token >= 0:
                pair = (last[start], token)
                fits = self.open.get(pair)
                if fits is None:
                    fits = self.open[pair] = self._stay_apart(*pair)
                if fits:
                    return token
        return tokens[prefix[:depth]]

    def encode_words(self, words) -> dict[str, list[int]]:
        """The ids of each distinct word, given in the characters of the vocabulary."""
        root: list = ["", {}, False]  # characters since the parent, children by first character, a word ends here
        for word in words:
            _insert(root, word)
        found, last, stack = {}, [-1], [(root, "", 0)]
        while stack:
            (label, children, ends), above, depth = stack.pop()
            prefix = above + label
            del last[depth + 1:]
            for at in range(depth + 1, len(prefix) + 1):
                last.append(self._last_token(prefix, at, last, self.inner))
            if ends:
                token, at, ids = self._last_token(prefix, len(prefix), last, self.final), len(prefix), []
                while True:
                    ids.append(token)
                    at -= len(self.names[token]) - (len(self.end) if at == len(prefix) else 0)
                    if not at:
                        break
                    token = last[at]
                found[prefix] = ids[::-1]
            stack.extend((child, prefix, len(prefix)) for child in children.values())
        return found

    def _words(self, piece: str) -> list[str | int]:
        """Words of a piece of text in the characters of the vocabulary; special tokens as ids."""
        if piece.isascii() and piece.isalpha():
            return [piece.lower()]
        out: list[str | int] = []
        for part in self.special_pattern.split(piece) if self.special_pattern else [piece]:
            if part in self.specials:
                out.append(self.specials[part])
            elif part:
                out += [w for w, _ in self.splitter.pre_tokenizer.pre_tokenize_str(self.splitter.normalizer.normalize_str(part))]
        return out

    def encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        """The ids of each piece of text."""
        if len(self.known) > _KEPT_PIECES:
            self.known.clear()
            self.open.clear()
        new = {p: self._words(p) for p in pieces if p not in self.known}
        ids = self.encode_words({w for words in new.values() for w in words if isinstance(w, str)})
        coded = {p: [i for w in words for i in (ids[w] if isinstance(w, str) else (w,))] for p, words in new.items()}
        self.known.update((p, c) for p, c in coded.items() if len(p) <= _KEPT_LENGTH)
        return [coded[p] if p in coded else self.known[p] for p in pieces]


def _with_tails(tokens: dict[str, int], sound: set[int]) -> dict[str, int]:
    """The sound tokens by their characters, and -1 for other strings on which one ends."""
    tokens = {t: i for t, i in tokens.items() if i in sound}
    return {t[at:]: -1 for t in tokens for at in range(1, len(t))} | tokens


def _insert(node: list, word: str) -> None:
    """Add a word to the trie, splitting the label of a child that shares only a part of it."""
    while word:
        child = node[1].get(word[0])
        if child is None:
            node[1][word[0]] = [word, {}, True]
            return
        label = child[0]
        if not word.startswith(label):
            shared = len(os.path.commonprefix((word, label)))
            lower = [label[shared:], child[1], child[2]]
            child[:] = [label[:shared], {lower[0][0]: lower}, False]
        node, word = child, word[len(child[0]):]
    node[2] = True


@lru_cache(maxsize=2)
def load(path: str) -> PrefixBpe:
    return PrefixBpe(path)


def encode(texts: pa.Array, bpe: PrefixBpe) -> pa.Array:
    """The ids of each text. NULL counts as the empty text."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    # A mark after a letter starts a word of its own, so it can stand apart: fewer distinct pieces remain.
    pieces = pc.ascii_split_whitespace(pc.replace_substring_regex(texts, "([A-Za-z])([.,;:!?])", "\\1 \\2"))
    coded = pieces.flatten().dictionary_encode()
    ids = pa.array(bpe.encode_pieces(coded.dictionary.to_pylist()), pa.large_list(pa.int32())).take(coded.indices)
    starts = pieces.offsets.to_numpy() - pieces.offsets[0].as_py()
    return pa.LargeListArray.from_arrays(ids.offsets.to_numpy()[starts], ids.flatten())


def encode_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids): the token ids of each row's whole text, without added special tokens.

    NULL, empty and blank texts have no ids. Strings of special tokens inside a text become those tokens. Rows may
    repeat; other columns are left out.
    """
    def run(batches):
        for batch in batches:
            for first, texts in slices(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)),
                                                  encode(texts, load(tokenizer_file)).cast(pa.list_(pa.int32()))], names=[id_col, "ids"])

    rows = docs.select(F.col(id_col), F.col(text_col).alias(f"{id_col}_text"))
    return rows.mapInArrow(run, T.StructType([rows.schema[0], T.StructField("ids", T.ArrayType(T.IntegerType()))]))


def decode_documents(encoded: DataFrame, tokenizer_file: str, id_col: str = "doc_id") -> DataFrame:
    """(id, ids, decoded): the tokens of ``encode_documents``, joined by single spaces as the file has no decoder."""
    def run(batches):
        names = pa.array(load(tokenizer_file).names, pa.large_string())
        for batch in batches:
            ids = batch.column(1)
            # Binary lists of the batch, cut so that the joined texts stay small.
            for first in range(0, len(ids), 500):
                some = ids.slice(first, 500)
                tokens = pa.LargeListArray.from_arrays((some.offsets.to_numpy() - some.offsets[0].as_py()).astype("int64"), names.take(some.flatten()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, 500), some,
                                                  pc.binary_join(tokens, pa.scalar(" ", pa.large_string())).cast(pa.string())], names=[id_col, "ids", "decoded"])

    rows = encoded.select(id_col, "ids")
    return rows.mapInArrow(run, T.StructType([*rows.schema, T.StructField("decoded", T.StringType())]))


def word_bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode its ids, and return digests of both."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    decoded = decode_documents(encode_documents(read_table(spark, data_dir, "documents"), path), path)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
