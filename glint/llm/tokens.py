"""Token ids of Arrow string columns from a byte-level BPE tokenizer file.

Such a tokenizer never merges across a single space between two other characters, so a text is the sequence of
its space-separated pieces. Each distinct piece of a batch is encoded once by the ``tokenizers`` library and
its ids are reused wherever the piece occurs. Texts with other white space beside a space are encoded whole.
"""

from __future__ import annotations

import os
from array import array
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TOKENIZER_FILE = "byte_bpe_50k.json"
# Texts with these are encoded whole: a space beside other white space, where pieces would depend on their
# neighbours, and the character that marks borders below.
_WHOLE = r"[\s\v\x{1c}-\x{1f}\x{85}\p{Z}] | [\s\v\x{1c}-\x{1f}\x{85}\p{Z}]|\x{0}"
# Borders inside a piece that the tokenizer never merges across: a letter before a mark, and a single line
# break between a mark and a letter.
_LETTER = "a-zA-ZÀ-ÖØ-öø-ÿ"
_BORDERS = ((rf"([{_LETTER}])([.,;:!?#*$&%)\n])", "\\1\0\\2"), (rf"([.,;:!?#*$&%)])\n([{_LETTER}])", "\\1\0\n\0\\2"))
# Known parts of one Python worker, by tokenizer file; emptied when full.
_CACHE_SIZE = 500_000
_known_ids: dict[str, dict[str, bytes]] = {}
_known_counts: dict[str, dict[str, int]] = {}


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the one that the variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@lru_cache(maxsize=2)
def _load(path: str):
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    return Tokenizer.from_file(path)


def _look_up(parts: list[str], path: str, known: dict, value) -> list:
    """``value`` of each part's encoding; parts that are not in ``known`` are encoded by the library."""
    if len(known) > _CACHE_SIZE:
        known.clear()
    tokenizer = _load(path)
    new = [p for p in parts if p not in known]
    for start in range(0, len(new), 10_000):
        some = new[start:start + 10_000]
        known.update(zip(some, map(value, tokenizer.encode_batch_fast(some, add_special_tokens=False)), strict=True))
    return [known[p] for p in parts]


def _id_bytes(encoding) -> bytes:
    return array("I", encoding.ids).tobytes()


def _gather(ids: np.ndarray, lengths: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the runs of ``ids`` named by ``rows``; also their lengths."""
    taken = lengths[rows]
    shift = np.repeat((np.cumsum(lengths) - lengths)[rows] - (np.cumsum(taken) - taken), taken)
    return ids[np.arange(len(shift)) + shift], taken


def _sum_runs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values)])
    return total[offsets[1:]] - total[offsets[:-1]]


@dataclass(frozen=True)
class _Split:
    """Texts as runs of pieces, and distinct pieces as runs of distinct parts."""

    rows: np.ndarray  # the piece at every place of the batch
    offsets: np.ndarray  # where each text's pieces begin
    parts: list[str]
    piece_parts: np.ndarray
    piece_offsets: np.ndarray
    whole: np.ndarray  # which texts must be encoded whole; they have one empty piece here
    texts: list[str]


def _split(texts: pa.Array) -> _Split:
    texts = pa.concat_arrays([pc.fill_null(texts, "").cast(pa.large_string())])
    whole = np.asarray(pc.match_substring_regex(texts, _WHOLE))
    pieces = pc.split_pattern(pc.if_else(pa.array(whole), "", texts), " ")
    offsets = np.asarray(pieces.offsets) - pieces.offsets[0].as_py()
    coded = pieces.flatten().dictionary_encode()
    rows = np.asarray(coded.indices).astype(np.int64)
    # First pieces have no space before them, so they are pieces of their own.
    used, place = np.unique(rows[offsets[:-1]], return_inverse=True)
    rows[offsets[:-1]] = len(coded.dictionary) + place
    after_space = pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), coded.dictionary, pa.scalar("", pa.large_string()))
    names = pa.concat_arrays([after_space, coded.dictionary.take(pa.array(used))])
    for pattern, marked in _BORDERS:
        names = pc.replace_substring_regex(names, pattern, marked)
    cut = pc.split_pattern(names, "\0")
    parts = cut.flatten().dictionary_encode()
    return _Split(rows, offsets, parts.dictionary.to_pylist(), np.asarray(parts.indices).astype(np.int64),
                  np.asarray(cut.offsets) - cut.offsets[0].as_py(), whole, texts.filter(pa.array(whole)).to_pylist())


def count(texts: pa.Array, path: str) -> np.ndarray:
    """The number of ids of each text. NULL counts as the empty text."""
    s = _split(texts)
    lengths = np.array(_look_up(s.parts, path, _known_counts.setdefault(path, {}), len), np.int64)
    out = _sum_runs(_sum_runs(lengths[s.piece_parts], s.piece_offsets)[s.rows], s.offsets)
    out[s.whole] = [len(_load(path).encode(t, add_special_tokens=False)) for t in s.texts]
    return out


def encode(texts: pa.Array, path: str, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(all ids in text order, number of ids of each text), each text closed by ``end_id`` if given.

    NULL counts as the empty text.
    """
    s = _split(texts)
    found = _look_up(s.parts, path, _known_ids.setdefault(path, {}), _id_bytes)
    ids = np.frombuffer(b"".join(found), np.uint32)
    ids, taken = _gather(ids, np.fromiter(map(len, found), np.int64, len(found)) // 4, s.piece_parts)
    lengths, rows, offsets = _sum_runs(taken, s.piece_offsets), s.rows, s.offsets
    if s.whole.any():
        encoded = [np.array(_load(path).encode(t, add_special_tokens=False).ids, np.uint32) for t in s.texts]
        rows[offsets[:-1][s.whole]] = len(lengths) + np.arange(len(encoded))
        ids, lengths = np.concatenate([ids, *encoded]), np.concatenate([lengths, [len(e) for e in encoded]])
    if end_id is not None:
        ends = offsets[1:] + np.arange(len(texts))
        rows = np.insert(rows, offsets[1:], len(lengths))
        ids, lengths = np.append(ids, np.uint32(end_id)), np.append(lengths, 1)
        offsets = np.concatenate([[0], ends + 1])
    ids, taken = _gather(ids, lengths, rows)
    return ids, _sum_runs(taken, offsets)
