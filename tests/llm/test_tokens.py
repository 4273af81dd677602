"""Piecewise encoding equals whole-text encoding."""

import random

import pyarrow as pa

from glint.llm.tokens import _load, count, encode, tokenizer_path


def test_pieces_give_the_same_ids_as_whole_texts():
    rng = random.Random(3)
    parts = ["a", " ", "  ", "\n", "\t", "don't", "'s", "É", "ß!", "12", "3.5", "<|endoftext|>", " ", " ", "\x0b", "\x1c", "\x85", "漢字", "🙂", "The", ",", "x" * 50]
    texts = ["".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randrange(12))) for _ in range(3000)]
    texts += [None, "", " ", "a b  c", " lead", "trail ", "a <|endoftext|> b"]
    tokenizer = _load(tokenizer_path())
    expected = [tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for t in texts]
    ids, lengths = encode(pa.array(texts).slice(0), tokenizer_path(), end_id=2)
    assert lengths.tolist() == [len(e) for e in expected]
    assert ids.tolist() == [i for e in expected for i in e]
    assert count(pa.array(texts), tokenizer_path()).tolist() == [len(e) - 1 for e in expected]
    ids, lengths = encode(pa.array(texts).slice(5, 40), tokenizer_path())
    assert ids.tolist() == [i for e in expected[5:45] for i in e[:-1]]
    assert len(encode(pa.array([], pa.string()), tokenizer_path(), 2)[0]) == 0
