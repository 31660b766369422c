"""Code lengths of the language trees against a plain PPM coder, and a script with three bytes a letter. All texts are made up."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from mailframe.llm import language
from mailframe.llm.inputs import prepare
from mailframe.llm.language import ALPHABET, LONGEST, SYMBOL


def symbols(text: bytes) -> tuple[int, ...]:
    return (0,) * (LONGEST - 1) + tuple(SYMBOL[byte] for byte in text)


def plain_bits(taught: list[bytes], text: bytes) -> float:
    """Code length of a text, byte by byte, with escapes and exclusions."""
    counts: Counter = Counter()
    for own in map(symbols, taught):
        for end in range(LONGEST, len(own) + 1):
            counts.update(own[end - size : end] for size in range(1, LONGEST + 1))

    def probability(context: tuple, symbol: int) -> float:
        seen = {s: n for s in range(ALPHABET) if (n := counts[(*context, s)])}
        if context:
            def shorter(s):
                return probability(context[1:], s)
        else:
            def shorter(s):
                return 1 / ALPHABET
        if not seen:
            return shorter(symbol)
        total = sum(seen.values()) + len(seen)
        if symbol in seen:
            return seen[symbol] / total
        return len(seen) / total * shorter(symbol) / (1 - sum(map(shorter, seen)))

    whole = symbols(text)
    return sum(-math.log2(probability(whole[end - LONGEST : end - 1], whole[end - 1])) for end in range(LONGEST, len(whole) + 1))


def test_code_lengths_equal_a_plain_coder(spark, monkeypatch):
    rng = random.Random(1)
    taught = {lang: ["".join(rng.choice(letters) for _ in range(rng.randint(0, 30))) for _ in range(12)] for lang, letters in (("a", "ab c"), ("b", "bcdé"), ("c", "x"))}
    rows = [(k, text, lang) for lang, texts in taught.items() for k, text in enumerate(texts)]
    docs = prepare(spark).createDataFrame(rows, "doc_id long, text string, lang string")
    learned = {lang: [text.encode() for k, text in enumerate(texts) if not docs.where(language.held_out(docs["doc_id"]) & (docs["doc_id"] == k)).count()] for lang, texts in taught.items()}
    trees = language.learn_languages(docs)
    texts = [b"", b"abab c", "éé bd".encode(), b"xxxxxxxx", b"q1!", b"", b"a" * 40, b"c"]
    expected = [[plain_bits(learned[lang], text) for lang in "abc"] for text in texts]
    assert trees.code_lengths(texts) == pytest.approx(np.array(expected), rel=1e-4, abs=1e-3)
    monkeypatch.setattr(language, "BYTES_PER_LOOKUP", 7)
    assert trees.code_lengths(texts) == pytest.approx(np.array(expected), rel=1e-4, abs=1e-3)


def test_scripts_with_three_bytes_a_letter(spark):
    """Both languages use the same Devanagari letters; only their order tells them apart."""
    rng = random.Random(2)
    letters = "कखगघचछजझ"

    def text(step: int) -> str:
        at, out = rng.randrange(8), []
        for _ in range(60):
            at = (at + step + rng.choice((0, 0, 0, 1))) % 8
            out.append(letters[at])
        return "".join(out)

    rows = [(k, text(1 if k % 2 else 5), "one" if k % 2 else "five") for k in range(300)]
    docs = prepare(spark).createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.predict_language(docs, language.learn_languages(docs)).collect()
    assert sum(r["language"]["lang_pred"] == r["lang"] for r in found) == 300


def test_a_bounded_tree_stays_whole(spark, monkeypatch):
    rng = random.Random(3)
    docs = prepare(spark).createDataFrame([(k, "".join(rng.choice("abcdefgh ") for _ in range(300)), "a") for k in range(30)], "doc_id long, text string, lang string")
    monkeypatch.setattr(language, "TREE_STRINGS", 500)
    trees = language.learn_languages(docs)
    assert len(trees.counts[0][0]) <= 500
    table = trees.tables[0]
    share = np.exp2(-table.bits[:ALPHABET]).sum()
    assert share == pytest.approx(1, abs=1e-3)
