"""Cut long texts into chunks of a fixed number of tokens, as embedding models take them."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# For each text, the place of every token's first character. A token ends where the next one starts.
Tokenizer = Callable[[Sequence[str]], Sequence[Sequence[int]]]

CHUNK_TOKENS = 2000


class SpaceTokenizer:
    """Offline tokenizer: a token starts at a run of spaces or inside a word after ``longest`` characters."""

    def __init__(self, longest: int = 6):
        # A further character of a token is no space, or a space behind another one.
        self.token = re.compile(rf"(?s).(?:[^ ]|(?<= ) ){{0,{longest - 1}}}")

    def __call__(self, texts: Sequence[str]) -> list[list[int]]:
        return [[found.start() for found in self.token.finditer(text)] for text in texts]


def token_chunks(text: Column, tokenizer: Tokenizer | None = None, size: int = CHUNK_TOKENS) -> Column:
    """A text's chunks of ``size`` tokens in order: ``tokens``, ``start`` (characters before it) and ``text``.

    Joined, they give the text back, whatever the tokenizer.  Null and empty
    texts have no chunks.  A text without tokens is one chunk of none.
    """
    tokenizer = tokenizer or SpaceTokenizer()

    @F.pandas_udf("array<struct<tokens: int, start: int, text: string>>")
    def cut(texts: pd.Series) -> pd.Series:
        given = [t if isinstance(t, str) else "" for t in texts]
        rows = []
        for whole, places in zip(given, tokenizer(given)):
            # The first chunk starts with the text, also if the tokenizer skips its first characters.
            starts = [0, *list(places)[size::size]] if whole else []
            counts = [min(size, len(places) - k * size) for k in range(len(starts))]
            rows.append([{"tokens": n, "start": a, "text": whole[a:b]} for n, a, b in zip(counts, starts, [*starts[1:], len(whole)])])
        return pd.Series(rows)

    return cut(text)


def body_chunks(mail: DataFrame, tokenizer: Tokenizer | None = None, size: int = CHUNK_TOKENS) -> DataFrame:
    """One row per mail with an id and chunk of its body."""
    cut = mail.where("id IS NOT NULL AND body <> ''").select("id", token_chunks(F.col("body"), tokenizer, size).alias("chunks"))
    return cut.select("id", F.posexplode("chunks").alias("chunk", "part")).select("id", "chunk", "part.tokens", "part.start", "part.text")
