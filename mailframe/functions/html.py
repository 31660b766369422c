"""HTML character reference unescaping.

HTML5 defines more than two thousand named references, including legacy
ones without a trailing semicolon, plus numeric references with their own
replacement rules.  Python's ``html.unescape`` implements exactly that table,
so this is the one place where the library runs Python per value, as an
Arrow-batched pandas UDF.
"""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def _unescape(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: html.unescape(t) if isinstance(t, str) else None)


def html_unescape(text: Column) -> Column:
    """Replace HTML character references once; text produced is not unescaped again."""
    return _unescape(text)


def clean_body(text: Column) -> Column:
    """Line feeds become spaces (carriage returns stay), then references are unescaped once."""
    return html_unescape(F.replace(text, F.lit("\n"), F.lit(" ")))
