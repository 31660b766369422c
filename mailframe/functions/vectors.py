"""Dense vectors as text, and the constant that guards their cosine."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Added to the norm product so a zero vector scores 0 instead of NaN.
COSINE_EPSILON = 1e-10


def vector_text(v: Column) -> Column:
    """A vector as ``[x,y,...]`` text with no spaces; null stays null."""
    return F.when(v.isNotNull(), F.concat(F.lit("["), F.array_join(F.transform(v, lambda x: x.cast("string")), ","), F.lit("]")))


def parse_vector_text(text: Column) -> Column:
    """``[x,y,...]`` text back to ``array<float>``; ``[]`` gives an empty vector."""
    return F.from_json(text, "array<float>")
