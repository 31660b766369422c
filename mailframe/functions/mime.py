"""Decoding of MIME message parts stored as base64url text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# base64url alphabet with optional padding; anything else is not base64url.
_BASE64URL = r"^[A-Za-z0-9_-]*={0,2}\z"


def base64url_bytes(data: Column) -> Column:
    """Decode base64url text (padding optional) to bytes; null when invalid."""
    unpadded = F.regexp_replace(data, "=+$", "")
    valid = data.rlike(_BASE64URL) & (F.length(unpadded) % 4 != 1)
    return F.when(valid, F.try_to_binary(F.translate(data, "-_", "+/"), F.lit("base64")))


def utf8_strict(raw: Column) -> Column:
    """Bytes read as UTF-8; null bytes or invalid UTF-8 give ``''``."""
    text = raw.cast("string")
    return F.when(raw.isNotNull() & F.is_valid_utf8(text), text).otherwise(F.lit(""))


def utf8_replacing(raw: Column) -> Column:
    """Bytes read as UTF-8 with each invalid sequence replaced by U+FFFD."""
    return F.make_valid_utf8(raw.cast("string"))


def plain_body(payload: Column) -> Column:
    """First top-level ``text/plain`` part with data, else the payload's own data, decoded.

    Missing data, invalid base64url or bytes that are not UTF-8 give ``''``.
    """
    plain = F.filter(
        payload.getField("parts"),
        lambda p: (p.getField("mimeType") == "text/plain")
        & p.getField("body").getField("data").isNotNull()
        & (p.getField("body").getField("data") != ""),
    )
    data = F.coalesce(F.get(plain, 0).getField("body").getField("data"), payload.getField("body").getField("data"))
    return utf8_strict(base64url_bytes(data))


def _node(part: Column) -> Column:
    return F.struct(part.getField("mimeType").alias("mime_type"), part.getField("body").getField("data").alias("data"))


def _or_empty(arr: Column) -> Column:
    return F.coalesce(arr, F.array())


def parts_preorder(payload: Column) -> Column:
    """All parts of a four-level MIME tree as ``(mime_type, data)`` in pre-order."""

    def level4(p4: Column) -> Column:
        return F.array(_node(p4))

    def level3(p3: Column) -> Column:
        return F.concat(F.array(_node(p3)), _or_empty(F.flatten(F.transform(p3.getField("parts"), level4))))

    def level2(p2: Column) -> Column:
        return F.concat(F.array(_node(p2)), _or_empty(F.flatten(F.transform(p2.getField("parts"), level3))))

    return F.concat(F.array(_node(payload)), _or_empty(F.flatten(F.transform(payload.getField("parts"), level2))))


def first_part_body(payload: Column) -> Column:
    """Depth-first search for the first part whose data decodes to non-empty text.

    Returns ``struct(mime_type, body)``; ``body`` is ``''`` when no part qualifies.
    Invalid UTF-8 sequences are replaced by U+FFFD; invalid base64url counts as empty.
    """
    decoded = F.transform(
        parts_preorder(payload),
        lambda n: F.struct(
            n.getField("mime_type").alias("mime_type"),
            F.coalesce(utf8_replacing(base64url_bytes(n.getField("data"))), F.lit("")).alias("body"),
        ),
    )
    found = F.get(F.filter(decoded, lambda n: n.getField("body") != ""), 0)
    return F.struct(found.getField("mime_type").alias("mime_type"), F.coalesce(found.getField("body"), F.lit("")).alias("body"))
