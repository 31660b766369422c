"""Address and text helpers as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Address-shaped substring used to guess a message's owner from its To header.
OWNER_ADDRESS_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+"

# A whole sender value that is a bare address whose top-level domain has two
# or more letters; "Name <a@b.c>" does not match.
BARE_ADDRESS_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}$"

_HAS_BRACKETS = r"(?s)<[^>]*>"
_LAST_BRACKETS = r"(?s)^.*<([^>]*)>"
_FIRST_BRACKETS = r"(?s)^[^<]*<([^>]*)>"


def last_bracketed_or_trimmed(c: Column) -> Column:
    """Text inside the last ``<...>`` of ``c`` when present, else ``c`` trimmed of spaces."""
    return F.when(c.rlike(_HAS_BRACKETS), F.regexp_extract(c, _LAST_BRACKETS, 1)).otherwise(F.trim(c))


def first_bracketed_or(c: Column, default: Column) -> Column:
    """Text between the first ``<`` and the first ``>`` after it, else ``default``."""
    return F.when(c.rlike(_HAS_BRACKETS), F.regexp_extract(c, _FIRST_BRACKETS, 1)).otherwise(default)


def first_bracketed_or_trimmed(c: Column) -> Column:
    return first_bracketed_or(c, F.trim(c))


def domain_of_address(address: Column) -> Column:
    """Lower-cased text after the first ``@``; null without ``@``."""
    low = F.lower(address)
    pos = F.instr(low, "@")
    return F.when(pos > 0, low.substr(pos + 1, F.length(low))).otherwise(F.lit(None).cast("string"))


def sender_domain(sender: Column) -> Column:
    """Sender domain: the address of the header, lower-cased, after its first ``@``."""
    return domain_of_address(last_bracketed_or_trimmed(sender))


def owner_address(to: Column) -> Column:
    """First address-shaped substring of a To header, lower-cased; ``''`` when none."""
    return F.coalesce(F.lower(F.regexp_extract(to, OWNER_ADDRESS_PATTERN, 0)), F.lit(""))


def strip_whitespace(c: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+\z", "")


def cut(c: Column, n: int) -> Column:
    """First ``n`` code points of ``c``."""
    return F.substring(c, 1, n)


def is_blank(c: Column) -> Column:
    """Null or empty text."""
    return c.isNull() | (c == "")


def is_json_object(text: Column) -> Column:
    """True if a text is one JSON object and nothing else; Spark's JSON readers ignore what follows an object.

    As an item of a list the text has to count as one item, also with another
    item behind it.  Text that closes the list itself fails one of the counts.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    followed = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    return F.coalesce(F.json_object_keys(text).isNotNull() & alone & followed, F.lit(False))
