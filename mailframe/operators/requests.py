"""Logged chat requests: strategy, typed search criteria and routed intent from raw model answers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailframe.functions.text import is_json_object, strip_whitespace

# Retrieval strategies a request may name; anything else means SEMANTIC_FIRST.
STRATEGIES = ["FILTER_FIRST", "SEMANTIC_FIRST", "HYBRID", "GLOBAL_CONTEXT"]
DEFAULT_STRATEGY = "SEMANTIC_FIRST"

# Keys of the criteria object and their JSON type.
CRITERIA_TYPES = {"sender": "STRING", "senderDomain": "STRING", "fromDate": "STRING", "toDate": "STRING", "isImportant": "BOOLEAN"}
DATE_KEYS = ("fromDate", "toDate")

DEFAULT_INTENT = "SEMANTIC"

_ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
_FENCES = r"```json\n?|```\n?"


def iso_date(text: Column) -> Column:
    """``yyyy-MM-dd`` text to a date; anything else gives null."""
    return F.when(text.rlike(_ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def _criteria(raw: Column) -> dict[str, Column]:
    text = strip_whitespace(F.regexp_replace(raw, _FENCES, ""))
    keys = F.json_object_keys(text)
    v = F.from_json(text, ", ".join(f"{k} variant" for k in CRITERIA_TYPES))
    ok = is_json_object(text) & F.forall(keys, lambda k: k.isin(*CRITERIA_TYPES))
    for name, kind in CRITERIA_TYPES.items():
        field = v.getField(name)
        absent = field.isNull() | F.is_variant_null(field)
        typed = F.schema_of_variant(field) == kind
        if name in DATE_KEYS:
            typed = typed & iso_date(F.try_variant_get(field, "$", "string")).isNotNull()
        ok = ok & (absent | typed)

    def get(name: str, t: str) -> Column:
        return F.when(ok, F.try_variant_get(v.getField(name), "$", t))

    return {
        "sender": get("sender", "string"),
        "sender_domain": get("senderDomain", "string"),
        "from_date": iso_date(get("fromDate", "string")),
        "to_date": iso_date(get("toDate", "string")),
        "is_important": get("isImportant", "boolean"),
    }


def request_normalize(requests: DataFrame, *keep: str) -> DataFrame:
    """One typed row per request: strategy, the five criteria, intent, period and date, and the columns named in ``keep``."""
    named = strip_whitespace(F.col("strategy"))
    strategy = F.when(named.isin(*STRATEGIES), named).otherwise(F.lit(DEFAULT_STRATEGY))
    route_keys = F.json_object_keys(F.col("route_json"))
    routed = is_json_object(F.col("route_json")) & F.coalesce(F.array_contains(route_keys, "intent"), F.lit(False))
    route = F.from_json(F.col("route_json"), "intent string, period string, specific_date string")
    crit = _criteria(F.col("criteria_json"))
    return requests.select(
        "request_id",
        "user_id",
        "asked_at",
        strategy.alias("strategy"),
        *[c.alias(n) for n, c in crit.items()],
        F.when(routed, route.getField("intent")).otherwise(F.lit(DEFAULT_INTENT)).alias("intent"),
        F.when(routed, route.getField("period")).alias("period"),
        F.when(routed, route.getField("specific_date")).alias("specific_date"),
        *keep,
    )
