"""Find and mask personal data with DataFrame functions only.

Fixed patterns find mail addresses, IP addresses, card numbers and phone
numbers.  These seed a bootstrapped search for identifiers that no pattern
describes: the word in front of a known identifier becomes a lexical pattern,
patterns are scored by how often an identifier follows them and how many of
those are known, confident patterns make the identifiers behind them known,
and those can confirm further patterns, until nothing new is found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailframe.llm.inputs import pack

# Kinds in the order in which spans with equal starts are listed. Each search starts where a run of
# characters begins or the last match ended, and runs are never given back, so long runs stay linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "id"]
# Other tokens that may identify someone: six or more letters, digits, _ or -, a digit among them.
CANDIDATE = r"(?:\G|(?<![A-Za-z0-9_-]))(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{6,}+"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# A word is a pattern for identifiers that start at most so many characters behind it. Runs of more letters are no words.
CONTEXT_CHARS, LONGEST_WORD = 40, 60
WORD_BEFORE = rf"(?<!\p{{L}})(\p{{L}}{{1,{LONGEST_WORD}}}+)([^\p{{L}}]{{0,{CONTEXT_CHARS}}}+)$"
MIN_KNOWN = 5
MIN_CONFIDENCE = 0.5
# Patterns that are broadcast to count their words in the texts; more are counted by a shuffle.
BROADCAST_PATTERNS = 100_000

SPAN = "struct<start: int, kind: int, end: int>"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """True if a string of digits has a valid Luhn check digit."""

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        doubled = F.when(place % 2 == 0, digit * 2 - F.when(digit > 4, 9).otherwise(0)).otherwise(digit)
        return total + doubled

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    if kind == "ip":
        return found.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        digits = _digits(found)
        return F.when(F.length(digits).between(14, 19), passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(_digits(found)).between(10, 15)
    return F.lit(True)


def _spans(text: Column, kind: str, pattern: str, hint: str) -> Column:
    """Valid matches of a pattern as an array of spans; ``hint`` is a cheap pattern that every match contains."""
    number = KINDS.index(kind)
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def add(state: Column, piece: Column) -> Column:
        # The last gap has no match behind it.
        begin = state["at"] + F.length(piece["gap"])
        end = begin + F.coalesce(F.length(piece["found"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(number).alias("kind"), end.alias("end"))
        keep = piece["found"].isNotNull() & _valid(kind, piece["found"])
        return F.struct(end.alias("at"), F.when(keep, F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return F.when(text.rlike(hint), F.aggregate(pieces, start, add, lambda state: state["spans"])).otherwise(F.array().cast(f"array<{SPAN}>"))


def base_spans(text: Column) -> Column:
    """Sorted spans of all fixed kinds; positions are code points, the end exclusive."""
    hints = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9][ -]?[0-9]", "phone": r"\+[0-9]"}
    return F.array_sort(F.concat(*(_spans(text, kind, pattern, hints[kind]) for kind, pattern in PATTERNS.items())))


def candidate_spans(text: Column, known: Column) -> Column:
    """Identifier-like tokens that touch no known span."""
    others = _spans(text, "id", CANDIDATE, "[0-9]")
    return F.filter(others, lambda o: ~F.exists(known, lambda k: (o["start"] < k["end"]) & (k["start"] < o["end"])))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def _text_key(text: Column) -> Column:
    """128 bits that stand for a text, so that equal texts are searched once."""
    return F.struct(F.xxhash64(text).alias("x"), F.xxhash64(F.lit(1), text).alias("y"))


def scan_texts(docs: DataFrame, key: Column, text_col: str = "text") -> DataFrame:
    """``docs`` with ``key``, ``base`` spans and ``mentions``: all identifiers with the word before them."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.withColumns({"key": key, "base": base_spans(text)}).withColumn("others", candidate_spans(text, F.col("base")))

    def mention(span: Column) -> Column:
        # One character more than a word and its distance, so that a longer run of letters shows.
        longest = CONTEXT_CHARS + LONGEST_WORD + 1
        before = F.substring(text, F.greatest(span["start"] - longest + 1, F.lit(1)), F.least(span["start"], F.lit(longest)))
        return F.struct(
            span.alias("span"),
            F.lower(F.regexp_extract(before, WORD_BEFORE, 1)).alias("pattern"),
            (span["start"] - F.length(F.regexp_extract(before, WORD_BEFORE, 2))).alias("word_end"),
            F.xxhash64(F.substring(text, span["start"] + 1, span["end"] - span["start"])).alias("value"),
        )

    return found.withColumn("mentions", F.transform(F.concat("base", "others"), mention)).drop("others")


def _word_counts(docs: DataFrame, patterns: DataFrame, text_col: str) -> DataFrame:
    """How often each pattern's word occurs in the texts."""
    words = docs.select(F.explode(F.split(F.lower(F.col(text_col)), r"[^\p{L}]+")).alias("pattern"))
    if patterns.count() <= BROADCAST_PATTERNS:
        return words.join(F.broadcast(patterns), "pattern").groupBy("pattern").agg(F.count("*").alias("uses"))
    return words.groupBy("pattern").agg(F.count("*").alias("uses")).join(patterns, "pattern")


def discover(docs: DataFrame, scanned: DataFrame, text_col: str = "text") -> DataFrame:
    """(key, span) of identifiers that confident patterns reveal.

    A pattern needs ``MIN_KNOWN`` different known identifiers behind it.  Its
    confidence is the share of its uses that an identifier follows, times the
    share of those identifiers that are known or revealed; words of running
    text are rarely followed by one and never qualify.  What is revealed can
    only raise the confidence of other patterns, so the passes go on until
    one reveals nothing new.
    """
    mentions = scanned.where(F.size("mentions") > 0).select("key", F.explode("mentions").alias("m")).select("key", "m.span", "m.pattern", "m.word_end", "m.value").where("pattern <> ''").checkpoint()
    graph = mentions.groupBy("pattern", "value").agg(F.min(F.col("span.kind")).alias("kind")).checkpoint()
    # A word before a list of identifiers is one use.
    uses = mentions.select("pattern", "key", "word_end").distinct().groupBy("pattern").agg(F.count("*").alias("followed"))
    base = KINDS.index("id")
    totals = graph.groupBy("pattern").agg(F.count("*").alias("values"), F.max("kind").alias("last_kind"))
    # Only patterns with enough identifiers, some of them of no fixed kind, can ever reveal anything.
    able = totals.where((F.col("values") >= MIN_KNOWN) & (F.col("last_kind") == base)).drop("last_kind").join(uses, "pattern").checkpoint()
    followed = F.col("followed") / F.col("uses")
    usable = able.join(_word_counts(docs, able.select("pattern"), text_col), "pattern").where(followed >= MIN_CONFIDENCE).select("pattern", "values", followed.alias("share")).checkpoint()
    links = graph.join(usable, "pattern", "left_semi").select("pattern", "value", "kind").checkpoint()
    fixed = graph.where(F.col("kind") < base).select("value").distinct()
    revealed = graph.select("value").limit(0)
    seen = 0
    while True:
        support = links.join(fixed.union(revealed).distinct(), "value").groupBy("pattern").agg(F.count("*").alias("known")).where(F.col("known") >= MIN_KNOWN)
        confident = usable.join(support, "pattern").where(F.col("share") * F.col("known") / F.col("values") >= MIN_CONFIDENCE)
        revealed = links.where(F.col("kind") == base).join(confident, "pattern", "left_semi").select("value").distinct().checkpoint()
        count = revealed.count()
        if count == seen:
            break
        seen = count
    return mentions.where(F.col("span.kind") == base).join(revealed, "value", "left_semi").select("key", "span").distinct()


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, base, spans) for every row of ``docs``: the fixed kinds, and all spans with the revealed ones.

    Null texts count as empty and have no spans.  Repeated rows each get
    their spans.  An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    # Each row gets a key of its own, so that copies of one text never meet in one task.
    scanned = scan_texts(texts, F.monotonically_increasing_id()).drop("text").checkpoint()
    extra = discover(texts, scanned).groupBy("key").agg(F.collect_list("span").alias("extra"))
    none = F.array().cast(f"array<{SPAN}>")
    return scanned.join(extra, "key", "left").select("doc_id", "base", F.array_sort(F.concat("base", F.coalesce("extra", none))).alias("spans"))


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every span replaced by its kind in brackets, as in ``[EMAIL]``; overlapping spans give one mask.

    Null texts stay null; all rows and columns stay.
    """
    texts = docs.select(F.col(text_col).alias("text"))
    scanned = scan_texts(texts, _text_key(F.coalesce("text", F.lit("")))).drop("text").where(F.size("mentions") > 0).checkpoint()
    extra = discover(texts, scanned).withColumnRenamed("span", "s")
    spans = scanned.select("key", F.explode("base").alias("s")).unionByName(extra).groupBy("key").agg(F.array_sort(F.collect_set("s")).alias("spans"))
    text = F.col("row").getField(text_col)

    def merge(kept: Column, span: Column) -> Column:
        last = F.try_element_at(kept, F.lit(-1))
        longer = F.struct(last["start"].alias("start"), last["kind"].alias("kind"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when((F.size(kept) == 0) | (F.try_element_at(kept, F.lit(-1))["end"] <= span["start"]), F.array_append(kept, span)).otherwise(F.array_append(F.slice(kept, 1, F.size(kept) - 1), longer))

    names = F.array(*(F.lit(f"[{k.upper()}]") for k in KINDS))

    def piece(span: Column, place: Column) -> Column:
        last = F.when(place > 0, F.get(F.col("clear"), place - 1)["end"]).otherwise(0)
        return F.concat(F.substring(text, last + 1, span["start"] - last), F.element_at(names, span["kind"] + 1))

    tail = F.substring(text, F.element_at("clear", -1)["end"] + 1, F.length(text))
    masked = F.concat(F.array_join(F.transform("clear", piece), ""), tail)
    keyed = pack(docs, _text_key(F.coalesce(text_col, F.lit(""))).alias("key"))
    joined = keyed.join(spans, "key", "left").withColumn("clear", F.aggregate("spans", F.array().cast(f"array<{SPAN}>"), merge))
    return joined.select(F.col("row").withField(f"`{text_col}`", F.when(F.size("clear") > 0, masked).otherwise(text)).alias("row")).select("row.*")
