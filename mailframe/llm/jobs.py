"""Jobs over a folder of corpus tables: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailframe.llm import chat_formats, decontamination, fingerprints, language, licenses, mixing, near_duplicates, personal_data, quality, toxicity, url_filter
from mailframe.llm.inputs import held_out, read_table
from mailframe.llm.near_duplicates import fingerprint_text


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    return near_duplicates.near_duplicate_groups(read_table(spark, root, "documents"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data per document: counts of the fixed kinds, a digest of their spans, and all spans."""
    found = personal_data.personal_data(read_table(spark, root, "documents"))
    kinds = personal_data.KINDS

    def count(kind: str):
        return F.size(F.filter("base", lambda s: s["kind"] == kinds.index(kind))).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *(count(kind) for kind in personal_data.PATTERNS),
        F.sha2(personal_data.spans_text(F.col("base")), 256).alias("base_sha256"),
        personal_data.spans_text(F.col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The training order of all documents after temperature mixing of their sources."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs).drop("text")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from the documents outside the held-out fold."""
    docs = read_table(spark, root, "documents")
    predicted = language.predict_language(docs.select("doc_id", "text"), language.learn_languages(docs))
    return predicted.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "language.lang_pred", "language.score")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in a document, with its place and edits."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    matched = decontamination.benchmark_matches(docs, read_table(spark, root, "benchmark"))
    return matched.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and its edited text, and for every 20th id the number of documents near it."""
    found = fingerprints.document_fingerprints(read_table(spark, root, "documents")).checkpoint()
    near = fingerprints.count_near(found.select("code"), found.where("doc_id % 20 = 0").select("code"))
    asked = F.when(F.col("doc_id") % 20 == 0, F.col("n_near"))
    return found.join(near, "code", "left").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprint_text(F.col("code")).alias("fingerprint"),
        fingerprint_text(F.col("edited_code")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("code"), F.col("edited_code")).alias("near_edited"),
        fingerprints.likeness(F.col("code"), F.col("next_code")).alias("near_next"),
        asked.alias("n_near"),
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License notices per document: the places of the short phrases, and the labels of all templates."""
    found = licenses.license_notices(read_table(spark, root, "documents").select("doc_id", "text")).select("doc_id", "license.*")
    phrases = F.filter("notices", lambda n: n["phrase"])

    def labels(notices):
        return F.array_join(F.array_sort(F.array_distinct(notices["label"])), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(phrases["first_word"]).alias("first_word"),
        F.array_max(phrases["first_word"]).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.col("notices")["exact"]), F.lit(0.0)).alias("score"),
    )


def quality_sample(spark: SparkSession, root: str) -> DataFrame:
    """Importance weight of every document, and which documents the resampling selects."""
    return quality.resample(read_table(spark, root, "documents").select("doc_id", "text"), read_table(spark, root, "labels"))


def chat_perspectives(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation, rendered from the perspective of each of its speakers."""
    return chat_formats.rotate_perspectives(read_table(spark, root, "conversations"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fold."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, read_table(spark, root, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


# Which sites a crawl may take pages from: (host, path, verdict), each for the host and all hosts below it.
CRAWL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def page_verdicts(spark: SparkSession, root: str, rules: list[tuple[str, str, str]] = CRAWL_RULES) -> DataFrame:
    """Host, path and verdict of every page's URL; pages that no rule fits are allowed."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    listed = url_filter.send_url_list(spark.createDataFrame(rules, "host string, path string, verdict string"))
    return url_filter.judge_urls(pages, "url", listed).select("page_id", "judged.*")
