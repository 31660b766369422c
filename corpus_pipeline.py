"""Turn the raw documents into a clean, mixed training corpus.

Each stage takes the documents that the stage before it kept.  Between stages
the documents are written as Parquet under the session's checkpoint folder,
so that a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailframe.llm import decontamination, language, mixing, near_duplicates, personal_data
from mailframe.llm.inputs import pack, prepare, read_table
from mailframe.session import scratch_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: null texts and texts without a letter.

    If no document teaches a language, every text with a letter stays.
    """
    prepare(spark)
    trees = language.learn_languages(docs)
    if not trees.languages:
        return docs.where(language.has_letter(F.col("text")))
    predicted = language.predict_language(pack(docs, "text"), trees)
    return predicted.where(F.col("language.lang_pred") != language.UNDETERMINED).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    prepare(spark)
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    matched = decontamination.benchmark_matches(pack(docs, "text"), read_table(spark, sf_dir, "benchmark"))
    return matched.where(F.size("leaks") == 0).select("row.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by the name of its kind; ``n_chars`` follows the new text."""
    prepare(spark)
    masked = personal_data.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and order the documents so that the sources reach their temperature weights in every block."""
    prepare(spark)
    return mixing.mix_sources(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the mixed corpus."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.mode("overwrite").parquet(path)
        docs = spark.read.parquet(path)
    return docs
